"""Tests that substring and line deduplication remove repeats and keep first occurrences."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
    assign_random_ids,
)
from tests.support import to_multiset, create_df
from tidecheck.llm import substring_dedup
from tidecheck.llm.line_dedup import hash_lines, remove_repeated_lines, winnow
from tidecheck.llm.substring_dedup import remove_repeated_substrings


@pytest.mark.parametrize(("window", "subtree_size"), [(20, 1 << 18), (5, 8)])
def test_substring_dedup_matches_brute_force(spark, window, subtree_size):
    rng = random.Random(window)
    passage = random_words(rng, 3 * window)
    source = random_words(rng, 2000)
    word_lists = [
        source,
        source,
        apply_random_edits(rng, source, 60),
        random_words(rng, 500, vocabulary=2),
    ]
    for length in (window - 1, window, window + 1, 2 * window) * 10:
        start = rng.randrange(1900)
        word_lists.append(
            random_words(rng, rng.randrange(3)) + source[start : start + length]
        )
        word_lists.append(
            random_words(rng, rng.randrange(9)) + passage + random_words(rng, 2)
        )
    texts = assign_random_ids(
        rng, [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    )
    words = {doc_id: brute_force.words(text) for doc_id, text in texts.items()}
    expected = brute_force.find_repeated_positions(words, window)

    result = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), window, subtree_size)
    )
    for doc_id, removed_positions in expected.items():
        row = result[doc_id]
        spans = [range(span["start"], span["stop"]) for span in row["removed_spans"]]
        assert [position for span in spans for position in span] == sorted(
            removed_positions
        )
        assert row["n_removed"] == len(removed_positions) and all(
            span.stop not in removed_positions for span in spans
        )
        expected_words = [
            word
            for position, word in enumerate(words[doc_id])
            if position not in removed_positions
        ]
        assert brute_force.words(row["text"]) == expected_words
        assert removed_positions or row["text"] == texts[doc_id]


@pytest.mark.parametrize("suffixes", [0, 10**6, 10**11, 2 * 10**13])
def test_partition_plan_bounds_subtree_size_and_prefix_group_count(suffixes):
    n_groups, n_parts = substring_dedup._plan_subtree_partitions(
        suffixes, 1 << 18, tasks=200
    )
    assert suffixes / (n_groups * n_parts) < 1 << 18 and n_groups <= 1 << 20


def test_splitting_prefix_groups_still_finds_all_repeats(spark, monkeypatch):
    rng = random.Random(3)
    texts = assign_random_ids(
        rng, [" ".join(random_words(rng, 300, vocabulary=5)) for _ in range(12)]
    )
    expected = brute_force.find_repeated_positions(
        {i: brute_force.words(texts[i]) for i in texts}, 5
    )
    monkeypatch.setattr(substring_dedup, "_MOST_GROUPS", 3)

    result = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), 5, subtree_size=64)
    )
    assert any(expected.values())
    for doc_id, removed_positions in expected.items():
        spans = result[doc_id]["removed_spans"]
        assert [
            n for span in spans for n in range(span["start"], span["stop"])
        ] == sorted(removed_positions)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = [f"line {n}" for n in range(9)] + ["", " \t", " line 1 ", "line 2\r"]
    texts = assign_random_ids(
        rng, ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(60)]
    )
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    non_blank_indices = {
        i: [n for n, line in enumerate(lines[i]) if brute_force.words(line)]
        for i in lines
    }
    normalized_lines = {
        i: [lines[i][n].replace("\r", "").strip(" ") for n in non_blank_indices[i]]
        for i in lines
    }
    expected = brute_force.find_repeated_positions(normalized_lines, min_lines)

    result = collect_by_id(remove_repeated_lines(documents(spark, texts), min_lines))
    for doc_id, row in result.items():
        removed_lines = row["removed_lines"]
        assert set(removed_lines) & set(non_blank_indices[doc_id]) == {
            non_blank_indices[doc_id][n] for n in expected[doc_id]
        }
        expected_text = "\n".join(
            line for n, line in enumerate(lines[doc_id]) if n not in removed_lines
        )
        assert row["text"] == (expected_text if removed_lines else texts[doc_id])
    assert result.keys() == texts.keys()


def test_removes_blank_lines_inside_repeated_runs_of_any_length(spark):
    rng = random.Random(2)
    line_pool = [f"line {n}" for n in range(15)] + ["", "", " \t", "\r"]
    texts = assign_random_ids(
        rng, ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(60)]
    )
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    non_blank_indices = {
        i: [n for n, line in enumerate(lines[i]) if brute_force.words(line)]
        for i in lines
    }
    seen = set()
    expected = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        for length in range(1, len(non_blank_indices[doc_id]) + 1):
            for indices in brute_force.sliding_windows(
                non_blank_indices[doc_id], length
            ):
                run = tuple(lines[doc_id][n] for n in indices)
                if run in seen:
                    expected[doc_id].update(range(indices[0], indices[-1] + 1))
                seen.add(run)

    result = collect_by_id(remove_repeated_lines(documents(spark, texts), min_lines=1))
    assert {
        doc_id: set(row["removed_lines"]) for doc_id, row in result.items()
    } == expected


def test_winnowing_selects_a_line_per_window_but_not_every_line(spark):
    text = "\n".join(f"line {n}" for n in range(1000))
    assert (
        1000 / 7
        <= winnow(hash_lines(documents(spark, {1: text})), 7).count()
        < 1000 / 3
    )


def test_winnowing_finds_full_long_runs_and_min_lines_controls_short_runs(spark):
    source = [f"line {n}" for n in range(200)]
    edited_copy = [
        "own",
        *source[10:90],
        "edited",
        *source[91:94],
        "",
        *source[150:152],
        "x",
        source[5],
    ]
    docs_df = documents(spark, {1: "\n".join(source), 2: "\n".join(edited_copy)})
    long_run_lines = [*range(1, 81), 82, 83, 84]
    for min_lines, short_run_lines in {3: [], 2: [86, 87], 1: [86, 87, 89]}.items():
        result = collect_by_id(remove_repeated_lines(docs_df, min_lines))
        assert result[2]["long_runs"] == [
            {"first": 1, "last": 80},
            {"first": 82, "last": 84},
        ]
        assert result[2]["removed_lines"] == long_run_lines + short_run_lines
        assert result[1]["long_runs"] == result[1]["removed_lines"] == []


@pytest.mark.parametrize("remove", [remove_repeated_substrings, remove_repeated_lines])
def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark, remove):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "k"),
        (2, " x\na\n\nb\nc\ny"),
    ]
    same_id_rows = [(3, "d\ne\nf"), (3, "d \ne\nf")]
    row_counts = to_multiset(
        remove(create_df(spark, rows + same_id_rows, DOCUMENT_SCHEMA), 3).select(
            "doc_id", "text"
        )
    )
    assert row_counts.total() == 7 and row_counts[1, "a\nb\nc"] == 2
    assert all(
        row_counts[row] == 1
        for row in [(None, "a\nb\nc"), (1, "k"), (2, " x\ny"), (3, "")]
    )
    assert sum(row_counts[row] for row in same_id_rows) == 1
