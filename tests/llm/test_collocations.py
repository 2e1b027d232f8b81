"""Test phrase counts and collocation scores against a brute-force reference on synthetic texts."""

import pickle
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, to_multiset, create_df
from tidecheck.llm.batches import PickleByValue
from tidecheck.llm.collocations import (
    best_collocations,
    count_phrases,
    score_collocations,
)
from tidecheck.llm.double_array import DEAD, ROOT, DoubleArrayTrie

COUNTS_SCHEMA = "lang string, phrase string, count bigint"
SEQUENCES = st.lists(st.integers(0, 40) | st.integers(0, 70_000), max_size=4).map(tuple)


def reference_counts(rows, min_count, max_words) -> dict:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", brute_force.ascii_lower(text)):
            words, lang_code = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang_code, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang_code, phrase)
                    for phrase in brute_force.sliding_windows(words, length)
                )
    frequent = {key: count for key, count in counts.items() if count >= min_count}
    langs_with_phrases = {lang for lang, phrase in frequent if phrase}
    return {
        key: count for key, count in frequent.items() if key[0] in langs_with_phrases
    }


def reference_scores(counts: dict, percent: int) -> list[tuple]:
    rows = []
    for (lang, phrase), count in counts.items():
        lang_counts, size = {
            words: n for (code, words), n in counts.items() if code == lang
        }, len(phrase)
        superphrases = (
            words
            for words in lang_counts
            if phrase in brute_force.sliding_windows(words, size)
        )
        superphrase_counts = (
            lang_counts[words] for words in superphrases if words != phrase
        )
        if size > 1 and 100 * max(superphrase_counts, default=0) < percent * count:
            n, splits = lang_counts[()], [
                (lang_counts[phrase[:k]], lang_counts[phrase[k:]])
                for k in range(1, size)
            ]
            left, right = min(
                splits, key=lambda split: 1000 * count * n // (split[0] * split[1])
            )
            rows.append(
                (
                    lang,
                    " ".join(phrase),
                    count,
                    left,
                    right,
                    n,
                    1000 * count * n // (left * right),
                )
            )
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    fragments = [
        "New York",
        "as well as",
        "a b c d e f",
        "É é",
        "x\xa0y",
        "😀 Ｚ",
        "z\x00 z",
        "\tof",
    ]
    fragments += [
        *".,;:!?\n\v\f\r",
        *(f"w{n}" for n in range(12)),
        "the",
        "The",
        "la la la",
    ]
    languages = ["en", "en", "de", None, "und", ""]
    generated = [
        (rng.choice(languages), " ".join(rng.choices(fragments, k=60)))
        for _ in range(150)
    ]
    return [
        *generated,
        *generated[:9],
        ("rare", "one two"),
        *(("en", text) for text in EDGE_CASE_TEXTS * 6),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(SEQUENCES, unique=True, max_size=60), st.lists(SEQUENCES, max_size=10))
def test_trie_accepts_only_inserted_sequences(inserted, probes):
    symbols = np.array(
        [symbol for sequence in inserted for symbol in sequence], np.int32
    )
    trie = DoubleArrayTrie(symbols, np.array(list(map(len, inserted)), np.int64))
    for sequence in [*inserted, *probes, (-1,), (1 << 20,)]:
        state = np.array([ROOT])
        for symbol in sequence:
            state = trie.advance(state, np.array([symbol]))
        assert trie.accepts[state[0]] == (
            inserted.index(sequence) if sequence in inserted else -1
        )
        is_prefix = not sequence or any(
            other[: len(sequence)] == sequence for other in inserted
        )
        assert (state[0] != DEAD) == is_prefix


def test_trie_stays_compact_with_large_alphabet():
    pairs = np.unique(
        np.random.default_rng(1).integers(0, [300, 1 << 20], (50_000, 2)), axis=0
    )
    trie = DoubleArrayTrie(pairs.ravel(), np.full(len(pairs), 2))
    assert len(trie.check) < 8 * len(pairs)


def test_broadcast_trie_works_without_library_installed(tmp_path):
    payload = pickle.dumps(PickleByValue(DoubleArrayTrie(np.array([5]), np.array([1]))))
    script = "import pickle, sys; t = pickle.load(sys.stdin.buffer)"
    command = [
        sys.executable,
        "-E",
        "-c",
        f"{script}; print(t.accepts[t.advance({ROOT}, 5)])",
    ]
    assert subprocess.check_output(command, input=payload, cwd=tmp_path).strip() == b"0"


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 4000, "bucket_bits": 9}])
def test_counts_match_brute_force_across_shard_and_bucket_sizes(spark, rows, sizes):
    docs = create_df(spark, rows, "lang string, text string").selectExpr(
        "*", "1 AS salt", "2 AS count"
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_counts(rows, 6, 4).items()
    ]
    assert_same_rows(
        to_multiset(count_phrases(docs.repartition(3), 6, 4, **sizes)), expected
    )


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_brute_force(spark, rows, percent):
    counts = reference_counts(rows, 6, 5)
    counts_df = create_df(
        spark,
        [(key[0], " ".join(key[1]), n) for key, n in counts.items()],
        COUNTS_SCHEMA,
    )
    expected, ranks = [], Counter()
    for row in sorted(
        reference_scores(counts, percent), key=lambda r: (-r[6], -r[2], r[1].encode())
    ):
        ranks[row[0]] += 1
        expected.append((row[0], ranks[row[0]], *row[1:]))
    actual = to_multiset(best_collocations(score_collocations(counts_df, percent), 25))
    assert_same_rows(actual, [row for row in expected if row[1] <= 25])
    assert max(ranks.values()) > 25


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 10**12 + 1
    left = 3 * 10**13 + 7
    right = 7 * 10**13 + 1
    n = 10**17 + 3
    counts = [
        ("big", "", n),
        ("big", "a", left),
        ("big", "b", right),
        ("big", "a b", count),
    ]
    tie_counts = {
        "": 10**7,
        "a": 4_999_998,
        "b": 4,
        "c": 4_999_999,
        "a b": 3,
        "b c": 3,
        "a b c": 3,
    }
    counts += [("tie", *entry) for entry in tie_counts.items()]
    assert sorted(
        to_multiset(score_collocations(create_df(spark, counts, COUNTS_SCHEMA)))
    ) == [
        ("big", "a b", count, left, right, n, 1000 * count * n // (left * right)),
        ("tie", "a b c", 3, 4_999_998, 3, 10**7, 2000),
    ]
