"""Test benchmark passage matching against a brute-force scan of every position."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, random_words, assign_random_ids
from tests.support import create_df, get_physical_plan
from tidecheck.llm.decontamination import find_benchmark_passages

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2500])
def test_hits_match_brute_force(spark, shard_bytes):
    rng = random.Random(4)
    sources = [random_words(rng, size) for size in (1, 2, 3, 9, 10, 11, 40, 600)]
    sources += [rng.choices("ab", k=14), sources[6][5:30]]
    items = [(7 * n, " ".join(words)) for n, words in enumerate(sources)]
    items += [
        (100, None),
        (101, "?!"),
        (102, "école"),
        (None, "la la"),
        (7, "One"),
        items[3],
    ]
    doc_words = [
        rng.choices("ab", k=3000),
        sources[7][240:290],
        sources[4][:5],
        sources[4][5:],
    ]
    for source in sources * 8:
        start = rng.randrange(len(source)) * rng.randrange(2)
        passage = source[start : start + rng.randint(7, 25)]
        doc_words.append(
            random_words(rng, rng.randrange(90)) + passage * rng.randint(1, 2)
        )
    doc_texts = [rng.choice([" ", ", ", "_\n"]).join(words) for words in doc_words]
    texts = assign_random_ids(
        rng, [rng.choice([text, text.upper()]) for text in doc_texts]
    )

    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    result = collect_by_id(
        find_benchmark_passages(documents(spark, texts), benchmark, 10, shard_bytes)
    )
    for doc_id, (hit_positions, item_ids) in brute_force.find_benchmark_hits(
        texts, items, 10
    ).items():
        row = result[doc_id]
        spans = (range(span["start"], span["stop"]) for span in row["hit_spans"])
        assert [pos for span in spans for pos in span] == sorted(hit_positions)
        assert row["n_words"] == len(brute_force.terms(texts[doc_id]))
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert row["item_ids"] == item_ids


def test_empty_benchmark_has_no_hits_and_plan_has_no_shuffle(spark):
    docs = create_df(spark, [(1, "some words")], "doc_id bigint, text string")
    result = find_benchmark_passages(docs, create_df(spark, [], BENCHMARK_SCHEMA))
    assert [tuple(row) for row in result.collect()] == [
        (1, "some words", 2, [], [], 0, False)
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert (
        get_physical_plan(result.filter("NOT contaminated")).count("ArrowEvalPython")
        == 1
    )
