"""Tests that the Jaccard join finds exactly the same pairs as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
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
from tidecheck.llm.count_tree import CountTree, find_verified_links
from tidecheck.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_shingle_sets,
    similar_pairs,
)


@pytest.fixture(scope="module")
def texts():
    """Build near-threshold variants, an edit chain, a large cluster and mostly-boilerplate texts."""
    rng, word_lists = random.Random(1), []
    for size in [
        1,
        3,
        4,
        5,
        9,
        12,
        20,
        27,
        31,
        35,
        50,
        55,
        70,
        95,
        100,
        130,
        190,
        260,
        400,
        3000,
    ]:
        original = random_words(rng, size)
        word_lists += [
            original,
            [word.upper() for word in original],
            original[: size * 9 // 10],
        ]
        word_lists += [
            apply_random_edits(rng, original, rng.randint(1, 2 + size // 25))
            for _ in range(5)
        ]
    chain, cluster_base, boilerplate = (
        random_words(rng, size) for size in (90, 70, 60)
    )
    for _ in range(25):
        word_lists.append(chain := apply_random_edits(rng, chain, 1))
    word_lists += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(120)
    ]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(3, 12)) for _ in range(30)
    ]
    # Boundary case: sharing 17 of 20 four-word shingles gives a similarity of exactly 0.85.
    boundary_words = random_words(rng, 23)
    return assign_random_ids(
        rng,
        [
            " ".join(words)
            for words in [*word_lists, boundary_words, boundary_words[:20]]
        ],
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(5, 0.8, tile_shingles=6000)],
    ids=str,
)
def test_connected_components_match_brute_force(spark, texts, similarity):
    rows_by_id = collect_by_id(
        near_duplicate_groups(documents(spark, texts), similarity)
    )
    links = brute_force.find_similar_pairs(
        texts, similarity.width, str(similarity.threshold)
    )
    components = {doc_id: row["component_id"] for doc_id, row in rows_by_id.items()}
    assert components == brute_force.connected_components(texts, links)
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id]["n_shingles"] == len(
            brute_force.shingles(text, similarity.width)
        )


def test_pairs_and_membership_cover_all_similar_pairs(spark, texts):
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), SimilarityConfig(4, 0.85, tile_shingles=9000)
    )
    representatives = {
        doc_id: row["representative"]
        for doc_id, row in collect_by_id(members_df).items()
    }
    links = (
        sorted((representatives[a], representatives[b]))
        for a, b in brute_force.find_similar_pairs(texts, 4, "0.85")
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        {(a, b) for a, b in links if a != b}
    )
    for doc_id, representative_id in representatives.items():
        assert brute_force.shingles(texts[doc_id], 4) == brute_force.shingles(
            texts[representative_id], 4
        )


def test_count_tree_prunes_texts_that_only_share_a_passage():
    rng = random.Random(2)
    passage = random_words(rng, 100)
    texts = pa.array([" ".join(passage + random_words(rng, 60)) for _ in range(200)])
    tree = CountTree(*compute_shingle_sets(texts, 5), Fraction("0.8"))
    assert all(tree.candidates(member).tolist() == [member] for member in range(200))


def test_near_duplicate_cluster_yields_only_spanning_tree_links():
    original = " ".join(random_words(random.Random(3), 100))
    shingle_sets = compute_shingle_sets(
        pa.array([f"{original} {n}" for n in range(300)]), 5
    )
    links = find_verified_links(
        *shingle_sets, np.arange(300), Fraction("0.8"), spanning=True
    )
    assert sum(len(neighbours) for _, neighbours in links) == 299


def test_keeps_one_row_per_group_regardless_of_row_order(spark):
    text = " ".join(random_words(random.Random(4), 60))
    rows = [(1, text, "a"), (1, text, "b"), (2, f"{text} more", "c"), (None, text, "d")]
    rows += [
        (None, text, "d"),
        (3, None, "e"),
        (4, "", "f"),
        (5, " ", "g"),
        (5, " ", "g"),
    ]
    forward_result, reversed_result = (
        to_multiset(
            drop_near_duplicates(
                create_df(spark, ordered_rows, f"{DOCUMENT_SCHEMA}, rank string")
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert "".join(sorted(row[2] for row in forward_result.elements())) in (
        "addefg",
        "bddefg",
    )
