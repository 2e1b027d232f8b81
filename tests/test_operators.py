"""Test the generic operators against brute-force results on small random inputs with a hot key."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_multiset,
    edit_distance,
    create_df,
    make_sheet_row,
)
from tidecheck.operators.cleaning import normalize_rows
from tidecheck.operators.graphs import connected_components, resolve_pointers
from tidecheck.operators.joins import join_lookup, anti_join
from tidecheck.operators.masking import IS_MASKED, mask_on_or_after, mask_without_parent
from tidecheck.operators.medians import compute_exact_medians
from tidecheck.operators.ordering import join_as_of, with_nearest_non_null
from tidecheck.operators.similarity import link_by_match_keys, join_within_one_edit
from tidecheck.sources.tables import SCHEMAS, read_rows

SKEWED_KEYS = ("hot", "hot", "hot", "a", "b", None)


def random_timed_rows(rng, count):
    minutes = rng.sample(range(-300, 300), count)
    timestamps = (
        datetime(1970, 1, 1) + timedelta(minutes=minute) for minute in minutes
    )
    return [
        (rng.choice(SKEWED_KEYS), ts, rng.choice(("x", "y", "z", None)))
        for ts in timestamps
    ]


def test_lookup_join_preserves_rows_and_is_null_safe(spark):
    df = create_df(
        spark, [("a", 1), ("a", 1), (None, 2), ("c", 3)], "key string, n int"
    )
    lookup_df = create_df(
        spark, [("a", "A"), (None, "none"), ("z", "Z")], "key string, name string"
    )
    expected = [("a", 1, "A"), ("a", 1, "A"), (None, 2, "none"), ("c", 3, None)]
    assert_same_rows(to_multiset(join_lookup(df, lookup_df, ["key"])), expected)
    assert_same_rows(to_multiset(anti_join(df, lookup_df, ["key"])), [("c", 3)])


@pytest.mark.parametrize("following", [False, True])
def test_finds_nearest_non_null_across_buckets(spark, following):
    rows = random_timed_rows(random.Random(1), 120)
    expected, last_non_null = [], {}
    for key, ts, value in sorted(rows, key=lambda row: row[1], reverse=following):
        expected.append((key, ts, value, last_non_null.get(key)))
        last_non_null[key] = value or last_non_null.get(key)
    df = create_df(spark, rows, "key string, at timestamp_ntz, value string")
    actual_df = with_nearest_non_null(
        df, ["key"], ["at"], F.col("value"), "nearest", following
    )
    assert_same_rows(to_multiset(actual_df), expected)


def test_as_of_join_uses_latest_version_at_or_before_timestamp(spark):
    rng = random.Random(2)
    versions = [row for row in random_timed_rows(rng, 60) if row[2]]
    queries = [row[:2] for row in random_timed_rows(rng, 200) + versions + versions]

    def get_value_as_of(key, as_of):
        candidates = [
            (ts, value)
            for row_key, ts, value in versions
            if row_key == key and ts <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    actual_df = join_as_of(
        create_df(spark, queries, "key string, at timestamp_ntz"),
        create_df(spark, versions, "key string, at timestamp_ntz, value string"),
        ["key"],
        "at",
        "value",
    )
    assert_same_rows(
        to_multiset(actual_df), [(*row, get_value_as_of(*row)) for row in queries]
    )


def test_medians_are_exact_with_low_approximation_accuracy(spark):
    rng = random.Random(3)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(5000)],
        "odd": [rng.expovariate(1) for _ in range(2001)],
        "two clusters": [0.0] * 500 + [1e9] * 500,
        "ties": [float(rng.randrange(3)) for _ in range(999)],
        "single": [-4.0],
    }
    rows = [(key, x) for key, xs in groups.items() for x in xs]
    df = create_df(spark, rows, "key string, x double").repartition(7)
    actual = compute_exact_medians(df, ["key"], "x", "median", accuracy=50).collect()
    assert_same_rows(
        actual, [(key, statistics.median(xs), len(xs)) for key, xs in groups.items()]
    )


@pytest.mark.parametrize(
    "pointers",
    [
        {n: n + 1 for n in range(130)}
        | {200: 201, 201: 202, 202: 200, 203: 200, 204: 204},
        {n: random.Random(n).randrange(330) for n in range(300)},
        {1: 2, 2: 1},
        {},
    ],
    ids=["long chain and loops", "random", "only a loop", "empty"],
)
def test_resolves_pointers_to_terminal_node(spark, pointers):
    def find_terminal_node(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    actual_df = resolve_pointers(
        create_df(spark, list(pointers.items()), "node int, target int")
    )
    assert_same_rows(
        to_multiset(actual_df),
        [(*edge, *find_terminal_node(edge[0])) for edge in pointers.items()],
    )


@pytest.mark.parametrize(
    "edges",
    [
        list(itertools.pairwise(random.Random(4).sample(range(200), 200))),
        [(500, n) for n in range(300)] + [(7, 7), (600, 600)],
        [tuple(random.Random(n).choices(range(400), k=2)) for n in range(220)],
        [],
    ],
    ids=["shuffled path", "hub", "random", "empty"],
)
def test_connected_components_are_labeled_by_smallest_node(spark, edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        to_multiset(connected_components(create_df(spark, edges, "a int, b int"))),
        expected,
    )


def test_fuzzy_join_returns_exactly_the_pairs_within_one_edit(spark):
    words = [
        "".join(word)
        for n in range(1, 5)
        for word in itertools.product("ab🦐", repeat=n)
    ]
    rng = random.Random(5)
    probes = [(site, word) for site in (1, 2) for word in rng.sample(words, 70)]
    targets = [(site, word) for site in (1, 2) for word in rng.sample(words, 70)]
    expected = [
        (site, probe, target, edit_distance(probe, target))
        for (site, probe), (target_site, target) in itertools.product(probes, targets)
        if site == target_site and edit_distance(probe, target) <= 1
    ]
    actual_df = join_within_one_edit(
        create_df(spark, probes, "site int, probe string"),
        create_df(spark, targets, "site int, target string"),
        ["site"],
    )
    assert_same_rows(
        to_multiset(actual_df.select("site", "probe", "target", "distance")), expected
    )


def test_rows_sharing_a_match_key_get_one_link_each(spark):
    rows = [(1, n, "same", None) for n in range(1, 501)]
    rows += [(1, 600, "own", "x"), (2, 1, "same", "x")]
    df = create_df(spark, rows, "site int, row int, a string, b string")
    links_df = link_by_match_keys(df, ["site"], "row", {"a": ["a"], "both": ["a", "b"]})
    assert_same_rows(to_multiset(links_df), [(1, n, "a", 1) for n in range(1, 501)])


def test_cleaning_and_masking_are_idempotent(spark, mixed_dir):
    def mask(df):
        return mask_on_or_after(df, "DATE '2024-02-29'").drop(IS_MASKED)

    for transform in (normalize_rows, mask):
        first_pass_df = transform(read_rows(spark, mixed_dir, "sampling"))
        assert_same_rows(
            to_multiset(transform(first_pass_df)), to_multiset(first_pass_df)
        )


def test_child_with_null_id_stays_unmasked_when_a_parent_is_masked(spark):
    samples = [
        make_sheet_row(1, site_id, source_mat_id="A", collection_date=day)
        for site_id, day in ((1, "2022-01-01"), (2, "2021-12-31"))
    ]
    children = [
        make_sheet_row(row_no, site_id, source_mat_id=sample_id)
        for site_id in (1, 2)
        for row_no, sample_id in enumerate(["A", "A ", None])
    ]
    parents_df = mask_on_or_after(
        create_df(spark, samples, SCHEMAS["sampling_rows"]), "DATE '2022-01-01'"
    )
    actual_df = mask_without_parent(
        create_df(spark, children, SCHEMAS["measured_rows"]), parents_df
    )
    unmasked_df = actual_df.filter(f"NOT {IS_MASKED}").select("site_id", "row_no")
    assert_same_rows(to_multiset(unmasked_df), [(1, 2), (2, 0)])
