"""Test that record linkage matches rows and forms of the same sample, but not sibling samples."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import compress, product

import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    read_tables,
    make_sheet_row,
)
from tidecheck.layout import ROW_KEY
from tidecheck.operators.matching import blocked_pairs
from tidecheck.operators.similarity import cluster_with_label_constraint
from tidecheck.plans.learning.forms import match_forms
from tidecheck.plans.learning.linkage import link_samples
from tidecheck.sources.tables import SCHEMAS


def table(spark, rows):
    return create_df(spark, rows, SCHEMAS["sampling_rows"])


@pytest.fixture(scope="module")
def tidy_samples(medium_dir):
    """Return the sampling rows with well-formed identifying fields, deduplicated by sample ID."""
    patterns = {
        "source_mat_id": r"SAMPLE_[\w-]+_\d{6}_[a-z0-9.]+_\d",
        "collection_date": r"\d{4}-\d\d-\d\d",
        "sampl_person": r"\w+ \w+",
        "depth": "[0-9.]+",
        "replicate": r"\d",
    }
    rows_by_id = {
        row["source_mat_id"]: row
        for row in read_tables(medium_dir)["sampling_rows"]
        if all(
            re.fullmatch(pattern, row[name] or "") for name, pattern in patterns.items()
        )
    }
    return list(rows_by_id.values())


def make_batch_row(row_no, day=None, **cells):
    defaults = dict(samp_store_date="2021-06-10", depth="5", sampl_person="Ada Reef")
    if day:
        cells = {"source_mat_id": f"SAMPLE_21060{day}_3um_1", **cells}
        cells = {"collection_date": f"2021-06-0{day}", **cells}
    return make_sheet_row(
        row_no, **{"size_frac_up": "3", "replicate": "1", **defaults, **cells}
    )


def test_shared_storage_date_does_not_link_samples_from_different_days(spark):
    rows = [
        make_batch_row(day, day, samp_start=f"2021-06-0{day}T10:00")
        for day in (7, 8, 9)
    ]
    rows += [
        make_batch_row(1),
        make_batch_row(2, 6, source_mat_id=None),
        make_batch_row(3, 8),
    ]
    linked_df = link_samples(table(spark, rows))
    assert_same_rows(
        to_multiset(linked_df.select("row_no", "first_row_no")), [(3, 3), (8, 3)]
    )


def make_late_batch_row(row_no, day, **cells):
    defaults = dict(
        source_mat_id=f"BAY-{day}", samp_store_date="2021-07-10", comm_samp="meio"
    )
    return make_batch_row(row_no, day, **(defaults | cells))


def test_linkage_uses_uncorroborated_collection_date(spark):
    site_overrides = [{}, {"source_mat_id": None}, {"samp_store_date": "2020-06-10"}]
    rows = [
        make_late_batch_row(row_no, day, site_id=site_id, **cells)
        for site_id, cells in enumerate(site_overrides)
        for row_no, day in enumerate([7, 8, 9, 8])
    ]
    linked_df = link_samples(table(spark, rows)).select(
        "site_id", "row_no", "first_row_no"
    )
    assert_same_rows(
        to_multiset(linked_df),
        [(site, row_no, 1) for site in range(3) for row_no in (1, 3)],
    )


def test_transitive_links_do_not_merge_rows_with_different_labels(spark):
    rng = random.Random(1)
    match_keys = {"by x": ["x"], "by y": ["y"]}
    rows = [
        (
            0,
            n,
            rng.randrange(150),
            rng.randrange(150),
            rng.choice(["a", "b", None, None]),
            None,
        )
        for n in range(200)
    ]
    chain = [(1, 1, "a"), (1, 2, None), (2, 2, None), (2, 3, None), (3, 3, "b")]
    rows += [(1, n, *row) for n, row in enumerate(chain)]
    rows += [(2, n, *row) for n, row in enumerate(chain[:-1])]
    nodes_df = create_df(
        spark, rows, "site int, n int, x int, y int, label string, guess string"
    )
    clusters_df = cluster_with_label_constraint(
        nodes_df, ["site"], "n", match_keys, "label", "guess"
    )
    actual = {
        (site, n): group
        for site, n, group in to_multiset(clusters_df.select("site", "n", "group"))
    }
    cluster_labels = {
        (row[0], actual[row[:2]], row[4])
        for row in rows
        if row[4] and row[:2] in actual
    }
    assert len(cluster_labels) == len({entry[:2] for entry in cluster_labels}) > 10
    assert [actual.get((1, n)) for n in range(5)] == [None, 1, 1, 1, None]
    assert [actual.get((2, n)) for n in range(4)] == [0] * 4


def test_blocking_on_hot_key_limits_pair_count_and_keeps_similar_pairs(spark):
    targets = [(n, n % 7, n % 500 or None) for n in range(3000)]
    probes = [
        *targets[:1000],
        (-1, None, 12),
        (-2, 3, 999),
        (-3, 9, 999),
        (-4, None, None),
    ]
    expected = set()
    for column_mask in product([False, True], repeat=3):
        blocks = defaultdict(list)
        for target in targets:
            blocks[tuple(compress(target, column_mask))].append(target[0])
        for probe in probes:
            ids = blocks[tuple(compress(probe, column_mask))]
            expected.update((probe[0], n) for n in (ids if len(ids) <= 8 else ids[:1]))

    def create_hot_key_df(rows):
        return create_df(spark, rows, "id int, a int, b int").selectExpr(
            "*", "array(1L) AS keys"
        )

    pairs_df = blocked_pairs(
        create_hot_key_df(probes), create_hot_key_df(targets), ["a", "b", "id"], 8
    )
    actual = to_multiset(pairs_df.selectExpr("probe.id a", "target.id b"))
    assert set(actual) == expected >= {(-1, 2512), *((n, n) for n in range(1000))}
    assert actual.total() <= 11 * len(probes)


def test_blocking_includes_only_rows_sharing_a_key_with_a_form(spark, monkeypatch):
    target_row_nos = []

    def spy_blocked_pairs(probes, targets, narrow_by):
        target_row_nos.extend(row.row_no for row in targets.collect())
        return blocked_pairs(probes, targets, narrow_by)

    monkeypatch.setattr(
        "tidecheck.plans.learning.forms.blocked_pairs", spy_blocked_pairs
    )
    sheet_rows = [make_batch_row(1, 5), make_batch_row(2, 8)]
    sheet_rows += [make_batch_row(n, 8, site_id=n) for n in range(3, 100)]
    matched_df = match_forms(
        table(spark, sheet_rows), table(spark, [make_batch_row(1, 8)])
    )
    assert_same_rows(
        to_multiset(matched_df.select("status", "sampling_row_no")), [("matched", 2)]
    )
    assert sorted(target_row_nos) == [1, 2]


def test_classifies_forms_as_matched_new_blank_or_unclear(spark):
    forms = [
        make_batch_row(1, 8, collection_date="2021-08-06", replicate="01"),
        make_batch_row(2, 8, source_mat_id=None, collection_date="08/06/2021"),
        make_batch_row(3, 7),
        make_batch_row(4, 7, sampl_person="A. Reef"),
        make_batch_row(5, 8, source_mat_id="sample 210608 3um 2", replicate="rep 2"),
        make_sheet_row(6, depth=" NA "),
        make_sheet_row(7, notes="nothing else"),
        make_batch_row(8),
        make_batch_row(
            9, 8, source_mat_id="sample_210608_0..2um_1", size_frac_up="0.2"
        ),
        *(make_late_batch_row(10 + day, day, habitat="sediment") for day in (7, 8, 9)),
    ]
    sheet_rows = [
        make_batch_row(row_no, day) for row_no, day in [(9, 8), (10, 8), (11, 5)]
    ]
    sheet_rows += [
        make_batch_row(12, 8, source_mat_id="SAMPLE_210608_0.2um_1", size_frac_up="20")
    ]
    sheet_rows += [make_late_batch_row(1, 7, habitat="sediment")]
    matched_df = match_forms(table(spark, sheet_rows), table(spark, forms))
    expected = [
        (form, "matched", row, None) for form, row in [(1, 9), (2, 9), (9, 12), (17, 1)]
    ]
    expected += [(form, "new", None, form) for form in (3, 5, 18, 19)] + [
        (4, "new", None, 3)
    ]
    expected += [
        (6, "blank", None, None),
        (7, "unclear", None, None),
        (8, "unclear", None, None),
    ]
    assert_same_rows(
        to_multiset(
            matched_df[["row_no", "status", "sampling_row_no", "first_form_no"]]
        ),
        expected,
    )


def test_matches_incomplete_form_among_many_same_day_rows(spark):
    sheet_rows = [
        make_batch_row(
            n, 8, samp_start=f"2021-06-08T{20 - n // 10}:0{n % 10}", depth=str(3 * n)
        )
        for n in range(1, 81)
    ]
    columns = ["samp_store_date", "samp_start", "depth", "sampl_person"]
    forms = [
        {**row, "source_mat_id": None, columns[row["row_no"] % 4]: None}
        for row in sheet_rows
    ]
    minimal_form = make_batch_row(0, 8, source_mat_id=None, **dict.fromkeys(columns))
    matched_df = match_forms(
        table(spark, sheet_rows), table(spark, [minimal_form, *forms])
    )
    actual = to_multiset(
        matched_df.filter("status = 'matched'").select("row_no", "sampling_row_no")
    )
    assert_same_rows(actual, [(0, 1), *((n, n) for n in range(1, 81))])


def make_corrupted_duplicate(row, rng):
    """Return a synthetic duplicate of a sample with three of six fields corrupted."""
    year, month, day = row["collection_date"].split("-")
    given, family = row["sampl_person"].split(" ", 1)
    sample_id = row["source_mat_id"]
    name_variants = [
        f"{family}, {given}",
        f"{given[0]}. {family}",
        f"{given} {family.upper()}",
    ]
    variants = {
        "source_mat_id": [
            sample_id.lower(),
            sample_id.replace("_", " "),
            sample_id[7:],
            "?",
            None,
        ],
        "collection_date": [
            f"{day}/{month}/{year}",
            year + month + day,
            f"1999-{month}-{day}",
            "",
        ],
        "sampl_person": name_variants,
        "depth": [row["depth"].replace(".", ",") + " m"],
        "replicate": [row["replicate"] + ".0", None],
        "samp_start": [None],
    }
    changes = {
        name: rng.choice(variants[name]) for name in rng.sample(sorted(variants), 3)
    }
    return dict(row, **changes, row_no=row["row_no"] + 10**6)


def test_incorrect_cell_does_not_link_sample_to_sibling(spark):
    shared_cells = dict(
        collection_date="2021-06-08", depth="5", replicate="1", sampl_person="Ada Reef"
    )
    size_fractions = [("3um", "3"), ("200um", "3"), ("3um", "3.0 µm")]
    rows = [
        make_sheet_row(
            row_no,
            source_mat_id=f"SAMPLE_210608_{id_size}_1",
            size_frac_up=cell_size,
            **shared_cells,
        )
        for row_no, (id_size, cell_size) in enumerate(size_fractions)
    ]
    linked_df = link_samples(table(spark, rows))
    clusters_df = linked_df.select("row_no", "first_row_no", "entries")
    assert_same_rows(to_multiset(clusters_df), [(0, 0, 2), (2, 0, 2)])


def test_links_duplicate_samples_with_high_precision_and_recall(spark, tidy_samples):
    rng = random.Random(0)
    duplicates = [
        make_corrupted_duplicate(row, rng) for row in rng.sample(tidy_samples, 500)
    ]
    rows = [*tidy_samples, *duplicates, make_sheet_row(-1), make_sheet_row(-2)]

    linked_df = link_samples(table(spark, rows))
    actual = set(
        to_multiset(
            linked_df.filter("row_no != first_row_no").select(*ROW_KEY, "first_row_no")
        )
    )
    expected = {(*map(row.get, ROW_KEY), row["row_no"] - 10**6) for row in duplicates}
    assert len(actual & expected) >= 0.95 * len(expected)
    assert len(actual & expected) >= 0.98 * len(actual)


def add_typo(text, rng):
    """Delete a random character, duplicate it or transpose it with the next one."""
    pos = rng.randrange(len(text))
    pair = text[pos : pos + 2]
    return (
        text[:pos]
        + rng.choice([pair[1:], pair[0] + pair, pair[::-1]])
        + text[pos + 2 :]
    )


def make_mistyped_form(row, rng):
    """Return a synthetic form with a corrupted sample ID and random errors in other fields."""
    year, month, day = row["collection_date"].split("-")
    sample_id, (given, family) = row["source_mat_id"], row["sampl_person"].split()
    prefix, suffix = sample_id[:-14], sample_id[-14:]
    id_variants = [
        prefix + add_typo(suffix, rng),
        add_typo(sample_id.upper(), rng),
        suffix.replace("_", "-"),
        None,
    ]
    variants = {
        "collection_date": [
            f"{day}/{month}/{year}",
            f"{year}-{day}-{month}",
            "pending",
        ],
        "sampl_person": [
            f"{given[0]}. {family}",
            add_typo(row["sampl_person"], rng),
            None,
        ],
        "depth": [row["depth"].replace(".", ",") + " m", None],
        "replicate": [f"rep {row['replicate']}", f" 0{row['replicate']}", None],
        "comm_samp": [add_typo(row["comm_samp"] or " ", rng), None],
        "size_frac_up": [f"{row['size_frac_up']} µm", None],
        "samp_start": [None],
        "samp_store_date": [None],
    }
    changes = {
        name: rng.choice(values)
        for name, values in variants.items()
        if rng.random() < 0.25
    }
    return dict(row, **changes, source_mat_id=rng.choice(id_variants))


def make_sibling_sample(row, rng):
    """Return a synthetic extra replicate, or an otherwise identical sample from 1-3 days earlier."""
    if rng.random() < 0.5:
        return dict(row, replicate="7", source_mat_id=row["source_mat_id"][:-1] + "7")
    day = date.fromisoformat("20" + row["source_mat_id"].split("_")[-3])
    earlier_day = day - timedelta(rng.randint(1, 3))
    sample_id = row["source_mat_id"].replace(f"{day:%y%m%d}", f"{earlier_day:%y%m%d}")
    start_time = (row["samp_start"] or "").replace(str(day), str(earlier_day))
    return dict(
        row,
        collection_date=str(earlier_day),
        samp_start=start_time,
        source_mat_id=sample_id,
    )


def test_matches_mistyped_forms_with_high_precision_and_recall(spark, tidy_samples):
    rng = random.Random(2)
    known_ids = {row["source_mat_id"] for row in tidy_samples}
    matching_date_pattern = r"_(\d\d)(0[1-9]|1[0-2])([0-2][1-8])_.* 20\1-\2-\3$"
    format_id_and_date = "{source_mat_id} {collection_date}".format_map
    valid_rows = [
        row
        for row in tidy_samples
        if re.search(matching_date_pattern, format_id_and_date(row))
    ]
    siblings = (make_sibling_sample(row, rng) for row in rng.sample(valid_rows, 1000))
    source_rows = rng.sample(valid_rows, 1500) + [
        row for row in siblings if row["source_mat_id"] not in known_ids
    ]
    forms = [
        dict(make_mistyped_form(row, rng), row_no=n)
        for n, row in enumerate(source_rows)
    ]

    matched_df = match_forms(table(spark, tidy_samples), table(spark, forms))
    actual = set(
        to_multiset(
            matched_df.filter("status = 'matched'").select("row_no", "sampling_row_no")
        )
    )
    expected = {(n, row["row_no"]) for n, row in enumerate(source_rows[:1500])}
    assert len(actual & expected) >= 0.9 * len(expected)
    assert len(actual & expected) >= 0.97 * len(actual)
