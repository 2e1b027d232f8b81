"""Tests for versioned outputs (editions), keyed tables, scratch storage and text file I/O."""

import csv
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.awkward_rows import EDGE_CASE_STRINGS, BYTE_ORDER_MARK, PADDING_STRINGS
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
    make_sheet_row,
)
from tidecheck.layout import STANDARD_CELL_COLUMNS
from tidecheck.plans.intake.export import read_sheet_csv, write_sheet_csv
from tidecheck.plans.reporting.report import violation_report
from tidecheck.session import using_settings
from tidecheck.sources import clustering
from tidecheck.sources.editions import Edition, get_current_edition, publish
from tidecheck.sources.folders import Folder
from tidecheck.sources.keyed_table import DELETED_COLUMN, KeyedTable, compute_changes
from tidecheck.sources.scratch import (
    Workspace,
    checkpoint,
    resolve_output_dir,
    ensure_checkpoint_dir,
)
from tidecheck.sources.tables import SCHEMAS
from tidecheck.sources.text_formats import (
    read_site_csv,
    read_text_table,
    scan_csv,
    write_text_table,
)
from tidecheck.sources.whole_files import ROWS_PER_BLOCK, site_folder

TEXTS = [*EDGE_CASE_STRINGS, *PADDING_STRINGS, BYTE_ORDER_MARK, "x" * 10**5]
TEXTS += ["\r", "NA", "007", "\\", '\\"', " a ", "a\x00b"]


def read_csv_records(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_publish_replaces_outputs_atomically(spark, tmp_path):
    def run_job(num_rows, interrupt=False):
        with publish(spark, tmp_path, "job") as edition:
            edition.write("numbers", spark.range(num_rows))
            if interrupt:
                raise InterruptedError

    def count_published_rows():
        return get_current_edition(spark, tmp_path, "job").read("numbers").count()

    with pytest.raises(FileNotFoundError):
        count_published_rows()
    run_job(3)
    with pytest.raises(InterruptedError):
        run_job(5, interrupt=True)
    assert count_published_rows() == 3
    assert (tmp_path / "job" / "CURRENT").read_text() == "edition-000001\n"
    run_job(2)
    assert count_published_rows() == 2
    assert (tmp_path / "job" / "CURRENT").read_text() == "edition-000003\n"


def test_keyed_table_reflects_merges_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(Folder(spark, str(tmp_path)), ["key"], schema, fold_after=2)
    assert not table.exists() and table.read().count() == 0
    states = [
        {"a": 1, None: 2},
        {"a": 1, None: 3, "b": None},
        {"b": 4},
        {"b": 4, "a": 5},
        {},
    ]
    for state in states:
        target_df = create_df(spark, list(state.items()), schema)
        table.merge(compute_changes(table.read(), target_df, ["key"]))
        assert_same_rows(to_multiset(table.read()), state.items())
    assert len(list(tmp_path.glob("*/rows"))) == 2


def test_small_changes_do_not_rewrite_large_keyed_table(spark, tmp_path):
    schema = "key bigint, value string"
    table = KeyedTable(Folder(spark, str(tmp_path)), ["key"], schema, fold_after=2)
    table.merge(spark.range(10_000).selectExpr("id AS key", "md5(string(id)) AS value"))
    changes = [
        (0, None, True),
        (1, "a", False),
        (2, None, True),
        (1, "b", False),
        (2, "c", False),
    ]
    for change in changes:
        table.merge(create_df(spark, [change], f"{schema}, {DELETED_COLUMN} boolean"))
    assert_same_rows(to_multiset(table.read().filter("key < 3")), [(1, "b"), (2, "c")])
    assert table.read().count() == 9999
    assert [
        len(list(tmp_path.glob(f"*/{subdir}"))) for subdir in ("rows", "folded_changes")
    ] == [1, 2]


def test_skewed_site_is_sorted_across_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "_ROWS_PER_SORT", 1000, raising=False)
    df = spark.range(20_000).selectExpr(
        "if(id < 19000, 7, id % 20) AS site_id", "id AS row_no"
    )
    table = KeyedTable(Folder(spark, str(tmp_path)), df.columns, df.schema, ["site_id"])
    table.merge(df)
    rows_per_task = to_multiset(
        table.read().select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1))
    )
    assert max(rows_per_task.values()) < 2000
    skewed_site_df = df.filter("site_id = 7")
    assert_same_rows(
        to_multiset(table.read(near=skewed_site_df)), to_multiset(skewed_site_df)
    )


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).rglob("rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).rglob("rdd-*")) - paths_before
    assert resolve_output_dir(spark, None).startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_values(spark, tmp_path, file_format):
    timestamps = (datetime(2025, 3, 30, 2, 30, 0, 1), datetime(1, 1, 1), None)
    rows = [
        (text, timestamp, text) for text in (*TEXTS, None) for timestamp in timestamps
    ]
    df = create_df(
        spark, [*rows, ("", None, "")], "first string, at timestamp_ntz, last string"
    )
    write_text_table(df, str(tmp_path / "out"), file_format)
    actual_df = read_text_table(spark, str(tmp_path / "out"), df.schema, file_format)
    assert_same_rows(to_multiset(actual_df), [*rows, (None, None, None)])


def test_records_are_numbered_across_splits_of_large_file(spark, tmp_path):
    for name, count in (("long.csv", 20_000), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "n,text\n" + "".join(f"{n},NA\n" for n in range(1, count + 1))
        )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        rows = scan_csv(spark, str(tmp_path), multiline=False).collect()
    assert len(rows) == 20_003
    assert all((row.n, row.text) == (str(row.row_no), "NA") for row in rows)


def test_multiline_csv_records_are_numbered_without_shuffle(spark, tmp_path):
    counts = [25_000, 0, *range(1, 40)]
    for file_no, count in enumerate(counts):
        records = "".join(f'{n},"two\nlines"\n' for n in range(1, count + 1))
        (tmp_path / f"{file_no}.csv").write_text("n,depth.m\n" + records)
    numbered_df = scan_csv(spark, str(tmp_path))
    rows = numbered_df.collect()
    assert len(rows) == sum(counts)
    assert all(
        (row.n, row["depth.m"]) == (str(row.row_no), "two\nlines") for row in rows
    )
    assert "Exchange" not in get_physical_plan(numbered_df)
    assert {
        row.row_no for row in numbered_df.filter("n = '7'").select("row_no").collect()
    } == {7}


def test_report_can_be_read_per_site(spark, mixed_dir, tmp_path):
    report_df = violation_report(spark, mixed_dir, tmp_path)
    path = get_current_edition(spark, tmp_path, "violation_report").path("report")
    for site_id in (-3, 1, 9001):
        actual_df = read_site_csv(spark, path, site_id)
        assert actual_df.columns == report_df.columns
        expected_df = report_df.filter(F.col("site_id") == site_id)
        assert_same_rows(
            to_multiset(actual_df.select("value")),
            to_multiset(expected_df.select("value")),
        )
    assert read_site_csv(spark, path, 555_555).count() == 0


def test_each_sheet_is_written_as_single_ordered_standard_csv(spark, tmp_path):
    rows = [make_sheet_row(7 * n, notes=text) for n, text in enumerate(TEXTS, start=1)]
    df = create_df(
        spark, [*reversed(rows), make_sheet_row(1, site_id=2)], SCHEMAS["sampling_rows"]
    )
    write_sheet_csv(
        df.repartition(3), "sampling", Edition(Folder(spark, f"{tmp_path}/out"))
    )
    first, second = (
        read_csv_records(path) for path in sorted(tmp_path.glob("out/**/*.csv"))
    )
    assert first[0] == list(STANDARD_CELL_COLUMNS["sampling"])
    assert [record[-1] for record in first[1:]] == TEXTS
    assert second[1:] == [[""] * len(first[0])]


def test_sheet_spanning_partitions_and_blocks_is_written_as_single_file(
    spark, tmp_path
):
    count = 150 * ROWS_PER_BLOCK
    edition = Edition(Folder(spark, str(tmp_path)))
    df = spark.range(count, 0, -1, 7).selectExpr(
        "1L AS site_id",
        "'water' AS habitat",
        "3 * id - 5000 AS row_no",
        "string(id) AS notes",
    )
    files = write_sheet_csv(df, "sampling", edition)
    (path,) = (tmp_path / site_folder(1)).iterdir()
    assert path.name == "water_sampling.csv"
    assert read_csv_records(path) == [
        ["notes"],
        *([str(n)] for n in range(1, count + 1)),
    ]
    actual_df = read_sheet_csv(files, edition, ["notes"])
    assert actual_df.filter("notes = string(record_no)").count() == count
    assert "hashpartitioning" not in get_physical_plan(
        actual_df
    ) and "Window" not in get_physical_plan(actual_df)


def input_size_bytes(df):
    return sum(Path(urlparse(path).path).stat().st_size for path in df.inputFiles())


def test_batch_lookup_prunes_files_by_site(spark, tmp_path):
    key_columns = ["site", "row"]
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 77, id div 300) AS site", "id AS row"
    )
    table = KeyedTable(
        Folder(spark, str(tmp_path)),
        key_columns,
        "site long, row long, value string",
        key_columns,
    )
    table.merge(df.withColumn("value", F.expr("md5(string(row))")))
    table.merge(
        df.filter("row % 2 = 0").withColumn("value", F.expr("sha1(string(row))"))
    )
    full_df = table.read()
    for predicate in ("site IN (3, 90, 150, 211, 299)", "site = 77 AND row < 3000"):
        pruned_df = table.read(near=df.filter(predicate))
        assert input_size_bytes(pruned_df) < input_size_bytes(full_df) / 10
        assert (
            to_multiset(pruned_df) == to_multiset(full_df.filter(predicate))
            and pruned_df.count() == 1000
        )
        assert re.search(
            r"PushedFilters: \[Or\((In|EqualTo)\(site", get_physical_plan(pruned_df)
        )
    point_lookup_df = table.read(
        near=create_df(spark, [(5, 1502)], "site int, row int")
    )
    assert len(point_lookup_df.inputFiles()) == 2 and point_lookup_df.count() == 1


def test_lookup_returns_latest_values_for_null_and_unicode_keys(spark, tmp_path):
    key_columns = ["site", "name"]
    schema = "site string, name string, value int"
    table = KeyedTable(
        Folder(spark, str(tmp_path)), key_columns, schema, key_columns, fold_after=1
    )
    names = [None, *map(str, range(400))]
    keys = [(site, name) for site in (None, "", "Ｚ", "😀") for name in names]
    table.merge(create_df(spark, [(*row, 1) for row in keys], schema))
    table.merge(create_df(spark, [], schema))
    changes = [(None, None, 2, False), ("😀", "7", None, True)]
    table.merge(create_df(spark, changes, f"{schema}, {DELETED_COLUMN} boolean"))
    lookup_keys = [
        (None, None),
        (None, None),
        ("😀", "7"),
        ("😀", None),
        ("Ｚ", "99"),
        ("a", "1"),
    ]
    actual = to_multiset(table.read(near=create_df(spark, lookup_keys, schema)))
    assert_same_rows(actual, [(None, None, 2), ("😀", None, 1), ("Ｚ", "99", 1)])
    assert table.read(near=create_df(spark, [], schema)).count() == 0


def test_workspace_deletes_staged_files_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("staged-*"))
    with Workspace(spark) as workspace:
        assert workspace.stage(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.glob("staged-*")) - paths_before) == 1
    assert set(checkpoint_dir.glob("staged-*")) == paths_before
