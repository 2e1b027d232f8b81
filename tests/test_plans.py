"""Test the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    find_plan_nodes,
    get_physical_plan,
    make_sheet_row,
    write_tables,
)
from tidecheck.jobs import JOBS
from tidecheck.layout import STANDARD_CELL_COLUMNS
from tidecheck.operators.catalog import DeclaredColumn, SheetSchemas
from tidecheck.operators.cleaning import clean_sheets, normalize_rows
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.repairs import overwrite_cells, with_rule_repairs
from tidecheck.operators.reporting import annotate
from tidecheck.operators.rules import CellRule
from tidecheck.operators.schema_checks import build_schema_rules
from tidecheck.operators.screening import bloom_filter_by_keys
from tidecheck.operators.validation import validate
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.profiling.samples import draw_audit_sample
from tidecheck.plans.validation.rulebook import logsheet_rules
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.session import using_settings
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_sheets

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, how):
    range_df = spark.range(30_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    lookup_df = range_df.groupBy((F.col("id") % 20_000).alias("key")).count()
    with using_settings(spark, NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


def test_only_catalog_is_broadcast_when_auto_broadcast_is_disabled(spark, small_dir):
    with using_settings(spark, NO_BROADCAST_CONF):
        standards = Standards.read(spark, small_dir)
        findings_df = standards.check(read_cleaned_sheets(spark, small_dir))
        assert (
            get_physical_plan(annotate(findings_df, standards.schemas)).count(
                "BroadcastExchange"
            )
            == 1
        )


def test_cell_rules_use_one_scan_per_tab_and_no_shuffle(spark, small_dir):
    sheets = clean_sheets(read_sheets(spark, small_dir))
    rules = [
        *logsheet_rules(),
        *build_schema_rules(read_schemas(spark, small_dir), sheets),
    ]
    row_local_rules = [
        rule
        for rule in rules
        if isinstance(rule, CellRule) and not rule.observatory_cells
    ]
    plan = get_physical_plan(validate(sheets, row_local_rules))
    assert plan.count("FileScan") == len(sheets)
    assert "Exchange" not in plan


def test_cell_rule_repairs_need_no_join_or_shuffle(spark, small_dir):
    sheets = clean_sheets(read_sheets(spark, small_dir))
    plan = get_physical_plan(
        overwrite_cells(with_rule_repairs(sheets, logsheet_rules())["sampling"])
    )
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "cells"),
    [
        ("rule_community", {"comm_samp"}),
        ("check_booleans", {"failure"}),
        ("rule_depth", {"depth"}),
        ("threshold_backlog", {"collection_date"}),
        ("reconcile_sample_ids", {"source_mat_id"}),
    ],
)
def test_job_prunes_unused_sampling_columns(spark, small_dir, name, cells):
    with using_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        scans = re.findall(
            r"FileScan parquet \[(.*?)\]",
            get_physical_plan(JOBS[name](spark, small_dir)),
        )
    assert (
        set(re.findall(r"(\w+)#", " ".join(scans)))
        & set(STANDARD_CELL_COLUMNS["sampling"])
        == cells
    )


def test_audit_sample_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(draw_audit_sample(spark, small_dir)),
    )


def test_audit_repairs_shuffles_only_referenced_rows_and_columns(spark, tmp_path):
    rows = [
        make_sheet_row(n, depth=str(n) if n else None, notes="x" * 9000)
        for n in range(500)
    ]
    log_defaults = dict(site_id=1, run_at=datetime(2025, 1, 1), rule_seq=1, repair="5")
    cells = [("ws", n, "depth") for n in (0, 5, 6, 500)] + [
        ("wm", 1, "notes"),
        ("xx", 1, "notes"),
    ]
    log_rows = [
        dict(log_defaults, sheet=sheet, row_no=n, column_name=name)
        for sheet, n, name in cells
    ]
    data_dir = write_tables(tmp_path, sampling_rows=rows, finding_log=log_rows)
    with using_settings(spark, NO_BROADCAST_CONF):
        audit_df = JOBS["audit_repairs"](spark, data_dir)
        assert len(audit_df.collect()) == len(log_rows)
    shuffle_sizes = [
        node.metrics().apply("dataSize").value()
        for node in find_plan_nodes(audit_df, "Exchange")
    ]
    assert 0 < sum(shuffle_sizes) < 1000 * len(log_rows)
    assert_matches_reference_sql(audit_df, "audit_repairs", data_dir)


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1000, 1100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(10_000).selectExpr("int(id) AS id")
    keys_df = spark.range(0, 10_000, 10)
    passed_ids = [
        row.id for row in bloom_filter_by_keys(df, keys_df, ["id"], words).collect()
    ]
    assert set(passed_ids) >= set(range(0, 10_000, 10)) and len(passed_ids) <= most


def test_validates_sheet_with_hundreds_of_columns(spark):
    column_names = [f"cell_{n}" for n in range(200)]
    cell_exprs = (f"if(id = 0, ' x', string(id)) AS {name}" for name in column_names)
    df = spark.range(10).selectExpr(
        "id AS site_id", "'water' AS habitat", "id AS row_no", *cell_exprs
    )
    sheets = clean_sheets({"sampling": normalize_rows(checkpoint(df))})
    declared_columns = tuple(
        DeclaredColumn("ws", name, "xsd:integer", False) for name in column_names
    )
    assert Standards(SheetSchemas(declared_columns)).check(sheets).count() == len(
        column_names
    )
