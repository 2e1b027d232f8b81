"""Data that scales with sheet row count must not pass through the driver. All rows are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_multiset,
    find_plan_nodes,
    make_sheet_row,
    write_tables,
)
from tidecheck.layout import SITE_HABITAT_KEY, TABS
from tidecheck.operators.masking import mask_without_parent
from tidecheck.operators.ordering import find_sequence_gaps
from tidecheck.plans.control.delivery import deliver_site_folders
from tidecheck.plans.intake.files import filter_accepted_files, inspect_datasets
from tidecheck.plans.preparation.settings import plan_site_runs
from tidecheck.sources.editions import get_current_edition
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_table

SITE = dict(site_id=1, threshold_date="2022-01-01", water_logsheet_url="on")


def test_report_lines_join_to_large_sheet_blocks_without_broadcast(spark, tmp_path):
    def make_row(n):
        invalid_cells = dict.fromkeys(
            ["sampl_person_orcid", "store_person_orcid"][: n % 3], "nameless"
        )
        return make_sheet_row(n, source_mat_id="a", notes="x" * 300, **invalid_cells)

    rows = [make_row(n) for n in range(1, 3500) if not 1200 < n < 1900]
    data_dir = write_tables(tmp_path / "data", site_settings=[SITE], sampling_rows=rows)
    result_df = deliver_site_folders(spark, data_dir, tmp_path / "out")
    assert all(
        "MapInArrow" not in n.toString()
        for n in find_plan_nodes(result_df, "BroadcastExchange")
    )

    is_sheet = F.col("file_path") == "logsheets/filtered/water_sampling.csv"
    files_df = get_current_edition(
        spark, tmp_path / "out", "deliver_site_folders"
    ).read("files")
    assert len(files_df.filter(is_sheet).first().blocks) > 3
    expected = dict.fromkeys(range(3500), 0) | {
        row["row_no"]: row["row_no"] % 3 for row in rows
    }
    assert_same_rows(
        to_multiset(result_df.filter(is_sheet)[["record_no", "reported"]]),
        expected.items(),
    )


def test_sample_ids_and_row_numbers_are_not_broadcast(spark):
    column_exprs = (
        "1L AS site_id",
        "'water' AS habitat",
        "id AS row_no",
        "string(id) AS source_mat_id",
    )
    df = stage(spark.range(100).selectExpr(*column_exprs))
    assert not find_plan_nodes(mask_without_parent(df, df), "BroadcastExchange")
    assert not find_plan_nodes(
        find_sequence_gaps(df, SITE_HABITAT_KEY, "row_no"), "BroadcastExchange"
    )


def test_accepted_file_headers_are_not_broadcast(spark, tmp_path):
    pushed_at = datetime(2025, 1, 1)
    pushes = [
        (n, 1, f"water_{tab}.csv", pushed_at, f"a,{tab}\n1,2")
        for n, tab in enumerate(TABS)
    ]
    data_dir = write_tables(tmp_path, site_settings=[SITE], sheet_files=pushes)
    files_df = read_table(spark, data_dir, "sheet_files")
    inspected_df = stage(inspect_datasets(files_df, plan_site_runs(spark, data_dir)))
    accepted_df = filter_accepted_files(files_df, F.broadcast(inspected_df))
    broadcast_columns = [
        list(node.schema().fieldNames())
        for node in find_plan_nodes(accepted_df, "BroadcastExchange")
    ]
    assert broadcast_columns and all(
        "header" not in names for names in broadcast_columns
    )
    assert sorted(row.header for row in accepted_df.collect()) == [
        ["a", tab] for tab in TABS
    ]
