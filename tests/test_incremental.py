"""Incremental jobs converge to the batch result regardless of input order or batching."""

import random
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_multiset,
    run_duckdb_sql,
    write_tables,
)
from tidecheck.jobs import JOBS
from tidecheck.operators.validation import FINDING_COLUMNS
from tidecheck.plans.intake.pushes import merge_pushed_sheets
from tidecheck.plans.reporting.report import assignee_notices, get_outbox_table
from tidecheck.plans.validation.incremental import (
    rerun_changed_sites,
    get_findings_table,
)
from tidecheck.sql_statements import build_statement

STREAMED_TABLES = {
    "stream_sampling_checks": ["sampling_rows"],
    "stream_file_pushes": ["sheet_files"],
    "stream_repair_upserts": ["finding_log"],
    "stream_person_snapshot": ["person_responses"],
    "stream_waiting_measurements": ["measured_rows", "sampling_rows"],
    "stream_daily_findings": ["finding_log"],
}


def split_into_two_batches(tables, table_names):
    """Split the named tables randomly into two batches. All other tables go in the first batch."""
    shuffled = {
        name: random.Random(0).sample(tables[name], len(tables[name]))
        for name in table_names
    }
    first_batch = tables | {name: rows[::2] for name, rows in shuffled.items()}
    return first_batch, {name: rows[1::2] for name, rows in shuffled.items()}


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch was written but before its checkpoint commit."""
    commits_dir = next(output_dir.glob("*/progress/commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, mixed_tables, tmp_path, name
):
    first_batch, second_batch = split_into_two_batches(
        mixed_tables, STREAMED_TABLES[name]
    )
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "data", **first_batch)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir), name, data_dir
    )

    delete_last_commit(output_dir)
    write_tables(data_dir, **second_batch)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1), name, data_dir
    )
    assert (
        "RocksDBStateStoreProvider"
        in next(output_dir.glob("*/progress/offsets/0")).read_text()
    )


def test_merge_handles_late_pushes_and_is_idempotent(spark, mixed_tables, tmp_path):
    first_batch, second_batch = split_into_two_batches(mixed_tables, ["sheet_files"])
    for batch in (first_batch, second_batch, {}):
        data_dir = write_tables(tmp_path / "data", **batch)
        merged_df = merge_pushed_sheets(spark, data_dir, tmp_path / "out")
        assert_matches_reference_sql(merged_df, "merge_pushed_sheets", data_dir)


def test_in_order_push_is_merged_without_rereading_earlier_files(spark, tmp_path):
    for file_id, content in enumerate(["a,b,c\n1,2,3", "a,b\n1,5"], 1):
        push = (file_id, 1, "water_sampling.csv", datetime(2025, 1, file_id), content)
        data_dir = write_tables(tmp_path / f"only-{file_id}", sheet_files=[push])
        cells_df = merge_pushed_sheets(spark, data_dir, tmp_path / "out")
    actual = to_multiset(cells_df.select("column_name", "value", "since_file_id"))
    assert_same_rows(actual, [("a", "1", 1), ("b", "5", 2)])


def test_rerunning_changed_sites_matches_full_validation(spark, mixed_dir, tmp_path):
    rerun_changed_sites(spark, mixed_dir, tmp_path)
    second_run_df = rerun_changed_sites(spark, mixed_dir, tmp_path)
    assert {(row.added, row.removed) for row in second_run_df.collect()} == {(0, 0)}
    stored_df = get_findings_table(spark, tmp_path).read().select(*FINDING_COLUMNS)
    expected = run_duckdb_sql(build_statement("validate_logsheets"), mixed_dir).select(
        FINDING_COLUMNS
    )
    assert_same_rows(to_multiset(stored_df), to_multiset(expected))


def test_outbox_has_one_notice_per_site_run(spark, tmp_path):
    def make_finding(site_id, day):
        return dict(site_id=site_id, run_at=datetime(2025, 1, day))

    for batch in ([make_finding(1, 1), make_finding(2, 1)], [], [make_finding(1, 2)]):
        data_dir = write_tables(tmp_path / "data", finding_log=batch)
        assignee_notices(spark, data_dir, tmp_path / "out")
    notices = get_outbox_table(spark, tmp_path / "out").read().collect()
    assert sorted((row.site_id, row.run_date.day) for row in notices) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
