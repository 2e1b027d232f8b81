"""Test that every batch job with a reference SQL query matches that query's result exactly."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_reference_sql,
    get_physical_plan,
    make_sheet_row,
    write_tables,
)
from tidecheck.jobs import JOBS
from tidecheck.sources.pushed_files import RANGE_SIZE
from tidecheck.sql_statements import list_statement_names

JOBS_WITH_REFERENCE_SQL = sorted(
    name
    for name in JOBS.keys() & list_statement_names()
    if not name.startswith("stream_")
)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, name):
    result_df = JOBS[name](spark, mixed_dir)
    assert assert_matches_reference_sql(result_df, name, mixed_dir).num_rows > 0
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert forbidden_operator not in get_physical_plan(result_df)


def test_all_jobs_handle_tables_with_null_values(spark, tmp_path):
    timestamp = datetime(2025, 11, 1)
    blank_rows = [make_sheet_row(1), make_sheet_row(2, received_at=timestamp)]
    data_dir = write_tables(
        tmp_path,
        sampling_rows=blank_rows,
        measured_rows=blank_rows,
        sheet_files=[(1, 1, "water_sampling.csv", timestamp)],
        site_settings=[(1,)],
        schema_catalog=[(1,)],
        person_responses=[("1", timestamp)],
        finding_log=[(1, timestamp, "ws", None, "depth", "rule", 1, "odd")],
    )

    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        if name in list_statement_names():
            assert_matches_reference_sql(result_df, name, data_dir)
        else:
            assert result_df.count() == (name == "learn_finding_triage"), name

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_job, JOBS))


def test_row_numbers_are_contiguous_across_blocks_of_large_file(spark, tmp_path):
    def make_push(file_id, size):
        records = "".join(f'{n},"a\n{n % size}"\n\n' for n in range(1, size + 1))
        return (
            file_id,
            1,
            "water_sampling.csv",
            datetime(2025, 1, 1),
            "n,note\n" + records,
        )

    sizes = (RANGE_SIZE // 10, RANGE_SIZE // 5, 999)
    files = [make_push(file_id, size) for file_id, size in enumerate(sizes)]
    data_dir = write_tables(tmp_path, sheet_files=files)
    for name in ("scan_sheet_files", "diff_sheet_pushes"):
        assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)
