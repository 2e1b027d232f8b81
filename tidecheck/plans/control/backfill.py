"""Backfill the run history from all pushed files.

Each run is validated as a separate site, so the whole history is processed in one job instead of
one job per push. A run's ID is the maximum ``file_id`` pushed in that run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import ISSUE_KEY, SHEET_KEY
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.operators.ordering import join_as_of, with_nearest_non_null
from tidecheck.operators.repairs import has_repair
from tidecheck.plans.control.checked_files import check_files
from tidecheck.plans.preparation.settings import (
    ACCEPTED,
    get_required_sheets,
    plan_site_runs,
)
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources import pushed_files
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_table

CHECKED = "checked"
_RUN_KEY = ("site_id", "run_at")


def backfill_push_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Run quality control on each site's files as of every push, and return one row per run.

    ``opened`` and ``closed`` count the reported findings that are new or resolved since the site's
    previous checked run. All findings are published as ``history``, sorted by site and run so
    that a query for one run can skip the other runs' row groups.
    """
    files = read_table(spark, data_dir, "sheet_files")
    runs, standards = run_concurrently(
        spark,
        lambda: _runs(files, plan_site_runs(spark, data_dir)),
        lambda: standards or Standards.read(spark, data_dir, output_dir),
    )
    checked_runs = runs.filter(F.col("status") == CHECKED)
    run_files = checked_runs.selectExpr(
        "run_id AS site_id", "threshold", "explode(file_ids) AS file_id"
    )
    pushes = pushed_files.with_block_index(pushed_files.filter_sheet_files(files))
    datasets = pushes.drop("site_id").join(run_files, "file_id")
    findings = check_files(pushed_files.with_header(datasets), standards).findings
    run_lookup = checked_runs.select("run_id", *_RUN_KEY, "previous_run_at")
    findings = join_lookup(
        findings.withColumnRenamed("site_id", "run_id"), run_lookup, ["run_id"], "inner"
    )
    with publish(spark, output_dir, "backfill_push_runs") as edition:
        sorted_findings = findings.drop("run_id").orderBy(*_RUN_KEY, "sheet", "row_no")
        history = edition.write("history", sorted_findings)
    return _summarize_runs(runs, history)


def _runs(files: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each run with its ``status``, input ``file_ids`` and ``previous_run_at``."""
    required_sheets = get_required_sheets(plans.filter(F.col("status") == ACCEPTED))
    required_files = semi_join(
        pushed_files.filter_sheet_files(files), required_sheets, SHEET_KEY
    )
    pushes = pushed_files.inspect_files(required_files)
    latest_file = F.max(
        F.struct("file_id", pushed_files.is_readable().alias("readable"))
    )
    versions = stage(
        pushes.groupBy(*SHEET_KEY, F.col("pushed_at").alias("run_at")).agg(
            latest_file.alias("file")
        )
    )
    run_times = versions.groupBy(*_RUN_KEY).agg(F.max("file.file_id").alias("run_id"))
    status = (
        F.when(F.count("file") < F.count("*"), "sheet absent")
        .when(F.bool_and("file.readable"), CHECKED)
        .otherwise("sheet unreadable")
    )
    runs = stage(
        join_as_of(
            run_times.join(required_sheets, "site_id"),
            versions,
            SHEET_KEY,
            "run_at",
            "file",
        )
        .groupBy("run_id", *_RUN_KEY, "threshold")
        .agg(status.alias("status"), F.collect_list("file.file_id").alias("file_ids"))
    )
    checked_at = F.when(F.col("status") == CHECKED, F.col("run_at"))
    return stage(
        with_nearest_non_null(
            runs, ["site_id"], ["run_at"], checked_at, "previous_run_at"
        )
    )


def _summarize_runs(runs: DataFrame, history: DataFrame) -> DataFrame:
    join_key = [*ISSUE_KEY, "previous_run_at"]
    previous_issues = (
        history.filter(~has_repair())
        .select(*ISSUE_KEY, "run_at")
        .distinct()
        .toDF(*join_key)
    )
    counts = (
        join_lookup(
            history, previous_issues.withColumn("was_reported", F.lit(True)), join_key
        )
        .groupBy(*_RUN_KEY)
        .agg(
            F.count_if(~has_repair()).alias("reported"),
            F.count_if(has_repair()).alias("repaired"),
            F.count_if(~has_repair() & F.col("was_reported")).alias("kept"),
        )
    )
    counts = stage(counts)
    previous_counts = counts.selectExpr(
        "site_id", "run_at AS previous_run_at", "reported AS before"
    )
    reported, repaired, still_open, previous = map(
        F.zeroifnull, ["reported", "repaired", "kept", "before"]
    )
    metrics = dict(
        reported=reported,
        repaired=repaired,
        opened=reported - still_open,
        closed=previous - still_open,
    )
    metric_columns = (
        F.when(F.col("status") == CHECKED, metrics[name]).alias(name)
        for name in metrics
    )
    return (
        runs.join(counts, list(_RUN_KEY), "left")
        .join(previous_counts, ["site_id", "previous_run_at"], "left")
        .select(*_RUN_KEY, "status", *metric_columns)
    )
