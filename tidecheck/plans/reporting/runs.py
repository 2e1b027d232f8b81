"""Track how each site's issues change across validation runs.

An *issue* is identified by its cell and rule, regardless of the cell's value.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecheck.layout import ISSUE_KEY
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.ordering import hour_bucket, with_row_number
from tidecheck.plans.reporting.report import RUN_KEY
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_table


def diff_last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the issues in each site's last two runs as ``new``, ``fixed`` or ``open``.

    Spark keeps only the top two runs per site in each task before the shuffle for ranking.
    """
    findings = read_table(spark, data_dir, "finding_log").select(*ISSUE_KEY, "run_at")
    run_at, run_rank = F.col("run_at"), F.col("age")
    recency_window = Window.partitionBy("site_id").orderBy(run_at.desc())
    last_two_runs = (
        findings.select(*RUN_KEY)
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
        .filter(run_rank <= 2)
        .groupBy("site_id")
        .agg(
            F.max(run_at).alias("last_run_at"),
            F.max(F.when(run_rank == 2, run_at)).alias("previous_run_at"),
        )
    )
    last_run_at = F.col("last_run_at")
    previous_run_at = F.col("previous_run_at")
    only_in_last_run = F.min(run_at) == last_run_at
    in_last_run = F.max(run_at) == last_run_at
    status = (
        F.when(only_in_last_run, "new").when(in_last_run, "open").otherwise("fixed")
    )
    return (
        join_lookup(findings, last_two_runs, ["site_id"], "inner")
        .filter(run_at.isin(last_run_at, previous_run_at))
        .groupBy(*ISSUE_KEY, last_run_at, previous_run_at)
        .agg(status.alias("status"))
        .select(*ISSUE_KEY, "status", last_run_at, previous_run_at)
    )


def finding_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive runs in which an issue occurred, and its closing run.

    This is a gaps-and-islands problem. Each occurrence marks its own run and the next, so runs
    inside a streak are marked twice. Runs marked once are transitions, alternately open and close.
    """
    findings = read_table(spark, data_dir, "finding_log").select(*ISSUE_KEY, "run_at")
    run_keys = findings.select(*RUN_KEY).distinct()
    runs = checkpoint(
        with_row_number(
            run_keys, ["site_id"], hour_bucket("run_at"), ["run_at"], "run_no"
        )
    )
    transitions = (
        join_lookup(findings, runs, RUN_KEY, "inner")
        .selectExpr(
            *ISSUE_KEY, "posexplode(array(run_no, run_no + 1)) AS (mark, run_no)"
        )
        .groupBy(*ISSUE_KEY, "run_no")
        .agg((F.min("mark") == F.max("mark")).alias("marked_once"))
        .filter("marked_once")
    )
    numbered_transitions = with_row_number(
        transitions, ISSUE_KEY, F.expr("run_no div 4096"), ["run_no"], "turn"
    )
    is_opening = F.col("turn") % 2 == 1
    return (
        join_lookup(numbered_transitions, runs, ["site_id", "run_no"])
        .groupBy(*ISSUE_KEY, F.expr("int((turn + 1) div 2) AS episode"))
        .agg(
            F.min("run_at").alias("opened_at"),
            F.max(F.when(~is_opening, F.col("run_at"))).alias("closed_at"),
            (F.max("run_no") - F.min("run_no")).alias("runs_open"),
        )
    )
