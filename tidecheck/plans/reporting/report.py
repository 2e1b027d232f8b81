"""Report stage: export logged findings as reports, archives and assignee notices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.text import fill_template
from tidecheck.layout import union_all
from tidecheck.operators.joins import anti_join
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.repairs import has_repair
from tidecheck.operators.reporting import annotate, to_report
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.sources.editions import get_job_folder, publish
from tidecheck.sources.keyed_table import KeyedTable
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_table
from tidecheck.sources.text_formats import (
    read_text_table,
    write_csv_by_site,
    write_text_table,
)

RUN_KEY = ("site_id", "run_at")
_NOTICE_SCHEMA = (
    "site_id bigint, run_at timestamp_ntz, run_date date, repository string, assignee string, "
    "threshold_date string, reported bigint, repaired bigint, message string"
)


def annotate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged finding with its sheet's file and its column's catalog metadata."""
    findings = read_table(spark, data_dir, "finding_log").select(
        *RUN_KEY, "sheet", "row_no", "column_name", "rule_name", "diagnosis", "value"
    )
    return annotate(findings, read_schemas(spark, data_dir))


def violation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logged findings that need manual review to ``report`` as CSV and return them."""
    findings = annotate(
        read_table(spark, data_dir, "finding_log"), read_schemas(spark, data_dir)
    )
    report = to_report(findings, RUN_KEY)
    with publish(spark, output_dir, "violation_report") as output_version:
        write_csv_by_site(report, output_version.path("report"))
    return report


def split_repairable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the finding log to ``findings``, partitioned by ``handling``.

    Returns the number of ``repairable`` and ``manual`` findings per run and rule.
    """
    handling = F.when(has_repair(), "repairable").otherwise("manual")
    findings = read_table(spark, data_dir, "finding_log").withColumn(
        "handling", handling
    )
    with publish(spark, output_dir, "split_repairable") as output_version:
        written_df = output_version.write(
            "findings", findings, partition_by=["handling"]
        )
    return written_df.groupBy(*RUN_KEY, "rule_name").agg(
        *(
            F.count_if(F.col("handling") == kind).alias(kind)
            for kind in ("repairable", "manual")
        )
    )


def archive_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the finding log as ``csv`` and ``json``, then read both back and return their union."""
    findings = read_table(spark, data_dir, "finding_log").drop("dismissed")

    def write_and_read_back(path: str, file_format: str) -> DataFrame:
        write_text_table(findings, path, file_format)
        written_df = read_text_table(spark, path, findings.schema, file_format)
        return written_df.select(F.lit(file_format).alias("stored_as"), "*")

    with publish(spark, output_dir, "archive_findings") as output_version:
        tasks = (
            partial(write_and_read_back, output_version.path(fmt), fmt)
            for fmt in ("csv", "json")
        )
        return union_all(run_concurrently(spark, *tasks))


def get_outbox_table(spark: SparkSession, output_dir: str | None) -> KeyedTable:
    """Return the outbox table of notices, one per site and run, for a mailer or tracker to send."""
    folder = get_job_folder(spark, output_dir, "assignee_notices") / "outbox"
    return KeyedTable(folder, RUN_KEY, _NOTICE_SCHEMA)


def assignee_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a notice for each site's latest run.

    New notices are inserted into the ``outbox`` table; nothing is sent.
    """
    is_repaired = has_repair()
    run_counts = (
        read_table(spark, data_dir, "finding_log")
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(~is_repaired).alias("reported"),
            F.count_if(is_repaired).alias("repaired"),
        )
    )
    summary_sql = fill_template(
        "The check of {day} left {reported} finding(s) for you and repaired {repaired}.",
        day="to_date(run_at)",
        reported="reported",
        repaired="repaired",
    )
    coverage_sql = fill_template(
        "It covers samples collected before {day}.", day="threshold_date"
    )
    notices = checkpoint(
        max_row_per_key(run_counts, ["site_id"], ["run_at"])
        .join(read_table(spark, data_dir, "site_settings"), "site_id", "left")
        .select(
            *RUN_KEY,
            F.to_date("run_at").alias("run_date"),
            "repository",
            "assignee",
            "threshold_date",
            "reported",
            "repaired",
            F.concat_ws(" ", F.expr(summary_sql), F.expr(coverage_sql)).alias(
                "message"
            ),
        )
    )
    outbox = get_outbox_table(spark, output_dir)
    outbox.merge(anti_join(notices, outbox.read(), RUN_KEY))
    return notices.drop("run_at")
