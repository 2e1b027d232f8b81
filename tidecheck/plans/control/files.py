"""Quality control of raw CSV logsheets, for all sites at once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import alias_from_file_name
from tidecheck.operators.reporting import to_report
from tidecheck.plans.authorities.keys import log_unresolved_people
from tidecheck.plans.control.checked_files import TRANSFORMED_FOLDER, check_files
from tidecheck.plans.intake.files import current_datasets
from tidecheck.plans.preparation.settings import plan_site_runs
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources.editions import Edition, get_current_edition, publish
from tidecheck.sources.scratch import resolve_output_dir
from tidecheck.sources.tables import read_table
from tidecheck.sources.text_formats import write_csv_by_site
from tidecheck.sources.whole_files import read_csv_files, write_whole_files


def quality_control_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Filter, validate and repair each site's latest pushed files, and return the report."""
    files = read_table(spark, data_dir, "sheet_files")
    plans = plan_site_runs(spark, data_dir)
    with publish(spark, output_dir, "quality_control_files") as edition:
        current_files, standards = run_concurrently(
            spark,
            partial(current_datasets, files, plans, edition),
            lambda: standards or Standards.read(spark, data_dir, output_dir),
        )
        return run_file_quality_control(current_files, standards, edition)


def run_file_quality_control(
    current_files: DataFrame, standards: Standards, edition: Edition
) -> DataFrame:
    """Run quality control on the output of ``current_datasets``, and return the report.

    Writes each site's sheets to ``logsheets/filtered`` and ``logsheets/transformed`` in its folder.
    Also writes ``unresolved_person_ids``, ``findings`` (CSV) and ``report`` (CSV) to the edition.
    """
    checked_files = check_files(current_files, standards)
    report = to_report(checked_files.findings, ["site_id", "rule_name"])
    run_concurrently(
        current_files.sparkSession,
        lambda: write_whole_files(checked_files.sheet_lines(), edition),
        partial(write_csv_by_site, checked_files.findings, edition.path("findings")),
        partial(write_csv_by_site, report, edition.path("report")),
        partial(log_unresolved_people, edition, checked_files.sheets, standards.names),
    )
    return report


def transformed_sheet_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Run ``quality_control_files`` and read back its transformed files, one row per field.

    A header-only file yields one row per column name, with ``record_no`` 0.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    quality_control_files(spark, data_dir, output_dir, standards)
    edition = get_current_edition(spark, output_dir, "quality_control_files")
    files = edition.read("files").filter(
        F.col("file_path").startswith(TRANSFORMED_FOLDER)
    )
    return (
        read_csv_files(files, edition)
        .filter("record_no > 0 OR last_record_no = 0")
        .withColumn(
            "sheet", alias_from_file_name("substring_index(file_path, '/', -1)")
        )
        .selectExpr("*", "posexplode(header) AS (place, name)")
        .selectExpr(
            "site_id",
            "sheet",
            "file_path",
            "record_no",
            "place + 1 AS column_no",
            "nullif(name, '') AS column_name",
            "if(record_no > 0, nullif(get(fields, place), ''), NULL) AS value",
        )
    )
