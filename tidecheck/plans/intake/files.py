"""Ingest pushed CSV files: check readability, parse them and select each site's current files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions import csv_text
from tidecheck.layout import (
    CELL_KEY,
    FILE_NAMES,
    SHEET_KEY,
    decode,
    alias_from_file_name,
)
from tidecheck.operators.joins import anti_join
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.operators.reporting import with_column_declaration
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.preparation.settings import (
    get_required_sheets,
    plan_site_runs,
    find_rejected_settings,
)
from tidecheck.sources import pushed_files
from tidecheck.sources.editions import Edition, publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_table


def scan_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every field of the readable files as raw text; list other files in ``unreadable``."""
    files = read_table(spark, data_dir, "sheet_files")
    unreadable = pushed_files.inspect_files(files).filter(~pushed_files.is_readable())
    with publish(spark, output_dir, "scan_sheet_files") as edition:
        indexed, _ = run_concurrently(
            spark,
            lambda: pushed_files.with_block_index(files),
            lambda: edition.write("unreadable", unreadable.drop("content", "header")),
        )
    records = pushed_files.extract_record_texts(
        pushed_files.filter_readable_files(indexed), ["file_id", "header"]
    )
    return (
        with_column_no_inline(records, "fields", csv_text.split_fields("record"))
        .selectExpr(
            "file_id", "row_no", "fields", "posexplode(header) AS (place, name)"
        )
        .selectExpr(
            "file_id",
            "row_no",
            "place + 1 AS column_no",
            "nullif(name, '') AS column_name",
            "nullif(get(fields, place), '') AS value",
        )
    )


def triage_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each file's status, size and ``is_latest``; write unreadable ones to ``quarantine``."""
    raw_files = read_table(spark, data_dir, "sheet_files")
    files = pushed_files.inspect_files(raw_files)
    is_readable = pushed_files.is_readable()
    with publish(spark, output_dir, "triage_sheet_files") as edition:
        edition.write("quarantine", files.filter(~is_readable).drop("header"))
    count_exprs = {
        "header_fields": "size(header)",
        "records": f"bigint({csv_text.count_records('content')} - 1)",
        "short_records": f"bigint({csv_text.count_short_records('content', 'size(header)')})",
    }
    file_stats = files.select(
        "file_id",
        "site_id",
        alias_from_file_name().alias("sheet"),
        "status",
        *(
            F.when(is_readable, F.expr(expr)).alias(name)
            for name, expr in count_exprs.items()
        ),
    )
    return file_stats.join(
        pushed_files.get_latest_pushes(raw_files), "file_id", "left"
    ).select(
        "file_id",
        *SHEET_KEY,
        "status",
        F.isnotnull("pushes").alias("is_latest"),
        *count_exprs,
    )


def check_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, undeclared and duplicate columns of every readable pushed sheet file."""
    files = pushed_files.filter_readable_files(
        pushed_files.filter_sheet_files(read_table(spark, data_dir, "sheet_files"))
    )
    header = F.col("header")
    declared = read_schemas(spark, data_dir).declared_names()
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) != index + 1
    )
    problems = F.create_map(
        F.lit("missing column"),
        F.array_except(declared, header),
        F.lit("undeclared column"),
        F.array_except(header, declared),
        F.lit("repeated column"),
        F.array_distinct(duplicates),
    )
    column_name = F.col("column_name")
    return (
        files.select("*", F.explode(problems).alias("problem", "names"))
        .withColumn("column_name", F.explode("names"))
        .filter(column_name != "")
        .select(
            "file_id",
            *SHEET_KEY,
            column_name,
            "problem",
            F.nullifzero(F.array_position(header, column_name))
            .cast("int")
            .alias("column_no"),
        )
    )


def _get_latest_sheets(files: DataFrame) -> DataFrame:
    pushes = pushed_files.filter_sheet_files(files)
    return pushes.join(pushed_files.get_latest_pushes(pushes), "file_id", "left_semi")


def inspect_datasets(files: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each required sheet's ``threshold`` and its latest file's ID, header and ``status``.

    There is no fallback to an older file when the latest is unreadable, because the findings would
    not match the site's current data.
    """
    latest_files = pushed_files.inspect_files(_get_latest_sheets(files))
    return (
        get_required_sheets(plans)
        .join(
            latest_files.select(*SHEET_KEY, "file_id", "header", "status"),
            list(SHEET_KEY),
            "left",
        )
        .fillna("not delivered", ["status"])
    )


def rejected_sites(
    files: DataFrame, plans: DataFrame, inspected: DataFrame
) -> DataFrame:
    """Return each site's rejection reasons: invalid settings or missing or unreadable sheets."""
    reason = F.concat_ws(": ", decode("sheet", FILE_NAMES), "status").alias("reason")
    sheet_errors = inspected.filter(~pushed_files.is_readable()).select(
        "site_id", reason
    )
    return find_rejected_settings(plans, files).unionByName(sheet_errors)


def list_rejected_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors each site must fix before its files can be validated, one row per reason."""
    files = read_table(spark, data_dir, "sheet_files")
    plans = plan_site_runs(spark, data_dir)
    return rejected_sites(files, plans, inspect_datasets(files, plans))


def filter_accepted_files(files: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the files from ``inspect_datasets`` with their content, for sites without errors."""
    is_valid = pushed_files.is_readable() & F.isnotnull("threshold")
    accepted = anti_join(inspected, inspected.filter(~is_valid), ["site_id"])
    # Re-parse the headers: they are so small on disk that Spark would otherwise broadcast them all.
    contents = files.select("file_id", "file_name", "content")
    return pushed_files.with_header(
        contents.join(accepted.drop("status", "header"), "file_id")
    )


def current_datasets(files: DataFrame, plans: DataFrame, edition: Edition) -> DataFrame:
    """Return the latest file for every required sheet, excluding rejected sites.

    Rejected sites are written to the edition as ``rejected_sites``.
    """
    inspected = stage(inspect_datasets(files, plans))
    accepted, _ = run_concurrently(
        files.sparkSession,
        lambda: pushed_files.with_block_index(filter_accepted_files(files, inspected)),
        lambda: edition.write(
            "rejected_sites", rejected_sites(files, plans, inspected)
        ),
    )
    return accepted


def load_site_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-null cells of each accepted site's current files, with column declarations."""
    with publish(spark, output_dir, "load_site_datasets") as edition:
        files = current_datasets(
            read_table(spark, data_dir, "sheet_files"),
            plan_site_runs(spark, data_dir),
            edition,
        )
    cells = pushed_files.explode_to_cells(
        pushed_files.clean_records(pushed_files.read_records(files))
    )
    non_null_cells = cells.filter(F.isnotnull("value")).select(*CELL_KEY, "value")
    return with_column_declaration(non_null_cells, read_schemas(spark, data_dir))
