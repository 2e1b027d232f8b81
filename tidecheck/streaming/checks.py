"""Streaming validation of incoming rows and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import SHEET_KEY
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.cleaning import clean_rows
from tidecheck.operators.schema_checks import (
    MISSING_VALUE,
    TYPE_MISMATCH,
    check_cells,
    build_schema_rules,
)
from tidecheck.operators.validation import FINDING_COLUMNS, validate
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources import pushed_files
from tidecheck.sources.editions import get_job_folder
from tidecheck.sources.keyed_table import KeyedTable
from tidecheck.sources.pushed_files import PUSH_ORDER
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_rows, repartition_if_small, table_path
from tidecheck.streaming.running import run_available_now, for_each_batch, read_stream

_COUNT_COLUMNS = (
    "checked_rows",
    "missing_values",
    "type_mismatches",
    "missing_columns",
)
_STATUS_SCHEMA = (
    "site_id bigint, sheet string, file_id bigint, pushed_at timestamp_ntz, pushes bigint, "
    "readable boolean, checked_rows bigint, missing_values bigint, type_mismatches bigint, "
    "missing_columns bigint, batch_no bigint"
)


def stream_sampling_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Validate incoming sampling rows and append the findings to a stored table.

    Uses the same rules as the batch job. They are stateless: all reference data comes from
    stream-static joins with the observatories and the official names.
    """
    standards = standards or Standards.read(spark, data_dir, output_dir)
    sampling_stream = read_stream(spark, data_dir, "sampling_rows", files_per_batch)
    sheets = {
        "sampling": clean_rows(
            repartition_if_small(sampling_stream, table_path(data_dir, "sampling_rows"))
        ),
        "observatory": clean_rows(read_rows(spark, data_dir, "observatory")),
    }
    rules = [*standards.rules, *build_schema_rules(standards.schemas, sheets)]
    sampling_rules = [rule for rule in rules if rule.tab == "sampling"]
    findings_df = validate(sheets, sampling_rules, standards.names).select(
        *FINDING_COLUMNS
    )

    folder = get_job_folder(spark, output_dir, "stream_sampling_checks")
    path = (folder / "table").path
    run_available_now(
        findings_df.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(findings_df.schema).parquet(path)


def stream_file_pushes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each sheet's status: its latest file and that file's schema validation results."""
    schemas = read_schemas(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "stream_file_pushes")
    table = KeyedTable(
        folder / "table", SHEET_KEY, _STATUS_SCHEMA, cluster_by=SHEET_KEY
    )

    def merge_batch(pushes_df: DataFrame, batch_id: int) -> None:
        updates_df = _compute_latest_status(pushes_df, schemas).withColumn(
            "batch_no", F.lit(batch_id)
        )
        table.merge(_merge_statuses(table.read(near=pushes_df), updates_df))

    files_stream = read_stream(spark, data_dir, "sheet_files", files_per_batch)
    for_each_batch(pushed_files.filter_sheet_files(files_stream), folder, merge_batch)
    return table.read().drop("batch_no")


def _compute_latest_status(pushes_df: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Validate only each sheet's latest file in the batch, since it supersedes the older ones."""
    latest_df = pushes_df.join(pushed_files.get_latest_pushes(pushes_df), "file_id")
    files_df = checkpoint(pushed_files.inspect_files(latest_df))
    is_readable = pushed_files.is_readable()
    raw_records_df = pushed_files.read_records(files_df.filter(is_readable))
    records_df = checkpoint(pushed_files.clean_records(raw_records_df))

    diagnosis = F.col("diagnosis")
    counts_df = (
        check_cells(schemas, pushed_files.explode_to_cells(records_df))
        .unionByName(records_df.select(*SHEET_KEY), allowMissingColumns=True)
        .groupBy(*SHEET_KEY)
        .agg(
            F.count_if(diagnosis.isNull()).alias("checked_rows"),
            F.count_if(diagnosis == MISSING_VALUE).alias("missing_values"),
            F.count_if(diagnosis == TYPE_MISMATCH).alias("type_mismatches"),
        )
    )
    missing_columns = F.array_except(schemas.declared_names(), "header")
    return (
        files_df.withColumn("missing_columns", F.size(missing_columns))
        .join(counts_df, list(SHEET_KEY), "left")
        .select(
            *SHEET_KEY,
            *PUSH_ORDER,
            "pushes",
            is_readable.alias("readable"),
            *(
                F.when(is_readable, F.zeroifnull(name)).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
    )


def _merge_statuses(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Keep each sheet's latest status and sum push counts, without recounting a replayed batch."""
    latest_status = F.max(F.struct(*PUSH_ORDER, "readable", *_COUNT_COLUMNS)).alias(
        "newest"
    )
    is_new_batch = F.min("batch_no") < F.max("batch_no")
    push_count = F.when(is_new_batch, F.sum("pushes")).otherwise(F.max("pushes"))
    return (
        existing_df.unionByName(updates_df)
        .groupBy(*SHEET_KEY)
        .agg(
            latest_status,
            push_count.alias("pushes"),
            F.max("batch_no").alias("batch_no"),
        )
        .select(*SHEET_KEY, "newest.*", "pushes", "batch_no")
    )
