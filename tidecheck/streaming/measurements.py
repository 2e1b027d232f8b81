"""Streaming upserts that apply repairs and late-arriving samples to measurement tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import clean_cell
from tidecheck.layout import ROW_KEY, SAMPLE_KEY, get_cell_columns, map_cells, union_all
from tidecheck.operators.cleaning import normalize_rows
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.repairs import (
    CROSS_RUN_PRECEDENCE,
    REPAIRS,
    group_repairs_by_row,
    resolve_repair_conflicts,
)
from tidecheck.sources.editions import get_job_folder
from tidecheck.sources.keyed_table import KeyedTable
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_rows
from tidecheck.streaming.running import for_each_batch, read_stream

_APPLIED_REPAIRS_COLUMN = "_applied"
_APPLIED_REPAIRS_TYPE = (
    "map<string, struct<run_at: timestamp_ntz, rule_seq: int, repair: string>>"
)
_SAMPLE_SCHEMA = "site_id bigint, habitat string, source_mat_id string, sample_received_at timestamp_ntz"


def stream_repair_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the cleaned measured rows, applying the highest-precedence repair to each cell.

    Each row tracks the repair applied to each cell, so an older or duplicate repair is a no-op.
    A batch reads only the files of the affected sites and rewrites only the affected rows.
    """
    raw_df = read_rows(spark, data_dir, "measured", spread=True)
    cleaned_df = normalize_rows(raw_df).drop("received_at")
    cell_columns = get_cell_columns(cleaned_df)
    initial_df = cleaned_df.withColumn(
        _APPLIED_REPAIRS_COLUMN, F.create_map().cast(_APPLIED_REPAIRS_TYPE)
    )
    folder = get_job_folder(spark, output_dir, "stream_repair_upserts")
    table = KeyedTable(folder / "table", ROW_KEY, initial_df.schema, cluster_by=ROW_KEY)
    if not table.exists():
        table.merge(initial_df)
    versioned_repair = F.struct(*CROSS_RUN_PRECEDENCE)
    merged_repairs = F.map_zip_with(
        _APPLIED_REPAIRS_COLUMN, REPAIRS, lambda _, old, new: F.greatest(old, new)
    )

    def build_repair_expr(name: str) -> str:
        return f"coalesce({_APPLIED_REPAIRS_COLUMN}[{literal(name)}].repair, {quoted(name)})"

    def merge_batch(findings_df: DataFrame, _: int) -> None:
        repairs_df = checkpoint(
            group_repairs_by_row(
                resolve_repair_conflicts(findings_df),
                "measured",
                cell_columns,
                versioned_repair,
            )
        )
        affected_df = table.read(near=repairs_df).join(repairs_df, list(ROW_KEY))
        table.merge(
            map_cells(
                affected_df.withColumn(_APPLIED_REPAIRS_COLUMN, merged_repairs).drop(
                    REPAIRS
                ),
                build_repair_expr,
            )
        )

    findings_stream = read_stream(spark, data_dir, "finding_log", files_per_batch)
    for_each_batch(findings_stream, folder, merge_batch)
    repaired_cell_count = F.size(_APPLIED_REPAIRS_COLUMN).alias("repaired_cells")
    return table.read().select(
        *ROW_KEY, *map(quoted, cell_columns), repaired_cell_count
    )


def stream_waiting_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track whether and when the sample arrived for each measured row with a ``source_mat_id``.

    A stream-stream outer join would need a watermark, but samples can be arbitrarily late. Instead,
    both sides are stored, and each batch upserts its measurements and those matching its samples.
    """
    folder = get_job_folder(spark, output_dir, "stream_waiting_measurements")
    samples_table = KeyedTable(
        folder / "samples", SAMPLE_KEY, _SAMPLE_SCHEMA, cluster_by=SAMPLE_KEY
    )
    status_table = KeyedTable(
        folder / "table",
        ROW_KEY,
        f"{_SAMPLE_SCHEMA}, row_no bigint, received_at timestamp_ntz, status string",
        cluster_by=SAMPLE_KEY,
    )
    sample_received_at = F.col("sample_received_at")
    status = (
        F.when(sample_received_at.isNull(), "waiting")
        .when(sample_received_at > F.col("received_at"), "sample came later")
        .otherwise("matched")
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        sampling_df = batch_df.filter("tab = 'sampling'")
        measured_df = batch_df.filter("tab = 'measured'")
        first_arrivals_df = sampling_df.groupBy(*SAMPLE_KEY).agg(
            F.min("received_at").alias("arrived_at")
        )
        sample_updates_df = join_lookup(
            first_arrivals_df, samples_table.read(near=sampling_df), SAMPLE_KEY
        )
        samples_table.merge(
            sample_updates_df.withColumn(
                "sample_received_at", F.least(sample_received_at, "arrived_at")
            )
        )

        columns = (*ROW_KEY, "received_at", "source_mat_id")
        existing_df = status_table.read(near=sampling_df)
        affected_df = (
            existing_df.select(*columns).union(measured_df.select(*columns)).distinct()
        )
        joined_df = join_lookup(
            affected_df, samples_table.read(near=batch_df), SAMPLE_KEY
        )
        status_table.merge(joined_df.withColumn("status", status))

    combined_stream = union_all(
        read_stream(spark, data_dir, f"{tab}_rows", files_per_batch).selectExpr(
            *ROW_KEY,
            "received_at",
            f"{clean_cell('source_mat_id')} AS source_mat_id",
            f"'{tab}' AS tab",
        )
        for tab in ("sampling", "measured")
    )
    for_each_batch(
        combined_stream.filter(F.isnotnull("source_mat_id")), folder, merge_batch
    )
    return status_table.read().select(
        *ROW_KEY, "source_mat_id", "status", sample_received_at
    )
