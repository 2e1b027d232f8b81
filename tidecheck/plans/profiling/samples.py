"""Sample profiles: id reconciliation, duplicate rows, custody lead times and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_date
from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import ascii_lower, clean_cell
from tidecheck.layout import (
    ROW_KEY,
    SAMPLE_KEY,
    SHEET_KEY,
    SHEET_ROW_KEY,
    SITE_HABITAT_KEY,
    get_cell_columns,
    map_cells,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.cleaning import (
    clean_rows,
    filter_non_blank_raw_rows,
    normalize_rows,
)
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.similarity import join_within_one_edit
from tidecheck.plans.validation.rulebook import CUSTODY_DATE_COLUMNS, CUSTODY_DATE_PAIRS
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_rows, read_sheets


def _count_by_sample_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``samples`` and ``measurements`` per site, habitat and cleaned sample id.

    ``unmatched`` counts the measurements whose raw id has no exact match among the samples.
    """
    sample_count = F.col("samples")
    measurement_count = F.col("measurements")
    ids = union_all(
        read_rows(spark, data_dir, tab, ["source_mat_id"]).selectExpr(
            *SITE_HABITAT_KEY, "source_mat_id AS raw_id", f"{literal(tab)} AS tab"
        )
        for tab in ("sampling", "measured")
    )
    return (
        ids.groupBy(*SITE_HABITAT_KEY, "raw_id")
        .agg(
            F.count_if(F.col("tab") == "sampling").alias("samples"),
            F.count_if(F.col("tab") == "measured").alias("measurements"),
        )
        .groupBy(*SITE_HABITAT_KEY, F.expr(clean_cell("raw_id")).alias("source_mat_id"))
        .agg(
            F.sum(sample_count).alias("samples"),
            F.sum(measurement_count).alias("measurements"),
            F.sum(F.when(sample_count == 0, measurement_count).otherwise(0)).alias(
                "unmatched"
            ),
        )
        .filter(F.isnotnull("source_mat_id"))
    )


def reconcile_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample ids that do not match a measurement one-to-one, with the reason.

    ``lost_to_padding`` counts measurements that the filter stage masks only because of leading or
    trailing whitespace in an id.
    """
    sample_count = F.col("samples")
    measurement_count = F.col("measurements")
    padding_mismatches = F.when(sample_count > 0, F.col("unmatched")).otherwise(0)
    status = (
        F.when(sample_count == 0, "orphan")
        .when(measurement_count == 0, "unmeasured")
        .when(padding_mismatches > 0, "padding")
        .when((sample_count > 1) | (measurement_count > 1), "repeated")
    )
    return (
        _count_by_sample_id(spark, data_dir)
        .withColumns({"status": status, "lost_to_padding": padding_mismatches})
        .filter(F.isnotnull("status"))
        .select(
            *SAMPLE_KEY, "status", sample_count, measurement_count, "lost_to_padding"
        )
    )


def suggest_orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest sample id within one edit, ignoring case, for each orphan measured id."""
    ids = checkpoint(
        _count_by_sample_id(spark, data_dir).select(*SAMPLE_KEY, "samples")
    )
    sample_id = F.col("source_mat_id")
    lowercase_id = F.expr(ascii_lower("source_mat_id"))
    orphans = ids.filter(F.col("samples") == 0).select(
        *SITE_HABITAT_KEY, sample_id.alias("orphan_id"), lowercase_id.alias("probe")
    )
    parents = (
        ids.filter(F.col("samples") > 0)
        .groupBy(*SITE_HABITAT_KEY, lowercase_id.alias("target"))
        .agg(F.min(sample_id).alias("smallest_id"), F.count("*").alias("ids"))
    )
    probe_key = [*SITE_HABITAT_KEY, "probe"]
    best_matches = (
        join_within_one_edit(
            orphans.select(*probe_key).distinct(), parents, SITE_HABITAT_KEY
        )
        .groupBy(*probe_key, "distance")
        .agg(
            F.min("smallest_id").alias("suggested_id"), F.sum("ids").alias("candidates")
        )
        .groupBy(*probe_key)
        .agg(F.min(F.struct("distance", "suggested_id", "candidates")).alias("best"))
    )
    return join_lookup(orphans, best_matches, probe_key).select(
        *SITE_HABITAT_KEY,
        "orphan_id",
        "best.suggested_id",
        "best.distance",
        F.zeroifnull("best.candidates").alias("candidates"),
    )


def find_pasted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that duplicate an earlier row of the same sheet after cleaning.

    Rows are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests = []
    for tab, df in read_sheets(spark, data_dir, spread=True).items():
        digest = F.unhex(
            F.sha2(F.to_json(F.array(*map(quoted, get_cell_columns(df)))), 256)
        )
        digests.append(
            normalize_rows(df).select(
                *sheet_row_key_columns(tab), digest.alias("digest")
            )
        )
    df = checkpoint(union_all(digests))
    content_key = [*SHEET_KEY, "digest"]
    duplicate_groups = (
        df.groupBy(*content_key)
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        join_lookup(df, duplicate_groups, content_key, "inner")
        .filter(F.col("row_no") > F.col("first_row_no"))
        .select(*SHEET_ROW_KEY, "first_row_no", "copies")
    )


def custody_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum lead time per site and chain-of-custody leg.

    Negative lead times are excluded and counted separately. The median is exact: it is computed
    from a count per distinct number of days, so the date range bounds its memory use.
    """
    df = clean_rows(
        read_rows(spark, data_dir, "sampling", CUSTODY_DATE_COLUMNS, spread=True)
    )
    dates = map_cells(df, to_date)
    lead_times = [
        F.datediff(*date_pair).alias("_after_".join(date_pair))
        for date_pair in CUSTODY_DATE_PAIRS
    ]
    days = F.col("days")
    non_negative_days = F.when(days >= 0, days)
    return (
        dates.unpivot("site_id", lead_times, "leg", "days")
        .filter(days.isNotNull())
        .groupBy("site_id", "leg")
        .agg(
            F.count("*").alias("dated_rows"),
            F.count_if(days < 0).alias("backwards"),
            F.median(non_negative_days).alias("median_days"),
            F.max(non_negative_days).alias("max_days"),
        )
    )


def draw_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from every sampling sheet for manual review.

    Selects the rows with the lowest hash of seed and row key, so the result is independent of
    input order. Spark keeps only ``size`` rows per sheet and task before the shuffle.
    """
    raw_df = read_rows(spark, data_dir, "sampling")
    df = checkpoint(filter_non_blank_raw_rows(raw_df).select(*ROW_KEY, "source_mat_id"))
    sheet_window = Window.partitionBy(*SITE_HABITAT_KEY)
    hash_window = sheet_window.orderBy(F.xxhash64(F.lit(seed), *ROW_KEY), "row_no")
    sampled_df = df.withColumn("lot", F.row_number().over(hash_window)).filter(
        F.col("lot") <= size
    )
    sheet_rows = F.col("sheet_rows")
    row_counts = df.groupBy(*SITE_HABITAT_KEY).agg(F.count("*").alias("sheet_rows"))
    return sampled_df.join(row_counts, list(SITE_HABITAT_KEY)).select(
        *SITE_HABITAT_KEY,
        F.row_number().over(sheet_window.orderBy("row_no")).alias("draw_no"),
        "row_no",
        F.expr(clean_cell("source_mat_id")).alias("source_mat_id"),
        sheet_rows,
        (sheet_rows / F.least(sheet_rows, F.lit(size))).alias("weight"),
    )
