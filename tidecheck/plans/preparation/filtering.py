"""Filter stage: mask samples that are too recent to be complete, along with their measurements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import parse_leading_date, to_date_literal
from tidecheck.functions.quoting import quoted
from tidecheck.functions.text import empty_to_null
from tidecheck.layout import (
    ROW_KEY,
    SITE_HABITAT_KEY,
    Sheets,
    get_cell_columns,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.operators.masking import IS_MASKED, mask_on_or_after, mask_without_parent
from tidecheck.plans.preparation.settings import get_enabled_habitats, plan_site_runs
from tidecheck.sources.editions import publish
from tidecheck.sources.tables import read_rows, read_sheets


def filter_sheets(sheets: Sheets, plans: DataFrame) -> dict[str, DataFrame]:
    """Filter raw rows to enabled sites and habitats, masking from each site's threshold date on."""
    enabled_habitats = get_enabled_habitats(plans)
    with_threshold = join_lookup(
        sheets["sampling"], enabled_habitats, SITE_HABITAT_KEY, "inner"
    )
    sampling = mask_on_or_after(with_threshold, "threshold").drop("threshold")
    measured = semi_join(sheets["measured"], enabled_habitats, SITE_HABITAT_KEY)
    observatory = semi_join(sheets["observatory"], enabled_habitats, SITE_HABITAT_KEY)
    return {
        "measured": mask_without_parent(measured, sampling),
        "observatory": observatory.withColumn(IS_MASKED, F.lit(False)),
        "sampling": sampling,
    }


def filter_logsheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the filtered sheets to ``filtered/{tab}`` and return a summary of each row."""
    raw_sheets = read_sheets(spark, data_dir, spread=True)
    sheets = filter_sheets(raw_sheets, plan_site_runs(spark, data_dir))
    with publish(spark, output_dir, "filter_logsheets") as output_version:
        written_sheets = output_version.write_sheets("filtered", sheets)
    return union_all(
        _summarize_filtered_rows(df, tab) for tab, df in written_sheets.items()
    )


def _summarize_filtered_rows(df: DataFrame, tab: str) -> DataFrame:
    sample_id_sql = (
        "string(NULL)" if tab == "observatory" else empty_to_null("source_mat_id")
    )
    filled_count_sql = " + ".join(
        f"if({quoted(name)} != '', 1, 0)" for name in get_cell_columns(df)
    )
    return df.select(
        *sheet_row_key_columns(tab),
        F.col(IS_MASKED).alias("masked"),
        F.expr(sample_id_sql).alias("source_mat_id"),
        F.expr(filled_count_sql).alias("filled_cells"),
    )


def mask_from_date(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01"
) -> DataFrame:
    """Return all sampling rows, masking those collected on or after a global cutoff date."""
    cutoff_date = to_date_literal(cutoff)
    samples = read_rows(spark, data_dir, "sampling")
    return _with_mask_flag(mask_on_or_after(samples, cutoff_date))


def mask_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measured rows, masking those with no match in the site's sampling sheet."""
    samples = read_rows(spark, data_dir, "sampling", ["source_mat_id"])
    return _with_mask_flag(
        mask_without_parent(read_rows(spark, data_dir, "measured"), samples)
    )


def _with_mask_flag(df: DataFrame) -> DataFrame:
    return df.select(
        *ROW_KEY, F.col(IS_MASKED).alias("masked"), *map(quoted, get_cell_columns(df))
    )


def threshold_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples collected on or after the threshold date, per site and month.

    The running total is the number of samples released by moving the threshold past that month.
    """
    day = F.expr(parse_leading_date("collection_date"))
    samples = read_rows(spark, data_dir, "sampling", ["collection_date"]).withColumn(
        "day", day
    )
    enabled_habitats = get_enabled_habitats(plan_site_runs(spark, data_dir))
    cumulative_window = Window.partitionBy("site_id").orderBy("month_start")
    return (
        join_lookup(samples, enabled_habitats, SITE_HABITAT_KEY, "inner")
        .filter(F.col("day") >= F.col("threshold"))
        .groupBy("site_id", F.trunc("day", "month").alias("month_start"))
        .agg(F.count("*").alias("samples"), F.min("received_at").alias("waiting_since"))
        .select(
            "site_id",
            "month_start",
            "samples",
            F.sum("samples").over(cumulative_window).alias("released_by_month_end"),
            "waiting_since",
        )
    )
