"""Distribution statistics and outlier detection for measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_number
from tidecheck.layout import (
    CELL_KEY,
    MEASUREMENT_COLUMNS,
    SHEET_KEY,
    habitat_from_alias,
)
from tidecheck.operators.cleaning import unpivot_non_null_cells
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.medians import compute_exact_medians
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_rows

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Scale factor and conventional outlier threshold for the Iglewicz-Hoaglin modified z-score.
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
MIN_NUMERIC_VALUES = 10


def _read_numeric_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    df = read_rows(spark, data_dir, "measured", columns, spread=True)
    cells = unpivot_non_null_cells({"measured": df})
    return with_column_no_inline(cells, "number", to_number("value")).filter(
        F.isnotnull("number")
    )


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each measurement per habitat, to within 0.01% rank error."""
    quantiles = F.percentile_approx("number", list(QUANTILES.values()), 10_000)
    return (
        _read_numeric_values(spark, data_dir, [*MEASUREMENT_COLUMNS, "cell_count"])
        .groupBy("sheet", "column_name")
        .agg(F.count("*").alias("numbers"), quantiles.alias("quantiles"))
        .select(
            habitat_from_alias("sheet").alias("habitat"),
            "column_name",
            "numbers",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def flag_measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier readings, using the site's median and median absolute deviation (MAD).

    Unlike the mean and standard deviation, these are robust to sentinel values such as -999.
    """
    group_key = (*SHEET_KEY, "column_name")
    number, mad = F.col("number"), F.col("mad")
    deviation = number - F.col("site_median")

    readings = checkpoint(
        _read_numeric_values(spark, data_dir, MEASUREMENT_COLUMNS).filter(
            F.abs(number) < float("inf")
        )
    )
    medians = compute_exact_medians(readings, group_key, "number", "site_median")
    medians = checkpoint(
        medians.filter(F.col("numbers") >= MIN_NUMERIC_VALUES).drop("numbers")
    )
    abs_deviations = join_lookup(readings, medians, group_key, "inner").withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = compute_exact_medians(
        abs_deviations, [*group_key, "site_median"], "distance", "mad"
    ).filter(mad > 0)
    z_score = F.try_divide(MODIFIED_Z_SCALE * deviation, mad)
    return (
        join_lookup(readings, mad_stats, group_key, "inner")
        .filter(F.abs(z_score) > MODIFIED_Z_THRESHOLD)
        .select(*CELL_KEY, "value", "site_median", mad, z_score.alias("score"))
    )
