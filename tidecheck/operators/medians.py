"""Exact medians for groups that are too large to collect in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.operators.joins import join_lookup


def compute_exact_medians(
    df: DataFrame,
    key: Sequence[str],
    value_column: str,
    output_column: str,
    accuracy: int = 50_000,
) -> DataFrame:
    """Return each group's exact median as ``output_column`` and its row count as ``numbers``.

    ``value_column`` must be numeric and non-null.

    Spark's built-in median holds all distinct values of a group in one task. Here a mergeable
    quantile sketch first finds tight bounds around the median. Clamping values to those bounds
    preserves the median and leaves only about ``6 / accuracy`` of a large group's values distinct.
    Groups with at most ``accuracy`` values are not clamped.
    """
    margin = min(3 / accuracy, 0.5)
    approx_bounds = F.percentile_approx(
        value_column, [0.5 - margin, 0.5 + margin], accuracy
    )
    group_bounds = (
        df.groupBy(*key)
        .agg(approx_bounds.alias("_bracket"), F.count("*").alias("_size"))
        .filter(F.col("_size") > accuracy)
    )
    bounds = F.col("_bracket")
    clamped = F.least(F.greatest(value_column, bounds[0]), bounds[1])
    return (
        join_lookup(df, group_bounds, key)
        .groupBy(*key)
        .agg(F.median(clamped).alias(output_column), F.count("*").alias("numbers"))
    )
