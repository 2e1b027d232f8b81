"""Helpers for selecting the top row per key and avoiding repeated evaluation of expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import quoted


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Unlike a ranking window, this shuffles at most one row per key from each task.
    """
    non_key_columns = [name for name in df.columns if name not in key]
    max_row = F.max_by(
        F.struct(*map(quoted, non_key_columns)), F.struct(*order_by)
    ).alias("_winner")
    return df.groupBy(*key).agg(max_row).select(*key, "_winner.*")


def with_column_no_inline(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column for an expensive SQL expression so that later filters do not recompute it.

    Catalyst inlines a regular column's expression into every filter it pushes down, but it does
    not inline the output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on a condition over many or expensive columns, without predicate pushdown.

    Besides pushing a regular filter down, Catalyst infers a constraint for every combination of its
    columns' aliases. For a condition over all cells of a row, this runs out of memory in planning.
    """
    return with_column_no_inline(df, "_kept", condition).filter("_kept").drop("_kept")
