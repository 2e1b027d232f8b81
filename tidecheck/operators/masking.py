"""Mask rows that should not be validated yet by setting their cells to null.

Masked rows are retained, so that reported row numbers still match the site's spreadsheet.
Masking is applied to raw cells, before any cleaning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import parse_leading_date
from tidecheck.functions.quoting import quoted
from tidecheck.functions.text import null_to_empty
from tidecheck.layout import SITE_HABITAT_KEY, map_cells
from tidecheck.operators.joins import join_lookup, disable_broadcast

IS_MASKED = "_masked"


def _mask_rows(df: DataFrame, condition: str) -> DataFrame:
    flagged = df.withColumn(IS_MASKED, F.expr(f"({condition}) IS TRUE"))
    return map_cells(flagged, lambda name: f"if({IS_MASKED}, NULL, {quoted(name)})")


def mask_on_or_after(
    df: DataFrame, cutoff: str, column: str = "collection_date"
) -> DataFrame:
    """Mask rows dated on or after ``cutoff``, a SQL date, and flag them with ``IS_MASKED``.

    Rows without a parseable date are left unmasked, so that validation can report them.
    """
    return _mask_rows(df, f"{parse_leading_date(quoted(column))} >= {cutoff}")


def mask_without_parent(
    children: DataFrame,
    parents: DataFrame,
    column: str = "source_mat_id",
    scope_columns: Sequence[str] = SITE_HABITAT_KEY,
) -> DataFrame:
    """Mask child rows whose raw id matches no parent, and flag them with ``IS_MASKED``.

    Null and empty ids compare equal, so a child without an id is left unmasked if and only if some
    parent also has no id.
    """
    id_expr = f"{null_to_empty(quoted(column))} AS _id"
    parent_ids = (
        parents.selectExpr(*scope_columns, id_expr)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = join_lookup(
        children.selectExpr("*", id_expr),
        disable_broadcast(parent_ids),
        [*scope_columns, "_id"],
    )
    return _mask_rows(joined, "_known IS NULL").drop("_id", "_known")
