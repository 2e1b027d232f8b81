"""Normalize the cells of row tables and unpivot them to one row per cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import clean_cell, is_missing, is_present, strip
from tidecheck.layout import (
    CELL_KEY,
    SHEET_ROW_KEY,
    SITE_HABITAT_KEY,
    Sheets,
    cell_array,
    get_cell_columns,
    map_cells,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.picking import with_column_no_inline, filter_without_pushdown

IS_BLANK = "_blank"


def clean_rows(rows: DataFrame) -> DataFrame:
    """Trim cells, convert missing values to null, and flag all-null rows with ``IS_BLANK``.

    Blank rows are flagged rather than dropped, so that column pruning still applies to jobs that
    do not use the flag.
    """
    flagged = rows.withColumn(IS_BLANK, F.expr(f"NOT {_has_value(rows)}"))
    return map_cells(flagged, lambda name: clean_cell(quoted(name)))


def filter_non_blank_raw_rows(rows: DataFrame) -> DataFrame:
    """Return raw rows with at least one value. The check short-circuits at the first value."""
    return filter_without_pushdown(rows, _has_value(rows))


def _has_value(raw_rows: DataFrame) -> str:
    columns = get_cell_columns(raw_rows)
    # The first cell nearly always has a value, which avoids building the array of remaining cells.
    first_has_value = [f"{is_missing(quoted(name))} IS FALSE" for name in columns[:1]]
    # The lambda also excludes a projection of all cells from whole-stage codegen, whose single
    # method would be too large for the JVM to compile. Spark generates one small method per cell.
    rest_has_value = (
        f"exists({cell_array(columns[1:])}, _cell -> {is_missing('_cell')} IS FALSE)"
    )
    return f"({' OR '.join([*first_has_value, rest_has_value])})"


def clean_sheets(sheets: Sheets) -> dict[str, DataFrame]:
    """Apply ``clean_rows`` to every row table."""
    return {tab: clean_rows(rows) for tab, rows in sheets.items()}


def drop_blank_rows(cleaned: DataFrame) -> DataFrame:
    """Drop blank rows from a cleaned table, preserving the original row numbers."""
    return filter_without_pushdown(cleaned, f"NOT {IS_BLANK}").drop(IS_BLANK)


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Clean the cells and drop the blank rows."""
    return drop_blank_rows(clean_rows(rows))


def get_first_rows(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each sheet's first non-blank row, plus an ``other_rows`` count."""
    first_row = F.min_by(F.struct("row_no", *map(quoted, columns)), "row_no")
    return (
        drop_blank_rows(cleaned)
        .groupBy(*SITE_HABITAT_KEY)
        .agg(first_row.alias("_first"), (F.count("*") - 1).alias("other_rows"))
        .select(*SITE_HABITAT_KEY, "other_rows", "_first.*")
    )


def melt(rows: DataFrame, tab: str, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot a row table to one row per cell, with its key, ``value`` and the ``keep`` columns."""
    columns = get_cell_columns(rows)
    cells = F.expr(f"posexplode({cell_array(columns)}) AS (_at, value)")
    column_name = f"cast({literal(columns)} AS array<string>)[_at] AS column_name"
    return rows.select(*sheet_row_key_columns(tab), cells, *keep).selectExpr(
        *SHEET_ROW_KEY, column_name, "value", *keep
    )


def unpivot_non_null_cells(sheets: Sheets) -> DataFrame:
    """Return the cell key and cleaned ``value`` of every non-missing cell in the raw row tables."""
    cells = union_all(
        with_column_no_inline(melt(rows, tab), "_stripped", strip("value"))
        for tab, rows in sheets.items()
    )
    return cells.filter(is_present("_stripped")).selectExpr(
        *CELL_KEY, "_stripped AS value"
    )
