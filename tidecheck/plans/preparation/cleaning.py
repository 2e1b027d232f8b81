"""Cleaned sheet data, as used by the validation rules."""

from pyspark.sql import DataFrame, SparkSession

from tidecheck.functions.quoting import quoted
from tidecheck.layout import ROW_KEY, get_cell_columns
from tidecheck.operators.cleaning import clean_rows, get_first_rows, normalize_rows
from tidecheck.sources.tables import read_rows


def normalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank sampling rows, with cells trimmed and missing values set to null."""
    return normalize_rows(read_rows(spark, data_dir, "sampling", spread=True)).drop(
        "received_at"
    )


def first_observatory_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observatory row from which the cross-sheet rules take each site's parameters."""
    rows = read_rows(spark, data_dir, "observatory")
    cell_columns = get_cell_columns(rows)
    return get_first_rows(clean_rows(rows), cell_columns).select(
        *ROW_KEY, "other_rows", *map(quoted, cell_columns)
    )
