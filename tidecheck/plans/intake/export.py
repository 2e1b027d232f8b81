"""Export row tables as per-site CSV sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.csv_text import join_fields
from tidecheck.functions.quoting import literal, quoted
from tidecheck.layout import SITE_HABITAT_KEY, cell_array, get_cell_columns
from tidecheck.sources.editions import Edition, publish
from tidecheck.sources.tables import read_rows
from tidecheck.sources.whole_files import (
    to_file_lines,
    read_csv_files,
    write_whole_files,
)


def write_sheet_csv(rows: DataFrame, tab: str, edition: Edition) -> DataFrame:
    """Write each sheet, in row order, as ``{habitat}_{tab}.csv`` in its site's folder."""
    file_name = F.concat("habitat", F.lit(f"_{tab}.csv"))
    columns = get_cell_columns(rows)
    headers = to_file_lines(
        rows.select(*SITE_HABITAT_KEY).distinct(),
        file_name,
        join_fields(literal(columns)),
    )
    records = to_file_lines(rows, file_name, join_fields(cell_array(columns)), "row_no")
    return write_whole_files(headers.union(records), edition)


def read_sheet_csv(
    files: DataFrame, edition: Edition, columns: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_sheet_csv``; ``record_no`` is a record's position in its sheet."""
    records = read_csv_files(files, edition).filter("record_no > 0")
    return records.selectExpr(
        "site_id",
        "substring_index(file_path, '_', 1) AS habitat",
        "record_no",
        *(
            f"nullif(fields[{index}], '') AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
    )


def export_sampling_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sampling sheet as one CSV file under ``sites``, and return the rows read back."""
    rows = read_rows(spark, data_dir, "sampling")
    with publish(spark, output_dir, "export_sampling_files") as edition:
        files = write_sheet_csv(rows, "sampling", edition)
    return read_sheet_csv(files, edition, get_cell_columns(rows))
