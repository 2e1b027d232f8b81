"""Parsing of raw CSV sheets stored as one row per pushed file, each with its own header.

Parsing has three stages: *files* (with ``content``, later ``header`` and ``status``),
*records* (``row_no``, ``names`` and ``fields``) and *cells* (``column_name`` and ``value``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.functions import csv_text
from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import clean_cell
from tidecheck.layout import (
    CELL_KEY,
    FILE_NAMES,
    SHEET_KEY,
    SHEET_ROW_KEY,
    habitat_from_alias,
    alias_from_file_name,
)
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.sources.csv_blocks import (
    split_into_blocks,
    index_texts,
    split_blocks_into_records,
)
from tidecheck.sources.scratch import stage

PUSH_ORDER = ("pushed_at", "file_id")
# Files larger than this are split into ranges of roughly this many characters.
RANGE_SIZE = 1 << 16


def filter_sheet_files(files: DataFrame) -> DataFrame:
    """Keep files with a known sheet file name, and add the sheet alias as ``sheet``."""
    sheet_files = files.filter(F.col("file_name").isin(*FILE_NAMES.values()))
    return sheet_files.withColumn("sheet", alias_from_file_name())


def get_latest_pushes(files: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and the number of ``pushes`` per site and file name."""
    return (
        files.groupBy("site_id", "file_name")
        .agg(F.max(F.struct(*PUSH_ORDER)).alias("latest"), F.count("*").alias("pushes"))
        .select("latest.file_id", "pushes")
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the fields of each file's first record."""
    with_raw_header = with_column_no_inline(
        files, "_first", csv_text.extract_header_record("content")
    )
    return with_column_no_inline(
        with_raw_header, "header", csv_text.split_fields("_first")
    ).drop("_first")


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` and ``status``: ``ok``, or the reason it is unreadable."""
    status = csv_text.file_status("content", "size(header)")
    return with_column_no_inline(with_header(files), "status", status)


def is_readable() -> Column:
    """Return a predicate that is true for inspected files with status ``ok``."""
    return F.col("status") == csv_text.STATUS_OK


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Keep only readable files, and add their ``header``."""
    return inspect_files(files).filter(is_readable()).drop("status")


def with_block_index(files: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Add the ``blocks`` index column if it is missing. It is null for small files.

    The index is staged first, so that Spark knows its size and can join without shuffling the files.
    """
    if "blocks" in files.columns:
        return files
    return files.join(
        stage(index_texts(files, "file_id", range_size)), "file_id", "left"
    )


def extract_record_texts(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split readable files into data records with ``keep``, ``row_no`` and the ``record`` text.

    The task that holds a file only splits it into blocks. The blocks are repartitioned before being
    split into records, so that a large file is parsed in parallel.
    """
    blocks = split_into_blocks(with_block_index(files))
    records = split_blocks_into_records(blocks.repartition("file_id", "offset")).filter(
        "record_no > 0"
    )
    return records.select(*keep, F.col("record_no").alias("row_no"), "record")


def read_records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse readable sheets into one row per data record, with its key, ``fields`` and ``names``.

    A field's name is null if its header is empty or duplicates an earlier one. The ``keep``
    columns are passed through from ``files``.
    """
    is_valid_name = "name != '' AND array_position(header, name) = place + 1"
    names_sql = f"transform(header, (name, place) -> if({is_valid_name}, name, NULL))"
    raw_records = extract_record_texts(
        with_column_no_inline(files, "names", names_sql), [*SHEET_KEY, "names", *keep]
    )
    return with_column_no_inline(
        raw_records, "fields", csv_text.split_fields("record")
    ).drop("record")


def clean_records(records: DataFrame) -> DataFrame:
    """Clean every field, and drop records whose cleaned fields are all null."""
    return (
        with_column_no_inline(
            records, "_cleaned", f"transform(fields, field -> {clean_cell('field')})"
        )
        .filter(F.array_max("_cleaned").isNotNull())
        .drop("fields")
        .withColumnRenamed("_cleaned", "fields")
    )


def field_by_name_sql(name: str, names: str = "names", fields: str = "fields") -> str:
    """Return SQL that looks up the first field named ``name``, or null if there is no match."""
    return f"get({fields}, int(array_position({names}, {name})) - 1)"


def explode_to_cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per named field, with the cell key and its ``value``."""
    return (
        records.selectExpr(
            *SHEET_ROW_KEY, "fields", "posexplode(names) AS (place, column_name)"
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(*CELL_KEY, "get(fields, place) AS value")
    )


def to_row_table(
    records: DataFrame, tab: str, cell_columns: Sequence[str]
) -> DataFrame:
    """Convert a tab's records to a row table with ``cell_columns``, null where a file lacks one.

    The full record is kept as ``_names`` and ``_fields``, along with ``_``-prefixed helper columns.
    """
    return records.filter(F.col("sheet").endswith(tab[0])).select(
        "site_id",
        habitat_from_alias("sheet").alias("habitat"),
        "row_no",
        *(
            F.expr(f"{field_by_name_sql(literal(name))} AS {quoted(name)}")
            for name in cell_columns
        ),
        F.col("names").alias("_names"),
        F.col("fields").alias("_fields"),
        *(name for name in records.columns if name.startswith("_")),
    )
