"""CSV and JSON readers and writers that round-trip values losslessly.

Spark's defaults trim cells, escape quotes with backslashes and truncate timestamps to milliseconds.
This module overrides them. The only remaining loss is that empty strings are stored as null.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecheck.functions.quoting import quoted
from tidecheck.functions.text import empty_to_null
from tidecheck.operators.ordering import with_row_number
from tidecheck.sources.csv_blocks import index_files, read_indexed_files
from tidecheck.sources.folders import Folder

SITES_PER_FOLDER = 100
_SITE_GROUP_COLUMN = "sites_from"
_SORT_COLUMNS = (
    "site_id run_at sheet logsheet_type logsheet_tab row_no column_name diagnosis"
).split()

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT + "XXX",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOSSLESS_FORMAT_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"},
    "json": _TIMESTAMP_OPTIONS,
}


def write_text_table(
    rows: DataFrame,
    path: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
) -> None:
    """Write UTF-8 ``csv`` files with headers, or ``json`` lines, to a new folder."""
    if file_format == "json":
        string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
        rows = rows.withColumns(
            {name: F.expr(empty_to_null(quoted(name))) for name in string_cols}
        )
    writer = rows.write.options(**LOSSLESS_FORMAT_OPTIONS[file_format])
    writer.save(path, file_format, partitionBy=list(partition_by) or None)


def read_text_table(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read what ``write_text_table`` wrote. No type and no missing value is guessed."""
    return spark.read.load(
        path, file_format, schema, **LOSSLESS_FORMAT_OPTIONS[file_format]
    )


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a common header as string columns, adding ``_file`` and ``row_no``.

    Quoted line breaks require ``multiline``, which limits each file to one task. Without it, files
    of any size are read in parallel splits. Use ``scan_large_csv`` if both are needed.
    """
    records = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=multiline, enforceSchema=False
    )
    return with_row_numbers(records, whole_files=multiline)


def scan_large_csv(
    spark: SparkSession, folder: str, range_size: int = 1 << 20
) -> DataFrame:
    """Read each CSV file in a folder in parallel, even if fields contain line breaks.

    Returns each record's ``file_name``, 1-based ``row_no``, ``fields`` and its file's ``header``.
    A record whose quote is still open at the end of the file is dropped. Files are read twice,
    first to build the index, and their text is never shuffled.
    """
    uri = Folder(spark, folder).uri()
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.csv")
    file_listing = files.selectExpr(
        "substring_index(path, '/', -1) AS location", "length"
    )
    records = read_indexed_files(
        index_files(file_listing, uri, range_size), uri
    ).filter("record_no > 0")
    return records.selectExpr(
        "location AS file_name", "record_no AS row_no", "header", "fields"
    )


def with_row_numbers(scan_df: DataFrame, whole_files: bool = True) -> DataFrame:
    """Add each record's source ``_file`` and its 1-based position in that file as ``row_no``.

    Apply this directly to a file scan, since row order is only meaningful there. Whole files are
    numbered by the task that reads them, without a shuffle. Splits are numbered independently and
    then offset by the row counts of the preceding splits.
    """
    with_file = scan_df.select("*", F.col("_metadata.file_path").alias("_file"))
    if whole_files:
        return _number_rows_in_scan(with_file)
    with_split = with_file.withColumns(
        {
            "_split": F.col("_metadata.file_block_start"),
            "_seen": F.monotonically_increasing_id(),
        }
    )
    numbered = with_row_number(
        with_split, ["_file"], F.col("_split"), ["_seen"], "row_no"
    )
    return numbered.drop("_split", "_seen")


def _number_rows_in_scan(records: DataFrame) -> DataFrame:
    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for batch in batches:
            runs, start = pc.run_end_encode(batch["_file"]), 0
            for file, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                row_numbers = pa.array(row_counts[file] + 1 + np.arange(stop - start))
                yield batch[start:stop].append_column("row_no", row_numbers)
                row_counts[file] += stop - start
                start = stop

    # Pack the columns into a struct so that names with special characters pass through intact.
    cells = F.struct(*map(quoted, records.drop("_file", "row_no").columns)).alias(
        "_cells"
    )
    packed = records.select(cells, "_file")
    numbered = packed.mapInArrow(
        add_row_numbers, StructType([*packed.schema]).add("row_no", "long")
    )
    return numbered.select("_cells.*", "_file", "row_no")


def write_csv_by_site(rows: DataFrame, path: str) -> None:
    """Write CSV partitioned by site ID range, so that ``read_site_csv`` can avoid a full scan.

    Consecutive sites share a partition to avoid one small file per site, and rebalancing spreads
    skewed partitions over several tasks. Each file is sorted by sheet and row, the order in which
    a curator reviews it. Empty input produces a single header-only file.
    """
    grouped = rows.withColumn(
        _SITE_GROUP_COLUMN, F.expr(f"site_id - pmod(site_id, {SITES_PER_FOLDER})")
    )
    sort_cols = [name for name in _SORT_COLUMNS if name in rows.columns]
    rebalanced = grouped.hint("rebalance", _SITE_GROUP_COLUMN).sortWithinPartitions(
        _SITE_GROUP_COLUMN, *sort_cols
    )
    write_text_table(rebalanced, path, partition_by=[_SITE_GROUP_COLUMN])
    if not _list_visible_children(Folder(rows.sparkSession, path)):
        rows.limit(0).write.options(**LOSSLESS_FORMAT_OPTIONS["csv"]).csv(
            path, mode="append"
        )


def _list_visible_children(folder: Folder) -> list[str]:
    return [name for name in folder.children() if not name.startswith(("_", "."))]


def site_group_folder(site_id: int) -> str:
    """Return the name of the partition folder that ``write_csv_by_site`` uses for a site."""
    return f"{_SITE_GROUP_COLUMN}={site_id - site_id % SITES_PER_FOLDER}"


def read_site_csv(spark: SparkSession, path: str, site_id: int) -> DataFrame:
    """Read one site's rows from ``write_csv_by_site`` output as strings. The result may be empty."""
    folder = Folder(spark, path) / site_group_folder(site_id)
    if not folder.exists():
        schema_source = (
            Folder(spark, path) / _list_visible_children(Folder(spark, path))[0]
        )
        return spark.read.load(
            schema_source.path, "csv", **LOSSLESS_FORMAT_OPTIONS["csv"]
        ).limit(0)
    rows = spark.read.load(folder.path, "csv", **LOSSLESS_FORMAT_OPTIONS["csv"])
    return rows.filter(F.col("site_id") == str(site_id))
