"""Write human-readable text files of any size, each as one ordered file with a given name.

Lines are formatted, sorted and concatenated into blocks in parallel across the cluster. Only the
final write of each file runs in a single task, which streams the blocks to storage. That task also
builds an index of block offsets, so the file can be read back in parallel.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.sources.csv_blocks import (
    BLOCKS_TYPE,
    BLOCK_ENTRY_FIELDS,
    read_indexed_files,
)
from tidecheck.sources.editions import Edition
from tidecheck.sources.task_files import TaskFolder, get_file_parallelism

ROWS_PER_BLOCK = 1000
# Shard sites across this many folders to keep directory listings small.
SITE_SHARDS = 100
# Adjacent blocks share an index entry until their combined size reaches this threshold.
MIN_INDEX_ENTRY_BYTES = 1 << 18

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def site_folder(site_id: int) -> str:
    """Return a site's folder path, relative to the edition root."""
    return f"sites/{site_id % SITE_SHARDS}/{site_id}"


def site_file_path() -> Column:
    """Return the row's ``file_path`` prefixed with its ``site_folder``."""
    return F.concat_ws(
        "/", F.lit("sites"), F.pmod("site_id", SITE_SHARDS), "site_id", "file_path"
    )


def to_file_lines(
    df: DataFrame,
    file_path: Column,
    line: str,
    row_no: str = "NULL",
    section: str = "NULL",
) -> DataFrame:
    """Convert each row to one line of a per-site output file.

    ``line``, ``row_no`` and ``section`` are SQL expressions. Files are sorted by ``section``,
    ``row_no`` and line text, nulls first. A null line creates the file without adding content.
    """
    return df.withColumn("_path", file_path).selectExpr(
        "site_id",
        "_path AS file_path",
        f"string({section}) AS section",
        f"bigint({row_no}) AS row_no",
        f"string({line}) AS line",
    )


def write_whole_files(
    lines_df: DataFrame, edition: Edition, location: Column | None = None
) -> DataFrame:
    """Write ``to_file_lines`` output as UTF-8 files at ``location`` (default ``site_file_path``).

    Writes and returns the edition's ``files`` table: ``site_id``, ``file_path``, ``location`` and
    the ``blocks`` index.
    """
    uri = edition.folder.uri()
    file_key = ["site_id", "file_path", "location"]
    index_type = pa.list_(pa.struct(dict.fromkeys(BLOCK_ENTRY_FIELDS, pa.int64())))
    manifest_schema = pa.schema(
        zip([*file_key, "blocks"], [pa.int64(), pa.string(), pa.string(), index_type])
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        manifest = []
        folder = TaskFolder(uri)
        for key, file_blocks in groupby(blocks, itemgetter(*file_key)):
            with folder.create(key[-1]) as stream:
                manifest.append(
                    dict(zip(file_key, key), blocks=_write_blocks(file_blocks, stream))
                )
        yield pa.RecordBatch.from_pylist(manifest, manifest_schema)

    block_no = F.expr(f"row_no div {ROWS_PER_BLOCK}").alias("block")
    terminated_line = F.struct("row_no", F.concat("line", F.lit("\n")).alias("line"))
    block_text = F.array_join(F.sort_array(F.collect_list(terminated_line))["line"], "")
    manifest_df = (
        lines_df.groupBy("site_id", "file_path", "section", block_no)
        .agg(block_text.cast("binary").alias("text"), F.count("line").alias("records"))
        .withColumn("location", site_file_path() if location is None else location)
        .repartition(get_file_parallelism(lines_df), "location")
        .sortWithinPartitions("location", "section", "block")
        .mapInArrow(
            write_partition,
            f"site_id long, file_path string, location string, blocks {BLOCKS_TYPE}",
        )
    )
    return edition.write("files", manifest_df)


def _write_blocks(blocks: Iterable[dict], stream: pa.NativeFile) -> list[tuple]:
    """Write a file's blocks and return its index. In a large file, the header has its own entry."""
    boundaries, offset, record_count = [], 0, 0
    for block in blocks:
        if len(boundaries) < 2 or offset - boundaries[-1][0] >= MIN_INDEX_ENTRY_BYTES:
            boundaries.append((offset, record_count))
        offset = offset + stream.write(block["text"])
        record_count = record_count + block["records"]
    boundaries = [
        *(boundaries if offset > MIN_INDEX_ENTRY_BYTES else boundaries[:1]),
        (offset, record_count),
    ]
    return [
        (start, end - start, start_row, end_row - start_row)
        for (start, start_row), (end, end_row) in pairwise(boundaries)
    ]


def read_csv_files(
    files_df: DataFrame, edition: Edition, notes: DataFrame | None = None
) -> DataFrame:
    """Read written CSV files back with ``read_indexed_files``. Headers may differ between files."""
    return read_indexed_files(files_df, edition.folder.uri(), notes)
