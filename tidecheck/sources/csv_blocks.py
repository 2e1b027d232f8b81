"""Parallel reads of a single CSV file using a block index.

A *block* is a contiguous sequence of complete records. Its index entry holds its ``offset``, its
size in ``bytes``, the number of its ``first_record`` (the header is 0), and its count of
``records``. This lets any task parse a block and number its records independently.

Files written by this library are indexed at write time. Any other text is split at line feeds into
*ranges*, which may start inside a quoted field. Counting quotes cannot detect this, because a stray
quote is literal text. Each range is therefore parsed from both start states (outside and inside
quotes) to get the end state for each. A range either preserves, flips or forces the quote state, so
a prefix sum of the flips since the last forced state gives each range's actual start state. A
second prefix sum then counts the preceding records.
"""

import codecs
import io
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecheck.functions import csv_text
from tidecheck.functions.quoting import literal
from tidecheck.operators.joins import join_lookup, disable_broadcast
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.sources.task_files import TaskFolder, get_file_parallelism

BLOCK_ENTRY_FIELDS = ("offset", "bytes", "first_record", "records")
BLOCKS_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in BLOCK_ENTRY_FIELDS)}>>"
)
_BYTES_PER_BATCH = 4 << 20
_RECORDS_PER_SLICE = 256
# Record boundaries depend only on ASCII and the BOM. Masking other bytes preserves byte lengths.
_ASCII_ONLY = bytes(range(128)) + b"x" * 128
_BYTE_ORDER_MARK = codecs.BOM_UTF8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pad_continuation(text: str, is_first: str) -> str:
    """Prepend a newline to all but the first chunk, as U+FEFF is a BOM only at the file start."""
    return f"if({is_first}, {text}, {literal(chr(10))} || {text})"


def index_ranges(ranges: DataFrame, file_col: str) -> DataFrame:
    """Build each file's ``blocks`` index from the ``text`` of its ranges, ordered by ``range_no``.

    The text is not shuffled. Only a few statistics per range are sent to one task per file.
    """
    text_by_state = {
        "outside": _pad_continuation("text", "range_no = 0"),
        "inside": """'"' || text""",
    }
    range_stats = ranges.selectExpr(
        file_col,
        "range_no",
        "bigint(octet_length(text)) AS size",
        f"octet_length({csv_text.extract_first_line(text_by_state['inside'])}) - 1 AS rest_of_record",
        *(
            f"int({csv_text.ends_in_quotes(text)}) AS from_{state}"
            for state, text in text_by_state.items()
        ),
        *(
            f"{csv_text.count_records(text)} AS ended_{state}"
            for state, text in text_by_state.items()
        ),
    ).distinct()
    file_window = Window.partitionBy(file_col)
    ordered_window = file_window.orderBy("range_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expr: str) -> Column:
        return F.zeroifnull(F.sum(F.expr(expr)).over(preceding_window))

    forced_state = F.expr("if(from_outside = from_inside, from_outside + flips, NULL)")
    starts_in_quotes = (
        F.zeroifnull(F.last(forced_state, ignorenulls=True).over(preceding_window))
        + F.col("flips")
    ) % 2
    position_cols = {
        "offset": sum_preceding("size") + F.expr("inside * rest_of_record"),
        "first_record": sum_preceding("ended") + F.col("inside"),
        "all_bytes": F.sum("size").over(file_window),
        "all_records": F.sum("ended").over(file_window),
    }
    size_cols = {
        size: F.coalesce(F.lead(start).over(ordered_window), f"all_{size}")
        - F.col(start)
        for size, start in [("bytes", "offset"), ("records", "first_record")]
    }
    return (
        range_stats.withColumn(
            "flips", sum_preceding("int(from_outside > from_inside)")
        )
        .withColumn("inside", starts_in_quotes)
        .withColumn("ended", F.expr("if(inside = 1, ended_inside, ended_outside)"))
        .withColumns(position_cols)
        .filter("inside = 0 OR ended > 0")
        .withColumns(size_cols)
        .groupBy(file_col)
        .agg(
            F.sort_array(F.collect_list(F.struct(*BLOCK_ENTRY_FIELDS))).alias("blocks")
        )
    )


def index_texts(files: DataFrame, file_col: str, range_size: int) -> DataFrame:
    """Build the block index for rows whose ``content`` exceeds ``range_size`` bytes."""
    range_pattern = literal(rf"(?s).{{1,{range_size}}}+[^\n]*+\n?")
    ranges_sql = (
        f"posexplode(regexp_extract_all(make_valid_utf8(content), {range_pattern}, 0))"
    )
    large_files = files.filter(F.octet_length("content") > range_size)
    ranges = large_files.selectExpr(
        file_col, f"{ranges_sql} AS (range_no, text)"
    ).repartition(file_col, "range_no")
    return index_ranges(ranges, file_col)


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Explode ``blocks`` into one row per block with its ``text``; unindexed files are one block."""
    entry_fields = ", ".join(f"block.{name}" for name in BLOCK_ENTRY_FIELDS)
    text_sql = "string(substr(raw, int(block.offset + 1), int(block.bytes))) AS text"
    split_lambda = (
        f"raw -> transform(blocks, block -> struct({entry_fields}, {text_sql}))"
    )
    single_block_fields = "0L AS offset, NULL AS bytes, 0L AS first_record, NULL AS records, content AS text"
    # Bind the bytes to a lambda variable so they are computed once rather than per block.
    blocks_sql = (
        f"transform(array(binary(make_valid_utf8(content))), {split_lambda})[0]"
    )
    explode_sql = f"inline(if(blocks IS NULL, array(struct({single_block_fields})), {blocks_sql}))"
    return files.selectExpr("*", explode_sql).drop("content", "blocks")


def split_blocks_into_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ``record`` and ``record_no``, dropping the index fields and ``text``.

    The query fails if a block's record count does not match its index entry.
    """
    records_sql = csv_text.split_records(_pad_continuation("text", "offset = 0"))
    validated_sql = "if(size(_found) != records, raise_error('a file differs from its index'), _found)"
    return (
        with_column_no_inline(blocks, "_found", records_sql)
        .selectExpr("*", f"posexplode({validated_sql}) AS (_place, record)")
        .withColumn("record_no", F.expr("first_record + _place"))
        .drop(*BLOCK_ENTRY_FIELDS, "text", "_found", "_place")
    )


def index_files(files: DataFrame, uri: str, range_size: int) -> DataFrame:
    """Build the block index for stored files, given their ``location`` under ``uri`` and ``length``."""

    def read_range(file: pa.NativeFile, row: dict) -> list[bytes]:
        def find_range_start(range_no: int) -> int:
            # Range 0 holds only the first line, so that the header is cheap to read.
            return range_no and reader.seek((range_no - 1) * range_size) + len(
                reader.readline()
            )

        reader = io.BufferedReader(file)
        current_range = row["range_no"]
        is_last = current_range * range_size >= row["length"]
        start = find_range_start(current_range)
        stop = row["length"] if is_last else find_range_start(current_range + 1)
        data = reader.detach().read_at(stop - start, start)
        bom = _BYTE_ORDER_MARK * data.startswith(_BYTE_ORDER_MARK)
        return [bom + data[len(bom) :].translate(_ASCII_ONLY)]

    range_no_sql = f"explode(sequence(0, (length + {range_size - 1}) div {range_size})) AS range_no"
    ranges = _read_file_texts(
        files.selectExpr("location", "length", range_no_sql), uri, read_range, "text"
    )
    return index_ranges(ranges, "location")


def read_indexed_files(
    files: DataFrame, uri: str, notes: DataFrame | None = None
) -> DataFrame:
    """Read the records of stored files, given their ``location`` under ``uri`` and ``blocks``.

    Adds ``record_no``, ``fields``, and the file's ``header`` and ``last_record_no``. The header is
    also returned as record 0. Tasks read individual blocks, so records are never shuffled.

    ``notes`` holds at most one ``note`` per file and ``record_no``; the columns it shares with
    ``files`` identify the file. If given, each record gets its ``note``, or null if it has none.
    """

    def read_block(file: pa.NativeFile, row: dict) -> list[bytes | None]:
        header_block = file.read_at(row["_opening"], 0) if row["offset"] else None
        return [file.read_at(row["bytes"], row["offset"]), header_block]

    blocks = files.selectExpr(
        "*",
        "aggregate(blocks, -1L, (n, one) -> n + one.records) AS last_record_no",
        "aggregate(blocks, 0L, (n, one) -> n + if(one.first_record = 0, one.bytes, 0)) AS _opening",
    ).select("*", F.inline("blocks"))
    blocks = blocks.drop("blocks")
    if notes is not None:
        blocks = _attach_notes(blocks, notes)
    block_texts = _read_file_texts(blocks, uri, read_block, "text", "_start")
    with_raw_header = with_column_no_inline(
        block_texts, "_first", csv_text.extract_header_record("coalesce(_start, text)")
    )
    records = split_blocks_into_records(
        with_column_no_inline(
            with_raw_header, "header", csv_text.split_fields("_first")
        )
    )
    if notes is not None:
        note = F.expr(f"_notes[record_no div {_RECORDS_PER_SLICE}][record_no]")
        records = records.withColumn("note", note).drop("_notes")
    parsed = with_column_no_inline(records, "fields", csv_text.split_fields("record"))
    return parsed.drop("_opening", "_start", "_first", "record")


def _attach_notes(blocks: DataFrame, notes: DataFrame) -> DataFrame:
    """Add ``_notes``, a map by slice and record number, for the record slices each block overlaps.

    Only index entries and notes are shuffled, and no single row holds all of a large file's notes.
    """
    file_key = [name for name in notes.columns if name in blocks.columns]
    slice_size = _RECORDS_PER_SLICE
    notes_by_slice = notes.groupBy(
        *file_key, F.expr(f"record_no div {slice_size} AS _slice")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("record_no", "note"))).alias("_own")
    )
    overlapping_slices = f"explode(sequence(first_record div {slice_size}, (first_record + records) div {slice_size}))"
    note_entries = F.collect_list(
        F.when(F.isnotnull("_own"), F.struct("_slice", "_own"))
    )
    return (
        join_lookup(
            blocks.withColumn("_slice", F.expr(overlapping_slices)),
            disable_broadcast(notes_by_slice),
            [*file_key, "_slice"],
        )
        .groupBy(*blocks.columns)
        .agg(F.map_from_entries(note_entries).alias("_notes"))
    )


def _read_file_texts(
    df: DataFrame, uri: str, read_fn: Callable, *output_cols: str
) -> DataFrame:
    """Repartition the rows and add what ``read_fn`` reads from each row's file as string columns."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            scalar_cols = [
                field.name
                for field in batch.schema
                if not pa.types.is_nested(field.type)
            ]
            for stop, row in enumerate(batch.select(scalar_cols).to_pylist(), 1):
                with folder.open(row["location"]) as file:
                    buffer.append(read_fn(file, row))
                buffered_bytes += sum(len(data or b"") for data in buffer[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or stop == len(batch):
                    input_slice = batch[stop - len(buffer) : stop]
                    text_arrays = (
                        pa.array(column, pa.binary()) for column in zip(*buffer)
                    )
                    yield pa.record_batch(
                        [*input_slice.columns, *text_arrays],
                        [*input_slice.column_names, *output_cols],
                    )
                    buffer, buffered_bytes = [], 0

    added_schema = StructType.fromDDL(
        ", ".join(f"{name} binary" for name in output_cols)
    )
    binary_df = df.repartition(get_file_parallelism(df)).mapInArrow(
        read_batches, StructType([*df.schema, *added_schema])
    )
    return binary_df.withColumns(
        {name: F.col(name).cast("string") for name in output_cols}
    )
