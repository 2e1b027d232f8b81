"""Write token ids to binary shards in training order.

Documents, each followed by an end token, are concatenated into one stream and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a *slot* (its position in
the training order), and each shard holds a range of slots at a fixed stride. A trainer can
therefore read the files sequentially and resume at any slot with one seek. The same documents and
key produce the same bytes, regardless of how the input is partitioned.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecheck.llm.batches import (
    binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    split_batches,
    mix64,
    counts_to_group_ids,
    apply_arrow_udf,
    cache_per_worker,
    concat_ranges,
)
from tidecheck.llm.bpe import ENCODING_CHUNK_BYTES, BatchEncoder
from tidecheck.llm.columns import with_struct_fields
from tidecheck.sources.folders import Folder
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup
from tidecheck.sources.task_files import TaskFolder

LAYOUT_FILE = "layout.json"
# Number of hash blocks in the token stream. Only their lengths are collected and broadcast.
_NUM_BLOCKS = 1 << 18
_FEISTEL_ROUNDS = 6
_CHUNK_SCHEMA = "slot long, position long, sequence_no long, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence_no long, n_tokens long, "
    "doc_ids array<long>, sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.sequences // self.sequences_per_shard)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, domain_size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(domain_size)``.

    A Feistel network permutes all integers of an even bit width. Out-of-range results are permuted
    again until they are in range (cycle walking), which takes under four passes on average.
    """
    half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    result = indices.astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= domain_size]
    return result.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    ranks: dict[bytes, int],
    folder: str,
    key: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 3,
) -> DataFrame:
    """Write shards, their ``index`` and finally ``layout.json`` to a new folder; return the index.

    The index has one row per sequence: its ``slot``, ``shard`` and ``byte_offset``, its
    ``sequence_no`` in the stream, its ``n_tokens`` before padding, its ordered ``doc_ids`` and the
    ``sha256`` of its bytes. Token ids are little-endian uint16 if they fit, otherwise uint32. The
    end token is the id after the highest rank, and also pads the last sequence of the stream.

    Every row is written, including duplicates and rows with a null id. A null or empty text
    produces only the end token, and an empty table produces no shards. Shards are written in
    ``waves`` so that shuffle files hold only one wave's tokens at a time. Each wave runs at most
    ``spark.sql.shuffle.partitions`` tasks, and each task writes a range of shards.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.children():
        raise FileExistsError(f"{folder} is not empty")
    end_token = max(ranks.values()) + 1
    dtype = "<u2" if end_token < 1 << 16 else "<u4"
    index_path = (output_dir / "index").path
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        with Workspace(spark) as stream_workspace:
            stream = stream_workspace.stage(
                _build_token_stream(docs, ranks, key, end_token, dtype)
            )
            block_offsets = _compute_block_offsets(stream)
            num_sequences = -(-int(block_offsets[-1]) // sequence_length)
            layout = ShardLayout(
                num_sequences, sequence_length, sequences_per_shard, dtype, end_token
            )
            shards_per_wave = max(1, -(-layout.shards // waves))
            shard_expr = f"slot div {sequences_per_shard}"
            chunks = _split_into_chunks(stream, block_offsets, layout, key)
            staged_chunks = workspace.stage(
                chunks.selectExpr("*", f"{shard_expr} div {shards_per_wave} wave"),
                ["wave"],
            )
        num_tasks = min(
            shards_per_wave, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id = F.expr(
            f"int({shard_expr} % {shards_per_wave} * {num_tasks} div {shards_per_wave})"
        )
        for wave in range(max(1, -(-layout.shards // shards_per_wave))):
            wave_chunks = (
                staged_chunks.where(F.col("wave") == wave)
                .drop("wave")
                .repartitionById(num_tasks, partition_id)
            )
            sorted_chunks = wave_chunks.sortWithinPartitions("slot", "position")
            _write_shards(sorted_chunks, layout, output_dir.uri()).write.parquet(
                index_path, mode="append"
            )
    with TaskFolder(output_dir.uri()).create(LAYOUT_FILE) as file:
        file.write(json.dumps(asdict(layout)).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``. ``folder`` is a URI or absolute path."""
    shard_dir = TaskFolder(folder)
    with shard_dir.open(LAYOUT_FILE) as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, num_skipped = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with shard_dir.open(shard_name(shard)) as file:
            file.seek(num_skipped * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _build_token_stream(
    docs: DataFrame, ranks: dict[bytes, int], key: str, end_token: int, dtype: str
) -> DataFrame:
    """Compute each document's ``tokens``, its stream ``block`` and its ``start`` offset in that block."""
    get_encoder = cache_per_worker(docs.sparkSession, BatchEncoder, ranks)

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = get_encoder()(texts)
        terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_token)
        offsets = offsets + np.arange(len(offsets))
        return {
            "n_tokens": np.diff(offsets),
            "tokens": binary_array(terminated_ids, terminated_ids.itemsize * offsets),
        }

    block = F.pmod(F.xxhash64(F.lit(key), "doc_id", "text"), _NUM_BLOCKS)
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("block", block)
    tokens = apply_arrow_udf(
        encode_batch, "n_tokens long, tokens binary", "text", ENCODING_CHUNK_BYTES
    )
    block_window = Window.partitionBy("block").orderBy("doc_id", "tokens")
    end_offset = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_struct_fields(texts, tokens)
        .drop("text")
        .withColumn("start", end_offset - F.col("n_tokens"))
    )


def _compute_block_offsets(stream: DataFrame) -> np.ndarray:
    totals = stream.groupBy("block").agg(F.sum("n_tokens").alias("length")).toArrow()
    lengths = np.zeros(_NUM_BLOCKS, np.int64)
    lengths[totals["block"].to_numpy()] = totals["length"].to_numpy()
    return counts_to_offsets(lengths)


def _split_into_chunks(
    stream: DataFrame, block_offsets: np.ndarray, layout: ShardLayout, key: str
) -> DataFrame:
    """Split documents at sequence boundaries and assign each chunk its ``slot``."""
    broadcast_offsets = stream.sparkSession.sparkContext.broadcast(block_offsets)
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens"):
            data, offsets = to_bytes_and_offsets(batch["tokens"])
            doc_starts = (
                broadcast_offsets.value[batch["block"].to_numpy()]
                + batch["start"].to_numpy()
            )
            chunk_counts = (
                (doc_starts + batch["n_tokens"].to_numpy() - 1) // seq_len
                - doc_starts // seq_len
                + 1
            )
            doc_idx = counts_to_group_ids(chunk_counts)
            sequence_no = concat_ranges(doc_starts // seq_len, chunk_counts)
            chunk_starts = np.maximum(doc_starts[doc_idx], sequence_no * seq_len)
            byte_offsets = offsets[doc_idx] + itemsize * (
                chunk_starts - doc_starts[doc_idx]
            )
            yield pa.record_batch(
                {
                    "slot": permute(sequence_no, layout.sequences, key),
                    "position": chunk_starts % seq_len,
                    "sequence_no": sequence_no,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "tokens": binary_array(data, np.append(byte_offsets, len(data))),
                }
            )

    return stream.mapInArrow(split_documents, _CHUNK_SCHEMA)


def _write_shards(sorted_chunks: DataFrame, layout: ShardLayout, uri: str) -> DataFrame:
    """Stream sorted chunks to their shard files and return the index rows."""
    padding = np.full(layout.sequence_length, layout.end_token, layout.dtype)

    def write_shard(shard: int, rows: Iterator[dict]) -> Iterator[dict]:
        with TaskFolder(uri).create(shard_name(shard)) as file:
            for slot, group in groupby(rows, itemgetter("slot")):
                chunks = list(group)
                tokens = b"".join(chunk["tokens"] for chunk in chunks)
                n_tokens = len(tokens) // padding.itemsize
                tokens += padding[n_tokens:].tobytes()
                file.write(tokens)
                yield {
                    "slot": slot,
                    "shard": shard,
                    "byte_offset": slot % layout.sequences_per_shard * layout.stride,
                    "sequence_no": chunks[0]["sequence_no"],
                    "n_tokens": n_tokens,
                    "doc_ids": [chunk["doc_id"] for chunk in chunks],
                    "sha256": hashlib.sha256(tokens).hexdigest(),
                }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(
            rows, lambda row: row["slot"] // layout.sequences_per_shard
        ):
            yield pa.RecordBatch.from_pylist(list(write_shard(shard, group)), schema)

    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    return sorted_chunks.mapInArrow(write_partition, _INDEX_SCHEMA)
