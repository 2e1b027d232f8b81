"""Vectorized word tokenization and hashing for Arrow batches of text."""

import pickle
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidecheck.llm.columns import PHRASE_BREAK, PHRASE_WORD, TERM, WORD

# Intermediate arrays take about 20 times the size of the text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20
# Several copies of each batch are held outside the JVM heap, so keep batches small.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BYTE_CLASS_TABLES = {
    pattern: bytes(bool(re.match(pattern, chr(byte), re.ASCII)) for byte in range(256))
    for pattern in (WORD, TERM, PHRASE_WORD, PHRASE_BREAK)
}


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return their starts and stops. ``starts`` must be ascending."""
    max_stops = np.maximum.accumulate(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys`` and their positions in it."""
    positions = np.searchsorted(sorted_keys, values)
    match_indices = np.flatnonzero(positions < len(sorted_keys))
    match_indices = match_indices[
        sorted_keys[positions[match_indices]] == values[match_indices]
    ]
    return match_indices, positions[match_indices]


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the window of ``ngram_size`` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def join_by_group(
    items: pa.Array, counts: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the items of each consecutive group with a separator, given the group sizes."""
    groups = pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), items)
    return pc.binary_join(groups, pa.scalar(separator, items.type))


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the exact integer sum of each consecutive group, given the group sizes."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


class TokenizedTexts:
    """The words (or terms, with ``pattern=TERM``) of a batch of texts, indexed across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, pattern: str = WORD):
        values = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *values, b" " * 8])
        self._data = data.lower() if pattern == TERM else data
        is_word_byte = np.frombuffer(
            self._data.translate(_BYTE_CLASS_TABLES[pattern]), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        self._words_and_gaps = binary_array(
            self._data, np.append(boundaries, len(data))
        )
        self.bounds = np.searchsorted(
            self._starts, counts_to_offsets([len(text) + 1 for text in values])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def following(self, pattern: str) -> np.ndarray:
        """Return the index of the next word for each character that matches the pattern."""
        match_offsets = np.flatnonzero(
            np.frombuffer(self._data.translate(_BYTE_CLASS_TABLES[pattern]), bool)
        )
        return np.searchsorted(self._starts, match_offsets)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words."""
        return self._words_and_gaps.take(2 * word_indices)

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes spanned by each half-open word range ``[start, stop)``."""
        spans = zip(self._starts[starts].tolist(), self._stops[stops - 1].tolist())
        return pa.array([self._data[start:stop] for start, stop in spans], pa.binary())

    def hashes(
        self, word_indices: np.ndarray | slice = slice(None), most: int | None = None
    ) -> np.ndarray:
        """Compute a 64-bit hash of each given word, limited to its first ``most`` bytes if set."""
        starts = self._starts[word_indices]
        lengths = (self._stops[word_indices] - starts).clip(max=most)
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        first_blocks = blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        tail_words = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[starts[tail_words] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[tail_words] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks + mix64(offsets)), counts_to_offsets(tail_counts)[:-1]
        )
        return hashes


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about ``size`` bytes; a slice's last text may exceed that."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using the ``chunk_slices`` of one column."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch[column], size)
    )


def apply_arrow_udf(
    compute_fields: Callable[[pa.Array], Mapping],
    schema: str,
    column: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply vectorized ``compute_fields`` to a column in chunks, returning one struct per row."""

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_slices(values, size):
                fields = compute_fields(values[chunk])
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(compute_structs, schema)(column)


class PickleByValue:
    """Wrapper for broadcasting an object to executors that do not have its class installed."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Broadcast ``args`` and return a function that tasks call to get ``factory(*args)``.

    The result is built once per worker process and cached for subsequent tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
