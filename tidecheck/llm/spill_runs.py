"""Build and merge sorted, compressed runs of pair-document records.

A *record* counts one document's alignment links for one pair of token ids. A *spill* holds the
records of several documents, sorted by a key that starts with the B id, rotated so that its low
bits, the *radix*, come first. Each spill is split into one *run* per radix, so all pairs with the
same B id land in the same partition and are contiguous there. A run is stored as two zstd frames:
``pairs``, with each pair's link count in the run, and ``records``. Counting reads only ``pairs``,
where even the most frequent pair has a single entry.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard

from tidecheck.llm.batches import counts_to_offsets, counts_to_group_ids, sum_by_group
from tidecheck.llm.token_pairs import ID_BITS

RADIX_BITS = 8
# A record is packed into one integer for sorting: its key, then its document's index in the spill.
PLACE_BITS = 63 - 2 * ID_BITS
_ID_MASK = (1 << ID_BITS) - 1
_RADIX_SHIFT = 2 * ID_BITS - RADIX_BITS


def compress_columns(columns: Iterable[np.ndarray], dtype: str = "<i8") -> bytes:
    """Compress equal-length columns into a zstd frame, grouping bytes by significance."""
    values = np.concatenate(list(columns)).astype(dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_columns(
    frame: bytes, num_columns: int, dtype: str = "<i8"
) -> np.ndarray:
    """Restore the columns from a frame produced by ``compress_columns``."""
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
    values = byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype)
    return values.reshape(num_columns, -1)


def _rotate_pairs(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Rotate each pair's B id right by ``bits``, moving its low bits to the front."""
    b_ids = pairs >> ID_BITS
    return (
        b_ids << (ID_BITS - bits) & _ID_MASK | b_ids >> bits
    ) << ID_BITS | pairs & _ID_MASK


def decode_pair_ids(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode sort keys into their A ids and B ids."""
    return keys & _ID_MASK, _rotate_pairs(keys, ID_BITS - RADIX_BITS) >> ID_BITS


def _count_unique(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


class SpillBuffer:
    """Buffer for the links a task has accumulated since its last spill."""

    def __init__(self):
        self.documents = self.size = 0
        self._gathered = [np.zeros(0, np.int64)]

    def add(self, links: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Buffer links, given each document's link count, and return the documents' indices."""
        doc_indices = self.documents + np.arange(len(counts))
        self._gathered.append(
            _rotate_pairs(links, RADIX_BITS) << PLACE_BITS
            | np.repeat(doc_indices, counts)
        )
        self.documents += len(counts)
        self.size += len(counts) + len(links)
        return doc_indices

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the radix, ``pairs`` frame and ``records`` frame of each non-empty run."""
        links = np.concatenate(self._gathered)
        links.sort()
        run_starts = np.searchsorted(
            links, np.arange(1 << RADIX_BITS) << _RADIX_SHIFT + PLACE_BITS
        )
        for radix, (start, stop) in enumerate(
            pairwise([*run_starts.tolist(), len(links)])
        ):
            if start < stop:
                records, link_counts = _count_unique(links[start:stop])
                keys, doc_counts = _count_unique(records >> PLACE_BITS)
                # Delta-encode the records. Replacing keys with indices makes a new pair one bit.
                indexed_records = (
                    counts_to_group_ids(doc_counts) << PLACE_BITS
                    | records & (1 << PLACE_BITS) - 1
                )
                deltas = np.diff(indexed_records, prepend=0)
                yield radix, compress_columns(
                    [keys, sum_by_group(link_counts, doc_counts)]
                ), compress_columns([deltas, link_counts], "<u4")


def merge_pairs(frames: Iterable[bytes]) -> bytes:
    """Heap-merge the ``pairs`` frames of several runs, summing the link counts per pair."""
    merged = heapq.merge(
        *(zip(*map(memoryview, decompress_columns(frame, 2))) for frame in frames)
    )
    totals = (
        (key, sum(n for _, n in entries))
        for key, entries in groupby(merged, itemgetter(0))
    )
    return compress_columns(np.fromiter(totals, (np.int64, 2)).T)


class PairTotals:
    """Merged ``keys`` and ``counts`` of one radix; ``is_best`` flags the top counts per B id."""

    def __init__(self, frame: bytes):
        self.keys, self.counts = decompress_columns(frame, 2)
        _, pairs_per_b_id = _count_unique(self.keys >> ID_BITS)
        max_counts = np.maximum.reduceat(
            self.counts, counts_to_offsets(pairs_per_b_id)[:-1]
        )
        self.is_best = self.counts == np.repeat(max_counts, pairs_per_b_id)

    def contributions(self, pairs: bytes, records: bytes) -> bytes:
        """Sum ``is_best`` and ``counts`` over a run's links, per document index in its spill."""
        deltas, link_counts = decompress_columns(records, 2, "<u4").astype(np.int64)
        indexed_records = np.cumsum(deltas)
        pair_indices = np.searchsorted(self.keys, decompress_columns(pairs, 2)[0])[
            indexed_records >> PLACE_BITS
        ]
        doc_indices = indexed_records & (1 << PLACE_BITS) - 1
        result = np.zeros((2, doc_indices.max() + 1), np.int64)
        for column, values in zip(result, (self.is_best, self.counts)):
            np.add.at(column, doc_indices, link_counts * values[pair_indices])
        return compress_columns(result)


def sum_contributions(frames: Iterable[bytes]) -> np.ndarray:
    """Sum the ``contributions`` of a spill's runs per document."""
    result = np.zeros((2, 0), np.int64)
    for frame in frames:
        shorter, result = sorted([result, decompress_columns(frame, 2)], key=np.size)
        result[:, : shorter.shape[1]] += shorter
    return result
