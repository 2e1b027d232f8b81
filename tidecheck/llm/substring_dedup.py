"""Deduplicate repeated passages using a partitioned, word-level suffix tree.

The tree is truncated at the minimum duplicate length, the *window*. A node at that depth with
several leaves is a duplicate: its earliest leaf is kept and the others are removed. Partitioning
follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).

1. Most suffixes branch off near the root and need not be inserted. Every window has an *anchor*
   (minimizer), its shorter n-gram with the lowest hash, and can repeat only if that anchor does.
   Only the *candidate passages* around repeated anchors are processed further, and identical
   passages are deduplicated to the earliest.
2. Suffixes are counted by their first word. Skewed prefixes, those with too many suffixes, are
   extended iteratively until the suffixes under each prefix fit in memory. Small prefixes share a
   task. If there would be too many prefixes to broadcast, their groups are split by window hash.
3. Each task builds its subtrees, represented as sorted leaves and the longest common prefix (LCP)
   lengths of adjacent leaves.
4. Overlapping duplicates in a document are merged into maximal spans and removed from its text.

A path encodes each word as one hash byte and ends in a 64-bit hash of the whole window, so a
suffix is shuffled as ``window + 8`` bytes. There are no false negatives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecheck.llm.batches import (
    TokenizedTexts,
    binary_array,
    to_bytes_and_offsets,
    find,
    ngram_hashes,
    split_batches,
    merge_spans,
    counts_to_group_ids,
    concat_ranges,
)
from tidecheck.llm.columns import WORD, let, text_hash, join_annotations
from tidecheck.llm.sieve import drop_singletons, compute_marked_fingerprints
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

# Bounds the broadcast size: at most twice this many prefixes of each length can be skewed.
_MOST_GROUPS = 1 << 20
# Extending a prefix with at most this many suffixes is not worth another pass.
_SMALL_SUFFIX_COUNT = 1024
# Target total size of a task's subtrees, and the overhead per suffix on top of its word bytes.
_TASK_BYTES, _SUFFIX_BYTES = 8 << 20, 32


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, subtree_size: int = 1 << 18
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Words are
    split on ASCII whitespace and compared verbatim; each is removed with its trailing whitespace.
    Adds ``n_removed`` and ``removed_spans``, with ``start`` and ``stop`` as 0-based word offsets.

    Null texts and texts shorter than the window are unchanged. Identical rows do not count as
    duplicates of each other. Different texts with the same id are ordered by hash. ``subtree_size``
    is the target number of suffixes a task holds at a time and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        anchors = workspace.stage(_find_repeated_anchors(texts, window))
        passages = workspace.stage(_extract_candidate_passages(texts, anchors, window))
        earliest = F.min(F.struct("doc_id", "place", "suffixes")).alias("earliest")
        distinct_passages = (
            passages.groupBy("text").agg(earliest).select("text", "earliest.*")
        )
        first_occurrences = _find_first_occurrences(
            workspace.stage(distinct_passages), window, subtree_size
        )
        spans = stage(_find_repeated_spans(passages, first_occurrences, window))
    return join_annotations(
        docs,
        spans,
        {"doc_id": F.col("doc_id"), "text_hash": text_hash()},
        _remove_spans,
    )


def _count_anchor_offsets(window: int) -> int:
    """Count the possible anchor offsets in a window. An anchor is two fifths of a window long."""
    return window - max(1, 2 * window // 5) + 1


def _compute_anchors(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of all anchors."""
    num_offsets = _count_anchor_offsets(window)
    hashes = ngram_hashes(words.hashes(), window - num_offsets + 1)
    is_anchor = np.zeros(len(words), bool)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    for chunk_offset in range(0, len(starts), 1 << 14):
        chunk = starts[chunk_offset : chunk_offset + (1 << 14)]
        is_anchor[
            chunk + sliding_window_view(hashes, num_offsets)[chunk].argmin(axis=1)
        ] = True
    return np.flatnonzero(is_anchor), hashes[is_anchor].view(np.int64)


def _find_repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc_id`` that has repeated anchors, with their word offsets in ``anchors``."""

    def fingerprint_anchors(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"])
        starts, keys = _compute_anchors(words, window)
        text_idx = words.text_of(starts)
        doc_ids = batch["doc_id"].to_numpy()
        return {
            "key": keys,
            "doc_id": doc_ids[text_idx],
            "start": starts - words.bounds[text_idx],
        }

    hashed_texts = texts.withColumn("text_hash", text_hash())
    fingerprints = compute_marked_fingerprints(
        hashed_texts, fingerprint_anchors, "key long, doc_id long, start long"
    )
    return (
        drop_singletons(fingerprints)
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("anchors"))
    )


def _extract_candidate_passages(
    texts: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Extract the passages formed by merging all windows that contain a repeated anchor.

    ``place`` orders positions within a ``doc_id``: the text's rank is in the high 32 bits and the
    first word's offset in the low 32 bits. ``suffixes`` is the number of windows in the passage.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            text_idx = counts_to_group_ids(batch["anchors"].value_lengths().to_numpy())
            anchor_starts = batch["anchors"].flatten().to_numpy()
            starts = words.bounds[text_idx] + np.maximum(
                anchor_starts - _count_anchor_offsets(window) + 1, 0
            )
            stops = words.bounds[text_idx] + np.minimum(
                anchor_starts + window, words.counts[text_idx]
            )
            has_full_window = stops - starts >= window
            starts, stops = merge_spans(starts[has_full_window], stops[has_full_window])
            text_idx = words.text_of(starts)
            rank = batch["rank"].to_numpy().astype(np.int64)[text_idx]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "text_hash": batch["text_hash"].take(text_idx),
                    "place": (rank << 32) + starts - words.bounds[text_idx],
                    "suffixes": stops - starts - window + 1,
                    "text": words.passages(starts, stops),
                }
            )

    rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text_hash")) - 1
    return (
        texts.join(anchors, "doc_id")
        .withColumns({"text_hash": text_hash(), "anchors": F.sort_array("anchors")})
        .withColumn("rank", rank)
        .mapInArrow(
            extract_passages,
            "doc_id long, text_hash long, place long, suffixes long, text binary",
        )
    )


class _SuffixBatch(NamedTuple):
    """Suffixes of a batch of passages. ``start`` is each one's offset into the word ``hashes``."""

    hashes: np.ndarray
    start: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[_SuffixBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        suffix_counts = words.counts - window + 1
        yield _SuffixBatch(
            words.hashes(),
            concat_ranges(words.bounds[:-1], suffix_counts),
            np.repeat(batch["doc_id"].to_numpy(), suffix_counts),
            concat_ranges(batch["place"].to_numpy(), suffix_counts),
        )


def _prefix_lengths(window: int) -> list[int]:
    return [1 << power for power in range((window - 1).bit_length())] + [window]


def _descend(
    suffixes: _SuffixBatch, skewed_prefixes: list, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each suffix's shortest prefix not known to be skewed, falling back to the full window.

    Also return the indices of suffixes whose prefixes are skewed at every length counted so far.
    """
    prefix_hashes = np.empty(len(suffixes.start), np.int64)
    skewed_idx = np.arange(len(prefix_hashes))
    for level, length in enumerate(_prefix_lengths(window)[: len(skewed_prefixes) + 1]):
        prefix_hashes[skewed_idx] = ngram_hashes(suffixes.hashes, length).view(
            np.int64
        )[suffixes.start[skewed_idx]]
        if level < len(skewed_prefixes):
            skewed_idx = skewed_idx[
                find(skewed_prefixes[level]["prefix"], prefix_hashes[skewed_idx])[0]
            ]
    return prefix_hashes, skewed_idx


def _find_skewed_prefixes(
    passages: DataFrame, previous_levels: list, window: int, most: int
) -> dict:
    """Find the prefixes of the next length that have more than ``most`` suffixes.

    Return the sorted hashes as ``prefix`` and the smallest ``doc_id`` of each as ``first``.
    """
    skewed_broadcast = passages.sparkSession.sparkContext.broadcast(previous_levels)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, window):
            prefix_hashes, skewed_idx = _descend(
                suffixes, skewed_broadcast.value, window
            )
            table = pa.table(
                {
                    "prefix": prefix_hashes[skewed_idx],
                    "doc_id": suffixes.doc_id[skewed_idx],
                }
            )
            grouped = table.group_by("prefix", use_threads=False)
            yield from grouped.aggregate(
                [("doc_id", "count"), ("doc_id", "min")]
            ).to_batches()

    skewed_prefixes = (
        passages.mapInArrow(
            count_prefixes, "prefix long, doc_id_count long, doc_id_min long"
        )
        .groupBy("prefix")
        .agg(
            F.sum("doc_id_count").alias("suffixes"), F.min("doc_id_min").alias("first")
        )
        .filter(F.col("suffixes") > most)
        .toArrow()
        .sort_by("prefix")
    )
    return {name: skewed_prefixes[name].to_numpy() for name in ("prefix", "first")}


def _find_earliest_leaves(
    paths: np.ndarray, doc_id: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Build the tree of ``paths`` and return the index of each distinct path's earliest leaf."""
    depth = paths.shape[1]
    position_order = np.lexsort((place, doc_id))
    path_strings = paths[position_order].view(f"S{depth}").ravel()
    leaves = position_order[np.argsort(path_strings, kind="stable")]
    mismatches = paths[leaves[1:]] != paths[leaves[:-1]]
    lcp_lengths = np.zeros(len(leaves), np.int64)
    lcp_lengths[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return leaves[lcp_lengths < depth]


def _plan_subtree_partitions(
    suffixes: int, subtree_size: int, tasks: int
) -> tuple[int, int]:
    """Return the number of prefix groups and the number of subtrees per group."""
    target_subtrees = max(2 * suffixes // subtree_size, 8 * tasks)
    num_groups = min(target_subtrees, _MOST_GROUPS)
    return num_groups, math.ceil(target_subtrees / num_groups)


def _find_first_occurrences(
    passages: DataFrame, window: int, subtree_size: int
) -> DataFrame:
    """Return the ``doc_id`` and ``place`` of each distinct window's first occurrence."""
    spark = passages.sparkSession
    total_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_groups, subtrees_per_group = _plan_subtree_partitions(
        total_suffixes, subtree_size, num_tasks
    )
    skew_threshold = max(
        total_suffixes // (2 * num_groups), min(subtree_size, _SMALL_SUFFIX_COUNT)
    )
    skewed_prefixes = []
    for _ in _prefix_lengths(window):
        next_level = _find_skewed_prefixes(
            passages, skewed_prefixes, window, skew_threshold
        )
        if not len(next_level["prefix"]):
            break
        skewed_prefixes.append(next_level)
    skewed_broadcast = spark.sparkContext.broadcast(skewed_prefixes)

    def encode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, window):
            prefix_hashes, skewed_idx = _descend(
                suffixes, skewed_broadcast.value, window
            )
            should_emit = np.ones(len(prefix_hashes), bool)
            if len(skewed_broadcast.value) == len(_prefix_lengths(window)):
                # A skewed full window cannot be split further, so emit only its first document.
                skewed_windows = skewed_broadcast.value[-1]
                first_doc_id = skewed_windows["first"][
                    np.searchsorted(skewed_windows["prefix"], prefix_hashes[skewed_idx])
                ]
                should_emit[skewed_idx] = suffixes.doc_id[skewed_idx] == first_doc_id
            start, doc_id, place = (column[should_emit] for column in suffixes[1:])
            word_bytes = sliding_window_view(suffixes.hashes.astype(np.uint8), window)[
                start
            ]
            window_hashes = ngram_hashes(suffixes.hashes, window)[start]
            paths = np.hstack([word_bytes, window_hashes.view(np.uint8).reshape(-1, 8)])
            earliest_idx = np.sort(_find_earliest_leaves(paths, doc_id, place))
            subtree_offset = (
                window_hashes[earliest_idx].view(np.int64) >> 32
            ) % subtrees_per_group
            yield pa.record_batch(
                {
                    "subtree": prefix_hashes[should_emit][earliest_idx]
                    % num_groups
                    * subtrees_per_group
                    + subtree_offset,
                    "doc_id": doc_id[earliest_idx],
                    "place": place[earliest_idx],
                    "path": binary_array(
                        paths[earliest_idx],
                        (window + 8) * np.arange(len(earliest_idx) + 1),
                    ),
                }
            )

    def deduplicate_subtree(leaves: pa.Table) -> pa.Table:
        paths = to_bytes_and_offsets(leaves["path"].combine_chunks())[0].reshape(
            -1, window + 8
        )
        earliest_idx = _find_earliest_leaves(
            paths, leaves["doc_id"].to_numpy(), leaves["place"].to_numpy()
        )
        return leaves.select(["doc_id", "place"]).take(np.sort(earliest_idx))

    num_tasks = min(
        max(num_tasks, total_suffixes * (window + _SUFFIX_BYTES) // _TASK_BYTES),
        num_groups,
    )
    return (
        passages.mapInArrow(
            encode_paths, "subtree long, doc_id long, place long, path binary"
        )
        .withColumn("task", (F.col("subtree") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "subtree")
        .applyInArrow(deduplicate_subtree, "doc_id long, place long")
    )


def _find_repeated_spans(
    passages: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the maximal duplicate spans of each affected text."""
    passages_by_text = passages.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("place", "suffixes")).alias("stretches")
    )
    candidate_positions = F.flatten(
        F.transform(
            "stretches",
            lambda passage: F.sequence(
                passage.place, passage.place + passage.suffixes - 1
            ),
        )
    )
    # A subtree has few leaves per document, so partial aggregation before the shuffle won't help.
    by_document = first_occurrences.repartition("doc_id").groupBy("doc_id")
    first_positions_by_doc = by_document.agg(F.collect_list("place").alias("stay"))
    duplicate_positions = F.sort_array(
        F.array_except(candidate_positions, F.coalesce("stay", F.array()))
    )

    def merge_windows(starts: Column) -> Column:
        def has_gap(start: Column, neighbour_idx: Column) -> Column:
            return F.coalesce(
                F.abs(start - F.get(starts, neighbour_idx)) > window, F.lit(True)
            )

        last_starts = F.filter(starts, lambda start, i: has_gap(start, i + 1))
        return F.struct(
            F.filter(starts, lambda start, i: has_gap(start, i - 1)).alias("starts"),
            F.transform(last_starts, lambda start: start + window).alias("stops"),
        )

    starts = F.transform(
        duplicate_positions, lambda place: (place % (1 << 32)).cast("int")
    )
    return (
        passages_by_text.join(first_positions_by_doc, "doc_id", "left")
        .select("doc_id", "text_hash", F.inline(F.array(let(starts, merge_windows))))
        .filter("size(starts) > 0")
    )


def _remove_spans(note: Column) -> Column:
    """Remove the spans in ``note``, returning ``text``, ``n_removed`` and ``removed_spans``."""
    starts, stops = (F.coalesce(note[name], F.array()) for name in ("starts", "stops"))

    def join_remaining_words(words: Column) -> Column:
        kept_segments = F.zip_with(
            F.array_prepend(stops, 0),
            F.array_append(starts, F.size(words)),
            lambda start, stop: F.slice(words, start + 1, stop - start),
        )
        return F.array_join(F.flatten(kept_segments), "")

    words_with_whitespace = F.regexp_extract_all("text", F.lit(rf"\s*+{WORD}\s*"), 0)
    spans = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    text = F.when(note.isNull(), F.col("text")).otherwise(
        let(words_with_whitespace, join_remaining_words)
    )
    return F.struct(
        text.alias("text"), n_removed.alias("n_removed"), spans.alias("removed_spans")
    )
