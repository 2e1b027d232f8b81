"""Benchmark contamination detection using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). A cursor hashes the block
of words ending at its position, and the shift table gives how far it can advance without skipping
the end of a pattern. On a zero shift, the block's hash bucket supplies candidate patterns, which
are verified word by word. The scan is vectorized over many cursors, each covering its own range of
words (a lane).

The benchmark is broadcast in shards of bounded size. With a single shard, no shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    merge_spans,
    mix64,
    counts_to_group_ids,
    apply_arrow_udf,
    cache_per_worker,
    concat_ranges,
)
from tidecheck.llm.columns import (
    TERM,
    let,
    extract_terms,
    text_hash,
    text_or_empty,
    with_struct_fields,
    join_annotations,
)
from tidecheck.sources.scratch import Workspace, stage

_BLOCK_WORDS = 3
_LANE_WORDS = 64
# Items are split into overlapping segments of this many windows to keep shard sizes balanced.
_SEGMENT_WINDOWS = 256
_HITS_SCHEMA = "n_words long, hit_spans array<struct<start: long, stop: long>>, item_ids array<string>"


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item's ``text``.

    Shorter items must match in full, and items with no words are ignored. Words are runs of digits,
    letters and non-ASCII characters, with ASCII letters lowercased. Adds ``n_words``, ``hit_spans``
    (zero-based ``start`` and ``stop`` word offsets, with overlapping matches merged), ``n_hit``,
    ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    An item with a null ``item_id`` produces hits but is omitted from ``item_ids``. An empty
    benchmark produces no hits. Documents are scanned once per ``shard_bytes`` of benchmark text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    with Workspace(docs.sparkSession) as workspace:
        segments = workspace.stage(_segments(benchmark, window))
        row_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id"))
        num_shards = (segments.agg(F.sum(row_bytes)).first()[0] or 0) // shard_bytes + 1
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        *other_shards, last_shard = (
            segments.filter(shard_id == i) for i in range(num_shards)
        )
        annotated = with_struct_fields(docs, _search_shard(last_shard, window))
        if other_shards:
            annotated = _search_remaining_shards(
                annotated, docs, other_shards, window, workspace
            )
    n_hit = F.aggregate(
        "hit_spans", F.lit(0).cast("long"), lambda acc, hit: acc + hit.stop - hit.start
    )
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


class _WuManberTables:
    """Wu-Manber tables for patterns of ``length`` words at the offsets ``starts`` in ``items``."""

    def __init__(self, items: TokenizedTexts, starts: np.ndarray, length: int):
        self._items, self.length = items, length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        # Deduplicate patterns so each is searched once, tracking every segment that contains it.
        pattern_ids = (
            items.passages(starts, starts + length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts = starts[np.argsort(pattern_ids, kind="stable")]
        self._segments = items.text_of(starts)
        self._sources = counts_to_offsets(np.bincount(pattern_ids))
        self._starts = starts[self._sources[:-1]]

        max_shift = length - self._block + 1
        self._shift = np.full(
            8 * len(self._starts) + 1024, min(max_shift, 255), np.uint8
        )
        for distance in reversed(range(min(max_shift, 255))):
            self._shift[self._slots(items, self._starts + length - distance)] = distance
        keys = self._bucket_keys(items, self._starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    @staticmethod
    def _hash(words: TokenizedTexts, starts: np.ndarray, num_words: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(num_words):
            hashes = mix64(hashes + words.hashes(starts + offset))
        return hashes

    def _slots(self, words: TokenizedTexts, stops: np.ndarray) -> np.ndarray:
        """Return the shift table indices of the blocks ending at ``stops`` (exclusive)."""
        return self._hash(words, stops - self._block, self._block) % np.uint64(
            len(self._shift)
        )

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return keys with the last block's bucket in the high bits and a prefix hash in the low.

        Each bucket is sorted by prefix hash, so a common suffix costs no more than a rare one.
        """
        prefix_hash = self._hash(words, starts, self.length - self._block)
        return self._slots(words, starts + self.length) << 32 | prefix_hash >> 32

    def _possible_starts(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start positions where the shift table cannot rule out a match."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        stops = [cursors[:0]]
        while len(cursors):
            shifts = self._shift[self._slots(words, cursors)]
            stops.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(stops) - self.length
        return starts[words.text_of(starts) == words.text_of(starts + self.length - 1)]

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match."""
        starts = self._possible_starts(words)
        keys = self._bucket_keys(words, starts)
        first_idx = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - first_idx
        starts = np.repeat(starts, counts)
        pattern_ids = self._by_key[concat_ranges(first_idx, counts)]
        for offset in range(self.length):
            expected = self._items.spelled(self._starts[pattern_ids] + offset)
            is_match = np.asarray(
                pc.equal(words.spelled(starts + offset), expected), bool
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def segments(self, text_ids: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand matches into (text id, segment id) rows for the segments containing each pattern."""
        text_ids, pattern_ids = np.unique(np.stack([text_ids, pattern_ids]), axis=1)
        counts = self._sources[pattern_ids + 1] - self._sources[pattern_ids]
        segment_ids = self._segments[concat_ranges(self._sources[pattern_ids], counts)]
        return np.column_stack([text_ids[counts_to_group_ids(counts)], segment_ids])


class _Matcher:
    """Matches texts against every window of the given benchmark segments.

    Each pattern length has its own tables, so short items do not reduce the shifts of longer ones.
    """

    def __init__(self, segments: pa.Table, window: int):
        items = TokenizedTexts(segments["text"].combine_chunks())
        self._item_ids = segments["item_id"].to_pylist()
        self._patterns = []
        lengths = np.minimum(items.counts, window)
        for length in np.unique(lengths).tolist():
            window_counts = np.where(lengths == length, items.counts - length + 1, 0)
            self._patterns.append(
                _WuManberTables(
                    items, concat_ranges(items.bounds[:-1], window_counts), length
                )
            )

    def __call__(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, TERM)
        match_stops = np.zeros(len(words), np.int64)
        item_ids = [set() for _ in range(len(texts))]
        for tables in self._patterns:
            starts, pattern_ids = tables.occurrences(words)
            match_stops[starts] = starts + tables.length
            for text_id, segment_id in tables.segments(
                words.text_of(starts), pattern_ids
            ).tolist():
                item_ids[text_id].add(self._item_ids[segment_id])
        starts, stops = merge_spans(
            np.flatnonzero(match_stops), match_stops[match_stops > 0]
        )
        text_starts = words.bounds[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        return {
            "n_words": words.counts,
            "hit_spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), spans
            ),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        }


def _segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into ``item_id`` and ``text`` segments, overlapping so no window is split."""

    def split_terms(terms: Column) -> Column:
        last_start = F.greatest(F.size(terms) - window, F.lit(0))
        length = _SEGMENT_WINDOWS + window - 1
        starts = F.sequence(F.lit(0), last_start, F.lit(_SEGMENT_WINDOWS))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(terms, start + 1, length), " ")
        )

    segment_text = F.explode(let(extract_terms(text_or_empty()), split_terms)).alias(
        "text"
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), segment_text)
        .filter("text != ''")
        .distinct()
    )


def _search_shard(segments: DataFrame, window: int) -> Column:
    """Return a struct column with the matches of one shard's patterns in each row's ``text``."""
    get_matcher = cache_per_worker(
        segments.sparkSession, _Matcher, segments.toArrow(), window
    )
    return apply_arrow_udf(lambda texts: get_matcher()(texts), _HITS_SCHEMA, "text")


def _search_remaining_shards(
    annotated: DataFrame,
    docs: DataFrame,
    shards: list[DataFrame],
    window: int,
    workspace: Workspace,
) -> DataFrame:
    """Search the shards sequentially and merge their hits into those already in ``annotated``."""
    join_keys = {"text_hash": text_hash(), "checksum": F.crc32("text")}
    texts = docs.select("text").withColumns(join_keys)
    hits_path = workspace.new_folder().path
    for shard in shards:
        hits = (
            with_struct_fields(texts, _search_shard(shard, window))
            .filter("size(hit_spans) > 0")
            .drop("text")
        )
        hits.write.parquet(hits_path, mode="append")
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    extra_hits = stage(
        docs.sparkSession.read.parquet(hits_path).groupBy(*join_keys).agg(*agg_exprs)
    )

    def merge_hits(annotation: Column) -> Column:
        def union_field(name: str) -> Column:
            return F.sort_array(F.array_union(name, F.coalesce(annotation[name], name)))

        spans = let(union_field("hit_spans"), _merge_overlapping_spans)
        return F.struct(
            spans.alias("hit_spans"), union_field("item_ids").alias("item_ids")
        )

    return join_annotations(annotated, extra_hits, join_keys, merge_hits)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge the overlapping spans in a sorted array.

    With the stops sorted independently, a merged span ends at stop i if start i + 1 >= stop i.
    """

    def merge(stops: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i + 1)["start"] >= F.get(stops, i), F.lit(True)
            )

        return F.zip_with(
            F.filter(spans["start"], lambda _, i: has_gap_after(i - 1)),
            F.filter(stops, lambda _, i: has_gap_after(i)),
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(F.sort_array(spans["stop"]), merge)
