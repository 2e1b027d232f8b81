"""Per-language collocation mining: phrases whose words co-occur far more often than by chance.

1. Candidates are pruned one n-gram length at a time. An n-gram can be frequent only if both of its
   (n-1)-grams are frequent (Agrawal and Srikant, 1994) and its hash bucket is frequent (Park et
   al., 1995). Bucket counts are upper bounds, so there are no false negatives, and the many rare
   phrases are never materialized as strings.
2. Candidates are split into shards of bounded size, each broadcast as a double-array trie.
3. Each task starts a trie traversal at every word and advances all traversals one word at a time,
   accumulating each level's accepting states in one count vector. The vectors sum to exact counts.
4. Self-joins on the counts find each phrase's lowest-scoring split and drop phrases that are
   subsumed by a longer one.

Document text is never shuffled. The corpus is scanned once per n-gram length, once to materialize
the candidates and once per shard.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecheck.layout import union_all
from tidecheck.llm.batches import (
    PickleByValue,
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    join_by_group,
    mix64,
    concat_ranges,
)
from tidecheck.llm.columns import PHRASE_BREAK, PHRASE_WORD
from tidecheck.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from tidecheck.llm.language_id import UNDETERMINED
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

# Each n-gram length's frequent buckets are broadcast as a bitset, folded to at most this many bits.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_BUCKET = 64
# Per-candidate overhead in a shard, in addition to its string bytes.
_CANDIDATE_BYTES = 16
_CHUNK_BYTES = 4 << 20
# Maximum number of phrase hashes a task caches to avoid emitting duplicates.
_MAX_SEEN_HASHES = 1 << 20
# Count vectors are split into blocks of this size and pre-aggregated over this many tasks.
_BLOCK_COUNTS, _TASKS_PER_SUM = 4096, 256
_PHRASE_KEY = ["lang", "phrase"]


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_bytes: int = 32 << 20,
    bucket_bits: int = 40,
) -> DataFrame:
    """Return the ``count`` of each frequent ``phrase`` of up to ``max_words`` words per ``lang``.

    A phrase is frequent if it occurs at least ``min_count`` times. ASCII letters are lowercased.
    Words are split on ASCII whitespace, and phrases never cross a line break or any of ``.,;:!?``.
    Overlapping occurrences are all counted. The empty phrase holds the total word count of each
    language that has at least one frequent word.

    All rows are counted, including duplicates and rows without an id. A null ``lang`` is treated as
    ``und``, null text has no words, and other columns are ignored. ``shard_bytes`` limits the
    broadcast size and ``bucket_bits`` sets the pruning granularity; neither affects the result.
    """
    if min(min_count, max_words, shard_bytes) < 1 or not 0 < bucket_bits < 64:
        raise ValueError("counts and sizes must be positive, and bucket_bits below 64")
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text")
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        bucket_filter, frequent_buckets = _BucketFilter(bucket_bits), []
        for _ in range(max_words):
            frequent_buckets.append(
                workspace.stage(_find_frequent_buckets(texts, bucket_filter, min_count))
            )
            bucket_filter = _BucketFilter(
                bucket_bits,
                [*bucket_filter.bit_sets, _build_bitset(frequent_buckets[-1])],
            )
        candidates = workspace.stage(
            _generate_candidates(texts, bucket_filter, union_all(frequent_buckets))
        )

        row_bytes = F.octet_length("lang") + F.octet_length("phrase") + _CANDIDATE_BYTES
        num_shards = (
            candidates.agg(F.sum(row_bytes)).first()[0] or 0
        ) // shard_bytes + 1
        counts_path = workspace.new_folder().path
        for shard_id in range(num_shards):
            shard = candidates.filter(
                F.pmod(F.xxhash64(*_PHRASE_KEY), F.lit(num_shards)) == shard_id
            )
            _count_shard(texts, _CandidateTrie(shard.toArrow()), counts_path)
        counts = spark.read.parquet(counts_path).filter(F.col("count") >= min_count)
        phrase = F.col("phrase").cast("string")
        return stage(candidates.join(counts, "number").select("lang", phrase, "count"))


def score_collocations(counts: DataFrame, explained_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its lowest-scoring split.

    A split's ``score`` is the exact floor of 1000 * a * n / (l * r), where ``a`` is the phrase
    count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the language's
    total word count. Ties go to the earliest split. A phrase is dropped if a longer phrase that
    contains it has at least ``explained_percent`` of its count. Checking one-word extensions is
    sufficient: if any longer phrase qualifies, one of those does too.
    """
    words, count = F.col("words"), F.col("count")
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        F.size(words) > 1
    )

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    subphrase = F.explode(
        F.array(*(slice_phrase(start, F.size(words) - 1) for start in (1, 2)))
    )
    extensions = (
        phrases.select("lang", subphrase.alias("phrase"), count)
        .groupBy(*_PHRASE_KEY)
        .agg(F.max(count).alias("longer"))
    )
    split_pos = F.col("cut")
    splits = (
        join_lookup(phrases, extensions, _PHRASE_KEY)
        .filter(
            F.isnull("longer") | (100 * F.col("longer") < explained_percent * count)
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    )
    parts = {
        "l": slice_phrase(1, split_pos),
        "r": slice_phrase(split_pos + 1, F.size(words) - split_pos),
    }
    for name, text in parts.items():
        part_counts = counts.toDF("lang", "part", name)
        splits = join_lookup(
            splits.withColumn("part", text), part_counts, ["lang", "part"], "inner"
        )
    totals = counts.filter("phrase = ''").select("lang", count.alias("n"))
    score = F.expr(
        "(cast(1000 * count AS decimal(19)) * cast(n AS decimal(18))) "
        "div (cast(l AS decimal(18)) * cast(r AS decimal(18)))"
    )
    return (
        join_lookup(splits, totals, ["lang"], "inner")
        .groupBy(*_PHRASE_KEY, count.alias("a"), "n")
        .agg(
            F.min(F.struct(score.alias("score"), split_pos, "l", "r")).alias("weakest")
        )
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def best_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language with their ``rank``.

    Phrases are ordered by descending score, descending count, then text. They are first ranked
    within hash partitions, so that no single task sorts an entire language.
    """
    num_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(num_partitions))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_k
        )
    return scored.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang", "rank").columns
    )


class _TextSegments:
    """Tokenized texts, segmented at phrase breaks.

    ``room`` is the number of words from each of the ``words`` to the end of its segment, inclusive.
    """

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(pc.ascii_lower(texts), PHRASE_WORD)
        boundaries = np.sort(
            np.concatenate([self.words.bounds, self.words.following(PHRASE_BREAK)])
        )
        self.room = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(self.words)
        )


class _BucketFilter:
    """Bitsets of the hash buckets that may hold a frequent phrase, one per n-gram length from 1."""

    def __init__(self, bucket_bits: int, bit_sets: Sequence[np.ndarray] = ()):
        self._shift = np.uint64(64 - bucket_bits)
        self.bit_sets = bit_sets

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def passing(
        self, segments: _TextSegments, salts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and hashes of the n-grams that pass the filter, by length.

        The last item covers the next length, which has no bitset yet and is filtered only by its
        (n-1)-grams.
        """
        word_hashes = segments.words.hashes()
        starts = np.arange(len(word_hashes))
        hashes = mix64(
            np.repeat(salts.to_numpy().view(np.uint64), segments.words.counts)
            + word_hashes
        )
        for length, bitset in enumerate(self.bit_sets, 1):
            bit_idx = self.buckets(hashes) & (8 * len(bitset) - 1)
            passed = np.flatnonzero(bitset[bit_idx >> 3] >> (bit_idx & 7) & 1)
            starts, hashes = starts[passed], hashes[passed]
            yield starts, hashes
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & (segments.room[starts[:-1]] > length)
            )
            starts = starts[extendable]
            hashes = mix64(hashes[extendable] + word_hashes[starts + length])
        yield starts, hashes


def _find_frequent_buckets(
    texts: DataFrame, bucket_filter: _BucketFilter, min_count: int
) -> DataFrame:
    """Return each ``bucket`` with at least ``min_count`` n-grams of the filter's next length."""
    filter_bc = texts.sparkSession.sparkContext.broadcast(PickleByValue(bucket_filter))

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            *_, (_, hashes) = filter_bc.value.passing(
                _TextSegments(batch["text"]), batch["salt"]
            )
            buckets, hits = np.unique(
                filter_bc.value.buckets(hashes), return_counts=True
            )
            yield pa.record_batch({"bucket": buckets, "hits": hits})

    partial_counts = texts.select("salt", "text").mapInArrow(
        count_buckets, "bucket long, hits long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("hits").alias("hits"))
    return totals.filter(F.col("hits") >= min_count).select("bucket")


def _build_bitset(buckets: DataFrame) -> np.ndarray:
    target_bits = _FILTER_BITS_PER_BUCKET << buckets.count().bit_length()
    bitset = np.zeros(min(target_bits, _MAX_FILTER_BITS) // 64, "<i8")
    word_idx = F.expr(f"shiftright(bucket, 6) % {len(bitset)}").alias("place")
    bitmask = F.expr("bit_or(shiftleft(1L, int(bucket & 63)))").alias("flags")
    nonzero_words = buckets.groupBy(word_idx).agg(bitmask).toArrow()
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["flags"].to_numpy()
    return bitset.view(np.uint8)


class _SeenHashes:
    """Bounded cache of the first phrase hashes a task sees, which tend to include frequent ones."""

    def __init__(self):
        self._hashes = np.zeros(0, np.int64)

    def new(self, hashes: np.ndarray) -> np.ndarray:
        """Return one index per distinct uncached hash, and cache those hashes up to the limit."""
        dict_encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        indices = np.empty(len(dict_encoded.dictionary), np.int64)
        indices[dict_encoded.indices.to_numpy()] = np.arange(len(hashes))
        indices = indices[
            ~np.asarray(pc.is_in(dict_encoded.dictionary, pa.array(self._hashes)))
        ]
        self._hashes = np.append(self._hashes, hashes.view(np.int64)[indices])[
            :_MAX_SEEN_HASHES
        ]
        return indices


def _generate_candidates(
    texts: DataFrame, bucket_filter: _BucketFilter, frequent_buckets: DataFrame
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` that passes the filter, with a unique ``number``.

    The empty phrase is included too. Most tasks see the same phrases, so each task deduplicates
    locally, then shuffles its phrases in arrays grouped by target partition for global
    deduplication.
    """
    filter_bc = texts.sparkSession.sparkContext.broadcast(PickleByValue(bucket_filter))
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_by_length = [_SeenHashes() for _ in filter_bc.value.bit_sets]
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            segments = _TextSegments(batch["text"])
            levels = zip(
                seen_by_length, filter_bc.value.passing(segments, batch["salt"])
            )
            for length, (seen, (starts, hashes)) in enumerate(levels, 1):
                unseen = seen.new(hashes)
                unseen = unseen[np.argsort(hashes[unseen] % num_partitions)]
                lengths = np.full(len(unseen), length)
                row_idx = segments.words.text_of(starts[unseen])
                phrases = join_by_group(
                    segments.words.spelled(concat_ranges(starts[unseen], lengths)),
                    lengths,
                    b" ",
                )
                fields = [
                    batch["lang"].take(row_idx),
                    phrases,
                    hashes[unseen].view(np.int64),
                ]
                entries = pa.StructArray.from_arrays(fields, ["lang", "phrase", "hash"])
                partition_ids, sizes = np.unique(
                    hashes[unseen] % num_partitions, return_counts=True
                )
                packed = pa.ListArray.from_arrays(
                    counts_to_offsets(sizes).astype(np.int32), entries
                )
                yield pa.record_batch(
                    {"slice": partition_ids.astype(np.int32), "pack": packed}
                )

    def unpack_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _SeenHashes()
        for batch in batches:
            langs, phrases, hashes = batch["pack"].flatten().flatten()
            buckets = filter_bc.value.buckets(hashes.to_numpy().view(np.uint64))
            entries = pa.record_batch(
                {"lang": langs, "phrase": phrases, "bucket": buckets}
            )
            yield entries.take(seen.new(hashes.to_numpy()))

    packed_schema = (
        "slice int, pack array<struct<lang: string, phrase: binary, hash: long>>"
    )
    partitioned = texts.mapInArrow(pack_phrases, packed_schema).repartitionById(
        num_partitions, "slice"
    )
    candidates = partitioned.mapInArrow(
        unpack_phrases, "lang string, phrase binary, bucket long"
    )
    return (
        semi_join(candidates, frequent_buckets, ["bucket"])
        .select("lang", F.explode(F.array("phrase", F.lit(b""))).alias("phrase"))
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )


class _CandidateTrie:
    """Trie of candidate phrases, where each path is a language followed by the phrase's words."""

    def __init__(self, candidates: pa.Table):
        self.numbers = candidates["number"].to_numpy()
        phrases = TokenizedTexts(candidates["phrase"].combine_chunks())
        words = phrases.spelled(np.arange(len(phrases))).dictionary_encode()
        languages = candidates["lang"].combine_chunks().dictionary_encode()
        self._words = words.dictionary
        self._languages = languages.dictionary
        phrase_starts = counts_to_offsets(phrases.counts)[:-1]
        paths = np.insert(
            words.indices.to_numpy(), phrase_starts, languages.indices.to_numpy()
        )
        self._trie = DoubleArrayTrie(paths, phrases.counts + 1)

    def count(self, batch: pa.RecordBatch) -> np.ndarray:
        """Count the occurrences of each candidate in the batch."""

        def to_symbols(values: pa.Array, vocab: pa.Array) -> np.ndarray:
            return pc.index_in(values, vocab).fill_null(-1).to_numpy()

        segments = _TextSegments(batch["text"])
        positions = np.arange(len(segments.words))
        remaining = segments.room
        word_ids = to_symbols(segments.words.spelled(positions), self._words)
        lang_states = self._trie.advance(
            np.full(len(batch), ROOT), to_symbols(batch["lang"], self._languages)
        )
        states = np.repeat(lang_states, segments.words.counts)
        counts = np.zeros(len(self.numbers), np.int64)
        while len(states):
            accepted = self._trie.accepts[states]
            counts += np.bincount(accepted[accepted >= 0], minlength=len(counts))
            active = np.flatnonzero((states != DEAD) & (remaining > 0))
            states = self._trie.advance(states[active], word_ids[positions[active]])
            positions = positions[active] + 1
            remaining = remaining[active] - 1
        return counts


def _count_shard(texts: DataFrame, trie: _CandidateTrie, path: str) -> None:
    """Count one shard's candidates and append their ``number`` and ``count`` to a Parquet table."""
    trie_bc = texts.sparkSession.sparkContext.broadcast(PickleByValue(trie))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trie_bc.value.numbers), np.int64)
        for batch in split_batches(batches):
            counts += trie_bc.value.count(batch)
        for start in range(0, len(counts), _BLOCK_COUNTS):
            if (block := counts[start : start + _BLOCK_COUNTS]).any():
                yield pa.record_batch({"first": [start], "counts": [block.tobytes()]})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trie_bc.value.numbers), np.int64)
        for block in (block for batch in batches for block in batch.to_pylist()):
            counts[block["first"] :][:_BLOCK_COUNTS] += np.frombuffer(
                block["counts"], np.int64
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"number": trie_bc.value.numbers[nonzero], "count": counts[nonzero]}
        )

    partial_counts = (
        texts.select("lang", "text")
        .mapInArrow(count_partition, "first long, counts binary")
        .withColumn("lot", F.expr(f"spark_partition_id() div {_TASKS_PER_SUM}"))
        .repartition("first", "lot")
        .mapInArrow(sum_blocks, "number long, count long")
    )
    partial_counts.groupBy("number").agg(F.sum("count").alias("count")).write.parquet(
        path, mode="append"
    )
    trie_bc.destroy()
