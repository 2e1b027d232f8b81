"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Hash each set's shingles into more groups than the maximum number of differences from a similar
   set, so that two similar sets must have identical groups. Each set keeps just enough of its
   rarest groups to preserve this guarantee (prefix filtering). Boilerplate falls into the most
   frequent groups, so it generates no candidates.
3. Assign sets that kept the same group to a *cell*, keyed by the smallest id that has the group.
   Near-duplicates therefore share only a few cells, however many groups they have in common.
4. Split each cell into *tiles* of bounded size. Each task builds an R-tree over a tile's count
   vectors, prunes pairs by their overlap bounds, and verifies the rest (``count_tree``).
5. Compare the tiles of each cell with each other. For connected components, this is needed only for
   documents that step 4 did not connect to the cell's hub, its most typical document.

No step uses sampling, caps or approximation. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecheck.functions.quoting import quoted
from tidecheck.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    ngram_hashes,
    mix64,
    counts_to_group_ids,
    apply_arrow_udf,
    concat_ranges,
)
from tidecheck.llm.columns import text_hash, unique_column_name, with_struct_fields
from tidecheck.llm.count_tree import find_verified_links
from tidecheck.llm.sieve import drop_singletons, compute_marked_fingerprints
from tidecheck.operators.graphs import connected_components
from tidecheck.operators.joins import join_lookup
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

# The low bits of a group's signature encode its level.
_LEVEL_MASK = 63
# Fixed overhead per document, in shingles, which bounds the number of documents in a tile.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of ``width``-word shingles.

    Documents match if their similarity is at least ``threshold``. A text shorter than ``width``
    words forms a single shingle. Words are split on ASCII whitespace, and only ASCII letters are
    lowercased. ``tile_shingles`` controls the work per task and does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``representative`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``representative`` is the
    smallest id with an identical shingle set. Documents without words never match. Rows with a null
    id are excluded. Rows that share an id count as one document; if their texts differ, the text
    with the highest hash is used.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        members = _assign_representatives(docs, similarity, workspace)
        cells = _cells(docs, members, similarity, workspace)
        components = connected_components(
            _join_tiles(_assign_tiles(cells), similarity, spanning=True)
        )
        tile_pairs = _build_tile_pairs(
            _flag_unmerged_docs(cells, components), similarity
        )
        cross_tile_edges = workspace.stage(
            _join_tiles(tile_pairs, similarity, spanning=True)
        )
        if not cross_tile_edges.isEmpty():
            components = connected_components(components.union(cross_tile_edges))
    return join_lookup(
        members, components.toDF("representative", "root"), ["representative"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative").alias("component_id"),
        "representative",
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (``doc_id`` < ``other_id``) and the membership.

    The membership table holds each document's ``n_shingles`` and ``representative``. The number of
    pairs is quadratic in the size of a near-duplicate group; ``near_duplicate_groups`` avoids
    enumerating them.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        members = _assign_representatives(docs, similarity, workspace)
        cells = _cells(docs, members, similarity, workspace)
        unmerged = cells.withColumns(
            {"label": F.col("doc_id"), "is_stray": F.lit(True)}
        )
        pairs = _join_tiles(
            _build_tile_pairs(unmerged, similarity), similarity, spanning=False
        )
        return stage(pairs.distinct()), members.drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    original_docs: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each near-duplicate group.

    ``original_docs`` optionally holds the ``doc_id`` and pre-edit ``text`` of some documents. These
    also match if their original texts do, since an edit can hide that a document is a duplicate.

    Documents without words never match, and all rows with a null id are kept. Rows that share an id
    count as one document. Among them, the row with the highest text hash is kept, with ties broken
    by the highest hash of the other columns.
    """
    groups = near_duplicate_groups(docs, similarity).select("doc_id", "component_id")
    keep_ids = groups.filter("doc_id = component_id").select("doc_id")
    if original_docs is not None:
        with Workspace(docs.sparkSession) as workspace, eager_shuffle_cleanup(
            docs.sparkSession
        ):
            original_groups = near_duplicate_groups(
                workspace.stage(original_docs), similarity
            )
        duplicates = connected_components(
            groups.union(original_groups.select(*groups.columns))
        )
        keep_ids = keep_ids.join(
            duplicates.selectExpr("node AS doc_id"), "doc_id", "left_anti"
        )
    rank_col = unique_column_name(docs, "rank")
    tiebreaker = F.xxhash64(
        F.to_json(F.struct(*map(quoted, docs.drop("text").columns)))
    )
    id_window = Window.partitionBy("doc_id").orderBy(
        text_hash().desc(), tiebreaker.desc()
    )
    ranked = docs.join(keep_ids, "doc_id", "left_semi").withColumn(
        rank_col, F.row_number().over(id_window)
    )
    return docs.filter("doc_id IS NULL").unionByName(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words) + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = ngram_hashes(padded, width)[concat_ranges(starts, counts)]
    text_ids = counts_to_group_ids(counts)
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def _sum_hashes_by_group(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of hashes, modulo 2**64."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(prefix_sums[counts_to_offsets(counts)])


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    )


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the ``text_hash``, ``n_shingles`` and ``representative`` of each ``doc_id``."""

    def compute_digests(texts: pa.Array) -> dict:
        shingles, sizes = compute_shingle_sets(texts, similarity.width)
        digest, checksum = (
            _sum_hashes_by_group(hashes, sizes).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        )
        return {"n_shingles": sizes, "digest": digest, "check": checksum}

    set_key = ["n_shingles", "digest", "check"]
    digest_struct = apply_arrow_udf(
        compute_digests, "n_shingles long, digest long, check long", "text"
    )
    sets = workspace.stage(
        with_struct_fields(_select_texts(docs), digest_struct)
        .groupBy("doc_id")
        .agg(
            *(
                F.max_by(name, "text_hash").alias(name)
                for name in ["text_hash", *set_key]
            )
        )
    )
    min_ids = sets.groupBy(*set_key).agg(F.min("doc_id").alias("first"))
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    members = join_lookup(sets, min_ids, set_key).withColumn(
        "representative", representative
    )
    return stage(members.select("doc_id", "text_hash", "n_shingles", "representative"))


def _max_differences(scale):
    """Return the number of differences allowed at a level, where ``scale`` is 2**level.

    A pair is matched at the lowest level that allows enough differences for its smaller set.
    """
    return 4 * scale


def _num_groups(scale):
    """Return a level's group count. The surplus over its differences lets frequent ones be pruned."""
    return 5 * scale + 8


def _compute_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return group signatures and their text indices, for every level where a text could match."""
    shingles, sizes = compute_shingle_sets(texts, similarity.width)
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def get_level(size: np.ndarray) -> np.ndarray:
        limits = _max_differences(1 << np.arange(48))
        return np.searchsorted(limits, size * (denominator - numerator) // numerator)

    min_levels = get_level(-(-sizes * numerator // denominator))
    level_counts = get_level(sizes) - min_levels + 1
    text_ids = counts_to_group_ids(level_counts)
    levels = concat_ranges(min_levels, level_counts)
    num_groups = _num_groups(1 << levels)
    counts = sizes[text_ids]
    tokens = shingles[concat_ranges(counts_to_offsets(sizes)[text_ids], counts)]
    # Groups are hash ranges, so each group is contiguous within a sorted set.
    group_ids = ((tokens >> 33).view(np.int64) * np.repeat(num_groups, counts)) >> 31
    group_ids += np.repeat(counts_to_offsets(num_groups)[:-1], counts)
    group_hashes = _sum_hashes_by_group(
        tokens, np.bincount(group_ids, minlength=num_groups.sum())
    )
    keys = (group_hashes + mix64(concat_ranges(1, num_groups))).view(
        np.int64
    ) & ~_LEVEL_MASK
    return keys | np.repeat(levels, num_groups), np.repeat(text_ids, num_groups)


def _find_shared_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``key`` and ``doc_id`` of every group that occurs in at least two documents."""

    def compute_keys(batch: pa.RecordBatch) -> dict:
        keys, text_ids = _compute_signatures(batch["text"], similarity)
        return {"key": keys, "doc_id": batch["doc_id"].to_numpy()[text_ids]}

    return drop_singletons(
        compute_marked_fingerprints(texts, compute_keys, "key long, doc_id long")
    )


def _select_rarest_groups(
    shared_groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop each set's most frequent groups, keeping more groups than its allowed differences.

    Two similar sets are both guaranteed to keep the rarest group they have in common.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    group_stats = shared_groups.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("cell")
    )
    scale = F.expr(f"shiftleft(1L, int(key & {_LEVEL_MASK}))")
    max_differences = F.least(
        F.expr(f"n_shingles * {denominator - numerator} div {numerator}"),
        _max_differences(scale),
    )
    frequency_window = Window.partitionBy("doc_id", scale).orderBy(
        F.desc("holders"), F.desc("key")
    )
    return (
        join_lookup(shared_groups, group_stats, ["key"], "inner")
        .join(sets, "doc_id")
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") >= _num_groups(scale) - max_differences)
    )


def _count_tiles(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate for the number of tiles needed by documents matching ``condition``."""
    weight = F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT))
    return F.least(F.ceil(weight / similarity.tile_shingles), F.count_if(condition))


def _cells(
    docs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return a row per ``cell`` and document, with its text and the cell's ``tiles`` and ``hub``.

    The hub is the document that has the most in common with the others in the cell.
    """
    doc_key = ["doc_id", "text_hash"]
    sets = members.filter("doc_id = representative AND n_shingles > 0").drop(
        "representative"
    )
    distinct_texts = _select_texts(docs).join(sets, doc_key, "left_semi")
    shared_groups = workspace.stage(_find_shared_groups(distinct_texts, similarity))
    assignments = workspace.stage(
        _select_rarest_groups(shared_groups, sets, similarity)
        .groupBy(*doc_key, "n_shingles", "cell")
        .agg(F.sum("holders").alias("in_common"))
    )
    cells = assignments.groupBy("cell").agg(
        F.count("*").alias("documents"),
        _count_tiles(F.lit(True), similarity).alias("tiles"),
        F.max_by("doc_id", F.struct("in_common", "doc_id")).alias("hub"),
    )
    cells_by_doc = (
        join_lookup(assignments, cells.filter("documents > 1"), ["cell"], "inner")
        .groupBy(*doc_key, "n_shingles")
        .agg(F.collect_list(F.struct("cell", "tiles", "hub")).alias("cells"))
    )
    with_text = workspace.stage(
        _select_texts(docs).join(cells_by_doc, doc_key).dropDuplicates(doc_key)
    )
    return with_text.select("doc_id", "n_shingles", "text", F.inline("cells"))


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles, replicating the hub to every tile to connect them."""
    num_tiles = F.col("tiles")
    tile_ids = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), num_tiles - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("cell", "doc_id"), num_tiles)))
    return cells.withColumns({"task": F.explode(tile_ids), "label": F.col("doc_id")})


def _flag_unmerged_docs(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Return multi-tile cells with a component ``label``, flagging those unlike the hub's label."""
    labelled = join_lookup(
        cells.filter("tiles > 1"), components.toDF("doc_id", "root"), ["doc_id"]
    )
    labelled = join_lookup(labelled, components.toDF("hub", "hub_root"), ["hub"])
    label = F.coalesce("root", "doc_id")
    is_unmerged = label != F.coalesce("hub_root", "hub")
    return labelled.withColumns({"label": label, "is_stray": is_unmerged})


def _build_tile_pairs(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Tile unmerged and merged documents separately and pair each unmerged tile with all others."""
    is_unmerged = F.col("is_stray")
    tile_counts = cells.groupBy("cell").agg(
        _count_tiles(is_unmerged, similarity).alias("strays"),
        _count_tiles(~is_unmerged, similarity).alias("others"),
    )
    unmerged_tiles, merged_tiles, tile, partner = map(
        F.col, ["strays", "others", "tile", "partner"]
    )
    id_hash = F.xxhash64("doc_id")
    tile_id = F.when(is_unmerged, F.pmod(id_hash, unmerged_tiles)).otherwise(
        unmerged_tiles + F.pmod(id_hash, merged_tiles)
    )
    num_partners = F.when(is_unmerged, unmerged_tiles + merged_tiles).otherwise(
        unmerged_tiles
    )
    return (
        join_lookup(cells, tile_counts.filter(unmerged_tiles > 0), ["cell"], "inner")
        .withColumn("tile", tile_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .filter((partner != tile) | (unmerged_tiles + merged_tiles == 1))
        .withColumn(
            "task",
            F.least(tile, partner) * (unmerged_tiles + merged_tiles)
            + F.greatest(tile, partner),
        )
    )


def _join_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Find similar document pairs with different labels within each ``cell`` and ``task``."""

    def find_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        shingles, sizes = compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.width
        )
        labels = tile["label"].to_numpy()
        min_ids, max_ids = [ids[:0]], [ids[:0]]
        for index, matches in find_verified_links(
            shingles, sizes, labels, similarity.ratio, spanning
        ):
            min_ids.append(np.minimum(ids[index], ids[matches]))
            max_ids.append(np.maximum(ids[index], ids[matches]))
        return pa.table(
            {"doc_id": np.concatenate(min_ids), "other_id": np.concatenate(max_ids)}
        )

    tasks = tiles.select("cell", "task", "doc_id", "label", "text").groupBy(
        "cell", "task"
    )
    return tasks.applyInArrow(find_pairs, "doc_id long, other_id long")
