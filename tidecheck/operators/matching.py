"""Probabilistic record linkage for rows that were entered inconsistently.

Rows are compared only within *blocks* that share a blocking key. Each field comparison adds the
weight of its agreement level to the pair's score, as in Fellegi and Sunter, "A Theory for Record
Linkage" (1969). The best-scoring pair is a match if its score reaches a threshold.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import union_all
from tidecheck.operators.joins import join_lookup, disable_broadcast, anti_join
from tidecheck.sources.scratch import stage

ComparisonLevels = Mapping[str, float]
"""SQL conditions over the ``probe`` and ``target`` structs, mapped to match weights in bits.

The first true condition applies. If none is true (e.g. one side lacks the field), the weight is 0.
"""


def blocked_pairs(
    probes: DataFrame,
    targets: DataFrame,
    split_columns: Sequence[str],
    max_block_size: int = 32,
) -> DataFrame:
    """Pair each ``probe`` with each ``target`` that shares one of its ``keys``, an integer array.

    A block with more than ``max_block_size`` targets is *oversized*. It is split by each of
    ``split_columns``, and sub-blocks that are still oversized are split by each later column, as in
    McNeill, Kardes and Borthwick, "Dynamic Record Blocking" (2012). A pair is therefore found
    whenever the columns it agrees on (null-safe) select at most ``max_block_size`` targets, even if
    other columns differ. If they select more, the smallest target, ordered by its columns,
    represents the block.

    This bounds the pairs per probe even if a third of the rows share a placeholder value. The bound
    doubles with each split column, so use only a few. The result may contain duplicate pairs.
    """
    hashes = F.array(*(F.xxhash64(column) for column in split_columns)).cast(
        "array<bigint>"
    )

    def explode_blocking_keys(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*df.drop("keys").columns).alias(side),
            hashes.alias("hashes"),
            F.lit(-1).alias("split_by"),
            F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"),
        )

    def split_blocks(df: DataFrame, oversized: DataFrame) -> DataFrame:
        next_split_index = F.explode(
            F.filter("varying", lambda index: index > F.col("split_by"))
        )
        return stage(
            join_lookup(df, oversized, ["key"], "inner")
            .withColumn("split_by", next_split_index)
            .withColumn(
                "key", F.xxhash64("key", "split_by", F.get("hashes", "split_by"))
            )
            .select(*df.columns)
        )

    # Splitting on a column that is constant within a block would only reproduce the block.
    hash_cols = (F.col("hashes")[index] for index in range(len(split_columns)))
    index_exprs = (
        F.when(F.min(col) != F.max(col), index) for index, col in enumerate(hash_cols)
    )
    varying_indices = F.array_compact(F.array(*index_exprs).cast("array<int>")).alias(
        "varying"
    )

    probes, targets, pairs = (
        explode_blocking_keys(probes, "probe"),
        explode_blocking_keys(targets, "target"),
        [],
    )
    while True:
        blocks = targets.groupBy("key").agg(F.count("*").alias("size"), varying_indices)
        oversized = stage(blocks.filter(F.col("size") > max_block_size))
        if oversized.isEmpty():
            pairs.append(
                probes.join(disable_broadcast(targets.select("key", "target")), "key")
            )
            return union_all(pairs).select("probe", "target")
        oversized_groups = join_lookup(targets, oversized, ["key"], "inner").groupBy(
            "key"
        )
        small_block_targets = anti_join(targets, oversized, ["key"]).select(
            "key", "target"
        )
        candidates = small_block_targets.unionByName(
            oversized_groups.agg(F.min("target").alias("target"))
        )
        steps = partial(stage, candidates), *(
            partial(split_blocks, df, oversized) for df in (probes, targets)
        )
        candidates, *sub_blocks = run_concurrently(probes.sparkSession, *steps)
        pairs.append(probes.join(disable_broadcast(candidates), "key"))
        probes, targets = sub_blocks


def find_best_matches(
    pairs: DataFrame,
    comparisons: Mapping[str, ComparisonLevels],
    threshold: float,
    probe_key: Sequence[str],
    target_id: str,
    identity_column: str,
) -> DataFrame:
    """Return the best match for each probe whose top ``score`` reaches the threshold.

    Ties go to the smallest ``target_id``. ``is_ambiguous`` is true if the tied targets differ in
    ``identity_column``.
    """
    weight_exprs = (
        f"CASE {' '.join(f'WHEN {condition} THEN {weight}D' for condition, weight in levels.items())} ELSE 0 END"
        for levels in comparisons.values()
    )
    score = F.col("score")
    identity = F.col(f"target.{identity_column}")
    min_identity = F.min(F.struct((-score).alias("score"), identity.alias("name")))[
        "name"
    ]
    max_identity = F.max(F.struct(score, identity.alias("name")))["name"]
    best_match = F.min(
        F.struct((-score).alias("score"), F.col(f"target.{target_id}").alias("id"))
    )
    return (
        pairs.withColumn("score", F.expr(" + ".join(weight_exprs)))
        .groupBy(*(F.col(f"probe.{column}").alias(column) for column in probe_key))
        .agg(
            F.max(score).alias("score"),
            best_match["id"].alias("target_id"),
            (~min_identity.eqNullSafe(max_identity)).alias("is_ambiguous"),
        )
        .filter(score >= threshold)
    )
