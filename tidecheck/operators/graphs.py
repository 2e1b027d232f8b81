"""Pointer jumping and connected components in a logarithmic number of iterations.

Each iteration uses only aggregations and many-to-one joins, so a high-degree node's neighbors are
never collected in one task. Each ends with a reliable checkpoint, which truncates the lineage and
limits recomputation after executor loss. Both algorithms run to convergence, with no iteration cap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.operators.joins import join_lookup
from tidecheck.sources.scratch import checkpoint


def _checkpoint_and_check_any(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and return it along with whether any row matches ``condition``."""
    checkpointed = checkpoint(df)
    return checkpointed, not checkpointed.filter(condition).isEmpty()


def resolve_pointers(pointers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Follow each ``node``'s single ``target`` pointer to a terminal node, which has no pointer.

    Adds the terminal node as ``final`` and the path length as ``hops``; both are null if the path
    enters a cycle. Pointers only connect rows with equal values in the ``within`` columns.

    Each iteration doubles the distance covered. If an iteration resolves no new path, none is left
    to resolve, because a longer path would pass through a node whose own path was just resolved.
    """
    is_resolved = F.col("_ended")
    has_next = F.col("_step").isNotNull()
    paths = checkpoint(
        pointers.withColumns(
            {
                "final": F.col("target"),
                "hops": F.lit(1).cast("bigint"),
                "_ended": F.lit(False),
            }
        )
    )
    made_progress = True
    while made_progress:
        next_steps = paths.selectExpr(
            *within, "node AS final", "struct(final, hops, _ended) AS _step"
        )
        reaches_terminal = ~has_next | F.col("_step._ended")
        extended_paths = join_lookup(paths, next_steps, [*within, "final"]).select(
            *pointers.columns,
            F.coalesce("_step.final", "final").alias("final"),
            (F.col("hops") + F.zeroifnull("_step.hops")).alias("hops"),
            reaches_terminal.alias("_ended"),
            (reaches_terminal & ~is_resolved).alias("_just_ended"),
        )
        paths, made_progress = _checkpoint_and_check_any(
            extended_paths, F.col("_just_ended")
        )
    return paths.select(
        *pointers.columns,
        F.when(is_resolved, F.col("final")).alias("final"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    ``edges`` has two columns of the same orderable type. Roots and isolated nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), neither of which increases the number of edges.
    """
    src, dst = edges.columns
    node, root = F.col("node"), F.col("root")
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links, changed = _checkpoint_and_check_any(
        links.filter(node != root).distinct(), F.lit(True)
    )
    while changed:
        links, changed = _checkpoint_and_check_any(
            _small_star(_large_star(links)), F.col("moved")
        )
    return links.select(node, root)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest lower neighbor, if any."""
    min_neighbors = edges.groupBy(F.col("node").alias("_end")).agg(
        F.min("root").alias("_lower")
    )
    return join_lookup(
        edges, min_neighbors.withColumnRenamed("_end", "root"), ["root"]
    ).select(
        "node",
        F.coalesce("_lower", "root").alias("root"),
        F.isnotnull("_lower").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("_least"))
    is_min_neighbor = F.col("root") == F.col("_least")
    return (
        join_lookup(edges, min_neighbors, ["node"], "inner")
        .select(
            F.when(is_min_neighbor, F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("_least").alias("root"),
            (F.col("moved") | ~is_min_neighbor).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
