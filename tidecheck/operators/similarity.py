"""Fuzzy string matching and record linkage without all-pairs comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal
from tidecheck.operators.graphs import connected_components
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.sources.scratch import stage

_NUM_SEGMENTS = 6


def join_within_one_edit(
    probes: DataFrame, targets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs within a group at edit ``distance`` 0 or 1.

    Both inputs must be deduplicated, and no target may be empty. Strings one edit apart share the
    prefix and suffix around the edit, so a hash of the two serves as an equi-join key. Blocking
    runs in two passes. The first masks a sixth of the string at a time, which prunes most strings
    with only a few keys each. The second masks single characters, but only in matching segments.
    """
    start, end = (
        f"{index} * _length div {_NUM_SEGMENTS}"
        for index in ("_stretch", "(_stretch + 1)")
    )

    def with_blocking_key(
        df: DataFrame, text_col: str, prefix_len: str, suffix_start: str
    ) -> DataFrame:
        affixes = f"left({text_col}, int({prefix_len})), right({text_col}, int(_length - {suffix_start}))"
        key_expr = (
            f"xxhash64({', '.join(group_cols)}, _length, {prefix_len}, {affixes})"
        )
        return df.withColumn("_key", F.expr(key_expr))

    def explode_segment_keys(df: DataFrame, text_col: str) -> DataFrame:
        segments = df.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS _stretch"
        )
        return with_blocking_key(
            segments.filter(f"{start} < {end}"), text_col, start, end
        )

    def explode_character_keys(segments: DataFrame, text_col: str) -> DataFrame:
        positions = segments.selectExpr(
            "*", f"explode(sequence({start}, {end} - 1)) AS _at"
        )
        return with_blocking_key(positions, text_col, "_at", "(_at + 1)").drop(
            "_length", "_stretch", "_at"
        )

    target_lengths = (
        "explode(sequence(length(probe) - 1, length(probe) + 1)) AS _length"
    )
    probe_segments = explode_segment_keys(
        probes.selectExpr("*", target_lengths), "probe"
    )
    target_segments = explode_segment_keys(
        targets.selectExpr("*", "length(target) AS _length"), "target"
    )
    # Spark underestimates row counts after explode; staging the keys gives it accurate size stats.
    target_segments = stage(
        semi_join(
            target_segments, stage(probe_segments.select("_key").distinct()), ["_key"]
        )
    )
    probe_segments = semi_join(
        probe_segments, target_segments.select("_key").distinct(), ["_key"]
    )
    return (
        explode_character_keys(target_segments, "target")
        .join(
            explode_character_keys(probe_segments, "probe").hint("merge"),
            [*group_cols, "_key"],
        )
        .drop("_key")
        .distinct()
        .withColumn("distance", F.levenshtein("probe", "target", 1))
        .filter(F.col("distance") >= 0)
    )


def _with_signatures(
    df: DataFrame, match_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    # The concatenation is null if any column is null, so incomplete keys never match.
    signatures = (
        literal(name)
        + ", "
        + " || char(0) || ".join(f"string({column})" for column in columns)
        for name, columns in match_keys.items()
    )
    explode_expr = f"explode(map({', '.join(signatures)})) AS (matched_on, _signature)"
    return df.selectExpr("*", explode_expr).filter("_signature IS NOT NULL")


def link_by_match_keys(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    match_keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Link rows within a group that have equal, non-null values in all columns of a match key.

    Returns ``group_cols``, ``id_col``, ``matched_on`` (the match key's name) and ``linked_to`` (the
    smallest id among the matching rows). That row also links to itself, so n matching rows produce
    n links rather than one per pair.
    """
    signatures = _with_signatures(df, match_keys)
    join_key = [*group_cols, "matched_on", "_signature"]
    shared_signatures = (
        signatures.groupBy(*join_key)
        .agg(F.min(id_col).alias("linked_to"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    return join_lookup(signatures, shared_signatures, join_key, "inner").select(
        *group_cols, id_col, "matched_on", "linked_to"
    )


def cluster_with_label_constraint(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    match_keys: Mapping[str, Sequence[str]],
    label_col: str,
    fallback_col: str,
) -> DataFrame:
    """Find the connected components of ``link_by_match_keys`` without linking different labels.

    Rows with a null ``label_col`` could bridge any two labels, so they are first clustered among
    themselves, within equal ``fallback_col`` values. Such a cluster inherits a label if all the
    labelled rows it matches agree on it, and otherwise uses its fallback. Rows are then linked
    only within the same label.

    Returns each row that is linked to another: its row key, ``group`` (the smallest id in its
    cluster) and ``matched_on`` (the names of the match keys that linked it).
    """
    row_key = [*group_cols, id_col]
    signature_key = [*group_cols, "matched_on", "_signature"]

    def assign_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
        endpoints = (
            F.struct(*group_cols, F.col(name).alias(id_col))
            for name in (id_col, "linked_to")
        )
        components = connected_components(links.select(*endpoints).toDF("one", "other"))
        clusters = components.selectExpr("node.*", f"root.{id_col} AS group")
        joined = members.join(clusters, row_key, "left")
        return joined.withColumn("group", F.coalesce("group", id_col))

    unlabelled = df.filter(F.isnull(label_col))
    unlabelled_links = link_by_match_keys(
        unlabelled, [*group_cols, fallback_col], id_col, match_keys
    )
    unlabelled_clusters = stage(assign_clusters(unlabelled, unlabelled_links))
    candidate_labels = (
        _with_signatures(df.dropna(subset=label_col), match_keys)
        .groupBy(*signature_key)
        .agg(F.min(label_col).alias("_least"), F.max(label_col).alias("_greatest"))
    )
    cluster_labels = (
        join_lookup(
            _with_signatures(unlabelled_clusters, match_keys),
            candidate_labels,
            signature_key,
            "inner",
        )
        .groupBy(*group_cols, "group")
        .agg(
            F.when(F.min("_least") == F.max("_greatest"), F.min("_least")).alias(
                "_taken"
            )
        )
    )
    row_labels = join_lookup(
        unlabelled_clusters, cluster_labels, [*group_cols, "group"], "inner"
    ).select(*row_key, "_taken")
    with_inherited_labels = df.join(row_labels, row_key, "left")
    labelled = stage(
        with_inherited_labels.withColumn(
            label_col, F.coalesce(label_col, "_taken", fallback_col)
        )
    )

    links = stage(
        link_by_match_keys(labelled, [*group_cols, label_col], id_col, match_keys)
    )
    matched_on = F.array_join(F.sort_array(F.collect_set("matched_on")), "; ").alias(
        "matched_on"
    )
    return assign_clusters(links.groupBy(*row_key).agg(matched_on), links)
