"""Identity resolution for people: redirected ids, ids that share a name, and names without an id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import SHEET_ROW_KEY
from tidecheck.operators.graphs import connected_components, resolve_pointers
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.validation import (
    extract_name_entries,
    extract_complete_name_entries,
)
from tidecheck.plans.authorities.keys import PERSON_PAIRS, read_name_pairs
from tidecheck.plans.authorities.names import PERSON, read_names
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_table

_MOVED_PERMANENTLY = 301


def follow_registry_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected id to the person's current registry record, if there is one."""
    redirects = (
        read_table(spark, data_dir, "person_responses")
        .filter((F.col("status") == _MOVED_PERMANENTLY) & (F.col("moved_to") != ""))
        .select(
            F.col("orcid").alias("node"),
            F.col("moved_to").alias("target"),
            "fetched_at",
        )
    )
    latest_redirects = max_row_per_key(
        redirects, ["node"], ["fetched_at", "target"]
    ).drop("fetched_at")
    names = read_names(spark, data_dir, [PERSON]).select(
        F.col("lookup_id").alias("final"), "name"
    )
    outcome = (
        F.when(F.isnull("final"), "loop")
        .when(F.isnull("name"), "dead end")
        .otherwise("resolved")
    )
    return join_lookup(resolve_pointers(latest_redirects), names, ["final"]).select(
        F.col("node").alias("orcid"),
        outcome.alias("outcome"),
        F.col("final").alias("final_orcid"),
        "hops",
        "name",
    )


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that share names, transitively, so that all ids involved in a mix-up appear together.

    Each id is linked only to the smallest id for each of its names, so a very common name adds one
    edge per id rather than one per pair.
    """
    entries = extract_complete_name_entries(
        read_name_pairs(spark, data_dir, PERSON_PAIRS), PERSON_PAIRS
    )
    id_name_pairs = checkpoint(
        entries.select(F.col("lookup_id").alias("node"), "entered_name").distinct()
    )
    min_ids = id_name_pairs.groupBy("entered_name").agg(F.min("node").alias("first_id"))
    edges = join_lookup(id_name_pairs, min_ids, ["entered_name"], "inner").select(
        "node", "first_id"
    )

    # Count each name only at its smallest id to avoid double counting within a group.
    name_counts = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("first_id")).alias("names")
    )
    members = name_counts.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("orcid"),
        F.coalesce("root", "node").alias("group_id"),
        "names",
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("group_ids"), F.sum("names").alias("group_names")
    )
    return join_lookup(members, group_counts, ["group_id"], "inner").drop("names")


def suggest_missing_orcids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ORCID for each name entered without one, if exactly one record has that name."""
    entries = extract_name_entries(
        read_name_pairs(spark, data_dir, PERSON_PAIRS), PERSON_PAIRS
    )
    entries_without_id = entries.filter(
        F.isnull("lookup_id") & F.isnotnull("entered_name")
    )
    candidates_by_name = (
        read_names(spark, data_dir, [PERSON])
        .groupBy(F.col("name").alias("entered_name"))
        .agg(F.count("*").alias("candidates"), F.min("lookup_id").alias("only_id"))
    )
    return join_lookup(entries_without_id, candidates_by_name, ["entered_name"]).select(
        *SHEET_ROW_KEY,
        F.lit([pair.id_column for pair in PERSON_PAIRS])[F.col("pair_no")].alias(
            "column_name"
        ),
        F.col("entered_name").alias("person_name"),
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only_id")).alias("repair"),
    )
