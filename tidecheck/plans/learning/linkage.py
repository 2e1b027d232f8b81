"""Entity resolution for rows that describe the same physical sample but were typed differently.

Samples from the same sampling event agree in nearly every cell, so overall similarity would link
the wrong rows. Instead, rows are linked when their features (see ``extract_sample_features``) agree
on every column of at least one match key.

The day is part of a sample's identity. Rows with different ``sure_day`` values never share a
cluster, not even transitively through a row whose day is uncertain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import ROW_KEY, SITE_HABITAT_KEY
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.similarity import cluster_with_label_constraint
from tidecheck.plans.learning.sample_facts import (
    SOURCE_COLUMNS,
    extract_sample_features,
)
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_rows

# Samples from one event differ only in "part" (fraction and replicate), so every key includes it.
# Keys without the id require a "sure_part": one that the id does not contradict.
MATCH_KEYS = {
    "id and day": ("part", "label", "day"),
    "id, depth and person": ("part", "label", "depth", "person"),
    "day and time": ("sure_part", "day", "time"),
    "day, depth and person": ("sure_part", "day", "depth", "person"),
    "storage, depth and person": ("sure_part", "stored", "depth", "person"),
}


def cluster_samples(features: DataFrame) -> DataFrame:
    """Return the row key, ``first_row_no`` and ``matched_on`` of each row linked to another."""
    clusters = cluster_with_label_constraint(
        features, SITE_HABITAT_KEY, "row_no", MATCH_KEYS, "sure_day", "day"
    )
    return clusters.withColumnRenamed("group", "first_row_no")


def link_samples(rows: DataFrame) -> DataFrame:
    """Return every raw sampling row that describes the same sample as another row of its sheet.

    ``first_row_no`` identifies the cluster, ``entries`` is its size and ``matched_on`` lists the
    match keys that linked this row. Links are transitive, over chains of any length.
    """
    features = stage(extract_sample_features(rows))
    members = cluster_samples(features)
    cluster_key = [*SITE_HABITAT_KEY, "first_row_no"]
    cluster_sizes = members.groupBy(*cluster_key).agg(F.count("*").alias("entries"))
    return (
        join_lookup(members, cluster_sizes, cluster_key, "inner")
        .join(features, list(ROW_KEY))
        .select(*ROW_KEY, "source_mat_id", "first_row_no", "entries", "matched_on")
    )


def link_reentered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of sampling rows that describe one sample, one row per member."""
    return link_samples(
        read_rows(spark, data_dir, "sampling", SOURCE_COLUMNS, spread=True)
    )
