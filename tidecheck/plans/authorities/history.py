"""Change history of official names, and point-in-time checks of entered names against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import ROW_KEY
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.ordering import join_as_of, with_nearest_non_null
from tidecheck.operators.validation import AUTHORITY_KEY
from tidecheck.plans.authorities.keys import TAXON_PAIR, read_name_pairs
from tidecheck.plans.authorities.names import TAXON, read_responses
from tidecheck.sources.scratch import checkpoint


def _build_name_history(responses: DataFrame) -> DataFrame:
    """Deduplicate usable responses by id and fetch time, keeping the greatest name."""
    names = responses.groupBy(*AUTHORITY_KEY, "fetched_at").agg(
        F.max("name").alias("name")
    )
    return checkpoint(names.filter(F.isnotnull("name")))


def authority_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of taxon and person names; current rows have null ``valid_to``."""
    names = _build_name_history(read_responses(spark, data_dir))
    changes = (
        with_nearest_non_null(
            names, AUTHORITY_KEY, ["fetched_at"], F.col("name"), "name_before"
        )
        .filter(~F.equal_null("name", "name_before"))
        .withColumnRenamed("fetched_at", "valid_from")
    )
    periods = with_nearest_non_null(
        changes,
        AUTHORITY_KEY,
        ["valid_from"],
        F.col("valid_from"),
        "valid_to",
        following=True,
    )
    return periods.select(*AUTHORITY_KEY, "valid_from", "valid_to", "name")


def explain_taxon_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each taxon name that differs from the current one was correct when received."""
    versions = _build_name_history(read_responses(spark, data_dir, [TAXON])).select(
        F.col("lookup_id").alias("tax_id"),
        F.col("fetched_at").alias("received_at"),
        F.col("name").alias("name_when_received"),
    )
    entered_name = F.col("scientific_name")
    as_of_name = F.col("name_when_received")
    current_names = versions.groupBy("tax_id").agg(
        F.max_by(as_of_name, "received_at").alias("current_name")
    )
    samples = read_name_pairs(spark, data_dir, [TAXON_PAIR])["sampling"]
    mismatches = checkpoint(
        join_lookup(samples, current_names, ["tax_id"], "inner").filter(
            entered_name != F.col("current_name")
        )
    )
    verdict = (
        F.when(as_of_name.isNull(), "unknown then")
        .when(as_of_name == entered_name, "renamed since")
        .otherwise("wrong then")
    )
    joined = join_as_of(
        mismatches, versions, ["tax_id"], "received_at", "name_when_received"
    )
    return joined.select(
        *ROW_KEY,
        "tax_id",
        entered_name,
        "current_name",
        as_of_name,
        verdict.alias("verdict")
    )
