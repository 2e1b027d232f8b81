"""Lookup tables that map each id to the name in its authority's latest usable response."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.answers import extract_name_from_html, extract_name_from_json
from tidecheck.layout import union_all
from tidecheck.operators.validation import AUTHORITY_KEY
from tidecheck.sources.editions import publish
from tidecheck.sources.tables import read_table

TAXON, PERSON = "taxon", "person"


class Authority(NamedTuple):
    """An authority's response table, its id column and the SQL expression that extracts the name."""

    table: str
    id_column: str
    name: str


AUTHORITIES = {
    TAXON: Authority("taxon_pages", "tax_id", extract_name_from_html("html")),
    PERSON: Authority(
        "person_responses",
        "orcid",
        f"if(status = 200, {extract_name_from_json('body')}, NULL)",
    ),
}


def parse_responses(raw_responses: DataFrame, authority: str) -> DataFrame:
    """Parse into ``authority``, ``lookup_id``, ``fetched_at`` and ``name`` (null if unusable)."""
    _, id_column, name_expr = AUTHORITIES[authority]
    return raw_responses.select(
        F.lit(authority).alias("authority"),
        F.col(id_column).alias("lookup_id"),
        "fetched_at",
        F.expr(name_expr).alias("name"),
    )


def read_responses(
    spark: SparkSession, data_dir: str, authorities: Sequence[str] = (TAXON, PERSON)
) -> DataFrame:
    """Read and parse all stored responses from the given authorities."""
    return union_all(
        parse_responses(
            read_table(spark, data_dir, AUTHORITIES[authority].table), authority
        )
        for authority in authorities
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each id's latest ``name``, its ``named_at`` time, and the first and last fetch times.

    Ties on fetch time go to the greatest name. A later failed fetch does not clear the name.
    """
    timestamped_name = F.when(F.isnotnull("name"), F.struct("fetched_at", "name"))
    return (
        responses.groupBy(*AUTHORITY_KEY)
        .agg(
            F.max(timestamped_name).alias("latest"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            *AUTHORITY_KEY,
            "latest.name",
            F.col("latest.fetched_at").alias("named_at"),
            "first_fetched_at",
            "last_fetched_at",
        )
    )


def read_names(
    spark: SparkSession, data_dir: str, authorities: Sequence[str] = (TAXON, PERSON)
) -> DataFrame:
    """Summarize the responses for every fetched id into the lookup table that name rules use."""
    return summarize_responses(read_responses(spark, data_dir, authorities))


def taxon_names_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``names``: each taxon's name from the title of its latest usable page."""
    with publish(spark, output_dir, "taxon_names_from_pages") as edition:
        return edition.write("names", _build_lookup_table(spark, data_dir, TAXON))


def person_names_from_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``names``: each person's name from their latest usable registry record."""
    with publish(spark, output_dir, "person_names_from_responses") as edition:
        return edition.write("names", _build_lookup_table(spark, data_dir, PERSON))


def _build_lookup_table(
    spark: SparkSession, data_dir: str, authority: str
) -> DataFrame:
    resolved = read_names(spark, data_dir, [authority]).filter(F.isnotnull("name"))
    return resolved.select("lookup_id", "name", "named_at").toDF(
        AUTHORITIES[authority].id_column, "name", "fetched_at"
    )
