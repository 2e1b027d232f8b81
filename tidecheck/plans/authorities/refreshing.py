"""Backfill the lookup tables from recorded responses and revalidate with the new names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.datatypes import to_date_literal
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.reporting import annotate
from tidecheck.operators.validation import AUTHORITY_KEY, extract_complete_name_entries
from tidecheck.plans.authorities.fetching import (
    get_response_store,
    get_responses_folder,
    read_known_names,
)
from tidecheck.plans.authorities.keys import (
    ALL_PAIRS,
    distinct_lookup_keys,
    read_name_pairs,
    find_unresolved_keys,
)
from tidecheck.plans.authorities.names import (
    AUTHORITIES,
    PERSON,
    TAXON,
    read_responses,
    summarize_responses,
)
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.validation.rulebook import DEFAULT_ID_PREFIX, logsheet_rules
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_table

# Expressions that map each authority's table to the response store's columns.
_RESPONSE_PROJECTIONS = {
    TAXON: ("int(NULL) AS status", "html AS body", "string(NULL) AS moved_to"),
    PERSON: ("status", "body", "moved_to"),
}


def _read_recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the authority tables, projected to the response store's schema."""
    taxa, people = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{authority}' AS authority",
            f"{id_column} AS lookup_id",
            "fetched_at",
            *_RESPONSE_PROJECTIONS[authority],
            "string(NULL) AS error",
            f"{name_expr} AS name",
        )
        for authority, (table, id_column, name_expr) in AUTHORITIES.items()
    )
    return taxa.union(people)


def refresh_names_and_revalidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-01-01",
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Look up unresolved ids in recorded responses, upsert the matches and revalidate all sites.

    Responses from before the ``cutoff`` date are treated as already stored, and an id's latest one
    on or after it is replayed as the authority's response. Redirects are stored but not followed.
    Publishes all ``findings`` and the ``unresolved_ids``, and returns one row per requested id.
    """
    key_cols = list(AUTHORITY_KEY)
    is_stored = F.expr(f"fetched_at < {to_date_literal(cutoff)}")
    stored_responses = stage(read_responses(spark, data_dir).filter(is_stored))
    requested_keys = stage(
        find_unresolved_keys(
            distinct_lookup_keys(spark, data_dir), summarize_responses(stored_responses)
        )
    )
    new_responses = semi_join(
        _read_recorded_responses(spark, data_dir).filter(~is_stored),
        requested_keys,
        key_cols,
    )
    order_cols = ["fetched_at", "name", "status", "moved_to", "body"]
    latest_responses = stage(max_row_per_key(new_responses, key_cols, order_cols))
    folder = get_responses_folder(spark, output_dir)
    get_response_store(folder).merge(latest_responses)

    names = stage(read_known_names(folder, stored_responses))
    standards = Standards(
        read_schemas(spark, data_dir), logsheet_rules(id_prefix), names
    )
    findings = annotate(
        standards.check(read_cleaned_sheets(spark, data_dir)), standards.schemas
    )
    with publish(spark, output_dir, "refresh_names_and_revalidate") as edition:
        run_concurrently(
            spark,
            lambda: edition.write("findings", findings),
            lambda: edition.write(
                "unresolved_ids",
                find_unresolved_keys(requested_keys[[*key_cols, "uses"]], names),
            ),
        )

    entries = extract_complete_name_entries(
        read_name_pairs(spark, data_dir, ALL_PAIRS), ALL_PAIRS
    )
    mismatches = join_lookup(
        entries, latest_responses[[*key_cols, "name"]], key_cols, "inner"
    ).filter("entered_name != name")
    outcome = F.when(F.isnull("fetched_at"), "no answer").when(
        F.isnull("name"), "unusable"
    )
    return (
        requested_keys.join(latest_responses, key_cols, "left")
        .join(mismatches.groupBy(key_cols).count(), key_cols, "left")
        .select(
            *key_cols,
            "uses",
            outcome.otherwise("named").alias("outcome"),
            "fetched_at",
            "name",
            F.zeroifnull("count").alias("new_findings"),
        )
    )
