"""Fetch names missing from the lookup tables by querying the authorities."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.answers import extract_name_from_html, extract_name_from_json
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.validation import AUTHORITY_KEY
from tidecheck.plans.authorities.keys import distinct_lookup_keys, find_unresolved_keys
from tidecheck.plans.authorities.names import TAXON, read_responses, summarize_responses
from tidecheck.sources.authority_client import (
    RESPONSE_SCHEMA,
    Client,
    HttpClient,
    query_authorities,
)
from tidecheck.sources.editions import get_job_folder, new_edition
from tidecheck.sources.folders import Folder
from tidecheck.sources.keyed_table import KeyedTable
from tidecheck.sources.scratch import checkpoint, stage

# The public services are rate-limited to a few requests per second, regardless of cluster size.
DEFAULT_CONNECTIONS = 4


def get_responses_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder of fetched responses, which supplement the source tables in validation."""
    return get_job_folder(spark, output_dir, "fetch_authority_answers")


def get_response_store(folder: Folder) -> KeyedTable:
    """Return the table of all responses fetched into this folder, each with its parsed ``name``."""
    schema = f"{RESPONSE_SCHEMA}, name string"
    return KeyedTable(folder / "answers", (*AUTHORITY_KEY, "fetched_at"), schema)


def read_known_names(
    folder: Folder, prior_responses: DataFrame | None = None
) -> DataFrame:
    """Read the official names from the folder's responses and any ``prior_responses``."""
    responses = get_response_store(folder).read()
    if prior_responses is not None:
        responses = prior_responses.unionByName(
            responses.select(*prior_responses.columns)
        )
    return summarize_responses(responses)


def fetch_unresolved(
    keys: DataFrame,
    folder: Folder,
    client: Client,
    prior_responses: DataFrame | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    ids_per_task: int = 2000,
) -> DataFrame:
    """Query each key that has no known name once, and return the responses.

    Responses are upserted into the folder's response store in batches, so a failed task or an
    interrupted job repeats only a few requests. Responses without a name are also published as
    ``failures``, and their keys are retried on the next run.
    """
    unresolved = find_unresolved_keys(keys, read_known_names(folder, prior_responses))
    keys_to_fetch = stage(unresolved.select(*AUTHORITY_KEY))
    num_batches = math.ceil(keys_to_fetch.count() / (connections * ids_per_task))
    batch_id_col = F.pmod(F.xxhash64("lookup_id"), max(num_batches, 1))
    batched_keys = stage(
        keys_to_fetch.withColumn("wave", batch_id_col).repartition("wave"), ["wave"]
    )
    html_name = F.expr(extract_name_from_html("body"))
    json_name = F.expr(extract_name_from_json("body"))
    parsed_name = F.when(F.col("authority") == TAXON, html_name).otherwise(json_name)
    name = F.when(F.col("status") == 200, parsed_name)

    store = get_response_store(folder)
    for batch_id in range(num_batches):
        batch = batched_keys.filter(F.col("wave") == batch_id)
        store.merge(
            checkpoint(query_authorities(batch, client, connections)).withColumn(
                "name", name
            )
        )

    responses = store.read().join(keys_to_fetch, list(AUTHORITY_KEY), "left_semi")
    latest_responses = max_row_per_key(responses, AUTHORITY_KEY, ["fetched_at"])
    with new_edition(folder) as edition:
        edition.write(
            "failures", latest_responses.filter(F.isnull("name")).drop("body", "name")
        )
    return latest_responses


def read_fetched_names(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read the official names from ``data_dir``, including any fetched into ``output_dir``."""
    responses = read_responses(spark, data_dir)
    if not output_dir:
        return summarize_responses(responses)
    return read_known_names(get_responses_folder(spark, output_dir), responses)


def fetch_authority_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: Client | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Query every unresolved id in use, store the responses and return each request's outcome.

    If no ``client`` is given, the ids are sent to the public services.
    """
    responses = fetch_unresolved(
        distinct_lookup_keys(spark, data_dir),
        get_responses_folder(spark, output_dir),
        client or HttpClient(),
        read_responses(spark, data_dir),
        connections,
    )
    outcome = (
        F.when(F.isnotnull("name"), "resolved")
        .when(F.isnull("status"), "no response")
        .when(F.col("status") == 200, "no name in answer")
        .when(F.isnotnull("moved_to"), "moved")
        .otherwise("refused")
    )
    detail_cols = ("status", "name", "moved_to", "error")
    return responses.select(*AUTHORITY_KEY, outcome.alias("outcome"), *detail_cols)
