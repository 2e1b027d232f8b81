"""Streaming aggregates, kept in Spark's state store and upserted into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import CELL_KEY
from tidecheck.operators.repairs import has_repair
from tidecheck.operators.validation import AUTHORITY_KEY
from tidecheck.plans.authorities.names import (
    PERSON,
    parse_responses,
    summarize_responses,
)
from tidecheck.sources.editions import get_job_folder
from tidecheck.streaming.running import upsert_aggregate, read_stream


def stream_person_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each person's latest name, marked ``stale`` if the last fetch did not confirm it."""
    responses_stream = read_stream(spark, data_dir, "person_responses", files_per_batch)
    snapshot_df = upsert_aggregate(
        summarize_responses(parse_responses(responses_stream, PERSON)),
        get_job_folder(spark, output_dir, "stream_person_snapshot"),
        list(AUTHORITY_KEY),
    )
    return snapshot_df.select(
        F.col("lookup_id").alias("orcid"),
        "name",
        "named_at",
        "first_fetched_at",
        "last_fetched_at",
        (~F.equal_null("named_at", "last_fetched_at")).alias("stale"),
    )


def stream_daily_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact distinct counts of findings, repairable findings and sites per day and rule.

    Structured Streaming does not support distinct aggregations. Instead, each log row is unpivoted
    into up to three keys (finding, repairable finding, site), which are deduplicated and counted.
    """
    detail_columns = ["run_at", *CELL_KEY[1:]]
    finding_key = F.struct("site_id", *detail_columns)
    site_key = F.struct(
        "site_id", *(F.lit(None).alias(name) for name in detail_columns)
    )
    dedup_keys = {
        "findings": finding_key,
        "repairable": F.when(has_repair(), finding_key),
        "sites": site_key,
    }
    group_key = ["run_date", "rule_name"]
    counts_df = (
        read_stream(spark, data_dir, "finding_log", files_per_batch)
        .withColumns({"run_date": F.to_date("run_at"), **dedup_keys})
        .unpivot(group_key, list(dedup_keys), "counter", "fact")
        .filter(F.isnotnull("fact"))
        .dropDuplicates()
        .groupBy(*group_key)
        .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in dedup_keys))
    )
    return upsert_aggregate(
        counts_df, get_job_folder(spark, output_dir, "stream_daily_findings"), group_key
    )
