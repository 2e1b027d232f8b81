"""Publish validated data: standardized observatories, quarantined rows and typed samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import (
    parse_range_bounds,
    to_boolean,
    to_date,
    to_number,
)
from tidecheck.layout import (
    MEASUREMENT_COLUMNS,
    ROW_KEY,
    SAMPLE_KEY,
    SITE_HABITAT_KEY,
    habitat_from_alias,
    sheet_row_key_columns,
    tab_from_alias,
    union_all,
)
from tidecheck.operators.cleaning import (
    clean_rows,
    clean_sheets,
    drop_blank_rows,
    get_first_rows,
)
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.repairs import (
    REPAIRS,
    has_repair,
    overwrite_cells,
    with_run_repairs,
    with_rule_repairs,
)
from tidecheck.plans.validation import rulebook
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_rows, read_sheets

RELEASED = "released"


def standardize_observatories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``observatory`` rows, with URIs for organisations and environments."""
    rules = [*rulebook.organization_rules(), *rulebook.environment_rules()]
    columns = [rule.column for rule in rules if rule.tab == "observatory"]
    sheets = clean_sheets(read_sheets(spark, data_dir, ["observatory"]))
    df = overwrite_cells(
        drop_blank_rows(with_rule_repairs(sheets, rules)["observatory"])
    )
    repaired_count = F.size(F.array_compact(F.map_values(REPAIRS)))
    present_count = F.size(F.array_compact(F.array(*columns)))
    with_counts = df.withColumns(
        {"repaired_cells": repaired_count, "open_cells": present_count - repaired_count}
    )
    with publish(spark, output_dir, "standardize_observatories") as output_version:
        return output_version.write(
            "observatory", with_counts.drop("received_at", REPAIRS)
        )


def quarantine_flagged_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Quarantine rows that need a manual fix, along with the measurements of quarantined samples.

    Writes the cleaned and repaired rows to ``{tab}/shelf=released`` or ``{tab}/shelf=quarantine``,
    with their status and failed columns. Returns the status and failed columns of every row.
    """
    standards = standards or Standards.read(spark, data_dir, output_dir)
    sheets = read_cleaned_sheets(spark, data_dir)
    findings = standards.check(sheets)
    failed_columns = F.array_join(F.sort_array(F.collect_set("column_name")), ",")
    failures = checkpoint(
        findings.filter(~has_repair() & F.isnotnull("row_no"))
        .groupBy("site_id", "sheet", "row_no")
        .agg(failed_columns.alias("failed_columns"))
        .withColumn("habitat", habitat_from_alias("sheet"))
    )
    sheets_with_repairs = with_run_repairs(sheets, standards.rules, findings)
    samples, measured = (
        overwrite_cells(drop_blank_rows(sheets_with_repairs[tab]))
        .join(failures.filter(tab_from_alias("sheet") == tab), list(ROW_KEY), "left")
        .drop(REPAIRS, "sheet")
        for tab in ("sampling", "measured")
    )

    row_status = F.when(F.isnotnull("failed_columns"), "flagged")
    with publish(spark, output_dir, "quarantine_flagged_samples") as output_version:
        samples = output_version.write(
            "sampling",
            _assign_publish_status(samples, row_status),
            partition_by=["shelf"],
        )
        flagged_samples = samples.filter(
            (F.col("shelf") != RELEASED) & F.isnotnull("source_mat_id")
        )
        quarantined_keys = flagged_samples.select(
            *SAMPLE_KEY, F.lit("sample flagged").alias("status")
        )
        measured = join_lookup(measured, quarantined_keys.distinct(), SAMPLE_KEY)
        measured = output_version.write(
            "measured",
            _assign_publish_status(measured, F.coalesce(row_status, "status")),
            partition_by=["shelf"],
        )
    return union_all(
        df.select(
            *sheet_row_key_columns(tab), "source_mat_id", "status", "failed_columns"
        )
        for tab, df in (("sampling", samples), ("measured", measured))
    )


def _assign_publish_status(df: DataFrame, quarantine_reason: Column) -> DataFrame:
    partition_value = F.when(quarantine_reason.isNull(), RELEASED).otherwise(
        "quarantine"
    )
    return df.withColumns(
        {
            "shelf": partition_value,
            "status": F.coalesce(quarantine_reason, F.lit(RELEASED)),
        }
    )


def publish_typed_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``samples``: one typed row per sample, with its coordinates and readings.

    Deduplicates by sample id, keeping the last row in the sheet. Unparseable values become null.
    """
    sample_columns = [
        "collection_date",
        "depth",
        "failure",
        "size_frac",
        "env_material",
    ]
    samples = max_row_per_key(
        _read_rows_with_sample_id(spark, data_dir, "sampling", sample_columns),
        SAMPLE_KEY,
        ["row_no"],
    )
    last_readings = F.max_by(F.struct(*MEASUREMENT_COLUMNS), "row_no")
    readings = (
        _read_rows_with_sample_id(spark, data_dir, "measured", MEASUREMENT_COLUMNS)
        .groupBy(*SAMPLE_KEY)
        .agg(F.count("*").alias("measurements"), last_readings.alias("last"))
    )
    coordinate_columns = ["latitude", "longitude"]
    observatories = clean_rows(read_rows(spark, data_dir, "observatory"))
    locations = get_first_rows(observatories, coordinate_columns).selectExpr(
        *SITE_HABITAT_KEY,
        *(f"{to_number(name)} AS {name}" for name in coordinate_columns),
    )
    joined_df = join_lookup(
        samples.join(readings, list(SAMPLE_KEY), "left"), locations, SITE_HABITAT_KEY
    )
    low, high = parse_range_bounds("size_frac")
    typed_df = joined_df.selectExpr("*", f"{low} AS low", f"{high} AS high").selectExpr(
        *SAMPLE_KEY,
        f"{to_date('collection_date')} AS collection_date",
        f"{to_number('depth')} AS depth",
        f"{to_boolean('failure')} AS failure",
        "if(low < high, low, NULL) AS size_low",
        "if(low < high, high, NULL) AS size_high",
        f"{rulebook.environment_uris('env_material')} AS env_material_uris",
        *coordinate_columns,
        "zeroifnull(measurements) AS measurements",
        *(f"{to_number('last.' + name)} AS {name}" for name in MEASUREMENT_COLUMNS),
    )
    with publish(spark, output_dir, "publish_typed_samples") as output_version:
        return output_version.write("samples", typed_df)


def _read_rows_with_sample_id(
    spark: SparkSession, data_dir: str, tab: str, columns: Sequence[str]
) -> DataFrame:
    df = clean_rows(
        read_rows(spark, data_dir, tab, ["source_mat_id", *columns], spread=True)
    )
    return df.filter(F.isnotnull("source_mat_id")).drop("received_at")
