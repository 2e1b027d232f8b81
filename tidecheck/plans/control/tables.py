"""Quality control of the sheets loaded into the row tables, for all sites at once."""

from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import SHEET_KEY, Sheets, sheet_alias, union_all
from tidecheck.operators.cleaning import clean_sheets, drop_blank_rows
from tidecheck.operators.masking import IS_MASKED
from tidecheck.operators.repairs import (
    REPAIRS,
    has_repair,
    overwrite_cells,
    with_run_repairs,
)
from tidecheck.operators.reporting import annotate, to_report
from tidecheck.plans.authorities.keys import log_unresolved_people
from tidecheck.plans.preparation.filtering import filter_sheets
from tidecheck.plans.preparation.settings import (
    get_loaded_habitats,
    plan_site_runs,
    find_rejected_settings,
)
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources.editions import publish
from tidecheck.sources.tables import read_rows, read_sheets
from tidecheck.sources.text_formats import write_csv_by_site


def quality_control_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Filter, validate and repair the sheets, and return a ``summary`` row per site and sheet.

    Also publishes ``rejected_sites``, ``filtered/{tab}``, ``findings``, ``report`` (CSV),
    ``unresolved_person_ids`` and ``transformed/{tab}``. Each stage reads the previous stage's
    materialized output, so losing an executor only recomputes its share of one stage.
    """
    standards = standards or Standards.read(spark, data_dir, output_dir)
    plans = plan_site_runs(spark, data_dir)
    raw_sheets = read_sheets(spark, data_dir, spread=True)
    loaded_habitats = get_loaded_habitats(
        {tab: read_rows(spark, data_dir, tab, []) for tab in raw_sheets}
    )
    with publish(spark, output_dir, "quality_control_run") as edition:
        filtered, _ = run_concurrently(
            spark,
            partial(edition.write_sheets, "filtered", filter_sheets(raw_sheets, plans)),
            partial(
                edition.write,
                "rejected_sites",
                find_rejected_settings(plans, loaded_habitats),
            ),
        )
        sheets = clean_sheets(filtered)
        findings, _ = run_concurrently(
            spark,
            lambda: edition.write(
                "findings", annotate(standards.check(sheets), standards.schemas)
            ),
            partial(log_unresolved_people, edition, sheets, standards.names),
        )
        repaired = {
            tab: overwrite_cells(drop_blank_rows(rows)).drop(REPAIRS, IS_MASKED)
            for tab, rows in with_run_repairs(sheets, standards.rules, findings).items()
        }
        transformed, _ = run_concurrently(
            spark,
            partial(edition.write_sheets, "transformed", repaired),
            partial(
                write_csv_by_site,
                to_report(findings, ["site_id"]),
                edition.path("report"),
            ),
        )
        return edition.write(
            "summary", _summarize_sheets(filtered, findings, transformed)
        )


def _group_by_sheet(sheets: Sheets, *columns: str) -> GroupedData:
    keyed_dfs = (
        rows.select("site_id", sheet_alias(tab), *columns)
        for tab, rows in sheets.items()
    )
    return union_all(keyed_dfs).groupBy(*SHEET_KEY)


def _summarize_sheets(
    filtered: Sheets, findings: DataFrame, transformed: Sheets
) -> DataFrame:
    read_counts = _group_by_sheet(filtered, IS_MASKED).agg(
        F.count("*").alias("rows_read"), F.count_if(IS_MASKED).alias("rows_masked")
    )
    written_counts = _group_by_sheet(transformed).agg(
        F.count("*").alias("rows_written")
    )
    finding_counts = findings.groupBy(*SHEET_KEY).agg(
        F.count("*").alias("findings"),
        F.count_if(has_repair()).alias("repaired"),
        F.count_if(~has_repair()).alias("reported"),
        F.count_distinct(F.when(~has_repair(), F.col("row_no"))).alias("flagged_rows"),
    )
    join_key = list(SHEET_KEY)
    return (
        read_counts.join(written_counts, join_key, "left")
        .join(finding_counts, join_key, "left")
        .fillna(0)
    )
