"""Update stored findings incrementally, without revalidating the whole network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_date_literal
from tidecheck.layout import ISSUE_KEY, Sheets, union_all
from tidecheck.operators.joins import semi_join
from tidecheck.operators.validation import FINDING_SCHEMA
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.session import limit_partition_size
from tidecheck.sources.editions import get_job_folder
from tidecheck.sources.keyed_table import KeyedTable, compute_changes
from tidecheck.sources.scratch import checkpoint, stage
from tidecheck.sources.tables import read_rows


def get_findings_table(spark: SparkSession, output_dir: str | None) -> KeyedTable:
    """Return the findings table that ``rerun_changed_sites`` maintains in the output folder."""
    folder = get_job_folder(spark, output_dir, "rerun_changed_sites") / "findings"
    return KeyedTable(folder, ISSUE_KEY, FINDING_SCHEMA, cluster_by=["site_id"])


def revalidate_sites(
    table: KeyedTable, sheets: Sheets, is_new: Column, standards: Standards
) -> DataFrame:
    """Replace the stored findings of sites with new rows, and return change counts per site.

    Each site is revalidated in full, because a new observatory row affects the findings of
    existing samples. Only changed findings are written.
    """
    new_row_sites = union_all(
        df.filter(is_new).select("site_id") for df in sheets.values()
    )
    changed_sites = stage(
        new_row_sites.groupBy("site_id").agg(F.count("*").alias("new_rows"))
    )
    old_findings = table.read(near=changed_sites)
    new_findings = standards.check(
        {tab: semi_join(sheets[tab], changed_sites, ["site_id"]) for tab in sheets}
    )
    changes = checkpoint(
        compute_changes(
            old_findings, new_findings.select(*old_findings.columns), ISSUE_KEY
        )
    )
    table.merge(changes)

    change_type = F.col("_change")
    counts = (
        old_findings.select("site_id", F.lit("stored").alias("_change"))
        .unionByName(changes.select("site_id", change_type))
        .groupBy("site_id")
        .agg(
            *(
                F.count_if(change_type == kind).alias(kind)
                for kind in ("stored", "insert", "delete")
            )
        )
    )
    num_stored, num_added, num_removed = (
        F.zeroifnull(kind) for kind in ("stored", "insert", "delete")
    )
    return changed_sites.join(counts, "site_id", "left").select(
        "site_id",
        "new_rows",
        num_stored.alias("findings_before"),
        (num_stored + num_added - num_removed).alias("findings_after"),
        num_added.alias("added"),
        num_removed.alias("removed"),
    )


def rerun_changed_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-10-01",
    standards: Standards | None = None,
) -> DataFrame:
    """Revalidate the sites that received rows on or after the ``cutoff`` date.

    If the findings table does not exist, it is first backfilled from rows received before then.
    """
    is_new = F.expr(f"received_at >= {to_date_literal(cutoff)}")
    standards = standards or Standards.read(spark, data_dir, output_dir)
    sheets = read_cleaned_sheets(spark, data_dir)
    table = get_findings_table(spark, output_dir)
    row_count = union_all(read_rows(spark, data_dir, tab, []) for tab in sheets).count()
    with limit_partition_size(spark, row_count):
        if not table.exists():
            table.merge(
                standards.check({tab: df.filter(~is_new) for tab, df in sheets.items()})
            )
        return revalidate_sites(table, sheets, is_new, standards)
