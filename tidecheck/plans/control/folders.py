"""Quality control of logsheets stored in folders, for a single site or for all sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import to_date_literal
from tidecheck.layout import HABITATS, SHEETS, STANDARD_CELL_COLUMNS, TABS
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.reporting import to_report
from tidecheck.operators.rules import Rule
from tidecheck.plans.authorities.fetching import fetch_unresolved, read_known_names
from tidecheck.plans.authorities.keys import get_referenced_keys, log_unresolved_people
from tidecheck.plans.control.checked_files import check_files
from tidecheck.plans.control.delivery import build_finding_lines
from tidecheck.plans.control.files import run_file_quality_control
from tidecheck.plans.intake.files import current_datasets
from tidecheck.plans.preparation.settings import plan_runs
from tidecheck.plans.validation.rulebook import logsheet_rules
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources import pushed_files
from tidecheck.sources.authority_client import Client
from tidecheck.sources.editions import get_job_folder, publish
from tidecheck.sources.site_folders import scan_catalog, scan_folders
from tidecheck.sources.tables import read_table
from tidecheck.sources.whole_files import write_whole_files

RAW_FOLDER = "logsheets/raw"
_SINGLE_SITE_ID = 1


def control_repositories(
    spark: SparkSession,
    data_dir: str,
    root: str,
    output_dir: str | None = None,
    standards: Standards | None = None,
) -> DataFrame:
    """Like ``quality_control_files``, but read files from ``{root}/{owner}/{name}/logsheets/raw``.

    Folders are matched to sites by joining ``{owner}/{name}`` to the ``repository`` site setting.
    """
    settings = read_table(spark, data_dir, "site_settings")
    repository = F.regexp_extract("folder", f"([^/]+/[^/]+)/{RAW_FOLDER}$", 1)
    files = (
        scan_folders(spark, f"{root}/*/*/{RAW_FOLDER}")
        .join(
            settings.select("site_id", "repository"), repository == F.col("repository")
        )
        .withColumn("file_id", F.xxhash64("file_id", "site_id"))
    )
    with publish(spark, output_dir, "control_repositories") as edition:
        standards = standards or Standards.read(spark, data_dir, output_dir)
        current_files = current_datasets(files, plan_runs(settings), edition)
        return run_file_quality_control(current_files, standards, edition)


def control_site(
    spark: SparkSession,
    raw_dir: str,
    catalog_file: str,
    threshold: str,
    habitats: Sequence[str],
    output_dir: str,
    client: Client | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Run quality control on one site's folder of sheet files, and return the report.

    If ``client`` is given, IDs with no cached name in the output folder are first looked up with
    the authorities. Invalid settings and missing or unreadable sheets raise an error. The edition
    contains ``logsheets/filtered``, ``logsheets/transformed``, ``unresolved_person_ids``,
    ``findings.csv`` and ``report.csv``. The last two are header-only if there are no findings.
    """
    plans = _plan_single_site(spark, threshold, habitats)
    files = scan_folders(spark, raw_dir).withColumn(
        "site_id", F.lit(_SINGLE_SITE_ID).cast("bigint")
    )
    job_folder = get_job_folder(spark, output_dir, "control_site")
    if client:
        fetch_unresolved(
            _extract_lookup_keys(files), job_folder / "authorities", client
        )
    standards = Standards(
        SheetSchemas.from_catalog(scan_catalog(spark, catalog_file)),
        logsheet_rules() if rules is None else rules,
        read_known_names(job_folder / "authorities"),
    )
    with publish(spark, output_dir, "control_site") as edition:
        current_files = current_datasets(files, plans, edition)
        if rejections := edition.read("rejected_sites").take(len(SHEETS)):
            raise ValueError("; ".join(sorted(row.reason for row in rejections)))
        checked_files = check_files(current_files, standards)
        report_lines = build_finding_lines(
            plans, checked_files.findings, "findings.csv", "report.csv"
        )
        write_whole_files(
            checked_files.sheet_lines().union(report_lines), edition, F.col("file_path")
        )
        log_unresolved_people(edition, checked_files.sheets, standards.names)
    return to_report(checked_files.findings, ["rule_name"])


def _plan_single_site(
    spark: SparkSession, threshold: str, habitats: Sequence[str]
) -> DataFrame:
    if not habitats or not set(habitats) <= set(HABITATS):
        raise ValueError(f"choose one or both of {HABITATS}, not {habitats!r}")
    settings = spark.range(1).selectExpr(
        f"bigint({_SINGLE_SITE_ID}) AS site_id",
        f"string({to_date_literal(threshold)}) AS threshold_date",
        *(
            f"if({name in habitats}, 'on', '') AS {name}_logsheet_url"
            for name in HABITATS
        ),
    )
    return plan_runs(settings)


def _extract_lookup_keys(files: DataFrame) -> DataFrame:
    readable_files = pushed_files.filter_readable_files(
        pushed_files.filter_sheet_files(files)
    )
    records = pushed_files.clean_records(pushed_files.read_records(readable_files))
    sheets = {
        tab: pushed_files.to_row_table(records, tab, STANDARD_CELL_COLUMNS[tab])
        for tab in TABS
    }
    return get_referenced_keys(sheets)
