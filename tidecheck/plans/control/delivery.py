"""Giving every site its own reports and sheets, whichever way its sheets came in."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.csv_text import join_fields
from tidecheck.functions.quoting import literal, quoted
from tidecheck.layout import (
    SITE_HABITAT_KEY,
    Sheets,
    cell_array,
    get_cell_columns,
    sheet_alias,
    union_all,
)
from tidecheck.operators.cleaning import clean_sheets, drop_blank_rows
from tidecheck.operators.joins import join_lookup, semi_join, anti_join
from tidecheck.operators.ordering import find_sequence_gaps
from tidecheck.operators.repairs import overwrite_cells, with_run_repairs
from tidecheck.operators.reporting import (
    FILTERED_FOLDER,
    REPORT_HEADER,
    annotate,
    to_report,
)
from tidecheck.operators.validation import (
    AUTHORITY_KEY,
    extract_complete_name_entries,
    union_findings,
)
from tidecheck.plans.authorities.keys import PERSON_PAIRS, find_unresolved_keys
from tidecheck.plans.control.checked_files import (
    TRANSFORMED_FOLDER,
    check_files,
    sheet_path,
)
from tidecheck.plans.intake.files import (
    filter_accepted_files,
    inspect_datasets,
    rejected_sites,
)
from tidecheck.plans.preparation.filtering import filter_sheets
from tidecheck.plans.preparation.settings import (
    get_enabled_habitats,
    get_loaded_habitats,
    plan_site_runs,
    find_rejected_settings,
    get_sites_without_rows,
)
from tidecheck.plans.validation.rulebook import DEFAULT_ID_PREFIX, logsheet_rules
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources.editions import Edition, publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_sheets, read_table
from tidecheck.sources.whole_files import (
    to_file_lines,
    read_csv_files,
    write_whole_files,
)

FINDINGS_FILE = "data-quality-control/dqc.csv"
REPORT_FILE = "data-quality-control/report.csv"
LOG_FILE = "data-quality-control/logfile"
_SITE_KEY = ["site_id"]


def build_finding_lines(
    sites: DataFrame, findings: DataFrame, findings_file: str, report_file: str
) -> DataFrame:
    """The ``file_lines`` of each site's findings and report; for a clean site, only the headers."""

    def table(
        rows: DataFrame, file: str, names: Sequence[str], header: Sequence[str]
    ) -> DataFrame:
        record = join_fields(
            f"array({', '.join(f'string({quoted(name)})' for name in names)})"
        )
        records = to_file_lines(rows, F.lit(file), record, "row_no", section="sheet")
        return to_file_lines(sites, F.lit(file), join_fields(literal(header))).union(
            records
        )

    report = to_report(findings, ["site_id", "sheet"])
    stated = [name for name in findings.columns if name != "site_id"]
    return table(findings, findings_file, stated, stated).union(
        table(report, report_file, report.columns[2:], REPORT_HEADER)
    )


def _build_log_lines(
    sites: DataFrame, datasets: Sequence[Sheets], names: DataFrame
) -> DataFrame:
    """An entry for each person id of a site whose name passed without being checked."""
    uses = union_all(
        extract_complete_name_entries(sheets, PERSON_PAIRS) for sheets in datasets
    )
    unresolved = find_unresolved_keys(
        uses.select("site_id", *AUTHORITY_KEY).distinct(), names
    )
    entry = join_fields(
        "array('person id without an official name', lookup_id, reason)"
    )
    entries = to_file_lines(unresolved, F.lit(LOG_FILE), entry, section="lookup_id")
    return to_file_lines(sites, F.lit(LOG_FILE), "NULL").union(entries)


def _build_table_lines(
    habitats: DataFrame, filtered: Sheets, repaired: Sheets
) -> DataFrame:
    """The ``file_lines`` of the filtered and the transformed sheets of these sites and habitats.

    A filtered sheet gets an empty record for each unused row number, so that the report's numbers
    are positions in the file.
    """
    lines = []
    for tab, rows in filtered.items():
        cells = get_cell_columns(rows)
        gaps = find_sequence_gaps(rows, SITE_HABITAT_KEY, "row_no")
        header = join_fields(literal(cells))
        record = join_fields(cell_array(cells))
        versions = {
            FILTERED_FOLDER: rows.unionByName(gaps, allowMissingColumns=True),
            TRANSFORMED_FOLDER: overwrite_cells(drop_blank_rows(repaired[tab])),
        }
        for folder, records in versions.items():
            path, sheet = sheet_path(folder), sheet_alias(tab)
            lines.append(to_file_lines(habitats.select("*", sheet), path, header))
            formatted = records.select(
                "site_id", "row_no", sheet, F.expr(record).alias("line")
            )
            lines.append(to_file_lines(formatted, path, "line", "row_no"))
    return union_all(lines)


def deliver_site_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Check every site and write its ``dqc.csv``, ``report.csv`` and ``logfile``, even if clean.

    A site that has pushed any file is checked on its files, any other on the row tables. Sites
    that cannot be checked are listed in ``rejected_sites``, and ``files`` says where each file
    lies. Returns what each site's files hold, as read back.
    """

    def is_in(file: str, first: int = 1) -> Column:
        return (F.col("file_path") == file) & (F.col("record_no") >= first)

    with publish(spark, output_dir, "deliver_site_reports") as edition:
        sites, files = _validate_and_export(
            edition, data_dir, output_dir, id_prefix, with_sheets=False
        )
    records = read_csv_files(files, edition)
    contents = records.groupBy("site_id").agg(
        F.max(F.when(is_in(REPORT_FILE, 0), F.array_join("header", ","))).alias(
            "report_header"
        ),
        F.count_if(is_in(FINDINGS_FILE)).alias("findings"),
        F.count_if(is_in(REPORT_FILE)).alias("reported"),
        # A logfile has no header, so its first line is an entry too.
        F.count_if(is_in(LOG_FILE, 0)).alias("logged_ids"),
    )
    return sites.join(contents, "site_id")


def deliver_site_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Give every site one folder with its reports, and its filtered and transformed CSV sheets.

    Sites and reports are those of ``deliver_site_reports``. Returns the sheets as read back: each
    record's ``fields`` joined by ``|``, the header as ``record_no`` 0, and how many lines of the
    site's report point to the record as ``reported``. A line without a row points to the header.
    """
    with publish(spark, output_dir, "deliver_site_folders") as edition:
        sites, files = _validate_and_export(
            edition, data_dir, output_dir, id_prefix, with_sheets=True
        )
    path, row = (f"fields[{REPORT_HEADER.index(name)}]" for name in ("FilePath", "Row"))
    record = ["site_id", "file_path", "record_no"]
    pointers = (
        read_csv_files(files.filter(F.col("file_path") == REPORT_FILE), edition)
        .filter("record_no > 0")
        .selectExpr("site_id", path, f"coalesce(try_cast({row} AS bigint), 0)")
        .toDF(*record)
    )
    sheets = sites.join(
        files.filter(F.col("file_path").startswith("logsheets/")), "site_id"
    )
    reported = pointers.groupBy(*record).agg(F.count("*").alias("note"))
    return read_csv_files(sheets, edition, notes=reported).select(
        "site_id",
        "intake",
        "file_path",
        "record_no",
        F.array_join("fields", "|").alias("fields"),
        F.zeroifnull("note").alias("reported"),
    )


def _validate_and_export(
    edition: Edition,
    data_dir: str,
    output_dir: str | None,
    id_prefix: str,
    with_sheets: bool,
) -> tuple[DataFrame, DataFrame]:
    """Check all sites and write their files. Returns each site's ``intake``, and the files."""
    spark = edition.folder.spark
    standards = Standards.read(spark, data_dir, output_dir, logsheet_rules(id_prefix))
    files = read_table(spark, data_dir, "sheet_files")
    raw = read_sheets(spark, data_dir, spread=True)
    plans = plan_site_runs(spark, data_dir)
    pushing = stage(files.select("site_id").distinct())
    file_plans = semi_join(plans, pushing, _SITE_KEY)
    table_plans = anti_join(plans, pushing, _SITE_KEY)
    inspected = stage(inspect_datasets(files, file_plans))

    def check_tables() -> tuple[Sheets, Sheets, DataFrame]:
        filtered = {
            tab: stage(rows) for tab, rows in filter_sheets(raw, table_plans).items()
        }
        sheets = clean_sheets(filtered)
        return (
            filtered,
            sheets,
            stage(annotate(standards.check(sheets), standards.schemas)),
        )

    pushed, (filtered, sheets, findings) = run_concurrently(
        spark,
        lambda: check_files(filter_accepted_files(files, inspected), standards),
        check_tables,
    )
    intakes = [
        (pushed.headers, "files"),
        *((rows, "tables") for rows in sheets.values()),
    ]
    sites = union_all(
        rows.select("site_id", F.lit(way).alias("intake")) for rows, way in intakes
    )
    sites = stage(sites.distinct())
    lines = build_finding_lines(
        sites, union_findings(pushed.findings, findings), FINDINGS_FILE, REPORT_FILE
    ).union(_build_log_lines(sites, [pushed.sheets, sheets], standards.names))
    if with_sheets:
        habitats = semi_join(get_enabled_habitats(table_plans), sites, _SITE_KEY)
        repaired = with_run_repairs(sheets, standards.rules, findings)
        lines = union_all(
            [
                lines,
                pushed.sheet_lines(),
                _build_table_lines(habitats, filtered, repaired),
            ]
        )
    loaded = anti_join(get_loaded_habitats(raw), pushing, _SITE_KEY)
    rejected = union_all(
        [
            rejected_sites(files, file_plans, inspected),
            find_rejected_settings(table_plans, loaded),
            get_sites_without_rows(table_plans, loaded),
        ]
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_whole_files(lines, edition),
        lambda: edition.write("rejected_sites", rejected),
    )
    return sites, written
