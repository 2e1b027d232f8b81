"""Filter, validate and repair raw CSV sheets.

Each file's header is preserved, so output sheets have the same columns as the input, in the same
order, including undeclared columns.

Records are parsed, masked and cleaned once, then staged as one Parquet table per tab, with a
separate column for each cell that a rule reads. Each check and output therefore scans only the tab
and columns it needs. Parquet dictionary encoding avoids storing the header names for every row.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.csv_text import join_fields
from tidecheck.functions.quoting import literal, quoted
from tidecheck.functions.text import clean_cell
from tidecheck.layout import (
    FILE_NAMES,
    ROW_KEY,
    SHEET_KEY,
    Sheets,
    decode,
    sheet_row_key_columns,
    union_all,
)
from tidecheck.operators.cleaning import IS_BLANK
from tidecheck.operators.masking import IS_MASKED, mask_on_or_after, mask_without_parent
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.operators.repairs import REPAIRS, with_run_repairs
from tidecheck.operators.reporting import FILTERED_FOLDER, annotate
from tidecheck.operators.schema_checks import check_cells, find_missing_file_columns
from tidecheck.operators.validation import union_findings, validate
from tidecheck.plans.validation.stage import Standards
from tidecheck.sources import pushed_files
from tidecheck.sources.scratch import stage
from tidecheck.sources.whole_files import to_file_lines

TRANSFORMED_FOLDER = "logsheets/transformed"


@dataclass(frozen=True)
class CheckedFiles:
    """Result of ``check_files``: sheet ``headers``, ``records`` by tab and annotated ``findings``."""

    standards: Standards
    headers: DataFrame
    records: Sheets
    findings: DataFrame

    @property
    def sheets(self) -> Sheets:
        """The cleaned rows that are neither masked nor blank."""
        return _drop_blank_records(self.records)

    def sheet_lines(self) -> DataFrame:
        """Return the filtered and transformed sheets in ``to_file_lines`` format.

        Short and masked records are padded with empty fields.
        """
        repaired = with_run_repairs(self.sheets, self.standards.rules, self.findings)
        outputs = {
            FILTERED_FOLDER: (self.records, "coalesce(_raw, array())", "field"),
            TRANSFORMED_FOLDER: (
                repaired,
                "_fields",
                f"coalesce({REPAIRS}[name], field)",
            ),
        }
        lines = []
        for folder, (sheets, fields_sql, value_sql) in outputs.items():
            line_sql = join_fields(
                f"zip_with(_names, {fields_sql}, (name, field) -> {value_sql})"
            )
            records = _union_tabs(sheets, F.expr(line_sql).alias("line"))
            lines.append(
                to_file_lines(self.headers, sheet_path(folder), join_fields("header"))
            )
            lines.append(to_file_lines(records, sheet_path(folder), "line", "row_no"))
        return union_all(lines)


def sheet_path(folder: str) -> Column:
    """Return the site-relative file path of the row's ``sheet`` under ``folder``."""
    return decode(
        "sheet", {alias: f"{folder}/{name}" for alias, name in FILE_NAMES.items()}
    )


def check_files(files: DataFrame, standards: Standards) -> CheckedFiles:
    """Filter and validate readable files, one per site and ``sheet``, each with a ``threshold``.

    The filter and the named rules treat a column that is missing from a file as empty.
    """
    files = pushed_files.with_block_index(files)

    def clean_and_stage(tab: str, masked: DataFrame) -> DataFrame:
        return stage(_clean_records(masked, standards.rule_cells[tab]))

    def stage_samples_and_measurements() -> tuple[DataFrame, DataFrame]:
        samples = clean_and_stage(
            "sampling",
            mask_on_or_after(_parse_raw_rows(files, "sampling"), "_threshold"),
        )
        parent_keys = samples.selectExpr(
            "site_id", "habitat", "_raw_id AS source_mat_id"
        )
        measurements = mask_without_parent(
            _parse_raw_rows(files, "measured"), parent_keys
        )
        return samples, clean_and_stage("measured", measurements)

    unmasked = _parse_raw_rows(files, "observatory").withColumn(IS_MASKED, F.lit(False))
    (sampling, measured), observatory, headers = run_concurrently(
        files.sparkSession,
        stage_samples_and_measurements,
        partial(clean_and_stage, "observatory", unmasked),
        partial(stage, files.select(*SHEET_KEY, "header")),
    )
    records = {"measured": measured, "observatory": observatory, "sampling": sampling}
    sheets = _drop_blank_records(records)
    fields = _union_tabs(
        sheets, F.col("_names").alias("names"), F.col("_fields").alias("fields")
    )
    findings = union_findings(
        validate(sheets, standards.rules, standards.names),
        check_cells(standards.schemas, pushed_files.explode_to_cells(fields)),
        find_missing_file_columns(standards.schemas, headers),
    )
    return CheckedFiles(
        standards, headers, records, stage(annotate(findings, standards.schemas))
    )


def _drop_blank_records(records: Sheets) -> Sheets:
    return {tab: rows.filter(~F.col(IS_BLANK)) for tab, rows in records.items()}


def _union_tabs(sheets: Sheets, *columns: Column) -> DataFrame:
    return union_all(
        rows.select(*sheet_row_key_columns(tab), *columns)
        for tab, rows in sheets.items()
    )


def _parse_raw_rows(files: DataFrame, tab: str) -> DataFrame:
    """Parse a tab's records and extract the columns needed for filtering."""
    tab_files = files.filter(F.col("file_name").endswith(f"_{tab}.csv"))
    with_threshold = tab_files.withColumnRenamed("threshold", "_threshold")
    records = pushed_files.read_records(with_threshold, keep=["_threshold"])
    return pushed_files.to_row_table(records, tab, ["source_mat_id", "collection_date"])


def _clean_records(masked: DataFrame, cell_names: list[str]) -> DataFrame:
    """Return the records with ``_raw``, cleaned ``_fields`` and a cleaned column per cell name."""
    raw = masked.selectExpr(
        *ROW_KEY,
        "source_mat_id AS _raw_id",
        "_names",
        f"if({IS_MASKED}, NULL, _fields) AS _raw",
    )
    cell_exprs = (
        f"{pushed_files.field_by_name_sql(literal(name), '_names', '_fields')} AS {quoted(name)}"
        for name in cell_names
    )
    cleaned = with_column_no_inline(
        raw, "_fields", f"transform(_raw, field -> {clean_cell('field')})"
    )
    return cleaned.selectExpr(
        "*", f"array_max(_fields) IS NULL AS {IS_BLANK}", *cell_exprs
    )
