"""Build the curator report from validation findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.text import empty_to_null
from tidecheck.layout import FILE_NAMES, decode, habitat_from_alias, tab_from_alias
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.repairs import has_repair

# Per-site folder containing the sheets that a finding's row number refers to.
FILTERED_FOLDER = "logsheets/filtered"

# Report placeholders for an unknown label, a missing value and a missing message.
UNKNOWN_LABEL = "NULL"
EMPTY_VALUE = "<empty>"
NO_MESSAGE = "\\"

# Curator-facing names of the ten report columns.
REPORT_HEADER = (
    "Diagnosis LogsheetType LogsheetTab Column Row Value ExtendedDiagnosis FilePath DataType "
    "Requirement"
).split()


def with_column_declaration(cells: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Add the ``data_type`` and ``nullable`` declared for each row's sheet and column, or null."""
    declarations = schemas.to_frame(cells.sparkSession)
    joined = cells.join(declarations, ["sheet", "column_name"], "left")
    return joined.select(*cells.columns, "data_type", "nullable")


def annotate(findings: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Add each finding's ``file_path``, ``data_type`` and ``nullable``."""
    paths = {alias: f"{FILTERED_FOLDER}/{name}" for alias, name in FILE_NAMES.items()}
    return with_column_declaration(
        findings.withColumn("file_path", decode("sheet", paths)), schemas
    )


def to_report(annotated: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Format findings that need manual review: ``passthrough_columns``, then ten report columns."""

    def fill_null(column: Column, placeholder: str) -> Column:
        return F.coalesce(column, F.lit(placeholder))

    value, message = (
        F.expr(empty_to_null(name)) for name in ("value", "extended_diagnosis")
    )
    nullable = F.col("nullable")
    requirement = F.when(nullable, "optional").when(~nullable, "mandatory")
    return annotated.filter(~has_repair()).select(
        *passthrough_columns,
        "diagnosis",
        fill_null(habitat_from_alias("sheet"), UNKNOWN_LABEL).alias("logsheet_type"),
        fill_null(tab_from_alias("sheet"), UNKNOWN_LABEL).alias("logsheet_tab"),
        "column_name",
        "row_no",
        fill_null(value, EMPTY_VALUE).alias("value"),
        fill_null(message, NO_MESSAGE).alias("extended_diagnosis"),
        "file_path",
        "data_type",
        fill_null(requirement, UNKNOWN_LABEL).alias("requirement"),
    )
