"""Schema validation for sheets: column presence, nullability and data type checks."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import has_base_uri
from tidecheck.functions.quoting import literal, quoted
from tidecheck.layout import (
    CELL_KEY,
    SHEET_KEY,
    SHEETS,
    Sheets,
    get_cell_columns,
    sheet_alias,
    union_all,
)
from tidecheck.operators.catalog import DeclaredColumn, SheetSchemas
from tidecheck.operators.rules import CellRule, is_missing_cell

SCHEMA_RULE = "schema"
MISSING_VALUE = "missing value"
MISSING_COLUMN = "missing column"
TYPE_MISMATCH = "datatype mismatch"


def split_by_presence(
    schemas: SheetSchemas, sheets: Sheets
) -> tuple[list[DeclaredColumn], list[DeclaredColumn]]:
    """Split these tabs' declared columns into those present in the row table and those missing."""
    columns_by_tab = {tab: set(get_cell_columns(df)) for tab, df in sheets.items()}
    present, missing = [], []
    for column in schemas.columns:
        _, tab = SHEETS[column.sheet]
        if tab in columns_by_tab:
            (present if column.column_name in columns_by_tab[tab] else missing).append(
                column
            )
    return present, missing


def select_declared_cells(
    schemas: SheetSchemas, sheets: Sheets
) -> dict[str, DataFrame]:
    """Drop from each row table the cell columns that none of its sheet schemas declares."""
    declared = {
        (SHEETS[column.sheet][1], column.column_name) for column in schemas.columns
    }
    return {
        tab: df.drop(
            *(name for name in get_cell_columns(df) if (tab, name) not in declared)
        )
        for tab, df in sheets.items()
    }


def _group_habitats_by(
    columns: Iterable[DeclaredColumn], *fields: str
) -> dict[tuple, tuple[str, ...]]:
    """Group habitats by tab and ``fields``, so that matching column declarations share one rule."""
    habitats = defaultdict(tuple)
    for column in columns:
        habitat, tab = SHEETS[column.sheet]
        habitats[(tab, *(getattr(column, name) for name in fields))] += (habitat,)
    return habitats


def build_requirement_rules(schemas: SheetSchemas, sheets: Sheets) -> list[CellRule]:
    """Build rules that flag missing values in non-nullable columns."""
    present, _ = split_by_presence(schemas, sheets)
    required = _group_habitats_by(
        (column for column in present if not column.nullable), "column_name"
    )
    return [
        CellRule(
            SCHEMA_RULE,
            tab,
            name,
            is_missing_cell(name),
            MISSING_VALUE,
            habitats=habitats,
        )
        for (tab, name), habitats in required.items()
    ]


def build_type_rules(schemas: SheetSchemas, sheets: Sheets) -> list[CellRule]:
    """Build rules that flag non-null values that do not match their column's data type."""
    present, _ = split_by_presence(schemas, sheets)
    typed_columns = (
        column for column in present if schemas.types.get(column.data_type)
    )
    grouped = _group_habitats_by(typed_columns, "column_name", "data_type", "base_uri")
    rules = []
    for (tab, name, data_type, base_uri), habitats in grouped.items():
        value = quoted(name)
        is_valid = f"({schemas.types[data_type](value)})"
        if base_uri:
            is_valid = f"({is_valid} AND {has_base_uri(value, literal(base_uri))})"
        is_invalid = f"{value} IS NOT NULL AND {is_valid} IS NOT TRUE"
        rules.append(
            CellRule(
                SCHEMA_RULE, tab, name, is_invalid, TYPE_MISMATCH, habitats=habitats
            )
        )
    return rules


def build_schema_rules(schemas: SheetSchemas, sheets: Sheets) -> list[CellRule]:
    """Build all nullability and data type rules for the declared schemas."""
    return [
        *build_requirement_rules(schemas, sheets),
        *build_type_rules(schemas, sheets),
    ]


def find_missing_table_columns(schemas: SheetSchemas, sheets: Sheets) -> DataFrame:
    """Return one finding per non-empty sheet and declared column missing from its row table."""
    _, missing = split_by_presence(schemas, sheets)
    affected_tabs = {SHEETS[column.sheet][1] for column in missing}
    sheet_keys = union_all(
        df.filter(F.lit(tab in affected_tabs)).select("site_id", sheet_alias(tab))
        for tab, df in sheets.items()
    )
    missing_names = replace(schemas, columns=tuple(missing)).declared_names()
    return _missing_column_findings(sheet_keys.distinct(), missing_names)


def find_missing_file_columns(schemas: SheetSchemas, files: DataFrame) -> DataFrame:
    """Return one finding per file and declared column missing from its ``header``."""
    return _missing_column_findings(
        files, F.array_except(schemas.declared_names(), "header")
    )


def check_cells(schemas: SheetSchemas, cells: DataFrame) -> DataFrame:
    """Check nullability and data types of cleaned cells in long format, as read from files."""
    type_branches = (
        f"WHEN data_type = {literal(name)} THEN ({type_check('value')}) IS NOT TRUE"
        for name, type_check in schemas.types.items()
        if type_check
    )
    is_invalid = f"""
        CASE WHEN value IS NULL THEN NOT nullable
             WHEN base_uri IS NOT NULL AND NOT {has_base_uri("value", "base_uri")} THEN true
             {" ".join(type_branches)} END
    """
    declared_cells = cells.join(
        schemas.to_frame(cells.sparkSession), ["sheet", "column_name"]
    )
    diagnosis = f"if(value IS NULL, {literal(MISSING_VALUE)}, {literal(TYPE_MISMATCH)})"
    return _build_findings(declared_cells.filter(is_invalid), diagnosis)


def _missing_column_findings(sheets: DataFrame, missing_names: Column) -> DataFrame:
    missing_columns = sheets.select(
        *SHEET_KEY, F.explode(missing_names).alias("column_name")
    )
    cells = missing_columns.selectExpr(
        "*", "bigint(NULL) AS row_no", "string(NULL) AS value"
    )
    return _build_findings(cells, literal(MISSING_COLUMN))


def _build_findings(cells: DataFrame, diagnosis: str) -> DataFrame:
    rule_name = f"{literal(SCHEMA_RULE)} AS rule_name"
    return cells.selectExpr(*CELL_KEY, rule_name, f"{diagnosis} AS diagnosis", "value")
