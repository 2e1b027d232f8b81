"""Resolve the schema catalog into column declarations for each sheet."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import BUILT_IN_TYPES, URI_TYPE, TypePredicate
from tidecheck.functions.quoting import literal
from tidecheck.functions.text import empty_to_null, strip
from tidecheck.layout import SHEETS
from tidecheck.operators.picking import max_row_per_key

# Misspelled type names found in catalogs, mapped to the correct names.
TYPE_CORRECTIONS = {"xd:float": "xsd:float"}

# (sheet alias, column name) pairs that are optional regardless of the catalog.
ALWAYS_OPTIONAL = (("wm", "ph"),)

# Declarations become expressions in the query plan, so larger catalogs are rejected.
MAX_DECLARED_COLUMNS = 20_000

_log = logging.getLogger(__name__)


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Trim the catalog fields, lowercase all but the title, and add a ``known_type`` flag."""

    def trim_to_null(name: str) -> str:
        return empty_to_null(strip(name))

    declared_type = f"lower({trim_to_null('data_type_out')})"
    is_known_type = (
        f"array_contains({literal(list(BUILT_IN_TYPES))}, data_type_out) IS TRUE"
    )
    return catalog.selectExpr(
        "entry_no",
        f"lower({trim_to_null('logsheet_type')}) AS logsheet_type",
        f"lower({trim_to_null('logsheet_tab')}) AS logsheet_tab",
        f"{trim_to_null('logsheet_column_title')} AS logsheet_column_title",
        f"coalesce({literal(TYPE_CORRECTIONS)}[{declared_type}], {declared_type}) AS data_type_out",
        f"lower({trim_to_null('requirement')}) AS requirement",
        f"lower({trim_to_null('base_uri')}) AS base_uri",
    ).selectExpr("*", f"{is_known_type} AS known_type")


def _expand_declarations(catalog: DataFrame) -> DataFrame:
    """Explode the catalog into one row per entry and applicable sheet.

    Entries list their sheets as free text. An entry applies to a sheet if that text contains the
    habitat's initial and the tab name.
    """
    sheet_exprs = (
        f"if(contains(logsheet_type, '{habitat[0]}') AND contains(logsheet_tab, '{tab}'), "
        f"'{alias}', NULL)"
        for alias, (habitat, tab) in SHEETS.items()
    )
    is_exempt = f"array_contains({literal(ALWAYS_OPTIONAL)}, array(sheet, logsheet_column_title))"
    return (
        normalize_catalog(catalog)
        .selectExpr("*", f"explode(array({', '.join(sheet_exprs)})) AS sheet")
        .filter("sheet IS NOT NULL AND logsheet_column_title IS NOT NULL")
        .selectExpr(
            "entry_no",
            "sheet",
            "logsheet_column_title AS column_name",
            "data_type_out AS data_type",
            f"requirement <=> 'optional' OR {is_exempt} AS nullable",
            f"if(data_type_out = {literal(URI_TYPE)}, base_uri, NULL) AS base_uri",
        )
    )


def resolve_columns(catalog: DataFrame) -> DataFrame:
    """Deduplicate declarations by sheet alias and column name, keeping the last catalog entry."""
    latest = max_row_per_key(
        _expand_declarations(catalog), ["sheet", "column_name"], ["entry_no"]
    )
    return latest.drop("entry_no")


class DeclaredColumn(NamedTuple):
    """The catalog's declaration for one column of one sheet."""

    sheet: str
    column_name: str
    data_type: str | None
    nullable: bool
    base_uri: str | None = None


@dataclass(frozen=True)
class SheetSchemas:
    """Column declarations for the six sheets, and the type predicates that validate their cells."""

    columns: tuple[DeclaredColumn, ...]
    types: Mapping[str, TypePredicate | None] = field(
        default_factory=lambda: BUILT_IN_TYPES
    )

    @classmethod
    def from_catalog(
        cls, catalog: DataFrame, custom_types: Mapping[str, TypePredicate] | None = None
    ) -> "SheetSchemas":
        """Build schemas from a catalog that may use ``custom_types``. Unknown types are logged."""
        rows = _expand_declarations(catalog).take(MAX_DECLARED_COLUMNS + 1)
        if len(rows) > MAX_DECLARED_COLUMNS:
            raise ValueError(
                f"the catalog declares more than {MAX_DECLARED_COLUMNS} columns"
            )
        declarations = (
            DeclaredColumn(*row[1:]) for row in sorted(rows, key=lambda row: row[:2])
        )
        schemas = cls(
            tuple({(c.sheet, c.column_name): c for c in declarations}.values())
        )
        for name, predicate in (custom_types or {}).items():
            schemas = schemas.with_type(name, predicate)
        for sheet, name, data_type, *_ in schemas.of_unknown_type():
            _log.warning(
                "%s.%s has the unknown type %r; any text passes", sheet, name, data_type
            )
        return schemas

    def of_unknown_type(self) -> list[DeclaredColumn]:
        """Return the columns whose data type is not registered."""
        return [column for column in self.columns if column.data_type not in self.types]

    def with_type(
        self,
        name: str,
        predicate: TypePredicate,
        given_to: Callable[[DeclaredColumn], bool] | None = None,
    ) -> "SheetSchemas":
        """Return a copy with a new type registered and assigned to columns matching ``given_to``."""
        if name in self.types:
            raise ValueError(f"the type {name!r} exists already")
        columns = tuple(
            (
                column._replace(data_type=name, base_uri=None)
                if given_to and given_to(column)
                else column
            )
            for column in self.columns
        )
        return SheetSchemas(columns, {**self.types, name: predicate})

    def of_types(self, *type_names: str) -> "SheetSchemas":
        """Return a copy containing only the columns of the given types."""
        return replace(
            self, columns=tuple(c for c in self.columns if c.data_type in type_names)
        )

    def declared_names(self) -> Column:
        """Return an array column of the column names declared for each row's ``sheet``."""
        names_by_sheet = {alias: [] for alias in SHEETS}
        for column in self.columns:
            names_by_sheet[column.sheet].append(column.column_name)
        return F.expr(
            f"cast({literal(names_by_sheet)} AS map<string, array<string>>)[sheet]"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the declarations as a broadcast DataFrame, bounded by ``MAX_DECLARED_COLUMNS``."""
        schema = pa.schema(
            (name, pa.bool_() if name == "nullable" else pa.string())
            for name in DeclaredColumn._fields
        )
        table = pa.Table.from_pylist(
            [column._asdict() for column in self.columns], schema
        )
        return F.broadcast(spark.createDataFrame(table))
