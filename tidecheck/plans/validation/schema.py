"""Schema validation jobs that run the catalog's checks together or individually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import URI_TYPE, is_uri
from tidecheck.layout import CELL_KEY, SHEETS, TABS
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.cleaning import clean_sheets
from tidecheck.operators.schema_checks import (
    select_declared_cells,
    build_requirement_rules,
    build_type_rules,
)
from tidecheck.operators.validation import validate
from tidecheck.plans.preparation.catalog import load_schema_catalog, read_schemas
from tidecheck.plans.validation.stage import Standards, read_cleaned_sheets
from tidecheck.sources.editions import publish
from tidecheck.sources.tables import read_sheets


def check_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find missing columns, missing required values and type mismatches in all sheets.

    Catalog entries with an unknown type accept any text and are written to ``unknown_types``.
    """
    unknown_types = load_schema_catalog(spark, data_dir).filter("NOT known_type")
    with publish(spark, output_dir, "check_schema") as edition:
        edition.write("unknown_types", unknown_types)
    findings = Standards(read_schemas(spark, data_dir)).check(
        read_cleaned_sheets(spark, data_dir)
    )
    return findings.select(*CELL_KEY, "diagnosis", "value")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in required columns, ignoring blank rows."""
    sheets = read_cleaned_sheets(spark, data_dir)
    rules = build_requirement_rules(read_schemas(spark, data_dir), sheets)
    return validate(sheets, rules).select(*CELL_KEY)


def find_type_mismatches(
    spark: SparkSession, data_dir: str, schemas: SheetSchemas
) -> DataFrame:
    """Return the cell key and ``value`` of each type mismatch. Only declared columns are read."""
    tabs = sorted({SHEETS[column.sheet][1] for column in schemas.columns}) or TABS
    sheets = clean_sheets(
        select_declared_cells(schemas, read_sheets(spark, data_dir, tabs))
    )
    return validate(sheets, build_type_rules(schemas, sheets)).select(
        *CELL_KEY, "value"
    )


def _check_types(
    spark: SparkSession, data_dir: str, data_types: Sequence[str]
) -> DataFrame:
    return find_type_mismatches(
        spark, data_dir, read_schemas(spark, data_dir).of_types(*data_types)
    )


def check_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-numeric values in float and double columns, such as ``1,5`` or ``NaN``."""
    return _check_types(spark, data_dir, ["xsd:float", "xsd:double"])


def check_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid values in integer columns, such as ``7.0``."""
    return _check_types(spark, data_dir, ["xsd:integer"])


def check_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid values in boolean columns, such as ``y``."""
    return _check_types(spark, data_dir, ["xsd:boolean"])


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in date columns that are not valid calendar dates in ``YYYY-MM-DD`` format."""
    return _check_types(spark, data_dir, ["xsd:date"])


def check_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in datetime columns that are not ``YYYY-MM-DDTHH:MM`` with an optional offset."""
    return _check_types(spark, data_dir, ["xsd:datetime"])


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in range columns that are not two ascending numbers separated by a hyphen."""
    return _check_types(spark, data_dir, ["range"])


def check_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in list columns that contain a comma."""
    return _check_types(spark, data_dir, ["xsd:list"])


def check_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in URI columns that are not absolute URIs or are outside their base URI."""
    reason = F.when(F.expr(is_uri("value")), "outside base").otherwise("not a uri")
    return _check_types(spark, data_dir, [URI_TYPE]).withColumn("reason", reason)
