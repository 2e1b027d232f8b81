"""Loading of the schema catalog and resolution of each sheet's schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidecheck.functions.datatypes import TypePredicate
from tidecheck.operators.catalog import SheetSchemas, normalize_catalog, resolve_columns
from tidecheck.sources.tables import read_table


def load_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised catalog entries, each with a flag for whether its type is known."""
    return normalize_catalog(read_table(spark, data_dir, "schema_catalog"))


def resolve_sheet_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, nullability and base URI of every declared column of the six sheets."""
    return resolve_columns(read_table(spark, data_dir, "schema_catalog"))


def read_schemas(
    spark: SparkSession,
    data_dir: str,
    custom_types: Mapping[str, TypePredicate] | None = None,
) -> SheetSchemas:
    """Read the current sheet schemas from the catalog in ``data_dir``."""
    return SheetSchemas.from_catalog(
        read_table(spark, data_dir, "schema_catalog"), custom_types
    )
