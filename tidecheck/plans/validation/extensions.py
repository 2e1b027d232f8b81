"""Examples of adding a custom data type and a custom rule through the public API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import is_registry_id
from tidecheck.functions.text import fill_template
from tidecheck.layout import Sheets, sheet_row_key_columns
from tidecheck.operators.cleaning import clean_rows
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.rules import TableRule
from tidecheck.operators.validation import validate
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.validation.named_rules import RULE_COLUMNS
from tidecheck.plans.validation.schema import find_type_mismatches
from tidecheck.sources.tables import read_rows


def check_custom_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells in declared ``_orcid`` columns with an invalid format or checksum."""
    schemas = read_schemas(spark, data_dir).with_type(
        "registry_id",
        is_registry_id,
        given_to=lambda column: column.column_name.endswith("_orcid"),
    )
    return find_type_mismatches(spark, data_dir, schemas.of_types("registry_id"))


def _find_duplicate_sample_ids(sheets: Sheets) -> DataFrame:
    rows_with_id = sheets["sampling"].filter(F.isnotnull("source_mat_id"))
    sample_ids = rows_with_id.select(
        *sheet_row_key_columns("sampling"), F.col("source_mat_id").alias("value")
    )
    occurrences = F.col("occurrences")
    duplicate_ids = (
        sample_ids.groupBy("value")
        .agg(F.count("*").alias("occurrences"))
        .filter(occurrences > 1)
    )
    message = fill_template(
        "source_mat_id occurs {n} times in the network", n="occurrences"
    )
    return join_lookup(sample_ids, duplicate_ids, ["value"], "inner").withColumns(
        {
            "column_name": F.lit("source_mat_id"),
            "diagnosis": F.lit("repeated sample id"),
            "extended_diagnosis": F.expr(message),
        }
    )


UNIQUE_SAMPLE_IDS = TableRule("unique_source_mat_id", _find_duplicate_sample_ids)


def custom_rule_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sampling rows with a duplicate sample id, within or across sites."""
    sheets = {
        "sampling": clean_rows(
            read_rows(spark, data_dir, "sampling", ["source_mat_id"])
        )
    }
    return validate(sheets, [UNIQUE_SAMPLE_IDS]).select(*RULE_COLUMNS, "occurrences")
