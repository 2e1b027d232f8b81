"""Column profiles: completeness, cardinality, inferred types and frequent invalid values."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.datatypes import BUILT_IN_TYPES, URI_TYPE
from tidecheck.functions.text import is_present, strip
from tidecheck.layout import SHEET_KEY, union_all
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.cleaning import (
    melt,
    filter_non_blank_raw_rows,
    unpivot_non_null_cells,
)
from tidecheck.operators.dealing import partition_by_site
from tidecheck.operators.schema_checks import check_cells, select_declared_cells
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.session import limit_partition_size
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_sheets

COLUMN_KEY = ("sheet", "column_name")

# Candidate types for inference, most specific first. Each maps to a cheap prefilter that all valid
# values pass. `value < ':'` works because digits, signs and the decimal point sort before a colon.
INFERABLE_TYPES = {
    "xsd:boolean": "octet_length(value) <= 5",
    "xsd:integer": "value < ':'",
    "xsd:double": "value < ':'",
    "xsd:date": "octet_length(value) = 10",
    "xsd:datetime": "value < ':' AND contains(value, 'T')",
    "range": "value < ':' AND octet_length(replace(value, '-')) = octet_length(value) - 1",
    URI_TYPE: "contains(value, ':')",
}
INFERENCE_PERCENT = 90

# Limits memory use: an exact distinct count holds all of a task's distinct values at once.
_CELLS_PER_TASK = 1_000_000


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filled cells, padded cells and missing-value markers per site and declared column."""
    schemas = read_schemas(spark, data_dir)
    raw_sheets = read_sheets(spark, data_dir)

    def profile_tab(tab: str) -> DataFrame:
        parts = partition_by_site(
            raw_sheets[tab], _CELLS_PER_TASK // len(raw_sheets[tab].columns)
        )
        return union_all(_compute_completeness(schemas, tab, part) for part in parts)

    row_count = union_all(df.select("site_id") for df in raw_sheets.values()).count()
    with limit_partition_size(spark, row_count):
        return stage(
            union_all(
                run_concurrently(
                    spark, *(partial(profile_tab, tab) for tab in raw_sheets)
                )
            )
        )


def _compute_completeness(schemas: SheetSchemas, tab: str, df: DataFrame) -> DataFrame:
    cells = melt(
        select_declared_cells(schemas, {tab: filter_non_blank_raw_rows(df)})[tab], tab
    )
    stripped = F.col("stripped")
    has_value = F.expr(is_present("stripped"))
    return (
        cells.join(schemas.to_frame(df.sparkSession), list(COLUMN_KEY), "left_semi")
        .withColumn("stripped", F.expr(strip("value")))
        .groupBy(*SHEET_KEY, "column_name")
        .agg(
            F.count("*").alias("sheet_rows"),
            F.count_if(has_value).alias("present"),
            F.count_if(~has_value & (stripped != "")).alias("spelt_missing"),
            F.count_if(has_value & (stripped != F.col("value"))).alias("padded"),
            F.count_distinct(F.when(has_value, stripped)).alias("distinct_values"),
        )
        .withColumn("filled_share", F.col("present") / F.col("sheet_rows"))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's inferred type alongside its declared type.

    The inferred type is the most specific one that matches at least 90% of the non-null cells.
    """
    present_count = F.col("present")
    type_checks = {
        name: F.expr(f"{prefilter} AND {BUILT_IN_TYPES[name]('value')}")
        for name, prefilter in INFERABLE_TYPES.items()
    }
    counts = (
        unpivot_non_null_cells(read_sheets(spark, data_dir, spread=True))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("present"),
            *(
                F.count(F.when(check, 1)).alias(name)
                for name, check in type_checks.items()
            ),
        )
    )

    def match_type(name: str, match_count: Column) -> Column:
        candidate = F.struct(
            F.lit(name).alias("inferred_type"), match_count.alias("passing")
        )
        return F.when(match_count * 100 >= present_count * INFERENCE_PERCENT, candidate)

    inferred = F.coalesce(
        *(match_type(name, F.col(name)) for name in INFERABLE_TYPES),
        match_type("xsd:string", present_count),
    )
    return (
        counts.withColumn("inferred", inferred)
        .join(read_schemas(spark, data_dir).to_frame(spark), list(COLUMN_KEY), "left")
        .select(
            *COLUMN_KEY,
            present_count,
            "inferred.*",
            F.col("data_type").alias("declared_type"),
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, to distinguish categorical columns from identifiers.

    Only HyperLogLog sketches are shuffled. With 2^14 buckets their standard error is 0.8%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", 14))
    return (
        unpivot_non_null_cells(read_sheets(spark, data_dir, spread=True))
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("present"), estimate.alias("approx_distinct"))
    )


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that account for about 1.5% or more of a column's type mismatches.

    A frequent-items sketch avoids shuffling the long tail of rare values. With 10,000 tracked
    items, its error is below 0.03% of a column's findings. The top 100 are sufficient because no
    more than 100 values can reach the threshold.
    """
    checked_types = (name for name, check in BUILT_IN_TYPES.items() if check)
    schemas = read_schemas(spark, data_dir).of_types(*checked_types)
    sheets = select_declared_cells(schemas, read_sheets(spark, data_dir, spread=True))
    mismatches = check_cells(schemas, unpivot_non_null_cells(sheets))
    top_values = F.expr("approx_top_k(value, 100, 10000)")
    total = F.col("column_findings")
    return (
        mismatches.groupBy("column_name")
        .agg(top_values.alias("top"), F.count("*").alias("column_findings"))
        .select("column_name", F.inline("top").alias("value", "approx_count"), total)
        .filter(F.col("approx_count") >= 0.015 * total)
    )
