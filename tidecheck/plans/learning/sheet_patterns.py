"""Discovery of undeclared cell formats and column dependencies in the sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.datatypes import is_date
from tidecheck.functions.text import clean_cell, to_format_mask
from tidecheck.layout import CELL_KEY, cell_array, get_cell_columns
from tidecheck.operators.cleaning import unpivot_non_null_cells
from tidecheck.operators.joins import join_lookup
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.plans.profiling.columns import COLUMN_KEY
from tidecheck.sources.scratch import checkpoint, stage
from tidecheck.sources.tables import read_rows, read_sheets

MIN_SUPPORT = 20
MIN_CONFIDENCE_PERCENT = 95


def learn_cell_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells whose format covers under 1% of a column where one format covers over half."""
    cells = unpivot_non_null_cells(read_sheets(spark, data_dir, spread=True))
    cells = cells.withColumn("shape", F.expr(to_format_mask("value")))
    format_key = [*COLUMN_KEY, "shape"]
    format_counts = checkpoint(
        cells.groupBy(*format_key).agg(F.count("*").alias("shape_cells"))
    )
    format_count = F.col("shape_cells")
    column_total = F.col("column_cells")
    dominant_formats = (
        format_counts.groupBy(*COLUMN_KEY)
        .agg(
            F.sum(format_count).alias("column_cells"),
            F.max(format_count).alias("usual_cells"),
            F.max_by("shape", format_count).alias("usual_shape"),
        )
        .filter(F.col("usual_cells") * 2 > column_total)
    )
    rare_formats = join_lookup(
        format_counts, dominant_formats, COLUMN_KEY, "inner"
    ).filter(format_count * 100 < column_total)
    return join_lookup(cells, stage(rare_formats), format_key, "inner").select(
        *CELL_KEY, "value", "shape", "usual_shape", format_count, column_total
    )


def discover_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampling column pairs where one nearly always ``requires`` or is ``after`` the other.

    Only a row's signature matters: which cells are non-null, and the order of its dates. Rows are
    pre-aggregated by signature, so column pairs are generated for just the few distinct signatures.
    """
    rows = read_rows(spark, data_dir, "sampling", spread=True)
    column_names = get_cell_columns(rows)
    derived_columns = {
        "cells": f"transform({cell_array(column_names)}, cell -> {clean_cell('cell')})",
        "days": f"filter(cells, cell -> octet_length(cell) = 10 AND {is_date('cell')})",
        "calendar": "sort_array(array_distinct(days))",
    }
    for name, expr in derived_columns.items():
        rows = with_column_no_inline(rows, name, expr)
    signature = (
        "transform(cells, cell -> cell IS NOT NULL) AS present",
        "transform(cells, cell -> nullif(array_position(calendar, cell), 0)) AS rank",
    )
    signature_counts = (
        rows.selectExpr("habitat", *signature)
        .groupBy("habitat", "present", "rank")
        .count()
    )

    support = F.col("support")
    satisfied = F.col("holds")
    weight = F.col("count")
    columns = F.arrays_zip("name", "present", "rank")
    return (
        signature_counts.withColumn("name", F.lit(column_names))
        .withColumn("a", F.explode(columns))
        .filter("a.present")
        .withColumn("b", F.explode(columns))
        .filter(F.col("a.name") != F.col("b.name"))
        .select(
            "*",
            F.explode(_evaluate_candidate_rules(F.col("a"), F.col("b"))).alias(
                "kind", "verdict"
            ),
        )
        .filter(F.isnotnull("verdict"))
        .withColumns({"column_a": F.col("a.name"), "column_b": F.col("b.name")})
        .groupBy("habitat", "kind", "column_a", "column_b")
        .agg(
            F.sum(weight).alias("support"),
            F.sum(F.when(F.col("verdict"), weight)).alias("holds"),
        )
        .filter(
            (support >= MIN_SUPPORT)
            & (satisfied * 100 >= support * MIN_CONFIDENCE_PERCENT)
        )
        .withColumn("confidence", satisfied / support)
    )


def _evaluate_candidate_rules(a: Column, b: Column) -> Column:
    """Map each rule kind to whether it holds from non-null ``a`` to ``b``; null if inapplicable."""
    return F.create_map(
        F.lit("requires"), b["present"], F.lit("after"), a["rank"] >= b["rank"]
    )
