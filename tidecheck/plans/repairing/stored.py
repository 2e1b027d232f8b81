"""Repair stage: apply logged repairs, or audit their effect before applying them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.quoting import literal
from tidecheck.functions.text import clean_cell
from tidecheck.layout import (
    CELL_KEY,
    SHEET_ROW_KEY,
    SHEETS,
    Sheets,
    cell_array,
    get_cell_columns,
    sheet_row_key_columns,
    tab_from_alias,
    union_all,
)
from tidecheck.operators.cleaning import (
    clean_rows,
    melt,
    filter_non_blank_raw_rows,
    normalize_rows,
)
from tidecheck.operators.graphs import resolve_pointers
from tidecheck.operators.joins import disable_broadcast
from tidecheck.operators.picking import max_row_per_key
from tidecheck.operators.repairs import (
    CROSS_RUN_PRECEDENCE,
    REPAIRS,
    select_cell_repairs,
    overwrite_cells,
    resolve_repair_conflicts,
    with_stored_repairs,
)
from tidecheck.operators.schema_checks import build_schema_rules
from tidecheck.operators.screening import bloom_filter_by_keys
from tidecheck.operators.validation import validate
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_sheets, read_table


def resolve_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged repair for each cell and the number of distinct repairs proposed."""
    latest_repair = F.max(F.struct(*CROSS_RUN_PRECEDENCE)).alias("last")
    return (
        select_cell_repairs(read_table(spark, data_dir, "finding_log"))
        .groupBy(*CELL_KEY)
        .agg(latest_repair, F.count_distinct("repair").alias("proposals"))
        .select(*CELL_KEY, "last.repair", "last.run_at", "last.rule_seq", "proposals")
    )


def _read_winning_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_repair_conflicts(read_table(spark, data_dir, "finding_log")).select(
        *CELL_KEY, "repair"
    )


def transform_logsheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned and repaired sheets to ``transformed/{tab}``, and return all their values.

    Beside its cells, each stored row lists the columns that were overwritten, as ``_repaired``.
    """
    raw_sheets = read_sheets(spark, data_dir, spread=True)
    sheets = {tab: normalize_rows(df) for tab, df in raw_sheets.items()}
    transformed_sheets = {
        tab: overwrite_cells(df)
        .withColumn("_repaired", F.map_keys(REPAIRS))
        .drop(REPAIRS)
        for tab, df in with_stored_repairs(
            sheets, _read_winning_repairs(spark, data_dir)
        ).items()
    }
    with publish(spark, output_dir, "transform_logsheets") as output_version:
        written_sheets = output_version.write_sheets("transformed", transformed_sheets)
    cells = union_all(
        melt(df, tab, keep=["_repaired"]) for tab, df in written_sheets.items()
    )
    is_repaired = F.array_contains("_repaired", F.col("column_name")).eqNullSafe(True)
    return cells.filter(F.isnotnull("value")).select(
        *CELL_KEY, "value", is_repaired.alias("repaired")
    )


def _is_known_column(sheets: Sheets) -> Column:
    """Check whether a repair's ``column_name`` is a cell column in its ``sheet``'s row table."""
    known_columns = [
        f"{tab}/{name}" for tab, df in sheets.items() for name in get_cell_columns(df)
    ]
    return F.concat_ws("/", tab_from_alias("sheet"), "column_name").isin(known_columns)


def _match_repaired_cells(sheets: Sheets, repairs: DataFrame) -> DataFrame:
    """Return the cells of non-blank rows that a repair targets, each with its ``old_value``.

    To reduce the shuffle, only targeted columns are selected and a Bloom filter drops most rows
    that have no repair.
    """
    targets = repairs.filter(_is_known_column(sheets)).select(
        tab_from_alias("sheet"), "column_name"
    )
    target_columns = set(map(tuple, targets.distinct().collect()))
    matched_dfs = []
    for tab, df in sheets.items():
        columns = [
            name for name in get_cell_columns(df) if (tab, name) in target_columns
        ]
        position = F.expr(
            f"int(array_position(cast({literal(columns)} AS array<string>), column_name))"
        )
        cells = F.expr(cell_array(columns)).alias("cells")
        keyed_df = filter_non_blank_raw_rows(df).select(
            *sheet_row_key_columns(tab), cells
        )
        matched_dfs.append(
            bloom_filter_by_keys(keyed_df, repairs, SHEET_ROW_KEY)
            .join(disable_broadcast(repairs.filter(position > 0)), list(SHEET_ROW_KEY))
            .withColumn("raw", F.element_at("cells", position))
            .selectExpr(
                *CELL_KEY, f"{clean_cell('raw')} AS old_value", "true AS reached"
            )
        )
    return union_all(matched_dfs)


def audit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the winning repairs, reporting each one's effect or why it matches no cell."""
    sheets = read_sheets(spark, data_dir)
    repairs = checkpoint(_read_winning_repairs(spark, data_dir))
    outcome = (
        F.when(~F.col("sheet").isin(*SHEETS), "unknown sheet")
        .when(~_is_known_column(sheets), "unknown column")
        .when(F.isnull("reached"), "unknown row")
        .when(F.col("old_value") == F.col("repair"), "unchanged")
        .otherwise("changed")
    )
    return repairs.join(
        _match_repaired_cells(sheets, repairs), list(CELL_KEY), "left"
    ).select(*CELL_KEY, "repair", "old_value", outcome.alias("outcome"))


def revalidate_after_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schema findings that logged repairs resolve and introduce, per sheet and column.

    Schema checks are row-level, so only rows with a repair need to be validated twice.
    """
    raw_sheets = read_sheets(spark, data_dir, spread=True)
    non_blank_sheets = {
        tab: filter_non_blank_raw_rows(df) for tab, df in raw_sheets.items()
    }
    row_versions = {
        tab: clean_rows(_expand_before_and_after(df))
        for tab, df in with_stored_repairs(
            non_blank_sheets, _read_winning_repairs(spark, data_dir)
        ).items()
    }
    rules = build_schema_rules(read_schemas(spark, data_dir), row_versions)
    failed_before = F.col("before")
    failed_after = F.col("after")
    return (
        validate(row_versions, rules, keep=["_before", "_after"])
        .groupBy(*CELL_KEY)
        .agg(F.bool_or("_before").alias("before"), F.bool_or("_after").alias("after"))
        .groupBy("sheet", "column_name")
        .agg(
            F.count_if(failed_before).alias("findings_before"),
            F.count_if(failed_after).alias("findings_after"),
            F.count_if(failed_before & ~failed_after).alias("resolved"),
            F.count_if(failed_after & ~failed_before).alias("introduced"),
        )
    )


def _expand_before_and_after(df: DataFrame) -> DataFrame:
    """Explode each row with repairs into a ``_before`` and an ``_after`` version.

    Rows without repairs appear once, with both flags set.
    """
    has_no_repairs = F.isnull(REPAIRS)
    is_after = F.col("_after")
    after_flags = F.when(has_no_repairs, F.lit([True])).otherwise(F.lit([False, True]))
    exploded_df = df.withColumn("_after", F.explode(after_flags)).withColumns(
        {
            "_before": has_no_repairs | ~is_after,
            REPAIRS: F.when(is_after, F.col(REPAIRS)),
        }
    )
    return overwrite_cells(exploded_df)


def repair_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained repairs transitively into a per-column value mapping, flagging cycles."""
    value, repair = F.col("value"), F.col("repair")
    replacements = (
        read_table(spark, data_dir, "finding_log")
        .filter((value != "") & (repair != "") & (value != repair))
        .select("column_name", value, *CROSS_RUN_PRECEDENCE)
    )
    edges = max_row_per_key(
        replacements, ["column_name", "value"], CROSS_RUN_PRECEDENCE
    ).select("column_name", value.alias("node"), repair.alias("target"))
    return resolve_pointers(edges, within=["column_name"]).select(
        "column_name",
        F.col("node").alias("value"),
        F.col("target").alias("next_value"),
        F.col("final").alias("final_value"),
        "hops",
        F.isnull("final").alias("loops"),
    )
