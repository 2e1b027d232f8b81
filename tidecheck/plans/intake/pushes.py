"""Change data capture for pushed sheets. Each push is a full snapshot of its sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.csv_text import split_fields
from tidecheck.functions.text import empty_to_null, null_to_empty
from tidecheck.layout import CELL_KEY, SHEET_KEY
from tidecheck.operators.joins import join_lookup, semi_join, anti_join
from tidecheck.operators.ordering import with_nearest_non_null
from tidecheck.operators.picking import with_column_no_inline, max_row_per_key
from tidecheck.sources import pushed_files
from tidecheck.sources.editions import get_job_folder
from tidecheck.sources.folders import Folder
from tidecheck.sources.keyed_table import KeyedTable, compute_changes
from tidecheck.sources.pushed_files import PUSH_ORDER
from tidecheck.sources.scratch import checkpoint
from tidecheck.sources.tables import read_table

_SIDES = ("old", "new")
_CELL_SCHEMA = (
    "site_id bigint, sheet string, row_no bigint, column_name string, value string, "
    "since_file_id bigint, since_at timestamp_ntz"
)
_PUSH_SCHEMA = "file_id bigint, site_id bigint, sheet string, pushed_at timestamp_ntz"


def _build_push_history(pushes: DataFrame) -> DataFrame:
    """Return the metadata of each readable push, with its sheet's ``previous_file_id``."""
    readable = checkpoint(
        pushed_files.filter_readable_files(pushes).select(*SHEET_KEY, *PUSH_ORDER)
    )
    return checkpoint(
        with_nearest_non_null(
            readable, SHEET_KEY, PUSH_ORDER, F.col("file_id"), "previous_file_id"
        )
    )


def _prepare_diff_inputs(pushes: DataFrame) -> list[DataFrame]:
    """Return the indexed file contents and the push history, computed concurrently."""
    contents = pushes.select("file_id", "content")
    return run_concurrently(
        pushes.sparkSession,
        lambda: pushed_files.with_block_index(contents),
        lambda: _build_push_history(pushes),
    )


def _diff_records(contents: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` record and header of each row that a push (``step``) changed.

    Records are paired with the same row of the previous file by grouping on (step, row), so even a
    very large sheet is compared in parallel.
    """
    file_sides = history.select(
        F.struct(*history.columns).alias("step"),
        F.expr("stack(2, 'old', previous_file_id, 'new', file_id) AS (side, file_id)"),
    )
    files = pushed_files.with_header(contents.join(file_sides, "file_id"))
    records = {
        side: F.when(F.col("side") == side, F.struct("header", "record"))
        for side in _SIDES
    }
    return (
        pushed_files.extract_record_texts(files, ["step", "side", "header"])
        .groupBy("step", "row_no")
        .agg(
            *(
                F.first(record, ignorenulls=True).alias(side)
                for side, record in records.items()
            )
        )
        .filter(~F.equal_null(*_SIDES))
    )


def _diff_cells(contents: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``old_value`` and ``new_value`` of each cell changed by a push in ``history``."""
    records = _diff_records(contents, history)
    for side in _SIDES:
        records = with_column_no_inline(
            records, f"{side}_fields", split_fields(f"{side}.record")
        )
    column_names = F.array_union(
        *(F.coalesce(f"{side}.header", F.array()) for side in _SIDES)
    )
    cells = records.withColumn(
        "column_name", F.explode(F.array_remove(column_names, ""))
    )
    for side in _SIDES:
        field = pushed_files.field_by_name_sql(
            "column_name", f"{side}.header", f"{side}_fields"
        )
        cells = with_column_no_inline(cells, f"{side}_text", null_to_empty(field))
    value_exprs = (
        f"{empty_to_null(f'{side}_text')} AS {side}_value" for side in _SIDES
    )
    changed = cells.filter("old_text != new_text")
    return changed.selectExpr("step.*", "row_no", "column_name", *value_exprs)


def diff_sheet_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that each readable push added, changed or removed since the previous one."""
    pushes = pushed_files.filter_sheet_files(read_table(spark, data_dir, "sheet_files"))
    contents, history = _prepare_diff_inputs(pushes)
    change_kind = F.when(F.isnull("old_value"), "added").when(
        F.isnull("new_value"), "removed"
    )
    return _diff_cells(
        contents, history.filter(F.isnotnull("previous_file_id"))
    ).select(
        "file_id",
        "previous_file_id",
        *CELL_KEY,
        change_kind.otherwise("changed").alias("change_kind"),
        "old_value",
        "new_value",
    )


def merge_pushes(files: DataFrame, folder: Folder) -> DataFrame:
    """Incrementally merge the pushed files into the folder's table of current cells and return it.

    Only new pushes are read and compared with the stored cells of their sheets. A sheet's history
    is replayed only when a push arrives out of order, after a later one has already been merged.
    """
    cells_table = KeyedTable(
        folder / "cells", CELL_KEY, _CELL_SCHEMA, cluster_by=SHEET_KEY
    )
    merge_log = KeyedTable(folder / "merged_files", ["file_id"], _PUSH_SCHEMA)
    pushes = pushed_files.filter_sheet_files(files)
    processed = merge_log.read()
    new_pushes = checkpoint(
        pushes.select(*processed.columns).join(processed, "file_id", "left_anti")
    )

    order = F.struct(*PUSH_ORDER)
    watermarks = processed.groupBy(*SHEET_KEY).agg(F.max(order).alias("newest"))
    late_pushes = join_lookup(new_pushes, watermarks, SHEET_KEY, "inner").filter(
        order < F.col("newest")
    )
    replay_sheets = checkpoint(late_pushes.select(*SHEET_KEY).distinct())
    pending = new_pushes.unionByName(semi_join(processed, replay_sheets, SHEET_KEY))
    contents, history = _prepare_diff_inputs(
        pushes.join(pending, "file_id", "left_semi")
    )

    changes = _diff_cells(contents, history).selectExpr(
        *CELL_KEY,
        "new_value AS value",
        "struct(pushed_at AS since_at, file_id AS since_file_id) AS since",
        "previous_file_id IS NULL AS from_the_start",
    )
    current = max_row_per_key(changes, CELL_KEY, ["since"]).filter(F.isnotnull("value"))
    stored = cells_table.read(near=history)
    # A value that is the same in all new pushes and in the stored cell keeps the earlier "since".
    previous = anti_join(stored, replay_sheets, SHEET_KEY).selectExpr(
        *CELL_KEY,
        "value AS stored_value",
        "struct(since_at, since_file_id) AS stored_since",
    )
    since_sql = (
        "if(from_the_start AND value = stored_value, least(since, stored_since), since)"
    )
    desired = join_lookup(current, previous, CELL_KEY).withColumn(
        "since", F.expr(since_sql)
    )
    desired = desired.select(*CELL_KEY, "value", "since.*")
    cells_table.merge(compute_changes(stored, desired, CELL_KEY))
    merge_log.merge(new_pushes)
    return cells_table.read()


def merge_pushed_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the table of current cells, each with the push that last changed it."""
    folder = get_job_folder(spark, output_dir, "merge_pushed_sheets")
    return merge_pushes(read_table(spark, data_dir, "sheet_files"), folder)
