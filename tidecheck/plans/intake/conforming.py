"""Conform site files with differing column layouts to the catalog schema and combine them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.csv_text import split_fields
from tidecheck.functions.text import ascii_lower, clean_cell, strip
from tidecheck.layout import SHEET_KEY, SHEET_ROW_KEY, SHEETS
from tidecheck.operators.catalog import SheetSchemas
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.plans.intake.files import current_datasets
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.plans.preparation.settings import plan_site_runs
from tidecheck.session import using_settings
from tidecheck.sources import pushed_files
from tidecheck.sources.editions import Edition, publish
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_table


def _with_source_mapping(files: DataFrame, schemas: SheetSchemas) -> DataFrame:
    """Add the ``declared`` columns with their header indexes (``places``) and names (``sources``).

    Indexes are zero-based, and negative for unmatched columns. They are computed once per file.
    """
    normalized_sql = (
        f"if(array_contains(declared, field), NULL, {ascii_lower(strip('field'))})"
    )
    exact_match_sql = "nullif(array_position(header, name), 0)"
    index_sql = f"int(coalesce({exact_match_sql}, array_position(loose, {ascii_lower('name')}))) - 1"
    column_exprs = {
        "loose": f"transform(header, field -> {normalized_sql})",
        "places": f"transform(declared, name -> {index_sql})",
        "sources": "transform(places, place -> get(header, place))",
    }
    files = files.withColumn("declared", schemas.declared_names())
    for name, expr in column_exprs.items():
        files = with_column_no_inline(files, name, expr)
    return files


def _detect_column_changes(files: DataFrame) -> DataFrame:
    """Return each file's ``created``, ``renamed`` and ``dropped`` columns."""
    file_key = ("file_id", *SHEET_KEY)
    mappings = files.selectExpr(*file_key, "inline(arrays_zip(declared, sources))")
    changes = mappings.filter("declared IS DISTINCT FROM sources").selectExpr(
        *file_key,
        "if(sources IS NULL, 'created', 'renamed') AS change",
        "declared AS column_name",
        "sources AS source_name",
    )
    dropped_sql = (
        "explode(filter(header, (field, place) -> NOT array_contains(places, place)))"
    )
    return changes.union(files.selectExpr(*file_key, "'dropped'", "NULL", dropped_sql))


def _write_sheet(
    edition: Edition, records: DataFrame, schemas: SheetSchemas, alias: str
) -> None:
    names = [column.column_name for column in schemas.columns if column.sheet == alias]
    cells = (F.col("cells")[index].alias(name) for index, name in enumerate(names))
    rows = records.filter(F.col("sheet") == alias).select("site_id", "row_no", *cells)
    edition.write(f"sheets/{alias}", rows)


def conform_sheet_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sheet type, for all sites, to ``sheets/{alias}`` with the declared columns.

    Each column maps to the header field with the same name, falling back to an undeclared field
    that differs only in surrounding whitespace and ASCII case. Unmatched columns are filled with
    nulls. ``column_changes`` lists the changes made to each file. Returns one row per cleaned cell
    of every non-blank record.
    """
    schemas = read_schemas(spark, data_dir)
    with publish(spark, output_dir, "conform_sheet_columns") as edition:
        raw_files = read_table(spark, data_dir, "sheet_files")
        plans = plan_site_runs(spark, data_dir)
        files = _with_source_mapping(
            current_datasets(raw_files, plans, edition), schemas
        )
        records = pushed_files.extract_record_texts(
            files, [*SHEET_KEY, "places", "sources"]
        )
        records = with_column_no_inline(records, "fields", split_fields("record"))
        mapped_sql = "transform(places, place -> get(fields, place))"
        records = with_column_no_inline(
            records, "cells", f"transform({mapped_sql}, cell -> {clean_cell('cell')})"
        )
        non_blank_records = records.filter("array_max(cells) IS NOT NULL")
        records = stage(
            non_blank_records.select(*SHEET_ROW_KEY, "sources", "cells"), ["sheet"]
        )
        # A catalog may declare two columns whose names differ only in case.
        with using_settings(spark, {"spark.sql.caseSensitive": "true"}):
            run_concurrently(
                spark,
                partial(edition.write, "column_changes", _detect_column_changes(files)),
                *(
                    partial(_write_sheet, edition, records, schemas, alias)
                    for alias in SHEETS
                ),
            )
    cells = F.inline(
        F.arrays_zip(schemas.declared_names().alias("names"), "sources", "cells")
    )
    return records.select(
        *SHEET_ROW_KEY, cells.alias("column_name", "source_name", "value")
    )
