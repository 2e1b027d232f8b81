"""Schemas and readers for input tables, each stored as ``{name}.parquet`` in a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.quoting import quoted
from tidecheck.layout import SITE_HABITAT_KEY, STANDARD_CELL_COLUMNS, TABS
from tidecheck.sources.folders import Folder


def _build_row_schema(cells: Sequence[str]) -> str:
    metadata_ddl = (
        "site_id bigint, habitat string, row_no bigint, received_at timestamp_ntz"
    )
    return ", ".join([metadata_ddl, *(f"{quoted(name)} string" for name in cells)])


SCHEMAS = {
    **{
        f"{tab}_rows": _build_row_schema(cells)
        for tab, cells in STANDARD_CELL_COLUMNS.items()
    },
    "retyped_rows": _build_row_schema(STANDARD_CELL_COLUMNS["sampling"]),
    "sheet_files": (
        "file_id bigint, site_id bigint, file_name string, pushed_at timestamp_ntz, content string"
    ),
    "site_settings": (
        "site_id bigint, repository string, water_logsheet_url string, "
        "sediment_logsheet_url string, threshold_date string, assignee string"
    ),
    "schema_catalog": (
        "entry_no bigint, logsheet_type string, logsheet_tab string, logsheet_column_title string, "
        "data_type_out string, requirement string, base_uri string"
    ),
    "taxon_pages": "tax_id string, fetched_at timestamp_ntz, html string",
    "person_responses": (
        "orcid string, fetched_at timestamp_ntz, status int, moved_to string, body string"
    ),
    "finding_log": (
        "site_id bigint, run_at timestamp_ntz, sheet string, row_no bigint, column_name string, "
        "rule_name string, rule_seq int, diagnosis string, value string, "
        "extended_diagnosis string, repair string, dismissed boolean"
    ),
}

# Compressed input below the first size is not worth a task; above the second, the scan splits it.
_MIN_BYTES_PER_TASK = 512 << 10
_SPLIT_BYTES_PER_CORE = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a row table that is too small to give every core an input split.

    Intended for jobs with expensive per-cell work. Larger tables are returned without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = Folder(spark, path).files_and_bytes()
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    is_small = (
        num_files < num_partitions and total_bytes < num_cores * _SPLIT_BYTES_PER_CORE
    )
    # Adjacent rows are similar, so keeping short runs together halves the shuffle size.
    return (
        df.repartition(num_partitions, *SITE_HABITAT_KEY, F.expr("row_no div 256"))
        if is_small
        else df
    )


def read_rows(
    spark: SparkSession,
    data_dir: str,
    tab: str,
    cells: Sequence[str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a tab's row table with the given ``cells`` columns, or all columns by default.

    If ``spread`` is true, apply ``repartition_if_small``.
    """
    path = table_path(data_dir, f"{tab}_rows")
    reader = (
        spark.read if cells is None else spark.read.schema(_build_row_schema(cells))
    )
    return (
        repartition_if_small(reader.parquet(path), path)
        if spread
        else reader.parquet(path)
    )


def read_sheets(
    spark: SparkSession, data_dir: str, tabs: Sequence[str] = TABS, spread: bool = False
) -> dict[str, DataFrame]:
    """Read the row tables with all their columns, keyed by tab."""
    read_tasks = (
        partial(read_rows, spark, data_dir, tab, spread=spread) for tab in tabs
    )
    return dict(zip(tabs, run_concurrently(spark, *read_tasks)))
