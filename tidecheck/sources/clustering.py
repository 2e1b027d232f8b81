"""Range-clustered Parquet tables that support data skipping for key lookups.

Hash bucketing would spread any realistic batch over all files. Sorting instead co-locates each
site's rows, while a large site can span as many files as it needs. A *zone map* stored alongside
the files records each file's min and max key. A lookup opens only the files that overlap one of
its key ranges, and Parquet's min/max statistics then skip row groups and pages within them.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.operators.dealing import compute_task_count
from tidecheck.sources.folders import Folder
from tidecheck.sources.scratch import Workspace

_ZONE_MAP_FILE = "_ZONES.json"
# Target number of files per table, subject to lower and upper bounds on rows per file.
_FILES = 128
_LEAST_ROWS = 500
_MOST_ROWS = 1_000_000
_ROWS_PER_SORT = 250_000
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.row.count.limit": 2000}
# A lookup collects one range per leading column value. Above this limit, it does a full scan.
_MAX_RANGES = 100_000
# Above this many leading column values, predicate pushdown costs more than it saves and is skipped.
_MAX_PUSHDOWN_VALUES = 2000


def _compute_key_bounds(
    df: DataFrame, group_by: Column, columns: Sequence[str]
) -> DataFrame:
    key = F.struct(*columns)
    return df.groupBy(group_by.alias("_group")).agg(F.min(key), F.max(key))


def _nulls_first_sort_key(key: Sequence) -> tuple:
    """Return a Python sort key that matches Spark's nulls-first ordering."""
    return tuple(() if value is None else (value,) for value in key)


def write_clustered(
    df: DataFrame, folder: Folder, columns: Sequence[str], key: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new folder with a zone map, sorted by integer or string ``columns``.

    Rows with equal values in those columns are distributed across partitions by ``key``.
    """
    # Range partitioning reads its input twice, so stage the unsorted rows first.
    with Workspace(folder.spark) as workspace:
        staged_df = workspace.stage(df)
        row_count = staged_df.count()
        rows_per_file = min(max(row_count // _FILES, _LEAST_ROWS), _MOST_ROWS)
        num_partitions = compute_task_count(folder.spark, row_count, _ROWS_PER_SORT)
        partitioned_df = staged_df.repartitionByRange(
            num_partitions, *dict.fromkeys([*columns, *key])
        )
        writer = partitioned_df.sortWithinPartitions(*columns).write
        writer.options(maxRecordsPerFile=rows_per_file, **_PARQUET_OPTIONS).parquet(
            folder.path
        )
    written_df = folder.spark.read.schema(df.schema).parquet(folder.path)
    zones = _compute_key_bounds(
        written_df, F.col("_metadata.file_name"), columns
    ).collect()
    (folder / _ZONE_MAP_FILE).write_text(
        json.dumps({"columns": list(columns), "zones": zones})
    )


@dataclass(frozen=True)
class KeyRanges:
    """Disjoint key ranges, as sorted ``lows`` and ``highs``. Empty ``columns`` matches all keys."""

    columns: Sequence[str] = ()
    lows: Sequence[tuple] = ()
    highs: Sequence[tuple] = ()

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyRanges":
        """Build ranges that cover ``keys``, one per distinct value of the leading column."""
        bounds = _compute_key_bounds(keys, keys[0], keys.columns).take(_MAX_RANGES + 1)
        if len(bounds) > _MAX_RANGES:
            return cls()
        return cls(
            keys.columns,
            *(sorted(_nulls_first_sort_key(row[i]) for row in bounds) for i in (1, 2)),
        )

    def paths(self, folder: Folder) -> list[str]:
        """Return the paths to scan, pruning files if the table has a zone map on these columns."""
        if not self.columns or not (folder / _ZONE_MAP_FILE).exists():
            return [folder.path]
        zone_map = json.loads((folder / _ZONE_MAP_FILE).read_text())
        if zone_map["columns"] != list(self.columns):
            return [folder.path]
        return [
            (folder / file_name).path
            for file_name, *bounds in zone_map["zones"]
            if self._meets(*bounds)
        ]

    def condition(self) -> Column:
        """Return a predicate for Parquet pushdown that keeps every key within the ranges."""
        if not self.columns or len(self.lows) > _MAX_PUSHDOWN_VALUES:
            return F.lit(True)
        leading_column = F.col(self.columns[0])
        return (
            leading_column.isin([value for low in self.lows for value in low[0]])
            | leading_column.isNull()
        )

    def _meets(self, min_key: Sequence, max_key: Sequence) -> bool:
        index = bisect_left(self.highs, _nulls_first_sort_key(min_key))
        return index < len(self.lows) and self.lows[index] <= _nulls_first_sort_key(
            max_key
        )
