"""Repartition by row count, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, which is a poor estimate of the rows' size in memory.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.layout import ROW_KEY
from tidecheck.operators.joins import semi_join, anti_join
from tidecheck.sources.scratch import stage

# Smallest fraction of a full task that is worth scheduling on its own core.
_MIN_TASK_FRACTION = 1 / 16
# Sites up to this fraction of a full task are kept in a single partition.
_MAX_SITE_FRACTION = 1 / 4


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, scaled up to use idle cores."""
    full_tasks = row_count / rows_per_task
    return max(
        ceil(full_tasks),
        min(
            ceil(full_tasks / _MIN_TASK_FRACTION), spark.sparkContext.defaultParallelism
        ),
        1,
    )


def partition_by_site(df: DataFrame, rows_per_task: int) -> list[DataFrame]:
    """Split a row table by site size, into partitions of at most about ``rows_per_task`` rows.

    The first DataFrame is partitioned by site, so grouping by site needs no further shuffle.
    Oversized sites, if any, go into a second DataFrame whose rows are distributed evenly.
    """
    site_key = ["site_id"]
    is_large = F.col("count") > rows_per_task * _MAX_SITE_FRACTION
    site_sizes = stage(df.groupBy(*site_key).count())
    totals = site_sizes.groupBy(is_large).sum("count").collect()
    task_counts = {
        large: compute_task_count(df.sparkSession, total, rows_per_task)
        for large, total in totals
    }
    large_sites = site_sizes.filter(is_large)
    splits = [
        anti_join(df, large_sites, site_key).repartition(
            task_counts.get(False, 1), *site_key
        )
    ]
    if True in task_counts:
        splits.append(
            semi_join(df, large_sites, site_key).repartition(
                task_counts[True], *ROW_KEY
            )
        )
    return splits
