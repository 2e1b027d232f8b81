"""Window calculations over groups that may be too large for one task.

A regular window sorts an entire group in one task. Here each group is split into ordered *buckets*,
such as hours. One window runs within each bucket and another over one summary row per bucket, and
the two results are combined. The output is identical to that of a regular window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecheck.operators.joins import join_lookup, disable_broadcast

_NUMBERS_PER_BUCKET = 1000


def _preceding_window(
    key: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    window = Window.partitionBy(*key).orderBy(
        *map(F.desc if descending else F.asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_preceding_rows(
    df: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
    descending: bool = False,
) -> DataFrame:
    """Aggregate preceding rows in the same bucket (``_within``) and earlier ones (``_across``)."""
    bucketed = df.withColumn("_slice", bucket)
    bucket_key = [*key, "_slice"]
    across_buckets = agg_func(F.col("_summary")).over(
        _preceding_window(key, ["_slice"], descending)
    )
    summaries = (
        bucketed.groupBy(*bucket_key)
        .agg(agg_func(value).alias("_summary"))
        .select(*bucket_key, across_buckets.alias("_across"))
    )
    within_bucket = agg_func(value).over(
        _preceding_window(bucket_key, order_by, descending)
    )
    return join_lookup(
        bucketed.withColumn("_within", within_bucket), summaries, bucket_key
    ).drop("_slice")


def hour_bucket(time_column: str) -> Column:
    """Bucket a timestamp column by hours since 1970-01-01."""
    return F.unix_date(F.to_date(time_column)).cast("bigint") * 24 + F.hour(time_column)


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``bucket`` and then ``order_by``."""
    with_counts = _aggregate_preceding_rows(df, key, bucket, order_by, F.lit(1), F.sum)
    row_number = F.zeroifnull("_across") + F.zeroifnull("_within") + 1
    return with_counts.withColumn(output_column, row_number).drop("_within", "_across")


def find_sequence_gaps(
    df: DataFrame, key: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the ``sequence_column`` values missing between 1 and each group's maximum."""
    bucket_size = _NUMBERS_PER_BUCKET
    sequence_no = F.col(sequence_column)
    observed = (
        df.filter(sequence_no > 0)
        .groupBy(*key, F.expr(f"({sequence_column} - 1) div {bucket_size} AS _slice"))
        .agg(F.collect_set(sequence_no).alias("_used"))
    )
    buckets = (
        observed.groupBy(*key)
        .agg(F.max(F.array_max("_used")).alias("_last"))
        .withColumn(
            "_slice", F.expr(f"explode(sequence(0, (_last - 1) div {bucket_size}))")
        )
    )
    expected = F.expr(
        f"sequence(_slice * {bucket_size} + 1, least((_slice + 1) * {bucket_size}, _last))"
    )
    missing = F.explode(F.array_except(expected, F.coalesce("_used", F.array())))
    joined = join_lookup(buckets, disable_broadcast(observed), [*key, "_slice"])
    return joined.select(*key, missing.alias(sequence_column))


def with_nearest_non_null(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    following: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` within each group, or the next one if ``following``.

    ``order_by`` must start with a timestamp column and have no ties within a group.
    """
    sortable_value = F.when(
        value.isNotNull(), F.struct(*order_by, value.alias("_value"))
    )
    agg_func = F.min if following else F.max
    aggregated = _aggregate_preceding_rows(
        df, key, hour_bucket(order_by[0]), order_by, sortable_value, agg_func, following
    )
    return aggregated.withColumn(
        output_column, F.coalesce("_within", "_across")["_value"]
    ).drop("_within", "_across")


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add ``value_column`` from the key's latest version at or before each row's time, or null.

    ``versions`` has the key, time and value columns, with one row per key and time. It is unioned
    with the distinct query times into one timeline, which avoids joining each row to every version.
    """
    query_times = (
        df.select(*key, time_column).distinct().withColumn("_asked", F.lit(True))
    )
    history = versions.select(
        *key,
        time_column,
        F.col(value_column).alias("_known"),
        F.lit(False).alias("_asked"),
    )
    timeline = history.unionByName(query_times, allowMissingColumns=True)
    forward_filled = with_nearest_non_null(
        timeline, key, [time_column, "_asked"], F.col("_known"), value_column
    )
    return join_lookup(
        df,
        forward_filled.filter("_asked").select(*key, time_column, value_column),
        [*key, time_column],
    )
