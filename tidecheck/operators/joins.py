"""Many-to-one joins that tolerate skewed join keys.

The lookup tables (sites, names, sample ids) grow with the data, so none has a broadcast hint:
Spark broadcasts those it estimates to be small enough and shuffles the rest. After a shuffle,
adaptive query execution splits a skewed partition across tasks, but only if *both* sides come
directly from a shuffle. A lookup that was just grouped by the join key does not, so the hot key
would stay in one task. Null-safe equality is planned on derived keys, which gives the lookup its
own shuffle and keeps the skew join optimization available.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` with a null-safe join. It must have one row per key."""
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    lookup = lookup.toDF(*(key_aliases.get(name, name) for name in lookup.columns))
    return df.join(lookup, join_condition, how).drop(*key_aliases.values())


def semi_join(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``lookup``, which should have few rows per key."""
    return join_lookup(df, lookup.select(*key), key, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup``, which should have few rows per key."""
    return join_lookup(df, lookup.select(*key), key, "left_anti")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the data.

    Spark estimates size from the compressed source files and ignores explodes. It could otherwise
    collect to the driver a table estimated at a few megabytes that is really 100 times larger.
    """
    return df.hint("merge")
