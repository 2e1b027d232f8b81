"""A merge-on-read Parquet table that supports upserts and deletes by key.

Each merge publishes a delta edition containing only the changed rows, so write cost scales with the
size of the change rather than the table. To keep reads cheap, accumulated deltas are compacted into
one, and the full table is rewritten only once the deltas reach a significant fraction of its size.

Tables used for batch lookups are range-clustered (see ``clustering``), in both the base snapshot
and the deltas. A batch then reads only the files and pages that contain its sites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecheck.functions.quoting import quoted
from tidecheck.layout import union_all
from tidecheck.operators.joins import semi_join, anti_join
from tidecheck.operators.picking import max_row_per_key
from tidecheck.sources.clustering import KeyRanges, write_clustered
from tidecheck.sources.editions import iter_complete_editions, new_edition
from tidecheck.sources.folders import Folder
from tidecheck.sources.scratch import checkpoint

DELETED_COLUMN = "_deleted"

# Edition types: a full snapshot, all deltas since that snapshot compacted, or one merge's delta.
_FULL = "rows"
_FOLDED = "folded_changes"
_CHANGES = "changes"

# Rewrite the table when its deltas reach this fraction of the snapshot's size in bytes.
_REWRITE_THRESHOLD = 0.25


class KeyedTable:
    """A table with one row per key. Keys are compared with null-safe equality."""

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | str,
        cluster_by: Sequence[str] = (),
        fold_after: int = 16,
    ):
        """Open the table stored in ``folder``. It is empty until the first merge.

        ``cluster_by`` lists the lookup columns: integers or strings that never change for a key.
        """
        self._folder = folder
        self._key = tuple(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._cluster_by = tuple(cluster_by)
        self._fold_after = fold_after

    def exists(self) -> bool:
        """Return whether at least one merge has been committed."""
        return bool(self._live_parts())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``near`` on ``cluster_by``.

        The result is a snapshot and is unaffected by later merges.
        """
        parts = self._live_parts()
        lookup_cols = self._cluster_by or self._key
        ranges = KeyRanges()
        if not parts:
            return self._scan([], self._schema)
        if near is not None:
            near = near.select(
                *(F.col(name).cast(self._schema[name].dataType) for name in lookup_cols)
            )
            ranges = KeyRanges.of(near) if self._cluster_by else ranges
        df = self._scan(ranges.paths(parts[0]), self._schema).filter(ranges.condition())
        df = self._apply(df, self._last_changes(parts[1:], ranges)) if parts[1:] else df
        return df if near is None else semi_join(df, near.distinct(), lookup_cols)

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows, at most one per key, and delete those whose ``DELETED_COLUMN`` is true.

        Merges are atomic and idempotent.
        """
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        changes = changes.select(
            *map(quoted, self._schema.names), is_deleted.alias(DELETED_COLUMN)
        )
        parts = self._live_parts()
        if not parts:
            edition_type = _FULL
            df = changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        elif len(parts) <= self._fold_after:
            edition_type, df = _CHANGES, changes
        elif _total_bytes(parts[1:]) < _REWRITE_THRESHOLD * _total_bytes(parts[:1]):
            edition_type = _FOLDED
            df = self._last_changes(parts[1:], KeyRanges(), changes)
        else:
            edition_type = _FULL
            df = self._apply(self.read(), checkpoint(changes))
        with new_edition(self._folder) as edition:
            if self._cluster_by:
                write_clustered(
                    df, edition.folder / edition_type, self._cluster_by, self._key
                )
            else:
                df.hint("rebalance").write.parquet(edition.path(edition_type))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        spark = self._folder.spark
        if not paths:
            return (
                spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _live_parts(self) -> list[Folder]:
        """Return the latest full snapshot, followed by its active deltas, oldest first."""
        deltas, found_compacted = [], False
        for edition in iter_complete_editions(self._folder):
            if edition.has(_FULL):
                return [edition.folder / _FULL, *reversed(deltas)]
            if not found_compacted:
                found_compacted = edition.has(_FOLDED)
                deltas.append(
                    edition.folder / (_FOLDED if found_compacted else _CHANGES)
                )
        if deltas:
            raise FileNotFoundError(
                f"{self._folder.path} has changes but lacks their table"
            )
        return []

    def _last_changes(
        self, parts: list[Folder], ranges: KeyRanges, *pending: DataFrame
    ) -> DataFrame:
        schema = StructType([*self._schema]).add(DELETED_COLUMN, "boolean")
        scans = (
            self._scan(ranges.paths(part), schema).filter(ranges.condition())
            for part in parts
        )
        deltas = [*scans, *pending]
        versioned_df = union_all(
            delta.withColumn("_step", F.lit(i)) for i, delta in enumerate(deltas)
        )
        return max_row_per_key(versioned_df, self._key, ["_step"]).drop("_step")

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        return anti_join(base_df, changes, self._key).unionByName(upserts)


def _total_bytes(parts: list[Folder]) -> int:
    return sum(part.files_and_bytes()[1] for part in parts)


def compute_changes(
    current_df: DataFrame, desired_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes that turn ``current_df`` into ``desired_df``; both must be unique by key.

    ``_change`` labels each row as an ``insert``, ``update`` or ``delete``.
    """
    values = F.struct(
        *(quoted(name) for name in desired_df.columns if name not in key)
    ).alias("_rest")
    old = current_df.select(*key, values).alias("old")
    new = desired_df.select(*key, values).alias("new")
    join_condition = F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in key))
    is_insert = F.isnull("old._rest")
    is_delete = F.isnull("new._rest")
    return (
        old.join(new, join_condition, "full")
        .filter("old._rest IS DISTINCT FROM new._rest")
        .select(
            *(F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in key),
            "new._rest.*",
            is_delete.alias(DELETED_COLUMN),
            F.when(is_insert, "insert")
            .when(is_delete, "delete")
            .otherwise("update")
            .alias("_change"),
        )
    )
