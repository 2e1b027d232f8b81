"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tidecheck.functions.quoting import quoted
from tidecheck.session import using_settings
from tidecheck.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready to take checkpoints.

    A local session without that setting gets a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if urlparse(configured_dir).path.strip("./") + "/" not in (active_dir or ""):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if active_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidecheck-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{ensure_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet for scan pruning and accurate join size estimates.

    The staged table is kept until the application exits.
    """
    return Workspace(rows.sparkSession).stage(rows, partition_by)


class Workspace:
    """A temporary folder for intermediate results, under the checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = (
            Folder(spark, ensure_checkpoint_dir(spark)) / f"staged-{uuid.uuid4().hex}"
        )
        self._system, self._path = self._folder.resolve()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def new_folder(self) -> Folder:
        """Return a unique, unused path in the workspace."""
        return self._folder / uuid.uuid4().hex

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, truncating its lineage."""
        path = self.new_folder().path
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
        staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return (
            staged_df.select(*map(quoted, rows.columns)) if partition_by else staged_df
        )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection, and a job with several materialized steps needs
    disk space for all of its shuffles rather than just the largest.
    """
    return using_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})
