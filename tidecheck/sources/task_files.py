"""Executor-side file I/O with explicit file names, which Spark's writers do not support.

Storage is accessed through Arrow: local and network file systems, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_file_parallelism(df: DataFrame) -> int:
    """Return the task count for work with high per-file overhead: enough to use every core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


class TaskFolder:
    """Executor-side access to a shared folder, identified by the URI from ``Folder.uri``."""

    def __init__(self, uri: str):
        self._system, self._root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))

    def open(self, name: str) -> pa.NativeFile:
        """Open a file under the folder for random-access reads."""
        return self._system.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Create a file under the folder by writing a temporary file and renaming it on success.

        A failed task therefore leaves no partial file at the final path, and retries are idempotent
        because they write the same bytes.
        """
        path = f"{self._root}/{name}"
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        self._system.create_dir(parent)
        with self._system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        self._system.move(temp_path, path)
