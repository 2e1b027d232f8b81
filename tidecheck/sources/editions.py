"""Atomic publishing of a job's outputs as numbered versions, called editions.

A job writes its tables to ``{output_dir}/{job}/edition-{n}/`` and then marks that folder complete.
The latest complete edition is the job's output, so a rerun replaces all tables atomically and a
failed run is invisible to readers. Editions are never deleted or overwritten; retention of old
editions is up to the folder's owner. Concurrent writers to the same folder are not supported.

External readers can find the current edition's name in the file ``{output_dir}/{job}/CURRENT``.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidecheck.concurrency import run_concurrently
from tidecheck.functions.quoting import quoted
from tidecheck.layout import Sheets
from tidecheck.sources.folders import Folder
from tidecheck.sources.scratch import resolve_output_dir

POINTER_FILE = "CURRENT"
_COMPLETE_MARKER = "_COMPLETE"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edition:
    """The tables written by one run of a job."""

    folder: Folder

    def path(self, name: str) -> str:
        """Return the path of a table in this edition."""
        return (self.folder / name).path

    def has(self, name: str) -> bool:
        """Return whether this edition contains the named table."""
        return (self.folder / name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this edition."""
        return self.folder.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        stored_df = self.folder.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df

    def write_sheets(self, name: str, sheets: Sheets) -> dict[str, DataFrame]:
        """Write each row table to ``{name}/{tab}`` and return the stored tables by tab."""
        write_tasks = (
            partial(self.write, f"{name}/{tab}", df) for tab, df in sheets.items()
        )
        return dict(zip(sheets, run_concurrently(self.folder.spark, *write_tasks)))


def get_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> Folder:
    """Return the job's subfolder of the output directory."""
    return Folder(spark, resolve_output_dir(spark, output_dir)) / job


def _list_edition_numbers(folder: Folder) -> list[int]:
    matches = (re.fullmatch(r"edition-(\d+)", name) for name in folder.children())
    return sorted(int(match[1]) for match in matches if match)


def _get_edition(folder: Folder, number: int) -> Edition:
    return Edition(folder / f"edition-{number:06d}")


def iter_complete_editions(folder: Folder) -> Iterator[Edition]:
    """Iterate over a folder's complete editions, newest first."""
    editions = (
        _get_edition(folder, number)
        for number in reversed(_list_edition_numbers(folder))
    )
    return (edition for edition in editions if edition.has(_COMPLETE_MARKER))


@contextmanager
def new_edition(folder: Folder) -> Iterator[Edition]:
    """Yield the folder's next edition, marking it complete only if the block exits without error."""
    edition = _get_edition(folder, max(_list_edition_numbers(folder), default=0) + 1)
    yield edition
    (edition.folder / _COMPLETE_MARKER).touch()
    _log.info("published %s", edition.folder.path)


@contextmanager
def publish(spark: SparkSession, output_dir: str | None, job: str) -> Iterator[Edition]:
    """Yield the job's next edition, and update the pointer file once it is complete."""
    folder = get_job_folder(spark, output_dir, job)
    with new_edition(folder) as edition:
        yield edition
    (folder / POINTER_FILE).write_text(edition.folder.path.rpartition("/")[2] + "\n")


def get_current_edition(spark: SparkSession, output_dir: str, job: str) -> Edition:
    """Return the edition written by the job's latest successful run."""
    edition = next(iter_complete_editions(get_job_folder(spark, output_dir, job)), None)
    if edition is None:
        raise FileNotFoundError(f"{job} has published nothing in {output_dir}")
    return edition
