"""Find the few duplicates in a very large set of fingerprints with a single shuffle.

Within a batch, only the first occurrence of a fingerprint goes to that fingerprint's partition.
Later occurrences are already known to be duplicates and are salted by ``doc_id`` to avoid skew.

A row's partition therefore depends on the rows before it. After an executor loss, some partitions
have read a task's first attempt while others read its retry, so a row that changed partition
between attempts would be lost or duplicated. To keep retries deterministic, each task sorts its
documents first.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecheck.llm.batches import split_batches

_ALONE, _FIRST, _AGAIN = range(3)


def mark_repeats(keys: np.ndarray) -> np.ndarray:
    """Compute the ``seen`` column required by ``drop_singletons`` for one batch of fingerprints."""
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    seen = np.full(len(keys), _ALONE, np.int8)
    seen[order[equal_to_next]] = seen[order[equal_to_next + 1]] = _AGAIN
    # The unstable sort breaks ties differently across CPUs, so it cannot pick the first occurrence.
    duplicates = np.flatnonzero(seen == _AGAIN)
    seen[duplicates[np.unique(keys[duplicates], return_index=True)[1]]] = _FIRST
    return seen


def compute_marked_fingerprints(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``fingerprint_fn`` to batches of ``doc_id`` and ``text``, and append ``seen``.

    ``texts`` must also have a ``text_hash`` column. ``schema`` must include ``key`` and ``doc_id``.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [fingerprint_fn(chunk) for chunk in split_batches([batch])]
            columns = {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
            chunks.clear()
            yield pa.record_batch(columns | {"seen": mark_repeats(columns["key"])})

    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    return sorted_texts.mapInArrow(mark_batches, f"{schema}, seen byte")


def drop_singletons(fingerprints: DataFrame) -> DataFrame:
    """Keep the rows from ``compute_marked_fingerprints`` whose ``key`` occurs more than once."""
    seen = F.col("seen")
    salted_window = Window.partitionBy("key", F.when(seen == _AGAIN, F.col("doc_id")))
    is_duplicate = (F.count("*").over(salted_window) > 1) | (seen != _ALONE)
    return fingerprints.withColumn("seen", is_duplicate).filter("seen").drop("seen")
