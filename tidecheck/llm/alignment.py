"""Align the output of two tokenizers and score each link by its corpus-wide frequency.

Links are counted with an external sort that spills to the shared directory (see ``spill_runs``).

1. Each task aligns its texts. Whenever enough links are buffered, it sorts them and spills one
   compressed run of pair-document records per radix of the B token ID.
2. The runs of each radix are merged with a heap, using a bounded fan-in and as many passes as
   needed. A merged run has at most one entry per ID pair, regardless of corpus size.
3. Merged pairs are sorted by B token ID, so a single scan finds each ID's maximum count. The
   radix's records are streamed against them, and each run emits per-document partial sums.

As a result, task input size does not grow with the corpus or with token skew. Text is never
shuffled, and each document is encoded only once.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecheck.functions.quoting import quoted
from tidecheck.llm.batches import PickleByValue, split_batches, cache_per_worker
from tidecheck.llm.spill_runs import (
    PLACE_BITS,
    RADIX_BITS,
    SpillBuffer,
    PairTotals,
    sum_contributions,
    decode_pair_ids,
    merge_pairs,
)
from tidecheck.llm.token_pairs import TokenAligner, TokenizerFiles
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOC_STAT_COLUMNS = ("n_best", "count_sum")
# A task writes its documents and runs to one table so that a retry replaces them atomically.
_SPILL_SCHEMA = (
    "spill long, radix long, pairs binary, records binary, "
    "place long, n_a long, n_b long, n_groups long, n_links long, groups string"
)
_MAX_LINKS = 1 << PLACE_BITS - 1


class Alignment(NamedTuple):
    """Aligned ``documents`` and token ``pairs`` (``id_a``, ``id_b``, ``count``, ``is_best``)."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs_df: DataFrame,
    tokenizer_files: TokenizerFiles,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    spill_links: int = _MAX_LINKS,
    fan_in: int = 512,
) -> Alignment:
    """Encode each document with tokenizers A and B and align the resulting tokens.

    A encodes the text with a space prepended; B adds that space itself. Token boundaries shared by
    both split the text into groups. A link is an A token and a B token whose byte ranges overlap,
    and its count is the corpus frequency of that ID pair. The ``text`` column is replaced with:

    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    * ``n_best``, the number of links with the highest count for their B token ID, including ties;
    * ``count_sum``, the sum of the document's link counts;
    * ``groups``, the token IDs formatted as ``a1,a2|b1;a3|b2,b3``. This is several times longer
      than the text, so ``transform_groups`` can shrink it before it is stored.

    Special-token strings are encoded as plain text. Text that is null, empty or does not round-trip
    through both tokenizers yields no tokens. All rows are counted, including duplicates and rows
    with no ID. ``spill_links`` and ``fan_in`` control task size and do not affect the result.
    """
    if not 0 < spill_links <= _MAX_LINKS or fan_in < 2:
        raise ValueError(
            f"spill_links must be 1 to {_MAX_LINKS}, and fan_in at least 2"
        )
    spark = docs_df.sparkSession
    added_columns = (*_SIZE_COLUMNS, *_DOC_STAT_COLUMNS, "groups")
    passthrough_columns = [
        name for name in docs_df.columns if name.lower() not in ("text", *added_columns)
    ]
    aliases = {f"other_{i}": name for i, name in enumerate(passthrough_columns)}
    texts_df = docs_df.select(
        "text", *(F.col(quoted(aliases[alias])).alias(alias) for alias in aliases)
    )
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        spilled_df = _spill_runs(texts_df, tokenizer_files, spill_links)
        staged_df = workspace.stage(
            spilled_df.withColumn("groups", transform_groups(F.col("groups")))
        )
        num_bundles = max(1, -(-staged_df.where("place = 0").count() // fan_in))
        bundle_id = F.pmod(F.xxhash64("spill"), num_bundles).alias("bundle")
        runs_df = staged_df.where("place IS NULL").select(
            "radix", bundle_id, "spill", "pairs", "records"
        )
        totals_df = stage(_merge_runs(runs_df, num_bundles, fan_in))
        aligned_df = stage(
            staged_df.where("place IS NOT NULL")
            .join(
                _compute_doc_stats(runs_df, totals_df, num_bundles),
                ["spill", "place"],
                "left",
            )
            .fillna(0, _DOC_STAT_COLUMNS)
            .select(*aliases, *added_columns)
        )
    return Alignment(
        aligned_df.toDF(*passthrough_columns, *added_columns), _unpack_pairs(totals_df)
    )


def _spill_runs(
    texts_df: DataFrame, tokenizer_files: TokenizerFiles, spill_links: int
) -> DataFrame:
    """Align texts, emitting a row per document (keyed by ``spill`` and ``place``) and per run."""
    get_aligner = cache_per_worker(
        texts_df.sparkSession, TokenAligner, PickleByValue(tokenizer_files)
    )
    spark_schema = StructType(
        [*StructType.fromDDL(_SPILL_SCHEMA), *texts_df.schema[1:].toNullable()]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def build_batch(spill_id: int, columns: dict) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in arrow_schema
        }
        return pa.record_batch(
            {**null_columns, **columns, "spill": np.full(num_rows, spill_id)},
            arrow_schema,
        )

    def emit_runs(spill_id: int, buffer: SpillBuffer) -> Iterator[pa.RecordBatch]:
        if runs := list(buffer.runs()):
            yield build_batch(
                spill_id, dict(zip(["radix", "pairs", "records"], zip(*runs)))
            )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spill_id = TaskContext.get().partitionId() << 32
        buffer = SpillBuffer()
        bounded_batches = (
            batch[start : start + _MAX_LINKS]
            for batch in split_batches(batches)
            for start in range(0, len(batch), _MAX_LINKS)
        )
        for batch in bounded_batches:
            aligned = get_aligner()(batch["text"])
            doc_indices = buffer.add(aligned.pop("links"), aligned["n_links"])
            passthrough = dict(zip(batch.column_names[1:], batch.columns[1:]))
            yield build_batch(
                spill_id, {"place": doc_indices, **aligned, **passthrough}
            )
            if buffer.size >= spill_links:
                yield from emit_runs(spill_id, buffer)
                spill_id, buffer = spill_id + 1, SpillBuffer()
        yield from emit_runs(spill_id, buffer)

    return texts_df.mapInArrow(align_partition, spark_schema)


def _merge_runs(runs_df: DataFrame, num_bundles: int, fan_in: int) -> DataFrame:
    """Merge the ``pairs`` of each ``radix``. Each pass merges bundles of runs, then regroups."""

    def merge_bundle(bundle: pa.Table) -> pa.Table:
        merged_pairs = pa.array([merge_pairs(bundle["pairs"].to_pylist())])
        return bundle.select(["radix", "bundle"])[:1].append_column(
            "pairs", merged_pairs
        )

    merged_df = runs_df.select("radix", "bundle", "pairs")
    while True:
        merged_df = merged_df.groupBy("radix", "bundle").applyInArrow(
            merge_bundle, merged_df.schema.toNullable()
        )
        if num_bundles == 1:
            return merged_df.drop("bundle")
        merged_df = merged_df.withColumn("bundle", F.expr(f"bundle div {fan_in}"))
        num_bundles = -(-num_bundles // fan_in)


def _compute_doc_stats(
    runs_df: DataFrame, totals_df: DataFrame, num_bundles: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per document, keyed by ``spill`` and ``place``."""

    def compute_contributions(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        pair_totals = PairTotals(totals["pairs"][0].as_py())
        runs = zip(bundle["pairs"].to_pylist(), bundle["records"].to_pylist())
        contributions = pa.array(
            [pair_totals.contributions(*run) for run in runs], pa.binary()
        )
        return pa.table({"spill": bundle["spill"], "shares": contributions})

    def aggregate_spill(spill: pa.Table) -> pa.Table:
        doc_stats = sum_contributions(spill["shares"].to_pylist())
        doc_indices = np.arange(doc_stats.shape[1])
        spill_ids = pa.repeat(spill["spill"][0], len(doc_indices))
        return pa.table(
            {
                "spill": spill_ids,
                "place": doc_indices,
                **dict(zip(_DOC_STAT_COLUMNS, doc_stats)),
            }
        )

    bundle_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_bundles - 1)))
    replicated_totals_df = totals_df.repartition(
        min(num_bundles, 1 << RADIX_BITS)
    ).withColumn("bundle", bundle_ids)
    return (
        runs_df.groupBy("radix", "bundle")
        .cogroup(replicated_totals_df.groupBy("radix", "bundle"))
        .applyInArrow(compute_contributions, "spill long, shares binary")
        .groupBy("spill")
        .applyInArrow(
            aggregate_spill, "spill long, place long, n_best long, count_sum long"
        )
    )


def _unpack_pairs(totals_df: DataFrame) -> DataFrame:
    def decode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["pairs"].to_pylist()
        ):
            pair_totals = PairTotals(payload)
            columns = [
                *decode_pair_ids(pair_totals.keys),
                pair_totals.counts,
                pair_totals.is_best,
            ]
            yield pa.record_batch(columns, ["id_a", "id_b", "count", "is_best"])

    return totals_df.mapInArrow(
        decode_pairs, "id_a long, id_b long, count long, is_best boolean"
    )
