"""Extract the main text of web pages by removing content shared with other pages of the same host.

1. Tokenize each page into a stream of tags and sentences. Identical streams are deduplicated, so
   that duplicate pages do not make an article look like boilerplate.
2. Concatenate each host's streams and use a suffix array to find long substrings that occur on
   several pages.
3. Split large hosts into partitions of bounded size, each with its own suffix array. If a substring
   occurs on a fraction s of the host's pages, the partitions where its local fraction is at least
   s / 2 account for more than s / 2 of the host's pages. Each partition therefore reports those
   substrings, and the few candidates that qualify are recounted across all partitions. The result
   is identical to using one suffix array for the whole host. The number of repeats scales with page
   size, not host size.
4. Remove blocks covered by repeats, leaving the unique text. Inside the article, where pages may
   quote each other, a repeat is removed only if it occurs on most of the host's pages.
5. Filter the remaining blocks by their markup, because repetition cannot detect reader comments,
   one-off ads or the navigation menu of a single-page host.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.batches import (
    binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    split_batches,
    chunk_slices,
)
from tidecheck.llm.columns import join_annotations
from tidecheck.llm.markup import Block, Page, Zone
from tidecheck.llm.page_streams import MAX_TOKEN_LENGTH, Streams
from tidecheck.operators.joins import join_lookup
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

# Repeat grades, and the (minimum page fraction, minimum page count) required for the higher ones.
_REPEATED, _COMMON, _CONSTANT = 1, 2, 3
_GRADE_THRESHOLDS = {_COMMON: (0.5, 2), _CONSTANT: (0.9, 5)}
# Fraction of a block's characters that repeats must cover. Tolerates small changes such as dates.
_COVERAGE_THRESHOLD = 2 / 3
_EXTRACTED_FIELDS = {
    "text": pa.string(),
    "n_repeated": pa.int64(),
    "n_marked": pa.int64(),
}


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated substrings.

    A repeat is a substring of ``min_length`` words and tags that occurs on at least ``min_share``
    of a host's pages, and on at least two. ``part_bytes`` is the target size of the streams indexed
    by one suffix array and does not affect results.
    """

    min_length: int = 8
    min_share: float = 0.01
    part_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.min_length <= MAX_TOKEN_LENGTH or not 0 < self.min_share <= 1:
            raise ValueError(
                f"min_length must be 1 to {MAX_TOKEN_LENGTH}, and min_share 0 to 1"
            )


def extract_main_text(
    pages: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Add the article ``text`` to a DataFrame of pages with ``url`` and ``html`` columns.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    ``n_repeated`` counts the blocks removed as repeats, and ``n_marked`` the unique blocks removed
    because of their markup. A passage shared by only some articles is kept in all of them.

    Null or empty ``html`` yields empty text. A page whose ``url`` has no host has no repeats.
    Duplicate rows get identical results, and ids are ignored. Pages are shuffled once, by content.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html, grades in batches:
            for chunk in chunk_slices(html):
                results = map(
                    _extract_page_text,
                    _parse_pages(html[chunk]),
                    grades[chunk].to_pylist(),
                )
                yield pa.array(results, pa.struct(_EXTRACTED_FIELDS))

    extract_udf = F.arrow_udf(
        extract_batches, "text string, n_repeated long, n_marked long"
    )
    page_grades = find_repeats(pages, repeats)
    return join_annotations(
        pages,
        page_grades,
        _page_key(),
        lambda annotation: extract_udf("html", annotation["grades"]),
    )


def find_repeats(pages: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return the per-token repeat ``grades`` for each ``host`` and ``html_hash``."""
    spark = pages.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        streams = workspace.stage(_build_token_streams(pages))
        partitions = workspace.stage(_partition_by_host(streams, repeats.part_bytes))
        host_counts = partitions.groupBy("host").agg(F.sum("pages").alias("pages"))
        candidates = workspace.stage(_find_candidates(partitions, host_counts, repeats))
        graded_repeats = workspace.stage(
            _grade_repeats(partitions, host_counts, candidates, repeats)
        )

        def grade_tokens(streams: Streams, partition: pa.RecordBatch) -> dict:
            hashes, grades = (
                field.to_numpy() for field in partition["repeats"].flatten().flatten()
            )
            token_grades = streams.cover(
                hashes, grades.astype(np.uint8), repeats.min_length
            )
            packed = binary_array(token_grades, counts_to_offsets(streams.counts))
            return {"stream": partition["streams"].flatten(), "grades": packed}

        with_repeats = join_lookup(partitions, graded_repeats, ["host"], "inner")
        stream_grades = _map_host_partitions(
            with_repeats, grade_tokens, "stream binary, grades binary"
        )
        stream_hash = {"stream": F.xxhash64("stream")}
        page_keys = streams.withColumns(stream_hash).distinct()
        page_grades = join_lookup(
            page_keys,
            stream_grades.withColumns(stream_hash),
            ["host", "stream"],
            "inner",
        )
        return stage(page_grades.drop("stream"))


def _page_key() -> dict[str, Column]:
    host_pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    hostname = F.regexp_extract(F.lower("url"), host_pattern, 1)
    return {
        "host": F.when(hostname != "", F.xxhash64(hostname)),
        "html_hash": F.xxhash64("html"),
    }


def _parse_pages(html: pa.Array) -> list[Page]:
    raw_pages = html.cast(pa.binary()).fill_null(b"").to_pylist()
    return [Page(raw_page.decode("utf-8-sig", "replace")) for raw_page in raw_pages]


def _build_token_streams(pages: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            streams = Streams.of(_parse_pages(batch["html"]), batch["host"].to_numpy())
            packed = binary_array(streams.tokens, 8 * counts_to_offsets(streams.counts))
            yield batch.select(["host", "html_hash"]).append_column("stream", packed)

    keyed_pages = pages.select(
        "html", *(key.alias(name) for name, key in _page_key().items())
    )
    streams = keyed_pages.dropna().mapInArrow(
        tokenize, "host long, html_hash long, stream binary"
    )
    return streams.filter("length(stream) > 0")


def _partition_by_host(streams: DataFrame, part_bytes: int) -> DataFrame:
    """Hash-partition each host's distinct ``streams``, counting them per partition as ``pages``."""
    num_partitions = F.ceil(F.sum(F.length("stream")) / part_bytes).alias("parts")
    return (
        join_lookup(
            streams, streams.groupBy("host").agg(num_partitions), ["host"], "inner"
        )
        .groupBy("host", "parts", F.pmod(F.xxhash64("stream"), "parts").alias("part"))
        .agg(F.collect_set("stream").alias("streams"))
        .withColumn("pages", F.size("streams"))
        .filter("pages > 1 OR parts > 1")
    )


def _map_host_partitions(
    partitions: DataFrame,
    func: Callable[[Streams, pa.RecordBatch], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each host partition and return its output columns along with ``host``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            data, offsets = to_bytes_and_offsets(partition["streams"].flatten())
            streams = Streams(data.copy().view(np.uint64), np.diff(offsets) // 8)
            result = pa.record_batch(func(streams, partition))
            yield result.add_column(
                0, "host", pa.repeat(partition["host"][0], len(result))
            )

    return partitions.mapInArrow(map_batches, f"host long, {schema}")


def _count_across_partitions(
    partitions: DataFrame, host_counts: DataFrame, count_func: Callable
) -> DataFrame:
    """Sum each repeat's page count (``holders``) over partitions and join the host's ``pages``."""
    counts = _map_host_partitions(
        partitions, count_func, "repeat long, holders long"
    ).filter("holders > 0")
    totals = counts.groupBy("host", "repeat").agg(F.sum("holders").alias("holders"))
    return join_lookup(totals, host_counts, ["host"], "inner")


def _find_candidates(
    partitions: DataFrame, host_counts: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Return the ``candidates`` for each ``host``, a superset of its repeats."""

    def find_local_repeats(streams: Streams, partition: pa.RecordBatch) -> dict:
        min_pages = config.min_share / 2 * len(streams.counts)
        min_pages = (
            max(min_pages, 2) if partition["parts"][0].as_py() == 1 else min_pages
        )
        return dict(
            zip(["repeat", "holders"], streams.repeats(config.min_length, min_pages))
        )

    return (
        _count_across_partitions(partitions, host_counts, find_local_repeats)
        .filter(F.col("holders") >= config.min_share / 2 * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("repeat").alias("candidates"))
    )


def _grade_repeats(
    partitions: DataFrame,
    host_counts: DataFrame,
    candidates: DataFrame,
    config: RepeatConfig,
) -> DataFrame:
    """Count the candidates exactly and return the graded ``repeats`` for each ``host``."""

    def count_candidates(streams: Streams, partition: pa.RecordBatch) -> dict:
        hashes = partition["candidates"].flatten().to_numpy()
        return {"repeat": hashes, "holders": streams.count(hashes, config.min_length)}

    def meets_threshold(min_share: float, min_pages: int) -> Column:
        return F.col("holders") >= F.greatest(
            min_share * F.col("pages"), F.lit(min_pages)
        )

    higher_grades = (
        F.when(meets_threshold(*threshold), grade)
        for grade, threshold in _GRADE_THRESHOLDS.items()
    )
    graded_repeat = F.struct(
        "repeat", F.greatest(F.lit(_REPEATED), *higher_grades).alias("grade")
    )
    return (
        _count_across_partitions(
            join_lookup(partitions, candidates, ["host"], "inner"),
            host_counts,
            count_candidates,
        )
        .filter(meets_threshold(config.min_share, 2))
        .groupBy("host")
        .agg(F.collect_list(graded_repeat).alias("repeats"))
    )


def _extract_page_text(page: Page, grades: bytes | None) -> tuple[str, int, int]:
    """Return a page's text and the number of blocks removed as repeats and by markup."""
    # An article nested in page chrome is a comment or teaser, unless the page has no other text.
    main_zone = max([Zone.ARTICLE_IN_FURNITURE, *(block.zone for block in page.blocks)])
    unique_blocks = page.blocks
    if grades and page.blocks:
        drop_mask = _is_boilerplate(page, np.frombuffer(grades, np.uint8), main_zone)
        unique_blocks = [
            block for block, drop in zip(page.blocks, drop_mask.tolist()) if not drop
        ]
    texts = [
        block.text for block in unique_blocks if _is_article_block(block, main_zone)
    ]
    return (
        " ".join(texts),
        len(page.blocks) - len(unique_blocks),
        len(unique_blocks) - len(texts),
    )


def _is_boilerplate(page: Page, grades: np.ndarray, main_zone: Zone) -> np.ndarray:
    """Return a boolean mask of the blocks to remove as repeats."""
    _, zones, containers, _, _, stops = zip(*page.blocks)
    covered_chars = np.array(page.characters) * (
        grades >= np.arange(_CONSTANT + 1)[:, None]
    )
    chars_by_grade = np.add.reduceat(covered_chars, [0, *stops[:-1]], axis=1)
    sizes = chars_by_grade[0]
    is_covered = chars_by_grade >= _COVERAGE_THRESHOLD * chars_by_grade[0]
    in_article = np.array(zones) == main_zone
    if main_zone != Zone.UNMARKED:
        drop_mask = is_covered[_CONSTANT] & in_article
        # Avoid emptying the article when a host serves many versions of it.
        drop_mask &= 2 * sizes[drop_mask].sum() <= sizes[in_article].sum()
    else:
        # Use the containers with unique text as the article, or that of the longest rare block.
        drop_mask = is_covered[_COMMON]
        anchors = np.flatnonzero(in_article & ~is_covered[_REPEATED])
        anchors = (
            anchors if len(anchors) else np.argmax(sizes * (in_article & ~drop_mask))
        )
        in_article &= np.isin(containers, np.take(containers, anchors))
    return np.where(in_article, drop_mask, is_covered[_REPEATED])


def _is_article_block(block: Block, main_zone: Zone) -> bool:
    """Return whether a block's markup qualifies it as part of the article in ``main_zone``."""
    if block.is_headline and block.zone >= Zone.UNMARKED:
        return block.zone == main_zone or not block.is_links
    return block.zone == main_zone and (
        main_zone != Zone.UNMARKED or not block.is_links
    )
