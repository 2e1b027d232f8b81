"""Deduplicate runs of lines using winnowing.

1. The minimum hash in each sliding window of three lines is a fingerprint. Identical runs select
   the same fingerprint, so every repeated run of that length is found (Schleimer et al.,
   "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
2. Each fingerprint row includes the neighbouring line hashes. Duplicate fingerprints are expanded
   in both directions to the windows that selected them. Each window is joined only to its earliest
   occurrence, so a line shared by millions of documents does not cause a pairwise join explosion.
3. Overlapping matches are merged into maximal runs.
4. Repeats of one or two lines are below winnowing's guarantee threshold, so they are searched for
   among the lines not covered by long runs. None are missed, because a first occurrence never lies
   within a repeated run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.columns import (
    WORD,
    let,
    index_array,
    text_hash,
    text_or_empty,
    join_annotations,
)
from tidecheck.operators.joins import join_lookup, semi_join
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup, stage

_MIN_WINDOW = 3
_TEXT_KEY = ["doc_id", "text_hash"]


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` or more lines that also occurs earlier.

    Occurrences are ordered by document id, then by position in the document. Lines are split on
    ``\\n`` and compared by 64-bit hash, ignoring carriage returns and leading or trailing spaces.
    Lines with no words neither count towards a run nor interrupt it, and are removed only when
    inside one. Adds ``removed_lines``, the zero-based numbers of the removed lines, and
    ``long_runs``, the ``first`` and ``last`` line of each maximal run found by winnowing.

    Null texts and texts with too few lines are unchanged; a text may become empty. Duplicate rows
    are not treated as repeats of each other. Different texts with the same id are ordered by hash.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    spark = docs.sparkSession
    window_size = max(min_lines, _MIN_WINDOW)
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        line_hashes = workspace.stage(hash_lines(docs.filter("doc_id IS NOT NULL")))
        fingerprints = workspace.stage(winnow(line_hashes, window_size))
        duplicates = fingerprints.groupBy("fingerprint").count().filter("count > 1")
        windows = workspace.stage(
            _extend(semi_join(fingerprints, duplicates, ["fingerprint"]), window_size)
        )
        long_runs = workspace.stage(
            _merge_maximal_runs(_find_repeated_runs(windows), window_size)
        )
        spans = long_runs.select(
            *_TEXT_KEY, F.inline("runs"), F.lit(True).alias("is_long")
        )
        if min_lines < window_size:
            short_runs = workspace.stage(
                _find_uncovered_runs(
                    line_hashes, long_runs, range(min_lines, window_size)
                )
            )
            spans = spans.unionByName(
                _find_repeated_runs(short_runs), allowMissingColumns=True
            )
        deletions = stage(_group_spans_by_text(spans))
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    return join_annotations(docs, deletions, join_keys, _remove_lines)


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of each document's original, before line removal.

    An original must have the document's id and contain all of its lines. Documents with no matching
    original are omitted.
    """
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    remaining_lines = (
        docs.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(line_hashes).alias("left"))
    )
    joined = join_lookup(
        originals.select("doc_id", "text"), remaining_lines, ["doc_id"], "inner"
    )
    return joined.filter(F.size(F.array_except("left", line_hashes)) == 0).drop("left")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``lines``, an array of (``hash``, ``number``) structs."""

    def hash_line(line: Column, line_number: Column) -> Column:
        normalized = F.trim(F.replace(line, F.lit("\r")))
        entry = F.struct(
            F.xxhash64(normalized).alias("hash"), line_number.alias("number")
        )
        return F.when(line.rlike(WORD), entry)

    lines = F.array_compact(F.transform(F.split(text_or_empty(), "\n"), hash_line))
    return docs.select("doc_id", text_hash().alias("text_hash"), lines.alias("lines"))


def winnow(line_hashes: DataFrame, window_size: int) -> DataFrame:
    """Select fingerprints from the output of ``hash_lines``, returning one row per ``fingerprint``.

    ``around`` holds the fingerprint's context lines, and ``at`` is the index of the first of them.
    """
    lines = F.col("lines")

    def find_min_hash_position(start: Column) -> Column:
        hashes = F.array(
            *(lines[start + offset]["hash"] for offset in range(window_size))
        )
        return (start + F.array_position(hashes, F.array_min(hashes)) - 1).cast("int")

    def attach_context(position: Column) -> Column:
        context_start = F.greatest(position - window_size + 1, F.lit(0))
        context = _slice_lines(
            lines, context_start, F.least(position + window_size, F.size(lines))
        )
        fingerprint = lines[position]["hash"].alias("fingerprint")
        return F.struct(fingerprint, context_start.alias("at"), context.alias("around"))

    positions = F.array_distinct(
        F.transform(
            index_array(F.size(lines) - window_size + 1), find_min_hash_position
        )
    )
    return line_hashes.select(
        *_TEXT_KEY, F.inline(F.transform(positions, attach_context))
    )


def _slice_lines(lines: Column, start: Column, stop: Column) -> Column:
    """Return ``lines[start:stop]``. Unlike ``slice``, this avoids copying the whole stored array."""
    return F.transform(F.sequence(start, stop - 1), lambda position: lines[position])


def _run(
    lines: Column, start: Column, length: int, base_offset: Column | int = 0
) -> Column:
    """Build a struct of a run's hash (``run``), minimum line hash (``least``) and text position."""
    run_lines = [lines[start + offset] for offset in range(length)]
    hashes = F.array(*(line["hash"] for line in run_lines))
    return F.struct(
        F.xxhash64(hashes).alias("run"),
        F.array_min(hashes).alias("least"),
        (start + base_offset).alias("start"),
        run_lines[0]["number"].alias("first"),
        run_lines[-1]["number"].alias("last"),
    )


def _extend(matches: DataFrame, window_size: int) -> DataFrame:
    """Expand each fingerprint in both directions to every window that selected it."""
    context = F.col("around")
    starts = index_array(F.size(context) - window_size + 1)
    windows = F.transform(
        starts, lambda start: _run(context, start, window_size, F.col("at"))
    )
    extended = matches.select(*_TEXT_KEY, "fingerprint", F.inline(windows))
    return extended.filter("least = fingerprint").drop("least", "fingerprint")


def _find_repeated_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have an earlier occurrence."""
    position = F.struct(*_TEXT_KEY, "start")
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count("*").alias("times")
    )
    repeats = join_lookup(runs, run_stats.filter("times > 1"), ["run"], "inner")
    return repeats.filter(position > F.col("earliest")).select(
        *_TEXT_KEY, "start", "first", "last"
    )


def _merge_maximal_runs(matches: DataFrame, window_size: int) -> DataFrame:
    """Merge each text's overlapping windows into ``runs`` with ``start`` and ``stop`` indices."""
    windows = F.col("windows")

    def find_boundaries(direction: int) -> Column:
        def is_boundary(window: Column, index: Column) -> Column:
            distance = F.abs(
                window["start"] - F.get(windows, index + direction)["start"]
            )
            return F.coalesce(distance >= window_size, F.lit(True))

        return F.filter(windows, is_boundary)

    def build_run(first_window: Column, last_window: Column) -> Column:
        first = first_window["first"].alias("first")
        last = last_window["last"].alias("last")
        stop = (last_window["start"] + window_size).alias("stop")
        return F.struct(first_window["start"].alias("start"), stop, first, last)

    return (
        matches.groupBy(*_TEXT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "first", "last"))).alias(
                "windows"
            )
        )
        .select(
            *_TEXT_KEY,
            F.zip_with(find_boundaries(-1), find_boundaries(1), build_run).alias("runs")
        )
    )


def _find_uncovered_runs(
    line_hashes: DataFrame, long_runs: DataFrame, lengths: range
) -> DataFrame:
    """Return short runs not contained in a long run. Two-line runs span any blank lines between."""
    lines = F.col("lines")
    runs = F.coalesce("runs", F.array())

    def build_runs(length: int) -> Column:
        covered_starts = F.transform(
            runs, lambda run: F.sequence(run["start"], run["stop"] - length)
        )
        starts = F.array_except(
            index_array(F.size(lines) - length + 1), F.flatten(covered_starts)
        )
        return F.transform(starts, lambda start: _run(lines, start, length))

    short_runs = F.inline(F.concat(*map(build_runs, lengths)))
    return (
        line_hashes.join(long_runs, _TEXT_KEY, "left")
        .select(*_TEXT_KEY, short_runs)
        .drop("least")
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Aggregate spans per text into the line ``numbers`` they cover and the ``long_runs``."""
    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    long_runs = F.collect_set(F.when(F.col("is_long"), F.struct("first", "last")))
    return spans.groupBy(*_TEXT_KEY).agg(
        F.sort_array(line_numbers).alias("numbers"),
        F.sort_array(long_runs).alias("long_runs"),
    )


def _remove_lines(note: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_array(F.size(lines)), note["numbers"])
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.when(note.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )
    removed_lines, long_runs = (
        F.coalesce(note[name], F.array()) for name in ("numbers", "long_runs")
    )
    return F.struct(
        text.alias("text"),
        removed_lines.alias("removed_lines"),
        long_runs.alias("long_runs"),
    )
