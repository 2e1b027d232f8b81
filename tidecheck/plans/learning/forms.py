"""Record linkage between retyped field forms and the rows of the sampling sheets.

Each form is compared with the rows that share a blocking key with it, and the highest-scoring pair
is selected. Keys are generated for every candidate value of the day, fraction and replicate, so a
typo in one cell does not prevent a match on the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.concurrency import run_concurrently
from tidecheck.layout import ROW_KEY, SITE_HABITAT_KEY
from tidecheck.operators.cleaning import IS_BLANK, clean_rows
from tidecheck.operators.joins import disable_broadcast, semi_join
from tidecheck.operators.matching import find_best_matches, blocked_pairs
from tidecheck.plans.learning.linkage import cluster_samples
from tidecheck.plans.learning.sample_facts import (
    SOURCE_COLUMNS,
    extract_sample_features,
)
from tidecheck.sources.scratch import stage
from tidecheck.sources.tables import read_rows, read_table


def _same(feature: str) -> str:
    return f"probe.{feature} = target.{feature}"


def _differs(feature: str) -> str:
    return f"probe.{feature} != target.{feature}"


def _overlaps(array_col: str) -> str:
    return f"arrays_overlap(probe.{array_col}, target.{array_col})"


def _within_edit_distance(feature: str, max_edits: int) -> str:
    return f"levenshtein(probe.{feature}, target.{feature}, {max_edits}) >= 0"


def _part_comparison_levels(array_col: str, cell_col: str) -> dict[str, float]:
    return {
        f"get(probe.{array_col}, 0) = get(target.{array_col}, 0)": 4,
        f"{_overlaps(array_col)} AND {_differs(cell_col)}": -2,
        _overlaps(array_col): 2,
        f"size(probe.{array_col}) * size(target.{array_col}) > 0": -20,
    }


# Samples from the same sampling event share time, storage date, depth and person, so those get low
# match weights. Nothing outweighs a clear mismatch in day, fraction or replicate.
COMPARISONS = {
    "day": {
        _same("day"): 4,
        _differs("confirmed"): -20,
        _overlaps("possible_days"): 2,
        _differs("sure_day"): -20,
        _differs("day"): -2,
    },
    "fraction": _part_comparison_levels("fractions", "fraction_cell"),
    "replicate": _part_comparison_levels("replicates", "replicate_cell"),
    "id": {_same("bare_id"): 10, _within_edit_distance("bare_id", 2): 0.5},
    "time": {_same("time"): 0.5, _differs("time"): -2},
    "storage": {_same("stored"): 0.5, _differs("stored"): -1},
    "depth": {_same("depth"): 0.25, "abs(probe.depth - target.depth) > 1": -1},
    "person": {_within_edit_distance("person", 1): 0.25, _differs("person"): -1},
    "outing, for want of a day": {
        f"(probe.sure_day IS NULL OR target.sure_day IS NULL) AND {_same('part')} "
        f"AND {_same('stored')} AND {_same('depth')}": 2
    },
}
MATCH_THRESHOLD = 10

_NARROWING_COLUMNS = "day part stored time depth person bare_id".split()
_CANDIDATE_COLUMNS = (
    "possible_days fractions replicates confirmed sure_day fraction_cell replicate_cell"
)
_FEATURE_COLUMNS = [*_NARROWING_COLUMNS, *_CANDIDATE_COLUMNS.split()]


def _with_possible_days(features: DataFrame) -> DataFrame:
    """Add ``possible_days``: the candidate days, plus day/month swaps if none is confirmed."""
    swapped = "transform(days, day -> try_cast(date_format(day, 'yyyy-dd-MM') AS date))"
    possible = (
        f"if(confirmed IS NULL, array_union(days, array_compact({swapped})), days)"
    )
    return features.withColumn("possible_days", F.expr(possible)).select(
        *ROW_KEY, *_FEATURE_COLUMNS
    )


def _with_blocking_keys(features: DataFrame) -> DataFrame:
    """Add blocking ``keys``: the id, and each (day or storage date, fraction, replicate) tuple."""
    sheet_key = ", ".join(SITE_HABITAT_KEY)

    def build_date_keys(kind: str, dates: str) -> str:
        key = f"xxhash64({sheet_key}, '{kind}', dated, fraction, replicate)"
        part_keys = f"transform(fractions, fraction -> transform(replicates, replicate -> {key}))"
        return (
            f"flatten(transform(array_compact({dates}), dated -> flatten({part_keys})))"
        )

    id_key = f"array(if(bare_id IS NULL, NULL, xxhash64({sheet_key}, bare_id)))"
    keys = [
        id_key,
        build_date_keys("day", "possible_days"),
        build_date_keys("storage", "array(stored)"),
    ]
    return features.withColumn("keys", F.concat(*map(F.expr, keys)))


def _filter_to_probe_blocks(features: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep all rows that share a blocking key with a probe, as no others can be paired.

    The lookup uses only blocking keys and row keys, so features are shuffled once, not per key.
    """
    key = F.explode(F.array_compact("keys")).alias("key")
    probe_keys = disable_broadcast(probes.select(key).distinct())
    matching_rows = semi_join(
        _with_blocking_keys(features).select(*ROW_KEY, key), probe_keys, ["key"]
    )
    return semi_join(features, disable_broadcast(matching_rows), ROW_KEY)


def match_forms(
    sheet_rows: DataFrame, forms: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match retyped forms to sampling rows and return each form with its ``status``.

    * ``matched``: ``sampling_row_no`` is the sheet row for the same sample (the first, on a tie),
      and ``score`` is the match weight in bits;
    * ``new``: the sample is not in the sheet. Forms for the same new sample share ``first_form_no``;
    * ``unclear``: the form does not identify a sample, or matches different samples equally well;
    * ``blank``: all its cells are missing.
    """
    row_features, form_features = run_concurrently(
        forms.sparkSession,
        lambda: stage(_with_possible_days(extract_sample_features(sheet_rows))),
        lambda: stage(extract_sample_features(forms)),
    )
    probes = _with_blocking_keys(_with_possible_days(form_features))
    candidates = _filter_to_probe_blocks(row_features, probes)
    deduplicated = candidates.groupBy(*SITE_HABITAT_KEY, *_FEATURE_COLUMNS).agg(
        F.min("row_no").alias("row_no")
    )
    # Put the row key first so that an oversized block is represented by its first row.
    reordered = deduplicated.select(*ROW_KEY, *_FEATURE_COLUMNS)
    targets = stage(_with_blocking_keys(reordered))
    pairs = blocked_pairs(
        probes,
        targets.withColumn("sample", F.struct("day", "part")),
        _NARROWING_COLUMNS,
    )
    best_matches = find_best_matches(
        pairs, COMPARISONS, threshold, ROW_KEY, "row_no", "sample"
    )

    is_identifiable = F.expr(
        "bare_id IS NOT NULL OR day IS NOT NULL AND part IS NOT NULL"
    )
    status = (
        F.when(~F.col("is_ambiguous"), "matched")
        .when(F.isnull("score") & is_identifiable, "new")
        .otherwise("unclear")
    )
    classified = stage(
        form_features.join(best_matches, list(ROW_KEY), "left").withColumn(
            "status", status
        )
    )
    is_matched = F.col("status") == "matched"
    is_new = F.col("status") == "new"
    return (
        classified.join(
            cluster_samples(classified.filter(is_new)), list(ROW_KEY), "left"
        )
        .join(clean_rows(forms).select(*ROW_KEY, IS_BLANK), list(ROW_KEY))
        .select(
            *ROW_KEY,
            "source_mat_id",
            F.when(F.col(IS_BLANK), "blank").otherwise(F.col("status")).alias("status"),
            F.when(is_matched, F.col("target_id")).alias("sampling_row_no"),
            F.when(is_matched, F.col("score")).alias("score"),
            F.when(is_new, F.coalesce("first_row_no", "row_no")).alias("first_form_no"),
        )
    )


def match_retyped_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retyped field form with the sampling row that it duplicates, if any."""
    sheet_rows = read_rows(spark, data_dir, "sampling", SOURCE_COLUMNS, spread=True)
    return match_forms(sheet_rows, read_table(spark, data_dir, "retyped_rows"))
