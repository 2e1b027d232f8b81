"""Language identification with unigram models over a fixed public subword vocabulary.

Each language assigns its own probability to each piece (subword token), and a text's likelihood is
the sum over all of its segmentations. Models are trained with expectation maximisation (EM). Spark
first aggregates word counts per language, so the iterations scan that table instead of the corpus.
Scoring needs no shuffle and evaluates each distinct word once per batch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    split_batches,
    counts_to_group_ids,
    apply_arrow_udf,
    cache_per_worker,
)
from tidecheck.llm.columns import with_struct_fields
from tidecheck.llm.lattice import PieceLattice
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup

UNDETERMINED = "und"
# Limit the size of the probability table (languages x pieces), because it is broadcast.
_MAX_PROBABILITIES = 1 << 24
_CHUNK_BYTES = 4 << 20
# Smoothing weights for interpolating each model with the mean model and the uniform distribution.
_COMMON_SHARE, _UNIFORM_SHARE = 0.02, 0.001


@dataclass(frozen=True)
class LanguageModels:
    """Unigram ``probabilities``, with a row per sorted language and a column per piece id."""

    ranks: dict[bytes, int]
    languages: list[str]
    probabilities: np.ndarray


def _words(texts: pa.Array, lattice: PieceLattice) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Texts are split only before spaces that no piece can span, so no segmentation is lost.
    """
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~lattice.precedes_space[data[spaces - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def fit_language_models(
    labelled: DataFrame, ranks: dict[bytes, int], iterations: int = 3
) -> LanguageModels:
    """Train on the ``text`` and ``lang`` columns, skipping rows where either is null."""
    spark = labelled.sparkSession
    vocab_size = max(ranks.values()) + 1
    get_lattice = cache_per_worker(spark, PieceLattice, ranks)
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        word_counts = workspace.stage(_count_words(labelled, get_lattice))
        max_languages = _MAX_PROBABILITIES // vocab_size
        languages = sorted(
            row.lang
            for row in word_counts.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"this vocabulary allows for {max_languages} languages at most"
            )
        probabilities = np.full((len(languages), vocab_size), 1 / vocab_size)
        for _ in range(iterations if languages else 0):
            counts = _compute_expected_counts(
                word_counts, get_lattice, languages, probabilities
            )
            unsmoothed = counts / counts.sum(axis=1, keepdims=True)
            smoothing = (
                _COMMON_SHARE * unsmoothed.mean(axis=0) + _UNIFORM_SHARE / vocab_size
            )
            probabilities = (
                1 - _COMMON_SHARE - _UNIFORM_SHARE
            ) * unsmoothed + smoothing
    return LanguageModels(ranks, languages, probabilities)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its posterior probability under a uniform prior.

    Only ``text`` is used, with ASCII letters lowercased. Ties go to the language that sorts first.
    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts when
    ``models`` has no languages.
    """
    spark = docs.sparkSession
    labels = pa.array([*models.languages, UNDETERMINED])
    get_model = cache_per_worker(
        spark,
        lambda ranks, probs: (PieceLattice(ranks), probs),
        models.ranks,
        models.probabilities,
    )

    def predict(texts: pa.Array) -> dict:
        lattice, probabilities = get_model()
        predictions = np.full(len(texts), len(probabilities))
        scores = np.zeros(len(texts))
        if len(probabilities):
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            log_probs = log_likelihoods(texts, lattice, probabilities)[:, has_letter]
            predictions[has_letter] = log_probs.argmax(axis=0)
            scores[has_letter] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
        return {"lang_pred": labels.take(predictions), "lang_score": scores.round(6)}

    chunk_bytes = _CHUNK_BYTES // (1 + len(models.languages) // 32)
    schema = "lang_pred string, lang_score double"
    return with_struct_fields(
        docs, apply_arrow_udf(predict, schema, "text", chunk_bytes)
    )


def log_likelihoods(
    texts: pa.Array, lattice: PieceLattice, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood for each model and text, marginalised over segmentations."""
    words, offsets = _words(texts, lattice)
    encoded = words.dictionary_encode()
    text_ids = counts_to_group_ids(np.diff(offsets))
    word_ids = encoded.indices.to_numpy()
    word_log_probs = lattice.log_likelihoods(encoded.dictionary, probabilities)
    return np.array(
        [
            np.bincount(text_ids, log_probs[word_ids], len(texts))
            for log_probs in word_log_probs
        ],
        float,
    )


def _count_words(
    labelled: DataFrame, get_lattice: Callable[[], PieceLattice]
) -> DataFrame:
    """Return the ``frequency`` of each ``word`` per ``lang``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            for lang in batch["lang"].unique():
                words, _ = _words(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), get_lattice()
                )
                distinct_words, counts = words.value_counts().flatten()
                columns = [pa.repeat(lang, len(counts)), distinct_words, counts]
                yield pa.record_batch(columns, ["lang", "word", "frequency"])

    return (
        labelled.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(count_batches, "lang string, word binary, frequency long")
        .groupBy("lang", "word")
        .agg(F.sum("frequency").alias("frequency"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, get_lattice, languages: list[str], probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute each language's expected piece counts over its own words."""
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(probabilities)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(broadcast_probs.value)
        for batch in split_batches(batches, "word"):
            for lang in batch["lang"].unique():
                lang_rows = batch.filter(pc.equal(batch["lang"], lang))
                lang_index = languages.index(lang.as_py())
                counts[lang_index] += get_lattice().expected_counts(
                    lang_rows["word"],
                    lang_rows["frequency"].to_numpy(),
                    broadcast_probs.value[lang_index],
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    partial_counts = word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros_like(probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts
