"""Score document quality by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
trusted documents, another from all documents. A document's score is its mean log-likelihood ratio
between the two. See Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023); here a fixed threshold replaces resampling.

Fitting and scoring take one pass each. Both use only built-in functions and shuffle no text.
"""

import math
from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.columns import (
    WORD,
    nested_literal,
    let,
    sample_by_id,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

MIN_WORDS = 50
# Log ratios are stored as fixed-point integers so that sums are identical on every machine.
_UNITS_PER_NAT = 1000
# The trusted counts are smoothed with this many n-grams per bucket from the raw distribution.
_PSEUDOCOUNT_PER_BUCKET = 4
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WHITESPACE = " \t\n\v\f\r"


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _build_bigrams(words: Column) -> Column:
    """Pair each ``word`` with the ``next`` one, using an empty string after the last word."""
    return F.arrays_zip(
        words.alias("word"), _drop_first(F.array_append(words, "")).alias("next")
    )


def _hash_to_buckets(word: Column, next_word: Column, num_buckets: int) -> list[Column]:
    """Return the hash buckets of a word and of the bigram that starts with it."""
    return [
        F.pmod(F.hash(word), num_buckets),
        F.pmod(F.hash(word, next_word), num_buckets),
    ]


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 15,
    max_trusted: int = 100_000,
) -> list[int]:
    """Return each bucket's log ratio of trusted to raw probability, in thousandths of a nat.

    Raw counts cover all documents. Trusted counts cover those whose ``doc_id`` is in
    ``trusted_ids``, capped by a deterministic sample of ``max_trusted`` ids, which is broadcast.
    If there is no trusted text, all log ratios are zero.
    """
    trusted_sample = sample_by_id(trusted_ids.select("doc_id").distinct(), max_trusted)
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(trusted_sample.withColumn("is_trusted", F.lit(True))),
        "doc_id",
        "left",
    )
    ngram_buckets = F.array(*_hash_to_buckets(F.col("word"), F.col("next"), buckets))
    counts = (
        flagged_docs.select("is_trusted", extract_words(text_or_empty()).alias("words"))
        .select("is_trusted", F.inline(_build_bigrams(F.col("words"))))
        .select("is_trusted", F.explode(ngram_buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("trusted"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    trusted_total = sum(row.trusted for row in counts)
    prior = _PSEUDOCOUNT_PER_BUCKET * buckets
    log_ratios = [0] * buckets
    for bucket, raw_count, trusted_count in counts:
        ratio = (trusted_count * raw_total / raw_count + prior) / (
            trusted_total + prior
        )
        log_ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[int],
    threshold: float = -0.1,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``kept`` flag and the following quality metrics.

    * ``n_words``: word count, split on ASCII whitespace;
    * ``word_chars``: number of code points in those words;
    * ``n_symbols``: number of characters in ``#*$%&|<>``;
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by a trigram that repeats within the text;
    * ``base_failed``: whether there are too few words or too high a share of repeated words;
    * ``log_ratio``: mean of ``log_ratios`` over the text's n-grams, in nats; 0 without words.

    A document is kept unless ``base_failed`` is true or its ``log_ratio`` is below ``threshold``.
    The default threshold is slightly negative because good documents in a clean corpus score around
    zero. Null text is treated as empty.
    """
    text = text_or_empty()
    ratio_lookup = nested_literal(list(log_ratios), "array<int>")

    def add_log_ratios(acc: Column, bigram: Column) -> Column:
        unigram_idx, bigram_idx = _hash_to_buckets(
            bigram["word"], bigram["next"], len(log_ratios)
        )
        return acc + (ratio_lookup[unigram_idx] + ratio_lookup[bigram_idx])

    def compute_metrics(words: Column) -> Column:
        word_count = F.size(words).cast("long")
        total = F.aggregate(
            _build_bigrams(words), F.lit(0).cast("long"), add_log_ratios
        )
        return F.struct(
            word_count.alias("n_words"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.greatest(2 * word_count, F.lit(1)) / _UNITS_PER_NAT).alias(
                "log_ratio"
            ),
        )

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, let(extract_words(text), compute_metrics)
    ).withColumns(
        {
            "word_chars": F.length(_remove_characters(text, _WHITESPACE)).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": _count_repeated_lines(text).cast("long"),
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= threshold),
        }
    )


def _remove_characters(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting to make duplicates adjacent.

    All trigrams are first sorted as integers, with a hash in the high 32 bits and the start offset
    in the low 32 bits. Only those with a duplicate hash are then sorted by their actual words.
    """

    def encode_key(trigram: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(trigram), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.slice(words, start + 1, 3).alias("words"), start.alias("start")
        )

    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice(words, position, num_trigrams) for position in (1, 2, 3))
    )
    candidates = _find_duplicates(
        F.transform(trigrams, encode_key), lambda key: F.shiftright(key, 32)
    )
    duplicates = _find_duplicates(
        F.transform(F.array_distinct(candidates), decode_key), itemgetter("words")
    )
    covered = F.transform(
        duplicates["start"], lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items that share a key with an adjacent item after sorting; some appear twice."""

    def collect_adjacent_duplicates(sorted_items: Column) -> Column:
        def pair_if_equal(left: Column, right: Column) -> Column:
            return F.when(key_fn(left) == key_fn(right), F.array(left, right))

        return F.flatten(
            F.array_compact(
                F.zip_with(sorted_items, _drop_first(sorted_items), pair_if_equal)
            )
        )

    return let(F.sort_array(items), collect_adjacent_duplicates)
