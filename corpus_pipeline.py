"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
Nulls, duplicate rows and empty tables are handled as described in ``tidecheck.llm``.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.functions.quoting import quoted
from tidecheck.llm.batches import SMALL_BATCH_CONF
from tidecheck.llm.bpe import encode
from tidecheck.llm.columns import WORD, text_or_empty
from tidecheck.llm.decontamination import find_benchmark_passages
from tidecheck.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tidecheck.llm.line_dedup import find_original_texts, remove_repeated_lines
from tidecheck.llm.quality import MIN_WORDS, fit_log_ratios, evaluate_quality
from tidecheck.llm.queries import read_corpus_table, read_trusted_ids
from tidecheck.llm.vocabulary import load_ranks
from tidecheck.session import build_session, using_settings
from tidecheck.sources.editions import publish
from tidecheck.sources.scratch import eager_shuffle_cleanup


def _run_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may drop rows or edit ``text``, preserving all other input columns."""
    core_columns = {"doc_id", "text"}
    passthrough = F.struct(
        *(quoted(name) for name in docs.columns if name not in core_columns), F.lit(0)
    )
    result = transform(docs.select("doc_id", "text", passthrough.alias("others")))
    return result.select(
        *(
            name if name in core_columns else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike those labelled as good."""
    log_ratios = fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    return _run_preserving_columns(
        docs, lambda df: evaluate_quality(df, log_ratios).filter("kept")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and line sequences, then drop documents that became too short.

    The first occurrence is kept. If present, ``n_chars`` is recomputed from the remaining text.
    """
    should_keep = (F.size("removed_lines") == 0) | (
        F.regexp_count("text", F.lit(WORD)) >= MIN_WORDS
    )
    deduped_df = _run_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(should_keep)
    )
    text_length = F.length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", text_length)
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Line deduplication removes exactly the text a near-duplicate shares with its source, so both
    the current text and the original text from the ``documents`` table are compared.
    """
    original_texts = find_original_texts(docs, read_corpus_table(spark, sf_dir))
    return drop_near_duplicates(
        docs, SimilarityConfig(width=5, threshold=0.8), original_texts
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _run_preserving_columns(
        docs,
        lambda df: find_benchmark_passages(df, benchmark).filter("NOT contaminated"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    return encode(docs.select("doc_id", "text"), load_ranks(), and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("is_lossless"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, publish each stage's output and return the final one."""
    docs = read_corpus_table(spark, sf_dir)
    with (
        publish(spark, output_dir, "corpus_pipeline") as output_version,
        eager_shuffle_cleanup(spark),
        using_settings(spark, SMALL_BATCH_CONF),
    ):
        for name, stage in STAGES:
            docs = output_version.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data")
    parser.add_argument("output")
    folders = parser.parse_args()
    encoded = run(build_session(), folders.data, folders.output)
    encoded.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
