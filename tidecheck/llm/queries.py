"""Report queries that run each operator on a data directory, replacing long values with digests.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecheck.llm.alignment import align_tokenizers
from tidecheck.llm.bpe import encode
from tidecheck.llm.collocations import (
    best_collocations,
    count_phrases,
    score_collocations,
)
from tidecheck.llm.columns import let, text_or_empty, with_struct_fields, extract_words
from tidecheck.llm.decontamination import find_benchmark_passages
from tidecheck.llm.html_extraction import extract_main_text
from tidecheck.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from tidecheck.llm.language_id import fit_language_models, identify_languages
from tidecheck.llm.license_scan import scan_licenses
from tidecheck.llm.license_templates import (
    TEMPLATES,
    read_license_texts,
    build_templates_from_texts,
)
from tidecheck.llm.line_dedup import remove_repeated_lines
from tidecheck.llm.quality import fit_log_ratios, evaluate_quality
from tidecheck.llm.substring_dedup import remove_repeated_substrings
from tidecheck.llm.token_pairs import TokenizerFiles
from tidecheck.llm.toxicity import fit_toxicity_model, score_toxicity
from tidecheck.llm.training_order import write_training_shards
from tidecheck.llm.vocabulary import load_ranks
from tidecheck.sources.editions import publish
from tidecheck.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold. A null ``doc_id`` is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _join_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all documents as shards of shuffled token sequences; return one row per sequence."""
    with publish(spark, output_dir, "training_shards") as edition:
        return write_training_shards(
            _read_texts(spark, data_dir), load_ranks(), edition.path("shards")
        )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier, and hash the remaining words."""

    def summarize(kept_words: Column) -> Column:
        return F.struct(
            (F.size(kept_words) + F.col("n_removed")).alias("n_words"),
            F.sha2(F.array_join(kept_words, " "), 256).alias("kept_sha256"),
        )

    deduplicated = remove_repeated_substrings(_read_texts(spark, data_dir), window=20)
    return with_struct_fields(
        deduplicated, let(extract_words(text_or_empty()), summarize)
    ).select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        _read_texts(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    return encode(_read_texts(spark, data_dir), load_ranks(), and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Summarize each document's license notices. ``score`` is the best match's score, or 0.

    Full license texts in ``license_dir`` are matched in addition to the built-in templates.
    """
    custom_templates = (
        build_templates_from_texts(read_license_texts(license_dir))
        if license_dir
        else ()
    )
    notices = F.col("licenses")
    base_notices = F.filter(notices, lambda notice: notice["base"])
    return scan_licenses(
        _read_texts(spark, data_dir), TEMPLATES + custom_templates
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        _join_distinct(base_notices["label"]).alias("base_labels"),
        _join_distinct(notices["label"]).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, 4)
    models = fit_language_models(
        read_corpus_table(spark, data_dir).filter(~held_out), load_ranks()
    )
    return identify_languages(_read_texts(spark, data_dir), models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality, using those labelled high quality as the trusted set."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line or block of lines that occurs earlier, and hash the remaining text."""
    n_lines = F.size(F.split(text_or_empty(), "\n")).cast("long")
    docs = _read_texts(spark, data_dir).withColumn("n_lines", n_lines)
    return remove_repeated_lines(docs, min_lines=1).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    counts = count_phrases(
        read_corpus_table(spark, data_dir), min_count=100, max_words=5
    )
    return best_collocations(score_collocations(counts, explained_percent=100), 2000)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the blocks dropped as duplicates or by markup."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages)
    return extracted.select("page_id", "url", "text", n_chars, "n_repeated", "n_marked")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and hash the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = align_tokenizers(
        _read_texts(spark, data_dir), TokenizerFiles.load(), hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")
