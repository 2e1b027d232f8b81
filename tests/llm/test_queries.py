"""Tests for the reports and the corpus pipeline, on the test datasets and on edge-case rows."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    random_words,
)
from tests.support import assert_same_rows, to_multiset, create_df
from tidecheck.llm import queries
from tidecheck.llm.bpe import encode
from tidecheck.llm.decontamination import find_benchmark_passages
from tidecheck.llm.language_id import LanguageModels, identify_languages
from tidecheck.llm.license_scan import scan_licenses
from tidecheck.llm.line_dedup import remove_repeated_lines
from tidecheck.llm.quality import evaluate_quality
from tidecheck.llm.substring_dedup import remove_repeated_substrings
from tidecheck.llm.toxicity import ToxicityModel, score_toxicity
from tidecheck.llm.vocabulary import load_ranks
from tidecheck.sources.editions import get_current_edition
from tidecheck.sql_statements import build_statement

PER_DOCUMENT_QUERIES = (
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.token_round_trip,
    queries.license_notices,
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.repeated_lines,
    queries.tokenizer_alignment,
)
CONFLICTING_COLUMNS = (
    "record",
    "Note",
    "rank",
    "key",
    "text_hash",
    "others",
    "start",
    "label",
    "a.b c",
)


def write_corpus(spark, data_dir, docs, labels=(), items=()) -> str:
    tables = {
        "documents": create_df(
            spark, docs, f"{DOCUMENT_SCHEMA}, lang string, n_chars bigint"
        ),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        extra_columns = {
            column: F.lit("extra")
            for column in (*CONFLICTING_COLUMNS, "kept", "contaminated")
        }
        df.withColumns(extra_columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def parallel_map(func, items) -> list:
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, items))


@pytest.mark.parametrize(
    "report", [queries.repeated_substrings, queries.repeated_lines]
)
def test_report_matches_reference_sql(spark, small_dir, report):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(build_statement(report.__name__)).to_arrow_table()
    actual = report(spark, small_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_multiset(actual), to_multiset(expected))
    assert any(actual["n_removed"].to_pylist())


def test_top_collocations_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(build_statement("top_collocations")).to_arrow_table()
    actual = queries.top_collocations(spark, medium_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_multiset(actual), to_multiset(expected))
    assert actual.num_rows


def test_line_report_removes_duplicate_runs_of_any_length(spark, tmp_path):
    passage = " ".join(random_words(random.Random(10), 60))
    cases = [
        (passage, passage),
        (passage, ""),
        (f"above\n{passage}\nbelow", "above\nbelow"),
        ("a\nb", "a\nb"),
        ("c\n\na\n\nb\n\nd", "c\n\n\nd"),
        ("e\nb\n\na\nf", "e\n\nf"),
        ("g\nh\ng", "g\nh"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [(n, row[0]) for n, row in enumerate(cases)]
    )
    expected = [
        (n, text.count("\n") + 1, n_removed, brute_force.sha256(expected_text))
        for n, ((text, expected_text), n_removed) in enumerate(
            zip(cases, [0, 1, 1, 0, 3, 2, 1])
        )
    ]
    assert sorted(to_multiset(queries.repeated_lines(spark, data_dir))) == expected
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        assert (
            sorted(conn.sql(build_statement("repeated_lines")).fetchall()) == expected
        )


def test_digests_and_components_match_brute_force(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    items = list(read_column_by_id(medium_dir, "benchmark", "text").items())
    reports = (
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.token_round_trip,
    )
    groups, hits, tokens = parallel_map(
        lambda report: collect_by_id(report(spark, medium_dir)), reports
    )
    components = brute_force.connected_components(
        texts, brute_force.find_similar_pairs(texts, 4, "0.85")
    )
    for doc_id, (matches, item_ids) in brute_force.find_benchmark_hits(
        texts, items, 10
    ).items():
        assert groups[doc_id]["component_id"] == components[doc_id]
        expected = (
            len(matches),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(matches),
        )
        assert tuple(hits[doc_id].values())[2:] == expected
        token_ids = np.array(
            brute_force.tokenizer().encode_ordinary(texts[doc_id]), "<u4"
        )
        digests = map(brute_force.sha256, (token_ids.tobytes(), texts[doc_id]))
        assert tuple(tokens[doc_id].values()) == (doc_id, len(token_ids), *digests)


def test_models_are_accurate_on_held_out_documents(spark, medium_dir, large_dir):
    runs = [
        (queries.toxicity_scores, large_dir),
        (queries.predicted_languages, medium_dir),
    ]
    scores, languages = parallel_map(
        lambda run: collect_by_id(run[0](spark, run[1]).filter("held_out")), runs
    )
    labels = read_column_by_id(large_dir, "labels", "toxic")
    toxic_ids = {doc_id for doc_id in scores if labels.get(doc_id) == 1}
    flagged_ids = {
        doc_id
        for doc_id, row in scores.items()
        if row["predicted"] and doc_id in labels
    }
    assert (
        len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids)) > 0
    )
    true_languages = read_column_by_id(medium_dir, "documents", "lang")
    assert (
        np.mean([row["lang_pred"] == true_languages[i] for i, row in languages.items()])
        >= 0.99
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rng = random.Random(18)
    crc = [zlib.crc32(str(n).encode()) for n in range(80)]
    texts = [
        " ".join([*random_words(rng, 6, 20), ["fine", "grobian"][n % 2]])
        for n in range(80)
    ]

    def run_reports(flip: int) -> list[dict]:
        docs = [
            (n, text, "ab"[n % 2 ^ flip * (crc[n] % 4 == 2)])
            for n, text in enumerate(texts)
        ]
        labels = [(n, 1, n % 2 ^ flip * (crc[n] % 5 == 0)) for n in range(80)]
        data_dir = write_corpus(spark, tmp_path / str(flip), docs, labels)
        jobs = queries.toxicity_scores, queries.predicted_languages
        return parallel_map(lambda job: collect_by_id(job(spark, data_dir)), jobs)

    (scores, languages), flipped_results = parallel_map(run_reports, [0, 1])
    assert [scores, languages] == flipped_results
    for n in range(80):
        assert (scores[n]["held_out"], scores[n]["predicted"]) == (
            crc[n] % 5 == 0,
            n % 2,
        )
        assert languages[n]["held_out"] == (crc[n] % 4 == 2)
        assert languages[n]["lang_pred"] == "ab"[n % 2]


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    verdicts = collect_by_id(
        queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    )
    assert (
        np.mean(
            [verdicts[i]["kept"] == labels[i] for i in verdicts.keys() & labels.keys()]
        )
        >= 0.99
    )


def test_license_report_aggregates_notices(spark, tmp_path):
    text = "CC BY-NC, or under the MIT license. All rights reserved. cc by nc"
    data_dir = write_corpus(spark, tmp_path, [(1, text), (2, None)])
    assert sorted(to_multiset(queries.license_notices(spark, data_dir))) == [
        (1, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_license_report_detects_licenses_loaded_from_directory(spark, tmp_path):
    words = random_words(random.Random(11), 200)
    for name in ("Kelp", "Kelp-2.txt"):
        (tmp_path / name).write_text(" ".join(words))
    data_dir = write_corpus(spark, tmp_path / "data", [(1, "\n".join(words[70:130]))])
    assert (
        queries.license_notices(spark, data_dir, str(tmp_path)).first().labels
        == "kelp-2"
    )


@pytest.mark.parametrize(
    "texts", [(), (*EDGE_CASE_TEXTS, "many words " * 100_000)], ids=["empty", "odd"]
)
def test_all_reports_handle_empty_and_edge_case_input(spark, tmp_path, texts):
    docs = [(n, text, "xx" if n % 2 else None) for n, text in enumerate(texts)]
    docs += [
        row for n, text, _ in docs[:5] for row in [(n, text), (None, text), (7, text)]
    ]
    labels = [
        (n, [None, 0, 1][index % 3], index % 2) for index, (n, *_) in enumerate(docs)
    ]
    data_dir = write_corpus(spark, tmp_path, docs, labels, list(enumerate(texts[:7])))
    jobs = (
        corpus_pipeline.run,
        queries.near_duplicate_components,
        queries.training_shards,
    )
    n_encoded, n_component_rows, n_sequences, n_collocations, *per_document_counts = (
        parallel_map(
            lambda job: job(spark, data_dir).toArrow().num_rows,
            (*jobs, queries.top_collocations, *PER_DOCUMENT_QUERIES),
        )
    )
    assert (n_encoded, n_component_rows) == (0, len(texts)) and bool(
        n_sequences
    ) == bool(n_collocations) == bool(texts)
    assert per_document_counts == [len(docs)] * len(PER_DOCUMENT_QUERIES)


def test_operators_preserve_extra_columns_and_overwrite_output_columns(spark):
    extra_columns = {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "n_words")}
    docs_df = create_df(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc")], DOCUMENT_SCHEMA
    ).withColumns(extra_columns)
    ranks = load_ranks()
    empty_array = np.zeros(0, np.int64)
    operators = {
        lambda: remove_repeated_substrings(docs_df, 3): "extra",
        lambda: remove_repeated_lines(docs_df): "extra",
        lambda: encode(docs_df, ranks): "extra",
        lambda: score_toxicity(
            docs_df, ToxicityModel(empty_array, empty_array, 0.0)
        ): "extra",
        lambda: identify_languages(
            docs_df, LanguageModels(ranks, [], empty_array)
        ): "extra",
        lambda: find_benchmark_passages(
            docs_df, docs_df.withColumn("item_id", F.lit(1))
        ): 3,
        lambda: scan_licenses(docs_df): 3,
        lambda: evaluate_quality(docs_df, [0]): 3,
    }
    for rows, n_words in zip(
        parallel_map(lambda run: collect_by_id(run()), operators), operators.values()
    ):
        assert [rows[2][name] for name in extra_columns] == ["extra"] * len(
            CONFLICTING_COLUMNS
        ) + [n_words]


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(14)
    lines = [[" ".join(random_words(rng, 30, 200)) for _ in range(4)] for _ in range(8)]
    texts = {n: "\n".join(doc_lines) for n, doc_lines in enumerate(lines[:6])}
    texts |= {10: "too short", 11: "again and " * 60, 12: None, 13: texts[0]}
    texts |= {14: "\n".join(lines[6] + lines[1][1:]), 15: " ".join([*lines[2], "more"])}
    docs = [(n, text, "xx", len(text or "")) for n, text in texts.items()]
    docs += [docs[4], (None, texts[5], None, None)]
    data_dir = write_corpus(spark, tmp_path, docs, items=[(1, lines[3][2])])
    remaining_ids = [doc[0] for doc in docs]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = collect_by_id(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))

    edition = get_current_edition(spark, str(tmp_path / "out"), "corpus_pipeline")
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [13], [4, 15], [3]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = edition.read(name)
        assert stage_df.dtypes == input_df.dtypes
        expected = [(doc_id, "extra", "extra") for doc_id in remaining_ids]
        assert_same_rows(
            to_multiset(stage_df.select("doc_id", "kept", "rank")), expected
        )
    shortened_row = collect_by_id(stage_df)[14]
    assert shortened_row["text"] == "\n".join(lines[6])
    assert shortened_row["n_chars"] == len(shortened_row["text"])
    assert result.keys() == set(remaining_ids) and all(
        row["is_lossless"] for row in result.values()
    )


def test_pipeline_deduplicates_short_line_runs_before_encoding(spark, tmp_path):
    rng = random.Random(15)
    passage, left, right, *unique_lines = (
        " ".join(random_words(rng, 60, 200)) for _ in range(8)
    )
    first_doc_lines = [unique_lines[0], passage, left, right, "w1 w2"]
    lines = [
        first_doc_lines,
        [unique_lines[1], passage, unique_lines[2]],
        [left, "", right, unique_lines[3]],
        [unique_lines[4], "w1 w2"],
    ]
    docs = [
        (n, "\n".join(doc_lines)) for n, doc_lines in enumerate([*lines, [passage]])
    ]
    result = collect_by_id(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs))
    )

    expected_texts = [
        "\n".join(first_doc_lines),
        f"{unique_lines[1]}\n{unique_lines[2]}",
        unique_lines[3],
        unique_lines[4],
    ]
    actual = {doc_id: row["decoded_sha256"] for doc_id, row in result.items()}
    assert actual == dict(enumerate(map(brute_force.sha256, expected_texts)))


def test_pipeline_drops_near_duplicates_and_documents_too_short_after_dedup(
    spark, tmp_path
):
    rng = random.Random(19)
    source, (unique_line, edited_line) = (
        [" ".join(random_words(rng, 60)) for _ in range(n)] for n in (12, 2)
    )
    lines = [
        source,
        [*source[:5], edited_line, *source[6:]],
        [source[0], "a stub"],
        [source[0], unique_line],
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(n, "\n".join(doc_lines)) for n, doc_lines in enumerate(lines)],
    )
    original_conf = spark.conf.getAll
    assert collect_by_id(corpus_pipeline.run(spark, data_dir)).keys() == {0, 3}
    assert spark.conf.getAll == original_conf


def test_downstream_stages_handle_edge_cases_and_use_their_input_df(spark, tmp_path):
    rng = random.Random(20)
    rows = list(enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(rng, 150_000))]))
    rows += [(None, None), (None, "one")]
    unrelated_docs = [(n, "the same text under every id") for n, _ in rows]
    data_dir = write_corpus(
        spark, tmp_path, unrelated_docs, items=[(1, "la"), (None, None)]
    )
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )

    stages = [stage for _, stage in corpus_pipeline.STAGES[1:]]
    *filtered_tables, encoded_table = parallel_map(
        lambda stage: stage(spark, docs_df, data_dir).toArrow(), stages
    )
    for table, dropped_texts in zip(filtered_tables, [[], ["ONE"], ["la " * 400]]):
        expected = [
            (*row, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in rows
            if row[1] not in dropped_texts
        ]
        assert_same_rows(to_multiset(table), expected)
    assert encoded_table["is_lossless"].to_pylist() == [True] * len(rows)
