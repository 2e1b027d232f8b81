"""Test token alignments and link counts against a reference that encodes whole texts."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    random_words,
)
from tests.support import assert_same_rows, to_multiset, create_df
from tidecheck.llm import queries
from tidecheck.llm.alignment import align_tokenizers
from tidecheck.llm.spill_runs import (
    SpillBuffer,
    PairTotals,
    decode_pair_ids,
    merge_pairs,
)
from tidecheck.llm.token_pairs import ID_BITS, TokenAligner, TokenizerFiles
from tidecheck.llm.vocabulary import load_ranks

EDGE_CASE_FRAGMENTS = [
    *"' st\n\t\r\xa0\x85é1!中😀\x00▁\u3000",
    "  ",
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@cache
def tokenizers() -> tuple:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    id_to_bytes = {
        n: token
        for token, n in load_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken").items()
    }
    return (
        tokenizer_a,
        id_to_bytes,
        SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model"),
    )


def plain_alignment(text: str | None) -> tuple[int, int, list[str], list[tuple]]:
    """Return both token counts, the alignment groups and the token links for one text."""
    tokenizer_a, id_to_bytes, tokenizer_b = tokenizers()
    ids_a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    ids_b = tokenizer_b.encode(text or "")
    bytes_a = [id_to_bytes[n] for n in ids_a]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return 0, 0, [], []
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    )
    links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(*byte_to_token))]
    ends_a, ends_b = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (bytes_a, bytes_b)
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[ends[start] : ends[stop]]))
            for ids, ends in [(ids_a, ends_a), (ids_b, ends_b)]
        )
        for start, stop in brute_force.sliding_windows(
            sorted(ends_a.keys() & ends_b.keys()), 2
        )
    ]
    return len(ids_a), len(ids_b), groups, links


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    best_pairs = {
        pair for pair, count in counts.items() if count == max_counts[pair[1]]
    }
    documents = [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            len(links),
            sum(link in best_pairs for link in links),
        )
        + (sum(map(counts.get, links)), ";".join(groups))
        for doc_id, n_a, n_b, groups, links in aligned
    ]
    return documents, [
        (*pair, count, pair in best_pairs) for pair, count in counts.items()
    ]


@pytest.fixture(scope="module")
def files():
    return TokenizerFiles.load()


@pytest.fixture(scope="module")
def aligner(files):
    return TokenAligner(files)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_per_word_alignment_matches_whole_text_alignment(aligner, texts):
    actual = aligner(pa.array(texts, pa.string()))
    expected = list(map(plain_alignment, texts))
    assert actual["groups"].to_pylist() == [
        ";".join(groups) for _, _, groups, _ in expected
    ]
    assert actual["links"].tolist() == [
        b << ID_BITS | a for *_, links in expected for a, b in links
    ]


def test_merge_aggregates_duplicate_pairs_and_marks_all_ties_as_best():
    pairs = [(1, 7)] * 5000 + [(2, 7), (3, 263), (4, 263)]
    spill = SpillBuffer()
    spill.add(
        np.array([b << ID_BITS | a for a, b in pairs]), np.ones(len(pairs), np.int64)
    )
    [(radix, serialized_pairs, _)] = spill.runs()
    totals = PairTotals(merge_pairs([serialized_pairs] * 3))
    actual = list(zip(*decode_pair_ids(totals.keys), totals.counts, totals.is_best))
    assert actual == [
        (1, 7, 15_000, True),
        (2, 7, 3, False),
        (3, 263, 3, True),
        (4, 263, 3, True),
    ]
    assert radix == 7 and len(serialized_pairs) < 100


@pytest.mark.parametrize("sizes", [{}, {"spill_links": 500, "fan_in": 2}])
def test_counts_match_brute_force_across_spill_and_merge_settings(spark, files, sizes):
    rng = random.Random(41)
    texts = [" ".join(random_words(rng, rng.randrange(90))) for _ in range(60)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "lost ▁ mark", "long text " * 110_000])
    )
    rows += [rows[0], (None, texts[1]), (2, texts[3])]
    aligned = align_tokenizers(
        create_df(spark, rows, DOCUMENT_SCHEMA).repartition(7), files, **sizes
    )
    expected_documents, expected_pairs = reference_alignment(rows)
    assert_same_rows(to_multiset(aligned.documents), expected_documents)
    assert_same_rows(to_multiset(aligned.pairs), expected_pairs)


def test_preserves_extra_columns_and_returns_zeros_for_empty_texts(spark, files):
    extra_columns = [
        "'x' AS spill",
        "array(1) AS `a.b c`",
        "timestamp'2024-01-02' AS place",
        "7 AS N_A",
    ]
    docs = create_df(spark, [(1, None), (2, "")], DOCUMENT_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    actual = sorted(align_tokenizers(docs, files).documents.collect())
    assert actual == [
        (*row, 0, 0, 0, 0, 0, 0, "") for row in docs.drop("text", "N_A").collect()
    ]


def test_alignment_query_returns_sha256_of_groups(spark, small_dir):
    documents, _ = reference_alignment(
        list(read_column_by_id(small_dir, "documents", "text").items())
    )
    expected = [
        (*row, groups and brute_force.sha256(groups)) for *row, groups in documents
    ]
    assert_same_rows(
        to_multiset(queries.tokenizer_alignment(spark, small_dir)), expected
    )
