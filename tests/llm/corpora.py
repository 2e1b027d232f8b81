"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Inputs that are likely to expose bugs in text operators.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "a\x00b \x1c c\x85d\xa0e f　",
    "İstanbul K STRASSE Straße ÉCOLE école",
    "日本語のテキストには空白がありません。" * 90,
    "👩‍👩‍👧 it's  'tis I'LL we're\r\n\r\n\t x <|endoftext|> 12³½",
    "x" * 3000,
    "la " * 400,
)


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    stems = (f"w{rng.randrange(vocabulary)}" for _ in range(count))
    return [stem + "-long-ending" * (rng.random() < 0.1) for stem in stems]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def assign_random_ids(rng: random.Random, texts: list) -> dict[int, str | None]:
    """Assign unique, unordered, signed random ids to ``texts`` and ``EDGE_CASE_TEXTS``."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-(1 << 40), 1 << 40), len(texts)), texts))


def documents(spark, texts: dict):
    return create_df(spark, list(texts.items()), DOCUMENT_SCHEMA).repartition(3)


def collect_by_id(df) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
