"""Column expressions and DataFrame helpers shared by the text operators."""

import json
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of non-whitespace characters. Java regexes treat only ASCII whitespace as such.
WORD = r"\S+"
# A term is a run of digits, lowercase letters and non-ASCII characters, after ASCII lowercasing.
TERM = "[a-z0-9\x80-\U0010ffff]+"
# In phrases, this punctuation and line breaks also delimit words, and no phrase crosses them.
PHRASE_BREAK = r"[.,;:!?\n-\r]"
PHRASE_WORD = r"[^.,;:!?\s]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id`` but have different text."""
    return F.xxhash64("text")


def extract_words(text: Column) -> Column:
    """Split text into words without normalizing them."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def extract_terms(text: Column) -> Column:
    """Split text into lowercased terms. Non-ASCII letters keep their case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(TERM), 0)


def index_array(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def nested_literal(value, data_type: str) -> Column:
    """Encode nested lists and dicts as a single JSON literal, parsed during plan optimization."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a higher-order
    function. Binding it to a lambda variable prevents this, however the plan is rewritten.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name.

    The struct is evaluated once per row, even if a downstream step filters on one of its fields.
    """
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    join_keys: Mapping[str, Column],
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the fields of ``build_struct(annotation)``.

    ``annotation`` is the matching row as a struct, or null if there is none. ``join_keys`` maps
    each key column of ``annotations`` to the corresponding expression on ``docs``. Annotations grow
    with the corpus, so they are always shuffled; a shuffle hash join avoids sorting the documents.
    """
    temp_name = unique_column_name(docs, "note")
    conditions = [
        F.col(temp_name)[column] == value for column, value in join_keys.items()
    ]
    packed = annotations.select(F.struct(*annotations.columns).alias(temp_name))
    joined = docs.join(packed.hint("shuffle_hash"), conditions, "left")
    return with_struct_fields(joined, build_struct(F.col(temp_name))).drop(temp_name)


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows. ``doc_id`` must be unique."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
