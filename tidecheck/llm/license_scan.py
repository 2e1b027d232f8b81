"""Detect licence notices using a positional inverted index of the templates' rarest terms.

The first pass computes the document frequency of each template term. The key-phrase terms with the
highest inverse document frequency (IDF) are indexed; each posting holds a template and the term's
offset in it. The second pass looks up each document's terms in that index. A hit gives a candidate
start position for the template, which is kept only if the template's other rare terms also appear
at their expected offsets. The key phrases are then verified at that position.

Templates are short notices or passages of full licence texts (``build_templates_from_texts``).

Both passes use only built-in functions, and document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecheck.llm.columns import (
    nested_literal,
    let,
    index_array,
    extract_terms,
    text_or_empty,
    with_struct_fields,
)
from tidecheck.llm.license_templates import TEMPLATES, Template

_RARE_WORDS_PER_TEMPLATE = 2
# Maximum distance, in words, between a term and its expected position (exact phrases excepted).
_MAX_DRIFT = 6
_WORDS_SCHEMA = "array<struct<word: string, offset: int, weight: double>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, base: boolean, drift: int, phrases: array<string>, "
    f"not_before: array<string>, rare: {_WORDS_SCHEMA}, words: {_WORDS_SCHEMA}>>"
)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute the smoothed IDF of every template term over all documents."""
    vocabulary = sorted({term for template in templates for term in template.terms})
    matched_terms = F.array_intersect(
        extract_terms(text_or_empty()), nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document so that its count is the document total.
    term_col = F.explode(F.array_append(matched_terms, "")).alias("term")
    doc_freqs = dict(docs.select(term_col).groupBy("term").count().collect())
    num_docs = doc_freqs.get("", 0)
    return {
        term: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(term, 0)))
        for term in vocabulary
    }


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (``start``, ``label``, ``base`` and ``score`` per notice).

    ``start`` is the zero-based expected position of the template's first word. ``score`` is the
    fraction of the template's IDF weight matched at the expected positions; notices scoring below
    ``min_score`` are dropped. Words are sequences of digits, letters and non-ASCII characters, with
    A to Z lower-cased. Null or empty text yields no notices. Notices may overlap and are sorted by
    start, then label.
    """
    idf = compute_idf(docs, templates)
    serialized = [_serialize_template(template, idf) for template in templates]
    index = defaultdict(list)
    for template_id, template in enumerate(serialized):
        rarest = template["rare"][0]
        index[rarest["word"]].append(
            {"template": template_id, "offset": rarest["offset"]}
        )
    postings = nested_literal(index, _POSTINGS_SCHEMA)
    template_array = nested_literal(serialized, _TEMPLATES_SCHEMA)

    def scan_terms(terms: Column) -> Column:
        def find_notices_at(hit: Column) -> Column:
            def match_posting(posting: Column) -> Column:
                start = hit - posting["offset"]
                return let(
                    template_array[posting["template"]],
                    lambda candidate: _match_template(terms, candidate, start),
                )

            return F.transform(postings[terms[hit]], match_posting)

        hits = F.filter(
            index_array(F.size(terms)), lambda i: terms[i].isin(list(index))
        )
        notices = F.flatten(F.transform(hits, find_notices_at))
        licenses = F.sort_array(
            F.filter(notices, lambda notice: notice["score"] >= min_score)
        )
        return F.struct(
            F.size(terms).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    return with_struct_fields(docs, let(extract_terms(text_or_empty()), scan_terms))


def _serialize_template(template: Template, idf: Mapping[str, float]) -> dict:
    terms = template.terms
    total_idf = sum(idf[term] for term in terms)
    words = [
        {"word": term, "offset": offset, "weight": idf[term] / total_idf}
        for offset, term in enumerate(terms)
    ]
    key_words = sorted(
        (words[offset] for offset in template.key_offsets), key=lambda w: -w["weight"]
    )
    return {
        "label": template.label,
        "base": template.base,
        "drift": 0 if template.key_phrases == [terms] else _MAX_DRIFT,
        "phrases": [f" {' '.join(phrase)} " for phrase in template.key_phrases],
        "not_before": template.not_before,
        "rare": key_words[:_RARE_WORDS_PER_TEMPLATE],
        "words": words,
    }


def _match_template(terms: Column, template: Column, start: Column) -> Column:
    """Return a notice struct if the template matches at ``start``, otherwise null."""

    def slice_with_drift(offset: Column, length: Column) -> Column:
        first = F.greatest(start + offset - template["drift"], F.lit(0))
        stop = start + offset + length + template["drift"]
        return F.slice(terms, first + 1, F.greatest(stop - first, F.lit(0)))

    def is_near_offset(entry: Column) -> Column:
        return F.array_contains(
            slice_with_drift(entry["offset"], F.lit(1)), entry["word"]
        )

    window_text = F.array_join(
        slice_with_drift(F.lit(0), F.size(template["words"])), " "
    )
    padded_text = F.concat(F.lit(" "), window_text, F.lit(" "))
    is_match = F.forall(template["rare"], is_near_offset) & F.forall(
        template["phrases"], lambda phrase: padded_text.contains(phrase)
    )
    weights = F.filter(template["words"], is_near_offset)["weight"]
    score = F.round(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight), 6
    )
    notice = F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        template["label"].alias("label"),
        template["base"].alias("base"),
        score.alias("score"),
    )
    next_term = F.coalesce(F.get(terms, start + F.size(template["words"])), F.lit(""))
    return F.when(
        is_match & ~F.array_contains(template["not_before"], next_term), notice
    )
