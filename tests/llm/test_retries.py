"""Tests that a retried task sends each row to the same shuffle partition as its first attempt."""

import random

import numpy as np
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, random_words
from tests.support import to_multiset, create_df
from tidecheck.llm import jaccard_join, sieve, substring_dedup


class ShuffleIntercepted(Exception):
    """Raised to abort an operator at `drop_singletons` and capture its shuffle input rows."""


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (jaccard_join, "near_duplicate_groups"),
        (substring_dedup, "remove_repeated_substrings"),
    ],
)
def test_fingerprint_partitioning_is_independent_of_row_order(
    spark, monkeypatch, module, operator
):
    def intercept_shuffle(marked_df):
        raise ShuffleIntercepted(to_multiset(marked_df))

    def capture_shuffle_input(rows):
        with pytest.raises(ShuffleIntercepted) as exc_info:
            getattr(module, operator)(
                create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1)
            )
        return exc_info.value.args[0]

    monkeypatch.setattr(module, "drop_singletons", intercept_shuffle)
    rng = random.Random(3)
    passage = random_words(rng, 120)
    rows = [(n, " ".join(passage + random_words(rng, 3))) for n in range(12)]
    forward_result = capture_shuffle_input(rows)
    reversed_result = capture_shuffle_input(rows[::-1])
    assert forward_result.total() == reversed_result.total() > 0
    assert (forward_result - reversed_result).total() == 0


def test_first_occurrence_represents_duplicate_fingerprints():
    keys = np.append(np.random.default_rng(0).integers(0, 50, 5000), -1)
    marks = sieve.mark_repeats(keys)
    first_indices = np.unique(keys[:-1], return_index=True)[1]
    assert sorted(first_indices) == list(np.flatnonzero(marks == marks[0]))
    assert np.count_nonzero(marks == marks[-1]) == 1
    assert len(sieve.mark_repeats(keys[:0])) == 0
