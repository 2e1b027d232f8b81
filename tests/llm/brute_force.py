"""Brute-force reference implementations of the text operators, over ``{doc_id: text}`` dicts."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import tiktoken

from tidecheck.llm.splitting import SPLIT_PATTERN
from tidecheck.llm.vocabulary import load_ranks


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items: list, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


@cache
def tokenizer() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(), special_tokens={}
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(sliding_windows(tokens, min(width, len(tokens))))


def find_similar_pairs(texts: dict, width: int, threshold: str) -> set[tuple[int, int]]:
    """Return all pairs meeting the Jaccard threshold, skipping only those sharing no shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if denominator * overlap
        >= numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def connected_components(texts: dict, pairs: set[tuple[int, int]]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in unmerged_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_repeated_positions(
    sequences: dict[int, list], width: int
) -> dict[int, set[int]]:
    """Return each document's positions covered by a window already seen earlier in the corpus."""
    seen = set()
    covered = {doc_id: set() for doc_id in sequences}
    for doc_id in sorted(sequences):
        for start, window in enumerate(sliding_windows(sequences[doc_id], width)):
            if window in seen:
                covered[doc_id].update(range(start, start + width))
            seen.add(window)
    return covered


def find_benchmark_hits(
    texts: dict, items: list[tuple], width: int
) -> dict[int, tuple[set, list]]:
    """Return each document's matched word positions and the sorted ids of the matching items."""
    patterns = defaultdict(set)
    for item_id, text in items:
        for window in sliding_windows(terms(text), min(width, len(terms(text)))):
            patterns[window].add(item_id)
    lengths, result = set(map(len, patterns)), {}
    for doc_id, text in texts.items():
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(terms(text), length)):
                if window in patterns:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= patterns[window]
        result[doc_id] = hit_positions, sorted(map(str, matched_ids - {None}))
    return result


def compute_base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    starts = [
        start
        for start, window in enumerate(sliding_windows(tokens, 3))
        if counts[window] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )
