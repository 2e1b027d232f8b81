"""Tests for license detection, quality filtering, language ID and toxicity on synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    assign_random_ids,
)
from tests.support import create_df, get_physical_plan
from tidecheck.llm.language_id import (
    fit_language_models,
    identify_languages,
    log_likelihoods,
)
from tidecheck.llm.lattice import PieceLattice
from tidecheck.llm.license_scan import scan_licenses
from tidecheck.llm.license_templates import (
    TEMPLATES,
    Template,
    build_templates_from_texts,
)
from tidecheck.llm.license_texts import LICENSE_TEXTS
from tidecheck.llm.quality import fit_log_ratios, evaluate_quality
from tidecheck.llm.toxicity import (
    SHRINKAGE,
    TOLERANCE,
    fit_toxicity_model,
    score_toxicity,
    compute_l1_penalty,
    swap_identities,
    extract_text_features,
)
from tidecheck.llm.vocabulary import load_ranks

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def assert_native_without_shuffle(df):
    assert not any(
        marker in get_physical_plan(df)
        for marker in ("Python", "Pandas", "InArrow", "hashpart")
    )


def test_finds_every_occurrence_of_base_phrases(spark):
    rng = random.Random(8)
    fragments = [*BASE_PHRASES, *" ".join(BASE_PHRASES).split()]
    fragments += ["Under The MİT license", "CC-BY-NC", "20"]
    texts = assign_random_ids(
        rng,
        [", ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)],
    )
    result_df = scan_licenses(documents(spark, texts))
    for doc_id, row in collect_by_id(result_df).items():
        terms = brute_force.terms(texts[doc_id])
        expected = [
            (start, label)
            for start in range(len(terms))
            for phrase, label in BASE_PHRASES.items()
            if terms[start : start + len(phrase.split())] == phrase.split()
        ]
        assert [
            (notice["start"], notice["label"])
            for notice in row["licenses"]
            if notice["base"]
        ] == expected
        assert row["n_words"] == len(terms)
    assert_native_without_shuffle(result_df)


def test_notice_matching_allows_rewording_but_requires_key_phrases(spark):
    gpl = "under the terms of the GNU General Public License {} Free Software Foundation, version {}"
    variants = {
        -1: gpl.format("(GPL) as first published by the", "3 of the License"),
        -2: gpl.format("as published by the", "7 of the License"),
        -3: "The GNU General Public License is long. I wrote that about it in version 3",
        -4: "Mit dem Apache flog die version 2, license inklusive, by nc cc",
    }
    texts = {
        n: f"Some words. {template.text}" for n, template in enumerate(TEMPLATES)
    } | variants
    notices_by_id = {
        i: row["licenses"]
        for i, row in collect_by_id(scan_licenses(documents(spark, texts))).items()
    }
    for n, template in enumerate(TEMPLATES):
        notices = {
            (notice["label"], notice["start"], notice["score"])
            for notice in notices_by_id[n]
        }
        assert (template.label, 2, 1) in notices
        # A template's text may also contain the name of its license or license family.
        assert all(
            f"{template.label}-".startswith(f"{label}-") for label, *_ in notices
        )
    assert [
        (notice["label"], 0.6 < notice["score"] < 1) for notice in notices_by_id[-1]
    ] == [("gpl-3", True)]
    assert notices_by_id[-2] == notices_by_id[-3] == notices_by_id[-4] == []
    with pytest.raises(ValueError, match="key phrases"):
        Template("vague", "no brackets here")


def detect_license_labels(
    spark, texts: list[str], templates=TEMPLATES
) -> list[set[str]]:
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, dict(enumerate(texts))), templates)
    )
    return [
        {notice["label"] for notice in rows_by_id[n]["licenses"]}
        for n in range(len(texts))
    ]


def test_labels_license_names_spdx_identifiers_and_full_texts(spark):
    expected = {
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "# SPDX-License-Identifier: LGPL-2.1": {"lgpl-2.1"},
        "SPDX-License-Identifier: AGPL-3.0-only": {"agpl-3"},
        "SPDX-License-Identifier: MPL-2.0": {"mpl-2"},
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache-2"},
        "MIT License": {"mit"},
        "GNU General Public License v3.0": {"gpl-3"},
        "It is GPLv2+.": {"gpl-2"},
        "Creative Commons Attribution 3.0": {"cc-by"},
        "Creative Commons Attribution-NonCommercial-NoDerivs": {"cc-by-nc-nd"},
        "CC BY-NC-ND": {"cc-by-nc", "cc-by-nc-nd"},
        "CC BY-NC-SA": {"cc-by-nc", "cc-by-nc-sa"},
        "Sent in cc by mail mit zlib to the ISC": set(),
    }
    expected |= {
        text: {label, label[:3]} & {*LICENSE_TEXTS, "bsd"}
        for label, text in LICENSE_TEXTS.items()
    }
    assert detect_license_labels(spark, list(expected)) == list(expected.values())


def test_detects_custom_licenses_from_edited_excerpts(spark):
    rng = random.Random(14)
    disclaimer, family_section, *unique_sections = (
        random_words(rng, 150) for _ in range(5)
    )
    sections_by_label = {
        "kelp-1": [family_section, unique_sections[0]],
        "kelp-2": [family_section, unique_sections[1]],
        "reef": [unique_sections[2]],
    }
    texts = {
        label: " ".join(sum(sections, []) + disclaimer)
        for label, sections in sections_by_label.items()
    }
    excerpts = [
        unique_sections[1][40:70] + ["inserted"] + unique_sections[1][71:120],
        family_section[:60],
        disclaimer[30:],
    ]
    excerpts += [
        unique_sections[2][50:100],
        unique_sections[2][::-1],
        unique_sections[2][:8],
    ]
    comment_blocks = [
        "Some words.\n * " + "\n * ".join(words).upper() for words in excerpts
    ]
    actual = detect_license_labels(
        spark, comment_blocks, build_templates_from_texts(texts)
    )
    assert actual == [{"kelp-2"}, {"kelp"}, set(), {"reef"}, set(), set()]


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(9)
    fragments = ["a", "b", "ç#", "😀|", "<>", "\n", "\n\n", "\r\n", "a\xa0b", "\v"]
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(160))) for _ in range(150)
    ]
    unique_words = [f"u{n}" for n in range(45)]
    texts = assign_random_ids(
        rng,
        [
            *random_texts,
            " ".join(unique_words + unique_words[:15]),
            " ".join(unique_words[:44] + unique_words[:15]),
        ],
    )
    result_df = evaluate_quality(documents(spark, texts), [0] * 8)
    for doc_id, row in collect_by_id(result_df).items():
        expected = brute_force.compute_base_statistics(texts[doc_id])
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == expected
        assert (
            row["base_failed"]
            == (expected[0] < 50 or 2 * expected[4] > expected[0])
            != row["kept"]
        )
    assert_native_without_shuffle(result_df)


def test_quality_filter_rejects_spam_and_keeps_unseen_good_text(spark):
    rng = random.Random(10)
    good_texts = {n: " ".join(random_words(rng, 120, 300)) for n in range(200)}
    spam_texts = {
        n: " ".join(f"buy{rng.randrange(300)}" for _ in range(120))
        for n in range(200, 240)
    }
    docs_df = documents(spark, good_texts | spam_texts)
    trusted_df = create_df(
        spark, [(n,) for n in [*range(100), 0, None]], "doc_id bigint"
    )
    log_ratios = fit_log_ratios(docs_df, trusted_df, buckets=4096, max_trusted=80)
    assert (
        collect_by_id(evaluate_quality(docs_df, log_ratios).where("kept")).keys()
        == good_texts.keys()
    )
    assert set(fit_log_ratios(docs_df, trusted_df.limit(0), buckets=16)) == {0}


def test_log_ratios_and_verdicts_match_reference_counts(spark):
    rng, num_buckets = random.Random(15), 64
    texts = assign_random_ids(
        rng, [" ".join(random_words(rng, 70, 9 + 9 * (n % 4))) for n in range(40)]
    )
    trusted_ids = list(texts)[:40:8]
    words = {i: brute_force.words(text) for i, text in texts.items()}
    bigrams = {
        i: list(zip(doc_words, [*doc_words[1:], ""])) for i, doc_words in words.items()
    }
    hashed_df = create_df(
        spark, list(set(sum(bigrams.values(), []))), "a string, b string"
    )
    hashed_df = hashed_df.select("*", F.hash("a"), F.hash("a", "b"))
    hashes_by_bigram = {row[:2]: row[2:] for row in hashed_df.collect()}
    buckets = {
        i: [h % num_buckets for bigram in doc_bigrams for h in hashes_by_bigram[bigram]]
        for i, doc_bigrams in bigrams.items()
    }
    raw_counts, trusted_counts = (
        Counter(bucket for i in ids for bucket in buckets[i])
        for ids in (texts, trusted_ids)
    )
    raw_probs = {
        bucket: count / raw_counts.total() for bucket, count in raw_counts.items()
    }
    smoothed_probs = {
        b: (trusted_counts[b] + 4 * num_buckets * raw_probs[b])
        / (trusted_counts.total() + 4 * num_buckets)
        for b in raw_counts
    }

    docs_df = documents(spark, texts)
    trusted_df = create_df(spark, zip(trusted_ids), "doc_id bigint")
    rows_by_id = collect_by_id(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df, num_buckets))
    )
    for doc_id, row in rows_by_id.items():
        expected_ratio = np.mean(
            [
                math.log(smoothed_probs[bucket] / raw_probs[bucket])
                for bucket in buckets[doc_id]
            ]
            or [0]
        )
        assert row["log_ratio"] == pytest.approx(expected_ratio, abs=0.0005)
        assert row["kept"] == (not row["base_failed"] and expected_ratio >= -0.1)
    assert {row["kept"] for row in rows_by_id.values() if not row["base_failed"]} == {
        False,
        True,
    }


def enumerate_segmentations(word: bytes, ranks: dict) -> list[list[int]]:
    prefixes = (word[:end] for end in range(1, len(word) + 1) if word[:end] in ranks)
    segmentations = [
        [ranks[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], ranks)
    ]
    return segmentations if word else [[]]


def test_lattice_sums_over_all_segmentations():
    ranks = load_ranks()
    lattice = PieceLattice(ranks)
    rng = np.random.default_rng(11)
    probabilities = rng.uniform(0.01, 1, (2, len(ranks)))
    words = [b"a", b" therein", " größe".encode(), b"\xff\x00", b" there", b"aaaaaa"]
    counts = np.zeros(len(ranks))
    for index, actual in enumerate(
        lattice.log_likelihoods(pa.array(words), probabilities).T
    ):
        segmentations = enumerate_segmentations(words[index], ranks)
        weights = np.array(
            [
                probabilities[:, segmentation].prod(axis=1)
                for segmentation in segmentations
            ]
        )
        assert actual == pytest.approx(np.log(weights.sum(axis=0)))
        for segmentation, weight in zip(
            segmentations, weights[:, 0] / weights[:, 0].sum()
        ):
            np.add.at(counts, segmentation, weight * (index + 1))
    assert np.allclose(
        lattice.expected_counts(pa.array(words), np.arange(1, 7), probabilities[0]),
        counts,
    )
    tiny_log_likelihoods = lattice.log_likelihoods(
        pa.array([b"\xff" * 900]), np.full((1, len(ranks)), 1e-9)
    )
    assert tiny_log_likelihoods[0, 0] == pytest.approx(900 * math.log(1e-9))


def reference_forward(
    text: bytes, ranks: dict, probabilities: np.ndarray
) -> list[float]:
    """Return the log-likelihood of each prefix of the text, using the forward algorithm."""
    log_probs = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(end - 64, 0), end) if text[start:end] in ranks
        )
        path_log_probs = [
            log_probs[start] + math.log(probabilities[ranks[text[start:end]]])
            for start in starts
        ]
        log_probs.append(np.logaddexp.reduce(path_log_probs))
    return log_probs


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[7:], "." * 1025, "a   \n " + "thean" * 999], ids=len
)
def test_lattice_matches_reference_forward_backward_for_any_text_length(text):
    ranks = load_ranks()
    lattice = PieceLattice(ranks)
    probabilities = np.random.default_rng(16).uniform(1e-9, 1e-3, len(ranks))
    data = text.encode().lower()
    forward = reference_forward(data, ranks, probabilities)
    assert log_likelihoods(
        pa.array([text]), lattice, probabilities[None]
    ) == pytest.approx(forward[-1])
    batched = lattice.log_likelihoods(pa.array([data] * 100), probabilities[None])
    assert batched == pytest.approx(forward[-1])

    reversed_ranks = {token[::-1]: rank for token, rank in ranks.items()}
    backward = reference_forward(data[::-1], reversed_ranks, probabilities)[::-1]
    counts = np.zeros(len(ranks))
    for start in range(len(data)):
        for end in range(start + 1, min(start + 64, len(data)) + 1):
            if (piece := ranks.get(data[start:end])) is not None:
                counts[piece] += probabilities[piece] * math.exp(
                    forward[start] + backward[end] - forward[-1]
                )
    assert np.allclose(
        lattice.expected_counts(pa.array([data]), np.array([2]), probabilities),
        2 * counts,
    )


def test_identifies_languages_from_subword_pieces(spark):
    rng = random.Random(12)
    syllables = {
        "aa": "th ing er st",
        "bb": "sch ung ei er",
        "cc": "ция пр ов ст",
        "dd": "日 本 語 の",
    }

    def make_text(lang: str) -> str:
        words = ("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(8))
        return ("" if lang == "dd" else " ").join(words)

    rows = [(make_text(lang), lang) for lang in ["aa"] * 60 + ["bb", "cc", "dd"] * 6]
    rows += [(None, "ee"), ("", "ff"), (make_text("aa"), None)]
    models = fit_language_models(
        create_df(spark, rows, "text string, lang string"), load_ranks()
    )
    assert models.languages == list(syllables)
    expected = dict(enumerate([*syllables] * 10))
    texts = {n: make_text(lang) for n, lang in expected.items()} | {
        -1: None,
        -2: "",
        -3: "12 ½ 😀 !",
    }
    predictions = collect_by_id(
        identify_languages(documents(spark, texts | {-4: EDGE_CASE_TEXTS[7]}), models)
    )
    expected |= {-1: "und", -2: "und", -3: "und", -4: "dd"}
    assert {n: row["lang_pred"] for n, row in predictions.items()} == expected
    assert Counter(round(row["lang_score"]) for row in predictions.values()) == {
        1: 41,
        0: 3,
    }

    log_probs = np.array(
        [
            reference_forward(b"er", models.ranks, row)[-1]
            for row in models.probabilities
        ]
    )
    (ambiguous_row,) = identify_languages(documents(spark, {1: "Er"}), models).collect()
    assert ambiguous_row.lang_score == pytest.approx(
        np.exp(log_probs).max() / np.exp(log_probs).sum(), abs=1e-6
    )
    assert (
        ambiguous_row.lang_pred == models.languages[log_probs.argmax()]
        and ambiguous_row.lang_score < 0.99
    )


def test_identity_terms_are_swapped_as_whole_words():
    assert (
        swap_identities("Men, women; menu.", [("men", "women")], 0)
        == "women, men; menu."
    )


def test_counterfactual_penalty_prevents_flagging_neutral_mentions(spark):
    # Synthetic data where one group appears only in toxic examples, a bias seen in real labels.
    rng = random.Random(13)

    def make_sentence(group: str, last_word: str) -> str:
        return " ".join(
            [*random_words(rng, 3, 30), group, *random_words(rng, 3, 30), last_word]
        )

    insults = ["vermin", "idiots", "scum"]
    examples = [
        (make_sentence("refugees", rng.choice([*insults, f"slur{n}"])), 1)
        for n in range(80)
    ]
    examples += [(make_sentence("they", rng.choice(insults)), 1) for _ in range(20)]
    examples += [
        (make_sentence(rng.choice(["they", "citizens"]), ""), 0) for _ in range(300)
    ]
    docs_df = documents(spark, {n: text for n, (text, _) in enumerate(examples)})
    label_rows = [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    label_rows += [(0, None), (None, 1), (1, 0)]
    labels_df = create_df(spark, label_rows, "doc_id bigint, toxic int")
    eval_texts = {n: make_sentence("refugees", "") for n in range(30)}
    eval_texts |= {
        n: make_sentence("citizens", rng.choice(insults)) for n in range(30, 60)
    }

    def get_flagged_ids(fairness: float) -> set[int]:
        model = fit_toxicity_model(docs_df, labels_df, fairness)
        return set(
            collect_by_id(
                score_toxicity(documents(spark, eval_texts), model).where(
                    "toxicity >= 0.5"
                )
            )
        )

    assert len(get_flagged_ids(0) & set(range(30))) > 15
    assert get_flagged_ids(1) == set(range(30, 60))


def test_toxicity_model_learns_thousands_of_rare_insults(spark):
    # Synthetic words, each of which appears in only three toxic examples.
    insults = [f"{n}zz" for n in range(2500)]
    examples = [(word, 1) for word in insults * 3] + [("", 0)] * 10_000
    rows = [(n, *example) for n, example in enumerate(examples)]
    train_df = create_df(spark, rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity_model(train_df, train_df)
    assert (
        score_toxicity(train_df, model).where("toxic != int(toxicity >= 0.5)").count()
        == 0
    )
    assert len(model.features) >= len(insults)


def test_toxicity_model_minimizes_reference_loss_over_all_features(spark):
    # The synthetic dataset is too small for any feature to get a prior.
    rng = random.Random(17)
    identity_groups = [("men", "women")]
    vocabulary = [*random_words(rng, 12), "men", "women", "scum"]
    texts = dict(enumerate(" ".join(rng.sample(vocabulary, 5)) for _ in range(60)))
    labels = {
        n: int(rng.random() < (0.7 if "scum" in text else 0.25))
        for n, text in texts.items()
    }
    docs_df = documents(spark, texts)
    labels_df = create_df(spark, labels.items(), "doc_id bigint, toxic int")
    model = fit_toxicity_model(docs_df, labels_df, 0.2, identity_groups)

    def get_features(text: str) -> set[int]:
        return set(extract_text_features(pa.array([text]))[1].tolist())

    original_features = {n: get_features(text) for n, text in texts.items()}
    swapped_features = {
        n: get_features(swap_identities(text, identity_groups, 0))
        for n, text in texts.items()
    }

    def compute_logit(features: set[int], weights: dict) -> float:
        return model.bias + sum(weights.get(feature, 0) for feature in features)

    def get_penalty(feature: int) -> float:
        return compute_l1_penalty(
            sum(feature in features for features in original_features.values())
        )

    def compute_loss(weights: dict) -> float:
        total = sum(
            get_penalty(feature) * abs(w) + SHRINKAGE / 2 * w * w
            for feature, w in weights.items()
        )
        for n in texts:
            score = compute_logit(original_features[n], weights)
            total += math.log1p(math.exp(score)) - labels[n] * score
            total += (
                2 * 0.2 * (compute_logit(swapped_features[n], weights) - score) ** 2
            )
        return total

    weights = dict(zip(model.features.tolist(), model.weights))
    step = 1e-4
    for feature in set().union(*original_features.values(), *swapped_features.values()):
        for perturbed_weight in (
            weights.get(feature, 0) + step,
            weights.get(feature, 0) - step,
        ):
            loss_reduction = compute_loss(weights) - compute_loss(
                weights | {feature: perturbed_weight}
            )
            assert loss_reduction <= TOLERANCE * get_penalty(feature) * step
    assert weights
    for n, row in collect_by_id(score_toxicity(docs_df, model)).items():
        assert row["toxicity"] == pytest.approx(
            1 / (1 + math.exp(-compute_logit(original_features[n], weights)))
        )
