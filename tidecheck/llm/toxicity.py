"""A toxicity classifier trained to be invariant to the identity group a text mentions.

Abusive text often names groups, so a plain classifier learns to flag the names themselves. Here
each labelled text that mentions a group is also rewritten to mention other groups, and the squared
logit difference is added to the loss (counterfactual logit pairing). See Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (2019). The model is a sparse
logistic regression on binary word, stem and bigram features.

Features are 64-bit hashes, and all of them are candidates. The L1 penalty keeps most weights at
zero, so training alternates between two steps: optimising the weights of a working set, and using
Spark to sum the loss gradient of every feature over all examples. Features whose gradient exceeds
the penalty are added to the set. When none does, the weights are optimal over all features
(Tibshirani et al., "Strong Rules for Discarding Predictors in Lasso-type Problems", 2012). Scoring
requires no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecheck.llm.batches import (
    PickleByValue,
    TokenizedTexts,
    counts_to_offsets,
    find,
    ngram_hashes,
    split_batches,
    mix64,
    counts_to_group_ids,
    apply_arrow_udf,
    concat_ranges,
)
from tidecheck.llm.columns import TERM, sample_by_id, with_struct_fields
from tidecheck.sources.scratch import Workspace, eager_shuffle_cleanup

# Names of identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_BYTES = 5
_NUM_COUNTERFACTUALS = 2
# MinHash signature size and words per shingle. Examples sharing any MinHash value are duplicates.
_SKETCH_SIZE, _SKETCH_WORDS = 4, 8
# The log-likelihood gain, in nats, that about one feature in 100,000 reaches by chance.
_SIGNIFICANCE_THRESHOLD = 10
# Strength of the L2 penalty on the weights' deviations from their priors.
SHRINKAGE = 0.01
# Four standard deviations of a single example's gradient, assuming 1% label noise.
_NOISE_SCALE = 0.4
# Training converges when no gradient exceeds its ``compute_l1_penalty`` bound by this fraction.
TOLERANCE = 0.02
# Each pass adds the largest-gradient features: up to this many, or the working set size if larger.
_MAX_NEW_FEATURES = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``features``, their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def compute_l1_penalty(num_examples: int) -> float:
    """Return the L1 penalty on a weight's deviation from its prior, given its feature's example count.

    A single label cannot outweigh the penalty, which grows at the same rate as label noise.
    """
    return max(1.0, _NOISE_SCALE * num_examples**0.5)


def swap_identities(
    text: str, term_groups: Sequence[Sequence[str]], variant: int
) -> str:
    """Lowercase ASCII letters and replace each identity term with another, selected by ``variant``."""
    replacements = {
        term: group[(position + 1 + variant % (len(group) - 1)) % len(group)]
        for group in term_groups
        for position, term in enumerate(group)
        if len(group) > 1
    }
    lowered = text.encode().lower().decode()
    return "".join(
        [replacements.get(part, part) for part in re.split(f"({TERM})", lowered)]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a classifier on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    ``fairness`` is the weight of the counterfactual penalty; 0 gives a plain classifier. The model
    is fitted on a deterministic sample of at most ``max_examples`` labelled ids, which also bounds
    its size. Near-duplicates with the same label count once. Null labels are ignored, and
    conflicting labels resolve to toxic. With no examples, all scores are just under 0.5.
    """
    spark = docs.sparkSession
    resolved_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = F.broadcast(sample_by_id(resolved_labels.dropna(), max_examples))
    joined = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        labelled = joined.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        deduplicated = _deduplicate_examples(workspace.stage(labelled))
        examples = workspace.stage(_with_counterfactuals(deduplicated, identity_terms))
        features, priors = _compute_priors(examples)
        weights = priors.copy()
        while True:
            encoded = _encode_examples(examples, features).toArrow().sort_by("doc_id")
            bias = _fit_coordinate_descent(encoded, weights, priors, fairness)
            nonzero = np.flatnonzero(weights)
            nonzero = nonzero[np.argsort(features[nonzero])]
            model = ToxicityModel(features[nonzero], weights[nonzero], bias)
            candidates = _select_features_by_gradient(
                examples, model, fairness, 2 * len(features) + _MAX_NEW_FEATURES
            )
            new_features = candidates[~np.isin(candidates, features)][
                : max(len(features), _MAX_NEW_FEATURES)
            ]
            if not len(new_features):
                return model
            features = np.concatenate([features, new_features])
            weights, priors = (
                np.pad(values, (0, len(new_features))) for values in (weights, priors)
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null or empty texts are scored on the bias alone."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PickleByValue(model))

    def score_batch(texts: pa.Array) -> dict:
        return {"toxicity": _sigmoid(_compute_logits(texts, broadcast_model.value))}

    return with_struct_fields(
        docs, apply_arrow_udf(score_batch, "toxicity double", "text")
    )


def _compute_logits(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    text_idx, feature_idx = _match_features(texts, model.features)
    return model.bias + np.bincount(text_idx, model.weights[feature_idx], len(texts))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem and bigram."""
    words = TokenizedTexts(texts, TERM)
    text_idx = counts_to_group_ids(words.counts)
    hashes = words.hashes()
    bigram_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    features = [
        hashes,
        mix64(words.hashes(most=_STEM_BYTES)),
        ngram_hashes(hashes, 2)[bigram_starts],
    ]
    return np.concatenate(
        [text_idx, text_idx, text_idx[bigram_starts]]
    ), np.concatenate(features).view(np.int64)


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for ``features`` in ``texts``."""
    text_idx, hashes = extract_text_features(texts)
    order = np.argsort(features)
    matched, positions = find(features[order], hashes)
    pairs = np.unique(text_idx[matched] << 32 | order[positions])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples with the same label, using MinHash.

    Otherwise, copies of one toxic text would count as evidence that each of its words is toxic.
    """

    def compute_minhash(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, TERM)
        shingle_counts = np.maximum(words.counts - _SKETCH_WORDS + 1, 0)
        shingles = ngram_hashes(words.hashes(), _SKETCH_WORDS)[
            concat_ranges(words.bounds[:-1], shingle_counts)
        ]
        starts = counts_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
        min_hashes = [
            np.minimum.reduceat(mix64(shingles + seed), starts)
            for seed in range(_SKETCH_SIZE)
        ]
        offsets = counts_to_offsets(_SKETCH_SIZE * (shingle_counts > 0)).astype(
            np.int32
        )
        return {
            "sketch": pa.ListArray.from_arrays(
                offsets, np.ravel(min_hashes, "F").view(np.int64)
            )
        }

    sketch = apply_arrow_udf(compute_minhash, "sketch array<long>", "text")["sketch"]
    duplicates = (
        examples.select("doc_id", "toxic", F.explode(sketch).alias("least"))
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("toxic", "least")))
        .filter("doc_id > first")
    )
    return examples.join(duplicates, "doc_id", "left_anti")


def _with_counterfactuals(
    examples: DataFrame, term_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``counterfactuals``: identity-swapped variants of each text that mentions a group."""
    terms = pa.array([term for group in term_groups for term in group], pa.string())
    identity_hashes = np.sort(TokenizedTexts(terms, TERM).hashes())

    def generate_counterfactuals(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, TERM)
        counterfactuals = [[] for _ in texts]
        for row in np.unique(
            words.text_of(find(identity_hashes, words.hashes())[0])
        ).tolist():
            text = texts[row].as_py()
            variants = range(len(text), len(text) + _NUM_COUNTERFACTUALS)
            counterfactuals[row] = [
                swap_identities(text, term_groups, variant) for variant in variants
            ]
        return {"counterfactuals": pa.array(counterfactuals, pa.list_(pa.string()))}

    return with_struct_fields(
        examples,
        apply_arrow_udf(
            generate_counterfactuals, "counterfactuals array<string>", "text"
        ),
    )


def _sum_by_feature(
    examples: DataFrame,
    value_fn: Callable[[pa.RecordBatch], tuple[pa.Array, Mapping]],
    *columns: str,
) -> DataFrame:
    """Sum ``columns`` for each ``feature`` over the texts that contain it.

    ``value_fn`` maps a batch to its texts and their values, keyed by column name.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts, values = value_fn(batch)
            text_idx, hashes = extract_text_features(texts)
            dict_encoded = pa.array(hashes).dictionary_encode()
            pairs = np.sort(text_idx << 32 | dict_encoded.indices.to_numpy())
            text_idx, feature_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
            )
            sums = {
                name: np.bincount(feature_idx, values[name][text_idx]).astype(float)
                for name in columns
            }
            yield pa.record_batch({"feature": dict_encoded.dictionary, **sums})

    schema = ", ".join(["feature long", *(f"{name} double" for name in columns)])
    totals = (F.sum(name).alias(name) for name in columns)
    return (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("feature")
        .agg(*totals)
    )


def _select_features_by_gradient(
    examples: DataFrame, model: ToxicityModel, fairness: float, max_features: int
) -> np.ndarray:
    """Return the top features whose gradient magnitude exceeds their L1 penalty, largest ratio first."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(PickleByValue(model))

    def compute_gradients(batch: pa.RecordBatch) -> tuple[pa.Array, dict]:
        source_rows = counts_to_group_ids(
            batch["counterfactuals"].value_lengths().to_numpy()
        )
        texts = pa.concat_arrays([batch["text"], batch["counterfactuals"].flatten()])
        logits, swapped_logits = np.split(
            _compute_logits(texts, broadcast_model.value), [len(batch)]
        )
        fairness_grads = 2 * fairness * (swapped_logits - logits[source_rows])
        grads = (
            _sigmoid(logits)
            - np.asarray(batch["toxic"])
            - np.bincount(source_rows, fairness_grads, len(batch))
        )
        return texts, {
            "slope": np.append(grads, fairness_grads),
            "all": np.arange(len(texts)) < len(batch),
        }

    # Round so that floating-point summation order cannot break ties between equal gradients.
    grad_ratio = F.round(
        F.abs("slope") / F.greatest(F.lit(1), _NOISE_SCALE * F.sqrt("all")), 6
    )
    candidates = _sum_by_feature(examples, compute_gradients, "slope", "all").filter(
        grad_ratio > 1 + TOLERANCE
    )
    return (
        candidates.orderBy(grad_ratio.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _compute_priors(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return significant features that occur mostly in toxic examples, and their naive Bayes weights.

    All other features have a prior of zero. Without priors, the fit would drop every insult that
    only occurs together with other insults.
    """

    def get_label_counts(batch: pa.RecordBatch) -> tuple[pa.Array, dict]:
        return batch["text"], {
            "toxic": np.asarray(batch["toxic"], float),
            "all": np.ones(len(batch)),
        }

    def log_likelihood(toxic_count: Column, count: Column) -> Column:
        """Return the log-likelihood of a set of labels under its empirical toxic rate."""
        return sum(
            F.when(n > 0, n * F.log(n / count)).otherwise(0)
            for n in (toxic_count, count - toxic_count)
        )

    total_toxic, total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_count = F.col("toxic")
    doc_freq = F.col("all")
    split_ll = log_likelihood(toxic_count, doc_freq) + log_likelihood(
        total_toxic - toxic_count, total - doc_freq
    )
    gain = split_ll - log_likelihood(F.lit(total_toxic), F.lit(total))
    base_rate = (total_toxic + 0.5) / (total + 1)
    likelihood_ratio = (toxic_count / base_rate + 1) / (
        (doc_freq - toxic_count) / (1 - base_rate) + 1
    )
    toxic_features = (
        _sum_by_feature(examples, get_label_counts, "toxic", "all")
        .filter(
            (gain > _SIGNIFICANCE_THRESHOLD)
            & (likelihood_ratio > 1)
            & (2 * toxic_count > doc_freq)
        )
        .select("feature", F.log(likelihood_ratio).alias("prior"))
        .toArrow()
        .sort_by("feature")
    )
    return toxic_features["feature"].to_numpy(), toxic_features["prior"].to_numpy()


def _encode_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each example as its ``present`` features and those its counterfactuals gain or lose.

    A gained or lost feature is encoded as
    ``feature_index * _NUM_COUNTERFACTUALS + counterfactual_index``.
    """
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def get_feature_sets(texts: pa.Array) -> list[np.ndarray]:
        text_idx, feature_idx = _match_features(texts, broadcast_features.value)
        return np.split(
            feature_idx, np.searchsorted(text_idx, np.arange(1, len(texts)))
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            present, counterfactuals = (
                get_feature_sets(batch["text"]),
                batch["counterfactuals"],
            )
            gained, lost = ([[] for _ in present] for _ in range(2))
            source_rows = counts_to_group_ids(
                counterfactuals.value_lengths().to_numpy()
            )
            for i, (row, swapped) in enumerate(
                zip(source_rows, get_feature_sets(counterfactuals.flatten()))
            ):
                variant = i % _NUM_COUNTERFACTUALS
                original = present[row]
                gained[row] += (
                    _NUM_COUNTERFACTUALS * np.setdiff1d(swapped, original) + variant
                ).tolist()
                lost[row] += (
                    _NUM_COUNTERFACTUALS * np.setdiff1d(original, swapped) + variant
                ).tolist()
            list_arrays = (
                pa.array(values, pa.list_(pa.int32()))
                for values in (present, gained, lost)
            )
            yield pa.record_batch(
                [batch["doc_id"].cast(pa.int64()), batch["toxic"], *list_arrays],
                column_names,
            )

    column_names = ["doc_id", "toxic", "present", "gained", "lost"]
    schema = "doc_id long, toxic boolean, present array<int>, gained array<int>, lost array<int>"
    return examples.mapInArrow(encode_batches, schema)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return (
        counts_to_group_ids(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _group_by_feature(
    feature_idx: np.ndarray, values: np.ndarray, num_features: int
) -> list[np.ndarray]:
    offsets = counts_to_offsets(np.bincount(feature_idx, minlength=num_features))
    return np.split(values[np.argsort(feature_idx, kind="stable")], offsets[1:-1])


def _fit_coordinate_descent(
    examples: pa.Table, weights: np.ndarray, priors: np.ndarray, fairness: float
) -> float:
    """Minimise log loss, counterfactual logit gaps and deviation from the priors by coordinate descent.

    Update ``weights`` in place and return the bias.
    """
    num_features = len(priors)
    labels = examples["toxic"].to_numpy().astype(float)
    row_idx, feature_idx = _flatten_lists(examples["present"])
    (gained_rows, gained), (lost_rows, lost) = _flatten_lists(
        examples["gained"]
    ), _flatten_lists(examples["lost"])
    changed_idx, variant = np.divmod(
        np.concatenate([gained, lost]), _NUM_COUNTERFACTUALS
    )
    pair_idx = np.concatenate([gained_rows, lost_rows]) * _NUM_COUNTERFACTUALS + variant
    change_sign = np.repeat([1.0, -1.0], [len(gained), len(lost)])
    rows_by_feature = _group_by_feature(feature_idx, row_idx, num_features)
    pairs, signs = (
        _group_by_feature(changed_idx, values, num_features)
        for values in (pair_idx, change_sign)
    )

    # One pseudo-example, with a soft label just under 0.5, keeps the bias finite.
    pseudo_label = 0.49
    bias = np.log(
        (labels.sum() + pseudo_label) / (len(labels) - labels.sum() + 1 - pseudo_label)
    )
    logits = bias + np.bincount(row_idx, weights[feature_idx], len(labels))
    gaps = np.bincount(
        pair_idx, change_sign * weights[changed_idx], _NUM_COUNTERFACTUALS * len(labels)
    ).astype(float)

    def update_weight(j: int) -> bool:
        """Take a proximal Newton step on weight ``j``, or return False if it has converged."""
        probs = _sigmoid(logits[rows_by_feature[j]])
        deviation = weights[j] - priors[j]
        gradient = (probs - labels[rows_by_feature[j]]).sum() + SHRINKAGE * deviation
        gradient += 2 * fairness * signs[j] @ gaps[pairs[j]]
        penalty = compute_l1_penalty(len(rows_by_feature[j]))
        kkt_violation = (
            abs(gradient + penalty * np.sign(deviation))
            if deviation
            else abs(gradient) - penalty
        )
        if kkt_violation <= TOLERANCE * penalty:
            return False
        curvature = probs @ (1 - probs) + SHRINKAGE + 2 * fairness * len(pairs[j])
        deviation -= gradient / curvature
        new_weight = priors[j] + np.sign(deviation) * max(
            abs(deviation) - penalty / curvature, 0
        )
        new_weight = min(max(new_weight, weights[j] - 1), weights[j] + 1)
        logits[rows_by_feature[j]] += new_weight - weights[j]
        gaps[pairs[j]] += (new_weight - weights[j]) * signs[j]
        weights[j] = new_weight
        return True

    # Skip converged weights until the active set is empty, then recheck all of them in a full pass.
    active_set = all_features = range(num_features)
    while True:
        probs = _sigmoid(np.append(logits, bias))
        gradient = probs.sum() - labels.sum() - pseudo_label
        step = np.clip(-gradient / (probs @ (1 - probs)), -1, 1)
        bias += step
        logits += step
        updated = [j for j in active_set if update_weight(j)]
        if active_set is all_features and not updated and abs(gradient) <= TOLERANCE:
            return float(bias)
        active_set = updated or all_features
