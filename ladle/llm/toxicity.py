"""A toxicity classifier trained not to flag texts just for mentioning identity groups.

The model is a sparse logistic regression over words and word prefixes. Besides fitting the labels,
the loss penalizes the squared logit change when an identity term in a labeled sentence is swapped
for another (counterfactual logit pairing; Garg et al., 2019). Sampling, feature selection and
counterfactual generation run in Spark; only small sparse matrices are collected for training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log,
    xxhash64,
)

from ladle.llm import arrays
from ladle.llm.corpus import make_chunked_arrow_udf, store, text_or_empty
from ladle.llm.words import Words, tokenize_without_punctuation
from ladle.sources.scratch import temporary_tables

# Terms within a group can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("she", "he"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("immigrants", "refugees", "citizens"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"),
    ("muslime", "juden", "christen"),
    ("femmes", "hommes"),
    ("musulmans", "juifs", "chrétiens"),
    ("mujeres", "hombres"),
    ("musulmanes", "judíos", "cristianos"),
)
TOXICITY_THRESHOLD = 0.7

_PREFIX_BYTE_LENGTHS = range(4, 9)
_FEATURE_ROW_SCHEMA = "features array<int>, values array<float>, log_length float"


@dataclass
class Lexicon:
    """The sorted hashes of the words and word prefixes used as model features."""

    hashes: np.ndarray

    @cached_property
    def _maybe_known(self) -> np.ndarray:
        table = np.zeros(1 << 20, bool)
        table[self.hashes >> 44] = True
        return table

    def entries(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys ``text_id << 32 | feature_id`` and their log(1 + count) values."""
        keys = []
        for hashes, text_ids in _extract_features(words):
            candidates = np.flatnonzero(self._maybe_known[hashes >> 44])
            feature_ids = arrays.find_sorted_indices(self.hashes, hashes[candidates])
            keys.append((text_ids[candidates] << 32 | feature_ids)[feature_ids >= 0])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys, np.log1p(counts)


@dataclass
class ToxicityModel:
    """A logistic model with one weight per lexicon feature, a text length weight and a bias."""

    lexicon: Lexicon
    weights: np.ndarray
    length_weight: float
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text, scored as a whole, is toxic."""
        keys, values = self.lexicon.entries(
            words := tokenize_without_punctuation(texts)
        )
        weighted_sums = np.bincount(
            keys >> 32, values * self.weights[keys & 0xFFFFFFFF], len(texts)
        )
        return pa.array(
            _sigmoid(
                weighted_sums + self.length_weight * _log_lengths(words) + self.bias
            )
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 based only on the text. Null is treated as empty."""
    return docs.withColumn(
        "toxicity", make_chunked_arrow_udf(model.probabilities, "double")("text")
    )


@temporary_tables()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 2048,
    sparsity: float = 0.15,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents that have a row in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Training uses the ``max_examples`` distinct labeled texts with the lowest hashes, untruncated,
    and their ``max_features`` features most associated with toxicity. ``sparsity`` is the L1
    penalty for a feature at the significance threshold; weaker features are penalized more and
    stronger ones less. ``fairness`` weights the squared logit change of each counterfactual pair.
    Labeled texts should be about as long as those to be scored; otherwise, label noise accumulates
    in long texts.

    Null ids and labels are ignored, and a text with conflicting labels is treated as toxic. If
    there are no toxic examples, every text scores below 0.5.
    """
    examples = store(_sample_labeled_documents(docs, labels, max_examples))
    hashes, significance = _select_features(examples, max_features)
    lexicon = Lexicon(hashes)

    def featurize(texts: pa.Array) -> pa.Array:
        words = tokenize_without_punctuation(texts)
        return _build_sparse_rows(*lexicon.entries(words), _log_lengths(words))

    rows = examples.select(
        "text_hash",
        "toxic",
        make_chunked_arrow_udf(featurize, _FEATURE_ROW_SCHEMA)("text").alias("x"),
    )
    rows = rows.select("text_hash", "toxic", "x.*").toArrow().sort_by("text_hash")
    penalty_matrix = fairness * _build_counterfactual_penalty(
        examples, lexicon, identity_terms
    )
    weights = _run_coordinate_descent(rows, penalty_matrix, sparsity / significance)
    active = np.flatnonzero(weights[:-2])
    return ToxicityModel(
        Lexicon(lexicon.hashes[active]), weights[active], *weights[-2:].tolist()
    )


def _sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.filter(col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts = docs.select("doc_id", "text", xxhash64(text_or_empty()).alias("text_hash"))
    labeled_by_hash = texts.join(doc_labels.hint("rebalance"), "doc_id").groupBy(
        "text_hash"
    )
    sampled_labels = (
        labeled_by_hash.agg(F.max("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(sample_size)
    )
    sample = texts.join(broadcast(store(sampled_labels)), "text_hash")
    return sample.select("text_hash", "toxic", "text").distinct()


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash and text index of every occurrence."""
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    prefixes = words.packed(words.starts, words.lengths)
    yield words.hashes().view(np.int64), text_ids
    for length in _PREFIX_BYTE_LENGTHS:
        longer_words = np.flatnonzero(words.lengths > length)
        yield arrays.mix64(prefixes[longer_words] << np.uint64(64 - 8 * length)).view(
            np.int64
        ), text_ids[longer_words]


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and significance of the features most associated with toxic labels.

    Significance is the log-likelihood ratio divided by the maximum expected by chance across all
    features.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_text_batches(batches):
            labels = chunk["toxic"].to_numpy()
            for hashes, text_ids in _extract_features(
                tokenize_without_punctuation(chunk["text"])
            ):
                features, feature_ids = np.unique(hashes, return_inverse=True)
                keys = np.sort(feature_ids << 32 | text_ids)
                keys = keys[arrays.run_start_mask(keys)]
                toxic_counts = np.bincount(
                    keys >> 32, labels[keys & 0xFFFFFFFF]
                ).astype(np.int64)
                yield pa.record_batch(
                    {"hash": features, "n": np.bincount(keys >> 32), "k": toxic_counts}
                )

    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    partial_counts = examples.mapInArrow(
        count_features, "hash bigint, n bigint, k bigint"
    )
    totals = store(
        partial_counts.groupBy("hash").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    n, k = col("n"), col("k")
    non_toxic_term = coalesce((n - k) * log((n - k) / n / (1 - base_rate)), lit(0))
    ratio = k * log(k / n / base_rate) + non_toxic_term
    scored = totals.filter((k > 1) & (k > base_rate * n) & (ratio > 0)).withColumn(
        "ratio", ratio
    )
    top_features = (
        scored.orderBy(desc("ratio"), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    return top_features["hash"].to_numpy(), top_features["ratio"].to_numpy() / np.log(
        totals.count() + 2
    )


def _build_counterfactual_penalty(
    examples: DataFrame, lexicon: Lexicon, term_groups: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build the matrix Q such that w'Qw sums the squared logit changes of all single-term swaps."""
    penalty_matrix = np.zeros((len(lexicon.hashes),) * 2, np.float32)
    if not (group_by_term := {term: group for group in term_groups for term in group}):
        return penalty_matrix
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, group_by_term))})\b"

    def generate_counterfactuals(text: str) -> Iterator[tuple[str, str]]:
        # Split overlong sentences into chunks to keep the cost linear in the text length.
        for sentence in re.findall(r"[^.!?\n]{1,500}", text.lower()):
            for term in set(re.findall(term_pattern, sentence)):
                for replacement in set(group_by_term[term]) - {term}:
                    yield sentence, re.sub(
                        rf"\b{re.escape(term)}\b", replacement, sentence
                    )

    def compute_feature_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_text_batches(batches, 1 << 18):
            if pairs := [
                pair
                for text in chunk["text"].to_pylist()
                for pair in generate_counterfactuals(text or "")
            ]:
                before, after = (
                    lexicon.entries(tokenize_without_punctuation(pa.array(x)))
                    for x in zip(*pairs)
                )
                keys, key_indices = np.unique(
                    np.append(before[0], after[0]), return_inverse=True
                )
                deltas = np.bincount(key_indices, np.append(before[1], -after[1]))
                rows = _build_sparse_rows(
                    keys[deltas != 0], deltas[deltas != 0], np.zeros(len(pairs))
                )
                yield pa.RecordBatch.from_struct_array(rows)

    # A swap only affects the features of two words, so the number of products per row is bounded.
    entries = arrays_zip("features", "values")
    products = (
        examples.mapInArrow(compute_feature_deltas, _FEATURE_ROW_SCHEMA)
        .withColumn("a", explode(entries))
        .withColumn("b", explode(entries))
        .groupBy("a.features", "b.features")
        .agg(F.sum(col("a.values") * col("b.values")))
    )
    for row, column, total in products.collect():
        penalty_matrix[row, column] = total
    return penalty_matrix


def _run_coordinate_descent(
    rows: pa.Table, penalty_matrix: np.ndarray, l1_penalties: np.ndarray
) -> np.ndarray:
    """Run coordinate descent until the loss converges. The last two weights are length and bias.

    Only those two may be negative, so adding benign words cannot cancel out toxic features.
    """
    labels = rows["toxic"].to_numpy()
    n_features = len(penalty_matrix)
    features, offsets = arrays.list_view(rows["features"])
    order = np.argsort(features, kind="stable")
    split_indices = np.searchsorted(features[order], np.arange(1, n_features + 1))
    text_ids = np.split(arrays.offsets_to_segment_ids(offsets)[order], split_indices)[
        :-1
    ]
    values = np.split(arrays.list_view(rows["values"])[0][order], split_indices)[:-1]
    lengths = rows["log_length"].to_numpy()
    mean_length = lengths.sum() / max(len(lengths), 1)
    text_ids += [np.arange(len(labels))] * 2
    values += [lengths - mean_length, np.ones(len(labels))]

    # Ridge terms keep the weights finite on separable data. The bias prior favors non-toxic.
    ridge = np.r_[np.full(n_features, 0.02), 1.0, 0.01]
    prior_mean = np.r_[np.zeros(n_features + 1), -2.0]
    weights = prior_mean.copy()
    logits = np.full(len(labels), prior_mean[-1])
    prev_loss = np.inf
    while True:
        for j in np.argsort([-len(ids) for ids in text_ids], kind="stable"):
            probs = _sigmoid(logits[text_ids[j]])
            x = values[j]
            gradient = (probs - labels[text_ids[j]]) @ x + ridge[j] * (
                weights[j] - prior_mean[j]
            )
            curvature = (probs * (1 - probs)) @ (x * x) + ridge[j]
            min_step = -1.0
            if j < n_features:
                gradient += (
                    l1_penalties[j] + 2 * penalty_matrix[j] @ weights[:n_features]
                )
                curvature = curvature + 2 * penalty_matrix[j, j]
                min_step = max(min_step, -weights[j])
            if step := min(max(-gradient / curvature, min_step), 1.0):
                weights[j] += step
                logits[text_ids[j]] += step * x
        active = np.flatnonzero(weights[:n_features])
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + l1_penalties[
            active
        ] @ weights[active]
        loss += (
            weights[active] @ penalty_matrix[np.ix_(active, active)] @ weights[active]
        )
        loss += ridge @ (weights - prior_mean) ** 2 / 2
        if prev_loss - loss <= 1e-3 * loss:
            weights[-1] -= weights[-2] * mean_length
            return weights
        prev_loss = loss


def _build_sparse_rows(
    keys: np.ndarray, values: np.ndarray, log_lengths: np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(keys >> 32, np.arange(len(log_lengths) + 1))
    return arrays.struct_array(
        features=arrays.list_array(keys.astype(np.int32), offsets),
        values=arrays.list_array(values.astype(np.float32), offsets),
        log_length=log_lengths.astype(np.float32),
    )


def _log_lengths(words: Words) -> np.ndarray:
    """Return log-scaled word counts. These only offset chance matches, so short texts are alike."""
    return np.log1p(np.diff(words.offsets) / 100)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
