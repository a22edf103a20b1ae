"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and one document is preferred to
another with probability sigmoid(difference of strengths). The weights minimise the logistic loss
on the feature differences of preference pairs. Strengths are only identified up to an additive
constant, so the acceptance threshold is a quantile of the strengths across the whole corpus.
"""

import math
import operator
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.llm.corpus import ROW_KEY, map_texts, row_key_columns, text_or_empty
from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint, create_dataframe

# The fraction of bytes in each of these sets is a feature. Each punctuation mark is its own set.
BYTE_SETS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes(range(128, 256)),
    *(mark.encode() for mark in string.punctuation),
)
_BYTE_SET_MEMBERSHIP = np.array(
    [[byte in byte_set for byte_set in BYTE_SETS] for byte in range(256)], float
)
# Strengths are log-odds. They are rounded and clipped to keep their exact histogram small.
STRENGTH_DIGITS = 3
MAX_STRENGTH = 50.0
MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class RankingConfig:
    """Configuration for training and thresholding quality scores.

    Training uses at most ``examples_per_class`` documents per label and at most ``max_pairs``
    pairs. ``reject_share`` is the fraction of the corpus that scores below ``pass_mark``; it
    defaults to the fraction that best matches the labels.
    """

    examples_per_class: int = 20_000
    max_pairs: int = 100_000
    l2: float = 1e-4
    reject_share: float | None = None
    pass_mark: float = 0.5
    seed: int = 0


def score_quality(
    documents: DataFrame, labels: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return each row's key, ``strength``, ``score`` from 0 to 1, and ``accepted`` flag.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels, labels with no
    matching document and ids with conflicting labels are ignored. Unless both classes remain, all
    documents tie. Ties are never split: documents tied across the quantile are all accepted.

    Null text is scored as empty, and long texts are not truncated. Every input row produces one
    output row, including duplicates and rows with a null id.
    """
    features = checkpoint(extract_text_features(documents))
    labels = checkpoint(_filter_valid_labels(labels, features))
    weights = fit_weights(features, sample_preference_pairs(labels, config), config)
    strengths = features.select(
        *ROW_KEY, compute_strength(F.col("features"), weights).alias("strength")
    )

    values, n_documents, n_good, n_bad = _compute_strength_distribution(
        strengths, labels
    )
    reject_share = config.reject_share
    if reject_share is None:
        reject_share = find_best_reject_share(values, n_documents, n_good, n_bad)
    margin = F.col("strength") - find_quantile_threshold(
        values, n_documents, reject_share
    )
    score = 1 / (1 + (1 / config.pass_mark - 1) * F.exp(-margin))
    return strengths.withColumns(
        {"score": score, "accepted": score >= config.pass_mark}
    )


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return each row's key and ``features``, covering byte composition, repetition and length."""
    texts = documents.select(
        *row_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    return map_texts(
        texts, lambda content: (_extract_features(content),), "features array<float>"
    )


def sample_preference_pairs(labels: DataFrame, config: RankingConfig) -> DataFrame:
    """Sample random id pairs in which ``better`` has label 1 and ``worse`` has label 0."""

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.filter(F.col("quality") == quality).select("doc_id")
        shuffled_ids = ids.orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
        return np.array(
            [row.doc_id for row in shuffled_ids.take(config.examples_per_class)],
            np.int64,
        )

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    n_possible = len(good_ids) * len(bad_ids)
    rng = np.random.default_rng(config.seed)
    pair_indices = rng.choice(
        n_possible, min(n_possible, config.max_pairs), replace=False
    )
    pairs = (
        {"better": good_ids[i // len(bad_ids)], "worse": bad_ids[i % len(bad_ids)]}
        for i in pair_indices.tolist()
    )
    return create_dataframe(labels.sparkSession, pairs, "better bigint, worse bigint")


def fit_weights(
    features: DataFrame, pairs: DataFrame, config: RankingConfig
) -> np.ndarray:
    """Fit feature weights to preference pairs, such as annotator judgements.

    Returns an empty array if no pair has both of its documents in ``features``. At most
    ``config.max_pairs`` pairs are used, so their features can be collected to the driver.
    """
    sort_key = F.xxhash64("better", "worse", F.lit(config.seed))
    sampled_pairs = (
        pairs.select("better", "worse")
        .dropna()
        .orderBy(sort_key)
        .take(config.max_pairs)
    )
    id_rows = [
        {"doc_id": doc_id}
        for doc_id in {doc_id for pair in sampled_pairs for doc_id in pair}
    ]
    sampled_ids = F.broadcast(
        create_dataframe(pairs.sparkSession, id_rows, "doc_id bigint")
    )
    examples = (
        features.join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features"))
        .toArrow()
    )

    index_by_id = {doc_id: i for i, doc_id in enumerate(examples["doc_id"].to_pylist())}
    row_indices = np.array(
        [
            (index_by_id[a], index_by_id[b])
            for a, b in sampled_pairs
            if a in index_by_id and b in index_by_id
        ]
    )
    if not len(row_indices):
        return np.zeros(0)
    matrix = (
        examples[1].combine_chunks().flatten().to_numpy().reshape(len(examples), -1)
    )
    return fit_bradley_terry(
        matrix[row_indices[:, 0]].astype(float) - matrix[row_indices[:, 1]], config.l2
    )


def fit_bradley_terry(differences: np.ndarray, l2: float) -> np.ndarray:
    """Minimise the mean logistic loss of winner-minus-loser ``differences`` by Newton's method.

    The ridge penalty ``l2`` keeps the weights finite when the pairs are linearly separable.
    """
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2 * weights - error_probs @ differences / n_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + l2 * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def compute_strength(features: Column, weights: np.ndarray) -> Column:
    """Return the weighted sum of ``features``, clipped and rounded."""
    total = sum(
        (features[i] * weight for i, weight in enumerate(weights.tolist())), F.lit(0.0)
    )
    clipped = F.greatest(F.lit(-MAX_STRENGTH), F.least(total, F.lit(MAX_STRENGTH)))
    return F.round(clipped, STRENGTH_DIGITS)


def find_quantile_threshold(
    values: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the midpoint threshold with as many documents below it as ``quantile`` allows."""
    n_below = np.cumsum([0, *counts])
    return float(
        _compute_candidate_thresholds(values)[
            np.searchsorted(n_below, round(quantile * n_below[-1]), "right") - 1
        ]
    )


def find_best_reject_share(
    values: np.ndarray, counts: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> float:
    """Return the quantile with the fewest misclassifications; ties go to the most central threshold."""
    if not (n_good.any() and n_bad.any()):
        return 0.0
    errors = np.cumsum([0, *(n_good - n_bad)])
    best_indices = np.flatnonzero(errors == errors.min())
    thresholds = _compute_candidate_thresholds(values)[best_indices]
    split_index = best_indices[
        np.abs(thresholds - (thresholds[0] + thresholds[-1]) / 2).argmin()
    ]
    return counts[:split_index].sum() / counts.sum()


def _compute_candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds, where threshold n has the first n ascending ``values`` below it."""
    padded = np.r_[values.min(initial=0) - 1, values, values.max(initial=0) + 1]
    return (padded[:-1] + padded[1:]) / 2


def _filter_valid_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    binary_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    mean_labels = binary_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return mean_labels.filter("quality IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "semi"
    )


def _compute_strength_distribution(
    strengths: DataFrame, labels: DataFrame
) -> list[np.ndarray]:
    """Return the sorted distinct strengths with their total, good and bad document counts."""
    counts = (
        join_by_size(strengths, labels, ["doc_id"], "left")
        .groupBy("strength")
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
    )
    return [
        column.to_numpy() for column in counts.toArrow().sort_by("strength").columns
    ]


def _extract_features(content: bytes) -> np.ndarray:
    words = content.split()
    lines = content.splitlines()
    n_bytes, n_words, n_lines = (
        max(1, len(parts)) for parts in (content, words, lines)
    )
    word_counts = Counter(words)
    ratios = [
        *np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        @ _BYTE_SET_MEMBERSHIP
        / n_bytes,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        max(0, 1 - len(zlib.compress(content, 1)) / n_bytes),
    ]
    log_sizes = [math.log(size) / 10 for size in (n_bytes, n_words, n_lines)]
    return np.array([*np.sqrt(ratios), *log_sizes], np.float32)
