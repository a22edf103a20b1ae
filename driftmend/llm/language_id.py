"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample using follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al.,
2013), which leaves most of them exactly zero. Probabilities are calibrated by temperature scaling
on a holdout set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftmend.llm.corpus import map_texts, text_or_empty, split_text_batches
from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint, collect_bounded

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# More labels than this raise an error. The limit caps even a dense model at 256 MB.
MAX_LANGUAGES = 254
# Excerpt lengths in words. Examples are augmented with excerpts to handle short texts reliably.
EXCERPT_WORDS = (1, 2, 4, 16)
CALIBRATION_INTERVAL = 5
# Knuth's multiplier for multiplicative hashing of 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)

SparseVector = tuple[np.ndarray, np.ndarray]
"""Unique feature indices and their values."""


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``examples_per_language`` texts per language are used."""

    examples_per_language: int = 1000
    epochs: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Only features with a nonzero weight have their own row in ``weights``; the rest map to row 0,
    which is all zeros.
    """

    languages: Sequence[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: SparseVector) -> np.ndarray:
        """Return the uncalibrated logit of each language, given a text's n-gram counts."""
        features, values = tf_idf(counts, self.idf)
        return values @ self.weights[self.weight_rows[features]]

    def predict(self, content: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by code point order."""
        if not self.languages or not any(map(str.isalpha, content)):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(ngram_counts(content)) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate texts count as one example.
    If no valid rows remain, the model has no languages.
    """
    labelled = documents.select(
        F.col("lang"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    idf = compute_idf(labelled)
    languages, examples = _sample_training_examples(labelled, config)

    holdout = examples[CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL]
    del examples[CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL]
    train_set = [
        (tf_idf(counts, idf), label)
        for label, vectors in examples
        for counts in vectors
    ]
    dense_weights = fit_ftrl(train_set, len(languages), config)

    is_active = dense_weights.any(axis=1)
    weights = np.vstack(
        [np.zeros((1, len(languages))), dense_weights[is_active]]
    ).astype(np.float32)
    model = LanguageModel(
        languages, idf, (np.cumsum(is_active) * is_active).astype(np.int32), weights
    )
    if not holdout:
        return model
    logits, labels = zip(
        *[(model.logits(v), label) for label, vectors in holdout for v in vectors]
    )
    return replace(
        model, temperature=fit_temperature(np.array(logits), np.array(labels))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the full text's language ``lang_pred``, and its probability ``score``.

    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model
    has no languages. Each input row yields one output row, including duplicates and null ids.
    """
    broadcast_fields = documents.sparkSession.sparkContext.broadcast(vars(model))
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_texts(
        texts,
        lambda content: LanguageModel(**broadcast_fields.value).predict(content),
        "lang_pred string, score double",
    )


def ngram_counts(content: str) -> SparseVector:
    """Count hashed character n-grams after lowercasing and normalizing whitespace."""
    return np.unique(_extract_ngram_features(content), return_counts=True)


def tf_idf(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, using logarithmic term frequency."""
    features, term_counts = counts
    values = (1 + np.log(term_counts)) * idf[features]
    return features, values / np.linalg.norm(values)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over ``texts``. Each task emits one count per feature."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in split_text_batches(batches):
            doc_counts[N_FEATURES] += len(batch)
            for content in batch["text"].to_pylist():
                # NumPy fancy indexing increments duplicate indices only once.
                doc_counts[_extract_ngram_features(content)] += 1
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": seen, "n_texts": doc_counts[seen]})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    frequencies = np.zeros(N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]], n_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit softmax weights (one row per feature) by FTRL-Proximal with per-weight learning rates."""
    linear = np.zeros((N_FEATURES, n_classes), np.float32)
    grad_sq_sum = np.zeros((N_FEATURES, n_classes), np.float32)

    def compute_weights(linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - linear.clip(-config.l1, config.l1)
        inverse_lr = (config.smoothing + np.sqrt(grad_sq_sum)) / config.learning_rate
        return -soft_thresholded / (inverse_lr + config.l2)

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for idx in rng.permutation(len(examples)):
            (features, values), label = examples[idx]
            prev_sq_sum = grad_sq_sum[features]
            weights = compute_weights(linear[features], prev_sq_sum)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient**2
            inverse_lr_delta = (
                np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)
            ) / config.learning_rate
            linear[features] += gradient - inverse_lr_delta * weights
    return compute_weights(linear, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises the log loss.

    Label smoothing equivalent to one misclassified example keeps a perfectly classified sample from
    pushing every probability to 1.
    """
    n_examples, n_classes = logits.shape
    label_smoothing = 1 / (n_examples + 2)
    targets = (1 - label_smoothing) * np.eye(n_classes)[
        labels
    ] + label_smoothing / n_classes

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return probabilities proportional to ``exp(logits)``."""
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _extract_ngram_features(content: str) -> np.ndarray:
    padded = f" {' '.join(content.lower().split())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    return (np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32)


def _sample_training_examples(
    labelled: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[tuple[int, list[SparseVector]]]]:
    """Return the languages and, per example, its label index and text and excerpt n-gram counts.

    Samples the texts with the lowest hashes in each language. A hash gives an estimate of its own
    rank, so only texts likely to be selected are sorted, however many a language has. Only n-gram
    counts are collected to the driver.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("text", F.lit(config.seed)))
    distinct_hashes = checkpoint(hashed.select("lang", "draw").distinct())
    lang_counts = checkpoint(distinct_hashes.groupBy("lang").count())
    languages = sorted(
        row.lang for row in collect_bounded(lang_counts, MAX_LANGUAGES, "languages")
    )
    estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    sampled_keys = checkpoint(
        distinct_hashes.join(F.broadcast(lang_counts), "lang")
        .filter(estimated_rank < 2 * config.examples_per_language + 100)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= config.examples_per_language)
        .drop("count")
    )

    def featurize_with_excerpts(content: str) -> tuple[list, list]:
        words = content.split()
        rng = np.random.default_rng([config.seed, len(content)])
        starts = {
            n: rng.integers(len(words) - n + 1) for n in EXCERPT_WORDS if n < len(words)
        }
        excerpts = [" ".join(words[start : start + n]) for n, start in starts.items()]
        return tuple(map(list, zip(*map(ngram_counts, [content, *excerpts]))))

    texts = join_by_size(hashed, sampled_keys, ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    table = map_texts(
        texts,
        featurize_with_excerpts,
        "features array<array<int>>, counts array<array<bigint>>",
    )
    table = table.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    return languages, [
        (
            languages.index(lang.as_py()),
            [
                (f.values.to_numpy(), c.values.to_numpy())
                for f, c in zip(features, counts)
            ],
        )
        for lang, features, counts in zip(
            table["lang"], table["features"], table["counts"]
        )
    ]
