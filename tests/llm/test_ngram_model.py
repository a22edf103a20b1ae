"""Tests for the Bloom filter n-gram language model against exact in-memory counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from driftmend.llm import queries
from driftmend.llm.count_filter import (
    CountFilter,
    build_shard,
    quantize_counts,
    dequantize_levels,
)
from driftmend.llm.ngram_model import fit_ngram_model, score_texts
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ascii_lower,
    load_sample_rows,
    random_text,
    split_words,
)
from tests.samples import values

END_TOKEN = " "


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def unigram_stats(
    text: str | None, counts: Counter, total: int
) -> tuple[int, int, float]:
    tokens = tokenize_text(text)
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_count_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    shard = build_shard(keys, counts)
    count_filter = CountFilter(shard, np.array([0, len(shard)]))
    level_errors = count_filter.levels(keys) - quantize_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (count_filter.levels(absent_keys) > 0).mean() < 0.02
    assert (
        np.abs(np.log2(dequantize_levels(quantize_counts(counts)) / counts)).max()
        <= 0.5
    )


def test_query_matches_unigram_baseline_and_approximates_exact_bigram_model(spark):
    texts = dict(load_sample_rows("documents", "doc_id", "text"))
    training_docs = [
        tokenize_text(texts[doc_id])
        for doc_id in texts
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    counts = Counter(token for tokens in training_docs for token in tokens)
    bigram_counts = Counter(
        bigram
        for tokens in training_docs
        for bigram in zip([END_TOKEN, *tokens], tokens)
    )
    total = counts.total() + len(counts) + 1

    def log_probability(context: str, token: str) -> float:
        smoothing_weight = 4 * (counts[context] + 1) ** 0.75
        return math.log10(
            (
                bigram_counts[context, token]
                + smoothing_weight * (counts[token] + 1) / total
            )
            / (counts[context] + smoothing_weight)
        )

    def bigram_score(tokens: list[str]) -> float:
        return sum(map(log_probability, [END_TOKEN, *tokens], tokens))

    rows = queries.ngram_scores(spark, get_data_dir("sf0.01")).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows],
        [
            (doc_id, *unigram_stats(text, counts, total))
            for doc_id, text in texts.items()
        ],
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert sum(not row.held_out for row in rows) == len(training_docs)
    relative_errors = [
        abs(row.score / bigram_score(tokenize_text(texts[row.doc_id])) - 1)
        for row in rows
    ]
    assert np.mean(relative_errors) < 0.01
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_match_with_and_without_broadcast(spark):
    training_text = random_text(0, 30)
    training_rows = [*EDGE_CASE_ROWS, *[(n, training_text) for n in range(20)]]
    rows = [
        (1, training_text),
        (2, " ".join(reversed(training_text.split()))),
        (3, "never met " * 15),
        *EDGE_CASE_ROWS,
    ]
    model = fit_ngram_model(make_corpus(spark, training_rows), order=3)
    broadcast_rows = values(score_texts(make_corpus(spark, rows), model))
    non_broadcast_df = score_texts(
        make_corpus(spark, rows), model, max_broadcast_bytes=0, max_broadcast_words=30
    )
    assert_same_rows(non_broadcast_df.collect(), broadcast_rows)

    counts = Counter(
        token for _, text in training_rows for token in tokenize_text(text)
    )
    total = counts.total() + len(counts) + 1
    assert_same_rows(
        [
            (doc_id, n_tokens, n_known, base_score)
            for doc_id, n_tokens, _, _, n_known, base_score in broadcast_rows
        ],
        [(doc_id, *unigram_stats(text, counts, total)) for doc_id, text in rows],
    )
    original_score, reversed_score, oov_score = (row[2] for row in broadcast_rows[:3])
    assert 0 > original_score > reversed_score > oov_score


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_ngram_model(make_corpus(spark, []))
    (row,) = score_texts(make_corpus(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == pytest.approx(
        (3, 0, 0, 0)
    )
    assert score_texts(make_corpus(spark, []), model).isEmpty()
