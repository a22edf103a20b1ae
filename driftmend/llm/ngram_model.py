"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized into words, with A-Z lowercased, followed by an end token. Probabilities are
interpolated with the next lower order using Witten-Bell-style smoothing,

    P(w | h) = (c(h w) + t(h) P(w | h without its first word)) / (c(h) + t(h)),

down to add-one unigrams. t(h) estimates the number of distinct continuations of h, and grows with
c(h) by Heaps' law. Every count c comes from membership probes of the filter. Words and n-grams are
identified by 64-bit hashes.

The filter grows with the corpus. It is broadcast if its measured size is within the limit;
otherwise each block of documents sends its distinct n-grams to the shards for lookup. Both
strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftmend.llm.corpus import (
    limit_arrow_batch_bytes,
    text_or_empty,
    split_text_batches,
    total_text_bytes,
)
from driftmend.llm.count_filter import (
    CountFilter,
    build_shard,
    assign_shards,
    dequantize_levels,
)
from driftmend.llm.hashing import hash_uint64
from driftmend.operators.joins import join_salted
from driftmend.runtime import checkpoint, new_scratch_path

HEAPS_EXPONENT = 0.75
TEXT_BYTES_PER_SHARD = 16 * 1024 * 1024
MIN_SHARDS = 256
TEXT_BYTES_PER_BLOCK = 8 * 1024 * 1024
TEXT_BYTES_PER_SCORING_BATCH = 1024 * 1024
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_BROADCAST_WORDS = 1 << 20
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, score double, n_common bigint, common_log_counts double,"
    " other_tokens array<bigint>"
)
# Sorted keys are split into three columns so the high bits form runs that compress in a shuffle.
SHARD_KEYS_SCHEMA = (
    "shard bigint, top array<smallint>, middle array<smallint>, bottom array<int>"
)
# Words are never empty and contain no whitespace, so these sentinels cannot collide with a word.
_END, _START = b"", b" "

LevelLookup = Callable[[np.ndarray], np.ndarray]
Scorer = Callable[[pa.RecordBatch | pa.Table, LevelLookup], pa.Table]


@dataclass(frozen=True)
class NgramModel:
    """A persisted table of shards, each with its filter ``words`` and its exact token counts."""

    shards: DataFrame
    n_shards: int
    order: int
    n_documents: int
    n_tokens: int
    n_distinct_tokens: int
    filter_bytes: int

    def token_counts(self) -> DataFrame:
        """Return one row per distinct training ``token``, with its exact ``count``."""
        pairs = self.shards.select(F.inline(F.arrays_zip("tokens", "counts")))
        return pairs.toDF("token", "count")


class Ngrams(NamedTuple):
    """Hashed n-grams for a batch of texts.

    ``keys[n - 1][i]`` is the n-gram ending at token i; text t starts at token ``starts[t]``.
    """

    keys: list[np.ndarray]
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Ngrams":
        """Extract n-grams from one or more binary texts, without crossing text boundaries."""
        tokenized = ([*content.lower().split(), _END] for content in texts.to_pylist())
        token_hashes = [
            np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
            for tokens in tokenized
        ]
        starts = np.cumsum([0, *map(len, token_hashes[:-1])])
        keys = [np.concatenate(token_hashes)]
        for length in range(2, order + 1):
            history = _lag_within_text(keys[-1], starts, xxh64_intdigest(_START))
            keys.append(hash_uint64(history, length) ^ keys[0])
        return cls(keys, starts)


def fit_ngram_model(documents: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams up to ``order`` in the full text of each document and persist the model.

    A null or empty text contributes only its end token, and duplicate rows are each counted. Counts
    are pre-aggregated per batch before the shuffle, so a frequent n-gram costs one entry per batch.
    """
    spark = documents.sparkSession
    n_documents, n_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    n_shards = max(MIN_SHARDS, math.ceil((n_bytes or 0) / TEXT_BYTES_PER_SHARD))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TEXT_BYTES_PER_BLOCK):
            for length, keys in enumerate(
                Ngrams.of(batch["text"], order).keys, start=1
            ):
                distinct_keys, counts = np.unique(keys, return_counts=True)
                rows = _pack_keys_by_shard(
                    distinct_keys, n_shards, counts=counts.astype(np.int32)
                )
                yield rows.append_column("length", pa.array(np.full(len(rows), length)))

    def build_shard_row(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        filter_words = build_shard(*_sum_counts_by_key(rows))
        tokens, counts = _sum_counts_by_key(rows.filter(rows["length"].to_numpy() == 1))
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "n_words": [len(filter_words)],
                "words": [filter_words.tobytes()],
                "n_tokens": [int(counts.sum())],
                "tokens": [tokens.view(np.int64)],
                "counts": [counts],
            }
        )

    shard_rows = (
        documents.select(text_or_empty().cast("binary").alias("text"))
        .mapInArrow(
            count_ngrams, f"{SHARD_KEYS_SCHEMA}, counts array<int>, length bigint"
        )
        .groupBy("shard")
        .applyInArrow(
            build_shard_row,
            "shard bigint, n_words bigint, words binary, n_tokens bigint, tokens array<bigint>,"
            " counts array<bigint>",
        )
    )
    path = new_scratch_path(spark, "ngram-model")
    with limit_arrow_batch_bytes(TEXT_BYTES_PER_BLOCK, spark):
        shard_rows.write.parquet(path)
    shards = spark.read.parquet(path)
    sizes = shards.agg(
        F.sum("n_tokens"), F.sum(F.size("tokens")), 8 * F.sum("n_words")
    ).first()
    return NgramModel(
        shards, n_shards, order, n_documents, *(size or 0 for size in sizes)
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    smoothing: float = 4.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``score``, ``perplexity`` and unigram baseline.

    ``score`` is the model's log10 probability of the whole text. The baseline uses exact counts:
    ``n_known`` is the number of tokens seen in training, and ``base_score`` is the log10 probability
    under add-one unigrams. Counts for up to ``max_broadcast_words`` common tokens are broadcast;
    all other tokens are looked up with a join.

    A null or empty text consists of only its end token. Every input row produces one output row,
    including duplicates and rows with a null id. A model fitted on an empty table assigns
    probability 1 to every text.
    """
    sc = documents.sparkSession.sparkContext
    min_common_count = _find_common_count_threshold(model, max_broadcast_words)
    common_counts = (
        model.token_counts()
        .filter(F.col("count") >= min_common_count)
        .toArrow()
        .sort_by("token")
    )
    broadcast_counts = sc.broadcast(
        (common_counts["token"].to_numpy(), common_counts["count"].to_numpy())
    )
    order = model.order
    n_documents = model.n_documents
    add_one_total = model.n_tokens + model.n_distinct_tokens + 1

    def score_batch(
        rows: pa.RecordBatch | pa.Table, lookup_levels: LevelLookup
    ) -> pa.Table:
        ngrams = Ngrams.of(rows["text"], order)
        (tokens, token_indices), *higher_orders = (
            np.unique(keys, return_inverse=True) for keys in ngrams.keys
        )
        counts = dequantize_levels(lookup_levels(tokens))[token_indices]
        probabilities = np.minimum((counts + 1) / add_one_total, 1)
        for keys, key_indices in higher_orders:
            # An n-gram cannot be more frequent than its parts; capping corrects most false positives.
            history_counts = _lag_within_text(counts, ngrams.starts, n_documents)
            counts = np.minimum(
                dequantize_levels(lookup_levels(keys))[key_indices],
                np.minimum(history_counts, counts),
            )
            n_continuations = smoothing * (history_counts + 1) ** HEAPS_EXPONENT
            probabilities = (counts + n_continuations * probabilities) / (
                history_counts + n_continuations
            )

        exact_counts = _lookup_values(tokens.view(np.int64), *broadcast_counts.value)[
            token_indices
        ]
        unmatched_indices = np.flatnonzero(exact_counts == 0)
        offsets = np.append(ngrams.starts, len(exact_counts))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(offsets),
                "score": np.add.reduceat(np.log10(probabilities), ngrams.starts),
                "n_common": np.add.reduceat(exact_counts > 0, ngrams.starts),
                "common_log_counts": np.add.reduceat(
                    np.log10(exact_counts + 1), ngrams.starts
                ),
                "other_tokens": pa.ListArray.from_arrays(
                    np.searchsorted(unmatched_indices, offsets),
                    ngrams.keys[0][unmatched_indices].view(np.int64),
                ),
            }
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    strategy = (
        _score_with_broadcast
        if model.filter_bytes <= max_broadcast_bytes
        else _score_with_shards
    )
    with limit_arrow_batch_bytes(TEXT_BYTES_PER_SCORING_BATCH, documents.sparkSession):
        scores = checkpoint(strategy(texts, model, score_batch))
    rare_counts = model.token_counts().filter(F.col("count") < min_common_count)
    return _add_rare_token_counts(scores, rare_counts).select(
        "doc_id",
        "n_tokens",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * math.log10(add_one_total)).alias(
            "base_score"
        ),
    )


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, score: Scorer
) -> DataFrame:
    shard_sizes = np.ones(model.n_shards, np.int64)
    for shard, n_words in model.shards.select("shard", "n_words").collect():
        shard_sizes[shard] = n_words
    offsets = np.cumsum([0, *shard_sizes])
    filter_words = np.zeros(offsets[-1], np.uint64)
    for shard, shard_bytes in model.shards.select("shard", "words").toLocalIterator():
        filter_words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_bytes, np.uint64
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        (filter_words, offsets)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TEXT_BYTES_PER_SCORING_BATCH):
            yield from score(
                batch, CountFilter(*broadcast_filter.value).levels
            ).to_batches()

    return texts.mapInArrow(score_partition, SCORES_SCHEMA)


def _score_with_shards(texts: DataFrame, model: NgramModel, score: Scorer) -> DataFrame:
    """Score texts via shard lookups, fetching a one-byte level per distinct n-gram in each block."""
    order, n_shards = model.order, model.n_shards
    n_blocks = max(1, math.ceil(total_text_bytes(texts) / TEXT_BYTES_PER_BLOCK))

    def get_distinct_keys(block: pa.Table) -> np.ndarray:
        keys = np.sort(np.concatenate(Ngrams.of(block["text"], order).keys))
        return keys[np.r_[True, keys[1:] != keys[:-1]]]

    def build_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        rows = pa.table(_pack_keys_by_shard(get_distinct_keys(block), n_shards))
        return rows.append_column("block", pa.repeat(key[0], len(rows)))

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the levels of the requested keys.

        Each shard's filter row sorts immediately before its requests. Empty shards have no filter row.
        """
        shard_cache = {}
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(shards, prepend=-1)), len(batch)]
            ):
                rows = batch.slice(start, end - start)
                if (shard_bytes := rows["words"][0].as_py()) is not None:
                    shard_cache = {shards[start]: np.frombuffer(shard_bytes, np.uint64)}
                    rows = rows.slice(1)
                filter_words = shard_cache.get(shards[start], np.zeros(1, np.uint64))
                keys = _unpack_keys(pa.table(rows))
                levels = (
                    CountFilter(filter_words, np.array([0, len(filter_words)]))
                    .levels(keys)
                    .view(np.int8)
                )
                offsets = np.cumsum([0, *rows["top"].value_lengths().to_numpy()])
                level_lists = pa.ListArray.from_arrays(offsets, levels)
                yield rows.select(["block", "shard"]).append_column(
                    "levels", level_lists
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        requested_keys = get_distinct_keys(block)
        levels = (
            responses.sort_by("shard")["levels"].combine_chunks().flatten().to_numpy()
        )
        return score(block, lambda keys: levels[np.searchsorted(requested_keys, keys)])

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    responses = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, f"{SHARD_KEYS_SCHEMA}, block bigint")
        .unionByName(model.shards.select("shard", "words"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(probe_shards, "block bigint, shard bigint, levels array<tinyint>")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, SCORES_SCHEMA)


def _add_rare_token_counts(scores: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Add ``n_known`` and ``log_counts`` (the sum of log10(count + 1)) over common and rare tokens."""

    def sum_columns(common_column: str, rare_column: str) -> Column:
        return F.col(common_column) + F.coalesce(rare_column, F.lit(0))

    # The scores are checkpointed, so the generated row ids are stable across reads.
    indexed_scores = scores.withColumn("row", F.monotonically_increasing_id())
    rare_totals = (
        join_salted(
            indexed_scores.select("row", F.explode("other_tokens").alias("token")),
            rare_counts,
            ["token"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    return (
        indexed_scores.join(rare_totals, "row", "left")
        .withColumn("n_known", sum_columns("n_common", "n_rare"))
        .withColumn("log_counts", sum_columns("common_log_counts", "rare_logs"))
    )


def _find_common_count_threshold(model: NgramModel, max_tokens: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``max_tokens`` tokens."""
    if model.n_distinct_tokens <= max_tokens:
        return 1
    by_level = model.token_counts().groupBy(F.length(F.bin("count")).alias("level"))
    tokens_per_level = dict(by_level.agg(F.count("*")).collect())
    min_level = 1
    while (
        sum(n for level, n in tokens_per_level.items() if level >= min_level)
        > max_tokens
    ):
        min_level += 1
    return 2 ** (min_level - 1)


def _pack_keys_by_shard(
    sorted_keys: np.ndarray, n_shards: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack keys into one :data:`SHARD_KEYS_SCHEMA` row per shard, plus ``extra_columns`` as lists."""
    shards = assign_shards(sorted_keys, n_shards)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = np.append(starts, len(shards))
    flat_columns = {
        "top": (sorted_keys >> 48).astype(np.int16),
        "middle": (sorted_keys >> 32).astype(np.int16),
        "bottom": sorted_keys.astype(np.int32),
        **extra_columns,
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.record_batch({"shard": shards[starts], **list_columns})


def _unpack_keys(rows: pa.Table) -> np.ndarray:
    """Reassemble the keys packed by :func:`_pack_keys_by_shard`, concatenated in row order."""
    keys = _flatten_to_numpy(rows["top"]).view(np.uint16).astype(np.uint64)
    keys <<= 16
    keys |= _flatten_to_numpy(rows["middle"]).view(np.uint16)
    keys <<= 32
    keys |= _flatten_to_numpy(rows["bottom"]).view(np.uint32)
    return keys


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _sum_counts_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, key_indices = np.unique(_unpack_keys(rows), return_inverse=True)
    return distinct_keys, np.bincount(
        key_indices, _flatten_to_numpy(rows["counts"]), len(distinct_keys)
    ).astype(np.int64)


def _lag_within_text(
    values: np.ndarray, starts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[starts] = fill_value
    return lagged


def _lookup_values(
    query_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)
