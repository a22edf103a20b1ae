"""Mix sources to target weights, in shards that are each a representative sample of the mix.

Each source's documents are put in a seeded random order and repeated as needed to form a word
stream. The stream is truncated at the source's target and split into blocks.
:mod:`~driftmend.llm.splitting_tree` distributes these exact block quotas across shards. Planning
shuffles only ids and sizes; text is moved once, when the mix is fetched.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftmend.llm.corpus import (
    ROW_KEY,
    fetch_documents,
    map_texts,
    pack_documents,
    row_key_columns,
    text_or_empty,
)
from driftmend.llm.splitting_tree import get_shard_blocks
from driftmend.operators.joins import join_by_size, join_null_safe
from driftmend.runtime import (
    checkpoint,
    collect_bounded,
    create_dataframe,
    get_shuffle_partitions,
)

DOCUMENT_KEY = (*ROW_KEY, "source")
# Sources are collected to the driver and weighted individually. Exceeding this limit is an error.
MAX_SOURCES = 100_000
SLICES_PER_SHUFFLE_PARTITION = 4

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]
"""Returns one weight per source, given all sources in code point order with null last."""


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The mix targets ``volume`` times the corpus word count, using each word at most ``max_epochs``
    times.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``documents`` has each document's ``size``, ``n_rows``, ``source_size`` and source ``target``.
    ``pieces`` has one row per span in the mix: ``n_words`` words starting at ``first_word`` of a
    document, placed ``offset`` words into the block at ``position`` in ``shard``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` from each, including repeats."""
        words_taken = self.pieces.groupBy(*DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        return join_null_safe(self.documents, words_taken, DOCUMENT_KEY, "left").fillna(
            0, "taken"
        )

    def fetch(self, documents: DataFrame) -> DataFrame:
        """Return the selected rows of ``documents`` in mix order, with all their columns.

        Texts are never split: each document is placed at the position of its middle word. This
        changes a source's total by at most half a document.
        """
        midpoint_offset = F.expr("size DIV 2") - F.col("first_word")
        selected_pieces = self.pieces.filter(
            (midpoint_offset >= 0) & (midpoint_offset < F.col("n_words"))
        )
        sort_keys = ("shard", "position", "offset")
        packed = pack_documents(documents, F.col("source").cast("string"))
        mixed = fetch_documents(
            packed,
            selected_pieces.select(*DOCUMENT_KEY, "n_rows", *sort_keys),
            DOCUMENT_KEY,
        )
        return mixed.orderBy(*sort_keys).select("document.*")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Build a weight function from a mapping, using ``default`` for missing sources."""
    return lambda sources: [weights.get(source, default) for source in sources]


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Assign word spans to shards. Each source contributes its target, rounded to a whole word.

    A document's size is its word count, so null and empty texts are never selected. A null source
    is treated like any other source. Rows with the same id, text and source count as one document;
    null ids are allowed. Empty input produces an empty mix. The result depends only on the rows
    and ``config``, not on partitioning, so it is deterministic across reruns and task retries.
    """
    spark = documents.sparkSession
    texts = documents.select(
        *row_key_columns(),
        F.col("source").cast("string"),
        text_or_empty().cast("binary").alias("text"),
    )
    document_sizes = map_texts(
        texts, lambda content: (len(content.split()),), "size bigint"
    )
    document_sizes = checkpoint(
        document_sizes.groupBy(*DOCUMENT_KEY, "size").agg(F.count("*").alias("n_rows"))
    )

    size_by_source = collect_bounded(
        document_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
    )
    size_by_source = dict(
        sorted(size_by_source, key=lambda row: (row.source is None, row.source))
    )
    source_sizes = np.array(list(size_by_source.values()), float)
    weights = np.array(config.weights(list(size_by_source)), float)
    targets = compute_capped_targets(
        weights, config.max_epochs * source_sizes, config.volume * source_sizes.sum()
    )
    word_limits = np.rint(targets).astype(np.int64)
    sources = create_dataframe(
        spark,
        [
            dict(
                source=source,
                source_n=i,
                source_size=size,
                target=targets[i],
                limit=word_limits[i],
            )
            for i, (source, size) in enumerate(size_by_source.items())
        ],
        "source string, source_n bigint, source_size bigint, target double, limit bigint",
    )

    with_targets = join_null_safe(document_sizes, F.broadcast(sources), ["source"])
    blocks = _assign_blocks_to_shards(
        spark, -(-word_limits // config.block_words), config
    )
    pieces = _split_at_block_boundaries(
        _add_word_offsets(with_targets.filter("size > 0"), config.seed), config
    )
    return MixPlan(
        with_targets.drop("source_n", "limit"),
        pieces.join(blocks, ["source_n", "block"]),
    )


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no cap is exceeded.

    If the caps of the sources with positive weight sum to less than ``total``, each gets its cap.
    """
    if len(weights) != len(caps) or not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Every source needs a finite weight of zero or more")
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _add_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's word offset in its source's randomly ordered stream.

    The cumulative sum is computed in slices, so even a heavily skewed source is spread over many
    tasks. The number of slices affects only load balancing.
    """
    n_slices = SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        documents.sparkSession
    )
    hashed = documents.withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
    hashed = hashed.withColumn(
        "slice", F.shiftright("draw", 64 - n_slices.bit_length())
    )

    source_window = Window.partitionBy("source_n").orderBy("slice")
    slices = hashed.groupBy("source_n", "slice").agg(F.sum("size").alias("inside"))
    slices = slices.select(
        "source_n",
        "slice",
        (F.sum("inside").over(source_window) - F.col("inside")).alias("base"),
    )
    slice_window = (
        Window.partitionBy("source_n", "slice")
        .orderBy("draw", *ROW_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_base_offsets = join_by_size(hashed, checkpoint(slices), ["source_n", "slice"])
    return with_base_offsets.withColumn(
        "before", F.col("base") + F.sum("size").over(slice_window) - F.col("size")
    )


def _split_at_block_boundaries(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat documents per epoch, truncate at the source limit, and split at block boundaries."""
    block_words = config.block_words
    epoch_spans = (
        documents.withColumn("epoch", F.explode(F.lit(list(range(config.max_epochs)))))
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("before"))
        .withColumn("stop", F.least(F.col("begin") + F.col("size"), "limit"))
        .filter(F.col("begin") < F.col("stop"))
    )
    block_ids = F.sequence(
        F.expr(f"begin DIV {block_words}"), F.expr(f"(stop - 1) DIV {block_words}")
    )
    piece_start = F.greatest("begin", F.col("block") * block_words)
    return epoch_spans.withColumn("block", F.explode(block_ids)).select(
        *DOCUMENT_KEY,
        "size",
        "n_rows",
        "source_n",
        "block",
        (piece_start % block_words).alias("offset"),
        (piece_start - F.col("begin")).alias("first_word"),
        (F.least("stop", (F.col("block") + 1) * block_words) - piece_start).alias(
            "n_words"
        ),
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the ``shard`` and ``position`` of every block. Shards are sampled on the executors."""
    n_shards = math.ceil(quotas.sum() / config.blocks_per_shard)
    seed = config.seed

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = get_shard_blocks(quotas, shard, n_shards, seed)
                locations = {
                    "shard": np.full(len(blocks), shard),
                    "position": np.arange(len(blocks)),
                }
                yield pa.record_batch(
                    {**locations, "source_n": sources, "block": blocks}
                )

    shards = spark.range(
        0, n_shards, numPartitions=min(n_shards, get_shuffle_partitions(spark)) or 1
    )
    return shards.mapInArrow(
        assign_blocks, "shard bigint, position bigint, source_n bigint, block bigint"
    )
