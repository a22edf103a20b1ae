"""Deduplicate boilerplate lines by sorting their hashes, so detection never shuffles any text.

Line hashes are range-partitioned with a secondary sort by document and position. Partitioning uses
the full sort key to avoid skew: a line that occurs in a third of all documents is spread over a
third of the tasks. Each task streams its partition and keeps the first document for each hash. The
first and last hash may span partitions, so their first few documents are resolved in a second pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.llm.corpus import (
    ASCII_WHITESPACE,
    ROW_KEY,
    evaluate_once,
    pack_documents,
    row_key_columns,
    text_or_empty,
)
from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint

LINE_HASH_COLUMNS = ("hash_high", "hash_low")
"""The two halves of a 128-bit hash; 64 bits would collide at 10^12 lines."""

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the row key, ``n_dropped`` and ``keep_bitmap`` of each document with lines to drop.

    Lines are split on ``\\n`` and normalized by trimming ASCII whitespace and lowercasing A-Z. A
    normalized line of at least ``min_length`` code points that occurs in at least ``min_documents``
    documents is kept only in the one with the largest ``doc_id``, which retains every occurrence.

    The bitmap is run-length encoded as the zero-based line numbers at which the keep bit flips.
    Lines are kept up to the first transition, so ``[2, 5]`` drops lines 2 to 4.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and
    duplicate rows share a bitmap. Rows with a null id are not counted and keep all their lines.
    """
    sort_keys = [*LINE_HASH_COLUMNS, F.desc("doc_id"), "line"]
    lines = _hash_lines(documents, min_length).repartitionByRange(*sort_keys)
    lines = lines.sortWithinPartitions(*sort_keys)
    candidates = checkpoint(
        lines.mapInArrow(
            lambda batches: _find_duplicates_in_range(batches, min_documents),
            lines.withColumn("open", F.lit(True)).schema,
        )
    )
    duplicates = candidates.filter("NOT open").unionByName(
        _resolve_boundary_duplicates(candidates.filter("open"), min_documents)
    )
    dropped_lines = duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set("line").alias("dropped")
    )
    next_lines = F.transform("dropped", lambda line: line + 1)
    transitions = F.concat(
        F.array_except("dropped", next_lines), F.array_except(next_lines, "dropped")
    )
    return dropped_lines.select(
        *ROW_KEY,
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sort_array(transitions).alias("keep_bitmap"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the lines that ``bitmaps`` marks for removal.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, ``keep_bitmap`` and ``kept_text`` for each row.
    """
    joined = join_by_size(
        pack_documents(documents.select("doc_id", "text")),
        checkpoint(bitmaps),
        ROW_KEY,
        "left",
    )
    document_lines = joined.select(
        "doc_id",
        F.split(F.coalesce("document.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.coalesce("keep_bitmap", F.array().cast("array<int>")).alias("keep_bitmap"),
    )
    kept_lines = evaluate_once(
        F.col("lines"), lambda lines: _select_kept_lines(lines, F.col("keep_bitmap"))
    )
    return document_lines.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        "n_dropped",
        "keep_bitmap",
        F.array_join(kept_lines, "\n").alias("kept_text"),
    )


def _select_kept_lines(lines: Column, transitions: Column) -> Column:
    def slice_kept_run(run_index: Column) -> Column:
        start = F.coalesce(F.get(transitions, 2 * run_index - 1), F.lit(0))
        end = F.coalesce(F.get(transitions, 2 * run_index), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size(transitions), 1)), slice_kept_run
        )
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    texts = documents.filter(F.isnotnull("doc_id")).select(
        *row_key_columns(), text_or_empty().alias("text")
    )
    lines = texts.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(ASCII_WHITESPACE))
    # For ASCII lines, lower() is equivalent to translate() and much faster.
    normalized = F.when(
        F.length(stripped) == F.octet_length(stripped), F.lower(stripped)
    ).otherwise(F.translate(stripped, _UPPER_CASE, _UPPER_CASE.lower()))
    line_keys = lines.filter(F.length(stripped) >= min_length).select(
        *ROW_KEY, "line", normalized.alias("key")
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS
    ]
    return line_keys.select(*hash_columns, *ROW_KEY, "line")


def _find_duplicates_in_range(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines and unresolved boundary lines of one sorted range partition.

    Lines whose status depends on adjacent partitions are flagged as ``open``.

    Lines beyond the first ``min_documents`` documents of a hash are always dropped, so only those
    first documents of the current hash are carried over between batches.
    """

    def with_open_flag(lines: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return lines.append_column("open", pa.array(np.full(len(lines), is_open)))

    carryover, in_first_hash = None, True
    for batch in filter(len, batches):
        lines = pa.concat_batches([carryover, batch]) if carryover else batch
        hash_high, hash_low, doc_id = (
            lines[name].to_numpy() for name in (*LINE_HASH_COLUMNS, "doc_id")
        )
        is_new_hash = np.r_[
            True, (hash_high[1:] != hash_high[:-1]) | (hash_low[1:] != hash_low[:-1])
        ]
        doc_index = np.cumsum(is_new_hash | np.r_[True, doc_id[1:] != doc_id[:-1]])
        run_index = np.cumsum(is_new_hash) - 1
        run_starts = np.flatnonzero(is_new_hash)
        doc_rank = doc_index - doc_index[run_starts][run_index]
        n_documents = np.maximum.reduceat(doc_rank, run_starts)[run_index] + 1

        at_end_boundary = (doc_rank < min_documents) & (run_index == run_index[-1])
        at_start_boundary = (
            (doc_rank < min_documents)
            & (run_index == 0)
            & ~at_end_boundary
            & in_first_hash
        )
        is_duplicate = (doc_rank > 0) & (n_documents >= min_documents)
        yield with_open_flag(
            lines.filter(is_duplicate & ~at_start_boundary & ~at_end_boundary), False
        )
        yield with_open_flag(lines.filter(at_start_boundary), True)
        carryover = lines.filter(at_end_boundary)
        in_first_hash = in_first_hash and run_index[-1] == 0
    if carryover:
        yield with_open_flag(carryover, True)


def _resolve_boundary_duplicates(
    boundary_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return the duplicate lines at partition boundaries (at most two hashes per partition)."""
    owners = (
        boundary_lines.groupBy(*LINE_HASH_COLUMNS)
        .agg(
            F.max("doc_id").alias("owner"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    with_owners = boundary_lines.join(F.broadcast(owners), list(LINE_HASH_COLUMNS))
    return with_owners.filter(F.col("doc_id") != F.col("owner")).select(
        *boundary_lines.columns
    )
