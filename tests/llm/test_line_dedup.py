"""Tests for line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from driftmend.llm import queries, queries_sql
from driftmend.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from driftmend.runtime import configured
from tests.comparing import assert_matches_sql, get_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ascii_lower,
    sort_rows,
    random_text,
)
from tests.samples import values

# Use many small range partitions and Arrow batches so that most keys span a boundary.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
}


def brute_force(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= 20:
                doc_ids_by_key[normalize_line(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_key[normalize_line(line)]
        return doc_id is None or len(doc_ids) < min_documents or doc_id == max(doc_ids)

    def deduplicate_lines(doc_id: int | None, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        return doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)

    return sort_rows(deduplicate_lines(*row) for row in rows)


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.line_dedup(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.LINES_KEPT_PER_DOCUMENT, data_dir)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_deduplicates_keys_across_partition_and_batch_boundaries(spark, min_documents):
    rng = random.Random(min_documents)
    hot_line = random_text(0, 8)
    variants = [
        hot_line,
        hot_line.upper(),
        f" \t{hot_line}\r",
        f" {hot_line}",
        "É" * 20,
        "é" * 20,
        "😀" * 19,
        "",
    ]
    lines = [*variants * 10, *(random_text(n, 6) for n in range(1, 120))]
    rows = [(n % 70, "\n".join(rng.choices(lines, k=7))) for n in range(80)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, hot_line),
        (-1, "\n".join([hot_line, "short"] * 500)),
    ]
    documents_df = make_corpus(spark, rows)
    with configured(spark, MANY_PARTITIONS_CONF):
        bitmaps_df = build_keep_bitmaps(documents_df, min_documents=min_documents)
    actual = values(
        apply_bitmaps(documents_df, bitmaps_df),
        "doc_id",
        "n_lines",
        "n_dropped",
        "kept_text",
    )
    assert actual == brute_force(rows, min_documents)


def test_bitmap_stores_bit_transition_offsets(spark):
    duplicate_line = random_text(0, 8)
    rows = [
        (1, "\n".join(["a", "b", duplicate_line, duplicate_line, duplicate_line, "c"])),
        (2, duplicate_line),
        (3, duplicate_line),
    ]
    bitmaps_df = build_keep_bitmaps(make_corpus(spark, rows))
    assert values(bitmaps_df, "doc_id", "keep_bitmap") == [(1, [2, 5]), (2, [0, 1])]


def test_empty_input_returns_empty_result(spark):
    documents_df = make_corpus(spark, [])
    assert apply_bitmaps(documents_df, build_keep_bitmaps(documents_df)).isEmpty()
