"""Tests for source mixing and the splitting tree that allocates blocks to shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from driftmend.llm import queries
from driftmend.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    plan_mix,
    weights_by_name,
)
from driftmend.llm.splitting_tree import (
    draw_without_replacement,
    get_shard_blocks,
    compute_shard_allocation,
)
from driftmend.runtime import configured
from tests.comparing import get_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    load_sample_rows,
    random_text,
    split_words,
)
from tests.samples import values

ROWS = [
    *[(n, random_text(n, n), "big" if n % 3 else "small") for n in range(90)],
    *[(doc_id, text and text[:900], None) for doc_id, text in EDGE_CASE_ROWS],
    (95, random_text(95), "unwanted"),
]
RECIPE = MixConfig(weights_by_name({"big": 1, "small": 9, None: 1}), 1.0, 2, 16, 20)


def test_each_block_is_assigned_once_and_shards_are_balanced():
    quotas = np.array([700, 0, 1, 64, 235])
    shards = [
        list(zip(*get_shard_blocks(quotas, shard, 7, seed=3))) for shard in range(7)
    ]
    all_blocks = [
        (source, n) for source, quota in enumerate(quotas) for n in range(quota)
    ]
    assert sorted(sum(shards, [])) == all_blocks
    assert {len(shard) for shard in shards} == {142, 143}
    assert all(shard != sorted(shard) for shard in shards)
    assert np.mean([n for source, n in shards[0] if source == 0]) == pytest.approx(
        350, abs=70
    )


def test_shard_allocation_is_hypergeometric():
    quotas = np.array([60, 30, 10])
    counts = np.array(
        [compute_shard_allocation(quotas, 2, 5, seed)[1] for seed in range(3000)]
    )
    proportions = quotas / 100
    assert counts.mean(axis=0) == pytest.approx(20 * proportions, rel=0.03)
    assert counts.var(axis=0) == pytest.approx(
        20 * proportions * (1 - proportions) * 80 / 99, rel=0.08
    )


def test_sample_size_is_exact_for_large_block_counts():
    counts = np.array([3, 1, 0]) * 10**12
    sampled_counts = draw_without_replacement(counts, 10**12, np.random.default_rng(0))
    assert sampled_counts.sum() == 10**12 and sampled_counts == pytest.approx(
        counts / 4, rel=1e-4
    )


def test_excess_over_cap_is_redistributed():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10.0, 50, 100, 100])
    assert compute_capped_targets(weights, caps, 100).tolist() == [10, 50, 40, 0]
    assert compute_capped_targets(weights, caps, 900).tolist() == [10, 50, 100, 0]


def test_query_meets_word_count_target_for_each_source(spark):
    docs_by_id = {
        doc_id: fields
        for doc_id, *fields in load_sample_rows("documents", "doc_id", "text", "source")
    }
    rows = queries.source_mix(spark, get_data_dir("sf0.01")).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        assert (
            row.size == len(split_words(docs_by_id[row.doc_id][0]))
            and 0 <= row.taken <= 2 * row.size
        )
        rows_by_source[docs_by_id[row.doc_id][1]].append(row)

    target_weight_ratios = set()
    for source_index, source in enumerate(sorted(rows_by_source)):
        first_row = rows_by_source[source][0]
        assert first_row.source_size == sum(row.size for row in rows_by_source[source])
        assert (
            abs(sum(row.taken for row in rows_by_source[source]) - first_row.target)
            <= 0.5
        )
        if first_row.target < 2 * first_row.source_size:
            target_weight_ratios.add(
                round(first_row.target / (5, 2, 1)[source_index % 3], 6)
            )
    total_target = sum(source_rows[0].target for source_rows in rows_by_source.values())
    assert len(rows) == len(docs_by_id) and len(target_weight_ratios) == 1
    assert total_target == pytest.approx(1.5 * sum(row.size for row in rows))


def test_mix_is_independent_of_partitioning_and_fetches_full_rows(spark):
    documents_df = make_corpus(spark, ROWS, ", source string")
    mix = plan_mix(documents_df, RECIPE)
    columns = (
        "shard",
        "position",
        "offset",
        "doc_id",
        "first_word",
        "n_words",
        "size",
        "source",
    )
    pieces = values(mix.pieces, *columns)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = plan_mix(
            make_corpus(spark, ROWS[::-1], ", source string").repartition(5), RECIPE
        )
        assert values(repartitioned_mix.pieces, *columns) == pieces

    words_per_block = Counter()
    words_per_source = Counter()
    for shard, position, offset, _, _, n_words, _, source in pieces:
        assert words_per_block[shard, position] == offset
        words_per_block[shard, position] += n_words
        words_per_source[source] += n_words
    assert (
        sum(n_words != 16 for n_words in words_per_block.values()) <= 3
        and "unwanted" not in words_per_source
    )

    fetched_df = mix.fetch(documents_df)
    rows = [tuple(row[:3]) for row in fetched_df.collect()]
    midpoint_doc_ids = [
        doc_id
        for *_, doc_id, first_word, n_words, size, _ in pieces
        if 0 <= size // 2 - first_word < n_words
    ]
    assert fetched_df.columns == documents_df.columns and set(rows) <= set(ROWS)
    assert [doc_id for doc_id, _, _ in rows] == midpoint_doc_ids and max(
        Counter(rows).values()
    ) == 2
    for source, n_words in words_per_source.items():
        sizes = [
            len(split_words(text))
            for _, text, row_source in rows
            if row_source == source
        ]
        assert abs(sum(sizes) - n_words) <= max(sizes)


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(make_corpus(spark, [], ", source string"), RECIPE).usage().isEmpty()
