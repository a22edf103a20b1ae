"""End-to-end tests for the corpus pipeline. Low-quality texts are deliberately corrupted."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text
from tests.samples import table

BENCHMARK_ITEM = random_text(500, 30)
CLEAN_DOCS = [(n, random_text(n, 300 + 40 * n)) for n in range(30)]
LOW_QUALITY_DOCS = [(n, random_text(n).replace(" ", "### ")) for n in range(30, 40)]
DUPLICATE_DOCS = [(40, CLEAN_DOCS[3][1]), (41, CLEAN_DOCS[29][1] + " more")]
CONTAMINATED_DOCS = [(42, f"{random_text(42, 200)} {BENCHMARK_ITEM}")]


def write_inputs(spark, data_dir, rows) -> None:
    rows_with_source = [
        (doc_id, text, ("a", "b", None)[(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    labels = [(n, int(n < 30)) for n in range(0, 40, 2)]
    tables = {
        "documents": make_corpus(spark, rows_with_source, ", source string"),
        "labels": table(spark, "doc_id bigint, quality int", *labels),
        "benchmark": table(spark, "item_id bigint, text string", (0, BENCHMARK_ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    write_inputs(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS,
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, data_dir: stage_inputs.append(df) or stage(
            spark, df, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    raw, quality_filtered, deduplicated, decontaminated, mixed = (
        Counter(df.collect()) for df in stage_inputs
    )

    def get_dropped_ids(before: Counter, after: Counter) -> list[int]:
        return sorted(row.doc_id for row in before - after if row.doc_id in range(900))

    assert get_dropped_ids(raw, quality_filtered) == [
        doc_id for doc_id, _ in LOW_QUALITY_DOCS
    ]
    assert (
        get_dropped_ids(quality_filtered, deduplicated) == [40, 41]
        and max(deduplicated.values()) == 1
    )
    assert get_dropped_ids(deduplicated, decontaminated) == [42]
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    mix_tables = [pq.read_table(path) for path in sorted(stage_inputs[-1].inputFiles())]
    ids_in_mix_order = pa.concat_tables(mix_tables)["doc_id"].to_pylist()
    assert [
        row.doc_id for row in encoded_df.orderBy("start").collect()
    ] == ids_in_mix_order


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
