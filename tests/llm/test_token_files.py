"""Tests that compare token files with the result of encoding each text individually."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftmend.llm import queries
from driftmend.llm.token_files import (
    EncodingConfig,
    TokenFileLayout,
    SequenceDataset,
    index_documents,
    build_text_encoder,
    write_token_files,
)
from tests.comparing import get_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    load_sample_rows,
    sort_rows,
    random_text,
)
from tests.samples import values

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SMALL_LAYOUT = TokenFileLayout(
    sequence_length=16, sequences_per_batch=3, text_bytes_per_shard=2000
)
EDGE_CASE_FRAGMENTS = [
    *"aAsS1.,' \n\x0b\xa0\u0301ÉİΣ",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def loaded(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_texts(
    texts: list[str | None], path: str = WORD_BPE, eos_id: int = 1
) -> list[list[int]]:
    tokenizer = loaded(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def digest(token_ids: list[int]) -> tuple[int, int]:
    return len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))


def test_query_returns_all_documents_in_order(spark):
    doc_ids, texts = zip(*sorted(load_sample_rows("documents", "doc_id", "text")))
    encoded = encode_texts(texts)
    offsets = np.cumsum([0, *map(len, encoded)])
    index_df = queries.token_files(spark, get_data_dir("sf0.01"))
    assert values(index_df, "doc_id", "start", "n_tokens", "ids_crc32") == [
        (doc_id, offset, *digest(ids))
        for doc_id, offset, ids in zip(doc_ids, offsets, encoded)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encode_full, encode_per_word = (
        build_text_encoder(loaded(WORD_BPE), np.dtype("u2"), per_word)
        for per_word in (False, True)
    )
    assert encode_per_word(pa.array(texts, pa.string())) == encode_full(
        pa.array(texts, pa.string())
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, 'It\'s "quoted" <|endoftext|> ́a b')]
    layout = TokenFileLayout(
        sequence_length=64, sequences_per_batch=8, text_bytes_per_shard=100_000
    )
    write_token_files(
        make_corpus(spark, rows),
        str(tmp_path),
        EncodingConfig(WORD_BPE, 1, True),
        layout,
    )
    index = index_documents(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in index
    ) == sort_rows(
        (doc_id, *digest(ids)) for doc_id, ids in zip(doc_ids, encode_texts(texts))
    )
    assert [row.doc_id for row in index] == [None, None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in index[1:]] == [
        row.start + row.n_tokens for row in index[:-1]
    ]


def test_sequence_random_access_is_zero_copy(spark, tmp_path):
    rows = [(n, random_text(n, n), -n) for n in range(50)]
    documents_df = make_corpus(spark, rows, ", rank int")
    output_uri = tmp_path.as_uri()
    write_token_files(
        documents_df,
        output_uri,
        EncodingConfig(BYTE_BPE, 70_000),
        SMALL_LAYOUT,
        order_by=["rank"],
    )
    # Simulate a partial shard left behind by a lost task attempt.
    (tmp_path / "shard-000000-lost.arrows").write_bytes(b"cut short")
    sequences = SequenceDataset(spark, output_uri)

    allocated_before = pa.total_allocated_bytes()
    batches = {n: sequences[n] for n in reversed(range(len(sequences)))}
    assert pa.total_allocated_bytes() <= allocated_before

    arrow_table = pa.Table.from_batches(batches[n] for n in sorted(batches))
    ids, mask = (
        np.array(arrow_table[name].to_pylist())
        for name in ("input_ids", "attention_mask")
    )
    texts = [text for _, text, _ in reversed(rows)]
    assert arrow_table.schema.field("input_ids").type == pa.list_(pa.uint32(), 16)
    assert ids[mask].tolist() == sum(encode_texts(texts, BYTE_BPE, 70_000), [])
    assert not ids[~mask].any() and len(list(Path(tmp_path).glob("*.arrows"))) > 3
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_table_produces_no_sequences(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path), EncodingConfig(WORD_BPE, 1)
    )
    assert index_documents(spark, str(tmp_path)).isEmpty()
    assert len(SequenceDataset(spark, str(tmp_path))) == 0


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="independently"):
        write_token_files(
            make_corpus(spark, []), str(tmp_path), EncodingConfig(BYTE_BPE, 1, True)
        )
