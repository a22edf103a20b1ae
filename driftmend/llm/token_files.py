"""Store token ids as fixed-length sequences in Arrow stream files, with zero-copy random access.

A folder contains one ``.arrows`` file per shard and a Parquet ``manifest``. Documents are packed
contiguously and may span sequences; only a shard's last sequence is padded. Each row has:

- ``input_ids``: a fixed-size list of token ids, 16-bit if the vocabulary fits, otherwise 32-bit;
- ``attention_mask``: a fixed-size list of booleans, false on padding;
- ``document_starts``: a fixed-size list of booleans, true on each document's first token;
- ``doc_ids``: the ids of the documents that start in the sequence.

The stream format has no footer, so the manifest records each batch's byte offset. Every task
attempt writes a uniquely named file and Spark commits the manifest, so files from failed attempts
are never read and no renames are needed.
"""

import math
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from driftmend.llm.corpus import (
    limit_arrow_batch_bytes,
    row_key_columns,
    text_or_empty,
    split_text_batches,
    total_text_bytes,
)

MANIFEST_SCHEMA = (
    "shard int, file string, n_tokens bigint, n_sequences bigint, sequences_per_batch int,"
    " batch_offsets array<bigint>"
)
DOCUMENT_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, shard int, sequence bigint"
# Each task clears its word encoding cache at this many entries (about 250 MB).
MAX_CACHED_WORDS = 2_000_000
# Batch size for transferring text to Python and encoding it. Both steps hold several copies.
TEXT_BYTES_PER_ENCODING_BATCH = 2 * 1024 * 1024
_TOKENIZER_PROBE_TEXT = "A It's  ONE\ttest,\nof 12 words' ends: Été!?; (really)... "


@dataclass(frozen=True)
class EncodingConfig:
    """Tokenization settings: encode with the ``tokenizers`` file at ``path``, append ``end_id``.

    Set ``word_by_word`` if the tokenizer ignores case and whitespace, and never merges a word with
    the next word or with trailing punctuation. Each task then encodes each distinct word once,
    which produces the same ids many times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence, batch, shard and padding settings for token files."""

    sequence_length: int = 2048
    sequences_per_batch: int = 512
    text_bytes_per_shard: int = 128 * 1024 * 1024
    pad_id: int = 0


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    layout: TokenFileLayout = TokenFileLayout(),
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize documents without truncation and write them to ``folder``, sorted by ``order_by``.

    The sort is ascending with nulls first, and ties are broken by ``doc_id`` and text hash. Null or
    empty text encodes to just ``end_id``, duplicate rows are kept, and empty input produces an
    empty manifest. ``folder`` must be on shared storage. Fails if it already contains a manifest.
    """
    tokenizer_json = Path(encoding.path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    max_token_id = max(*tokenizer.get_vocab().values(), encoding.end_id, layout.pad_id)
    id_dtype = np.dtype(np.uint16 if max_token_id < 2**16 else np.uint32)
    reference_encoder = build_text_encoder(tokenizer, id_dtype, word_by_word=False)
    configured_encoder = build_text_encoder(tokenizer, id_dtype, encoding.word_by_word)
    if reference_encoder(pa.array([_TOKENIZER_PROBE_TEXT])) != configured_encoder(
        pa.array([_TOKENIZER_PROBE_TEXT])
    ):
        raise ValueError(
            f"{encoding.path} does not encode words independently of each other"
        )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    manifest_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches, TEXT_BYTES_PER_ENCODING_BATCH)
        if (first_batch := next(text_batches, None)) is None:
            return
        encode = build_text_encoder(
            _load_tokenizer(tokenizer_broadcast.value), id_dtype, encoding.word_by_word
        )
        eos_bytes = np.array(encoding.end_id, id_dtype).tobytes()
        encoded_docs = (
            (doc_id, np.frombuffer(ids + eos_bytes, id_dtype))
            for batch in chain([first_batch], text_batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            )
        )
        entry = _write_stream(
            _pack_sequences(encoded_docs, layout, id_dtype),
            folder,
            _build_arrow_schema(layout, id_dtype),
        )
        entry["sequences_per_batch"] = layout.sequences_per_batch
        yield pa.RecordBatch.from_pylist([entry], manifest_schema)

    n_shards = max(
        1, math.ceil(total_text_bytes(documents) / layout.text_bytes_per_shard)
    )
    order_cols = {f"place_{n}": F.col(name) for n, name in enumerate(order_by)}
    sort_keys = [*order_cols, "doc_id", "text_hash"]
    manifest = (
        documents.select(
            *[c.alias(name) for name, c in order_cols.items()],
            *row_key_columns(),
            "text",
        )
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(write_shard, MANIFEST_SCHEMA)
    )
    with limit_arrow_batch_bytes(TEXT_BYTES_PER_ENCODING_BATCH, documents.sparkSession):
        manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its global ``first_token`` and ``first_sequence`` offsets."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_to_count_col = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumns(
        {
            offset_col: F.coalesce(F.sum(count_col).over(preceding_shards), F.lit(0))
            for offset_col, count_col in offset_to_count_col.items()
        }
    )


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files and return an index of document locations.

    ``start`` is the global token offset, excluding padding. ``ids_crc32`` covers the document's
    ``n_tokens`` ids as little-endian 32-bit integers, and ``sequence`` is the one it starts in.
    """
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENT_INDEX_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(folder, entry["file"]) as file:
                for index_rows in _iter_document_index(pa.ipc.open_stream(file), entry):
                    yield pa.RecordBatch.from_pylist(index_rows, schema)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        index_partition, DOCUMENT_INDEX_SCHEMA
    )


class SequenceDataset:
    """Map-style training dataset: ``dataset[n]`` returns the n-th sequence as a one-row batch.

    Local files are memory-mapped for zero-copy reads. On other filesystems a lookup reads only the
    batch that contains the sequence. Instances can be pickled for data loader workers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._shards = (
            read_manifest(spark, folder).toArrow().sort_by("shard").to_pylist()
        )
        self._ends = np.cumsum([0, *(shard["n_sequences"] for shard in self._shards)])

    def __len__(self) -> int:
        return int(self._ends[-1])

    def __getitem__(self, number: int) -> pa.RecordBatch:
        if not 0 <= number < len(self):
            raise IndexError(f"There is no sequence {number} among {len(self)}")
        shard = self._shards[np.searchsorted(self._ends, number, "right") - 1]
        batch_idx, row_idx = divmod(
            number - shard["first_sequence"], shard["sequences_per_batch"]
        )
        with _open_input_file(self._folder, shard["file"]) as file:
            schema = pa.ipc.read_schema(file)
            file.seek(shard["batch_offsets"][batch_idx])
            return pa.ipc.read_record_batch(pa.ipc.read_message(file), schema).slice(
                row_idx, 1
            )


class _WordEncodingCache(dict):
    """Cache of each word's token ids as bytes, cleared when full."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_text_encoder(
    tokenizer: Tokenizer, id_dtype: np.dtype, word_by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes each text in an array to token ids, serialized as bytes."""

    def encode_text(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return array(id_dtype.char, ids).tobytes()

    def encode_word(word: str) -> bytes:
        if not (word.isascii() and word.isalpha() and word.islower()):
            return encode_text(word)
        # Words of only a-z can skip normalization and pre-tokenization, which cost more than merging.
        return array(
            id_dtype.char, [token.id for token in model.tokenize(word)]
        ).tobytes()

    def normalize_and_encode(raw_words: pa.Array) -> pa.Array:
        """Encode words so that "Word", "word," and "word." share the cache entry for "word"."""
        normalized = pc.ascii_lower(raw_words)
        for mark in ".,":
            normalized = pc.replace_substring(normalized, mark, f" {mark}")
        is_word = pc.utf8_is_alpha(pc.utf8_slice_codeunits(raw_words, 0, -1))
        words = pc.if_else(is_word, normalized, raw_words)
        return _encode_by_distinct_word(
            words,
            lambda distinct_words: _encode_texts(cache.__getitem__, distinct_words),
        )

    if not word_by_word:
        return lambda texts: _encode_texts(encode_text, texts)
    model = tokenizer.model
    cache = _WordEncodingCache(encode_word)
    return lambda texts: _encode_by_distinct_word(texts, normalize_and_encode)


def _encode_texts(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(encode, texts.to_numpy(zero_copy_only=False))), pa.binary()
    )


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _build_arrow_schema(layout: TokenFileLayout, id_dtype: np.dtype) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(id_dtype), layout.sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
            "document_starts": pa.list_(pa.bool_(), layout.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
        }
    )


def _pack_sequences(
    documents: Iterable[tuple[int | None, np.ndarray]],
    layout: TokenFileLayout,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Pack documents into batches of fixed-length sequences. The last batch may be partial."""
    seq_len = layout.sequence_length
    buffer = np.empty(seq_len * layout.sequences_per_batch, id_dtype)

    def build_batch(n_tokens: int, doc_starts: dict[int, int | None]) -> pa.RecordBatch:
        padded_size = math.ceil(n_tokens / seq_len) * seq_len
        is_token = np.arange(padded_size) < n_tokens
        is_start = np.zeros(padded_size, bool)
        is_start[list(doc_starts)] = True
        flat_arrays = (
            np.where(is_token, buffer[:padded_size], layout.pad_id),
            is_token,
            is_start,
        )
        list_offsets = np.searchsorted(
            list(doc_starts), np.arange(0, padded_size + 1, seq_len)
        )
        doc_ids = pa.ListArray.from_arrays(
            list_offsets, pa.array(doc_starts.values(), pa.int64())
        )
        list_arrays = [
            pa.FixedSizeListArray.from_arrays(values, seq_len) for values in flat_arrays
        ]
        return pa.record_batch(
            [*list_arrays, doc_ids], _build_arrow_schema(layout, id_dtype)
        )

    n_buffered, doc_starts = 0, {}
    for doc_id, ids in documents:
        doc_starts[n_buffered] = doc_id
        while len(ids):
            chunk = ids[: len(buffer) - n_buffered]
            ids = ids[len(buffer) - n_buffered :]
            buffer[n_buffered : n_buffered + len(chunk)] = chunk
            n_buffered += len(chunk)
            if n_buffered == len(buffer):
                yield build_batch(n_buffered, doc_starts)
                n_buffered, doc_starts = 0, {}
    if n_buffered:
        yield build_batch(n_buffered, doc_starts)


def _write_stream(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> dict:
    """Write this task's shard file and return its manifest entry."""
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": shard,
        "file": file_name,
        "n_tokens": 0,
        "n_sequences": 0,
        "batch_offsets": [],
    }
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with (
        file_system.open_output_stream(f"{path}/{file_name}") as file,
        pa.ipc.new_stream(file, schema) as writer,
    ):
        for batch in batches:
            writer.write_batch(batch)
            entry["batch_offsets"].append(
                file.tell() - pa.ipc.get_record_batch_size(batch)
            )
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_sequences"] += len(batch)
    return entry


def _iter_document_index(
    reader: pa.RecordBatchReader, entry: dict
) -> Iterator[list[dict]]:
    """Yield one file's :func:`index_documents` rows batch by batch, as documents are completed."""
    seq_len = reader.schema.field("input_ids").type.list_size
    index_rows, token_offset = [], 0
    for batch in reader:
        ids = batch["input_ids"].values.to_numpy().astype("<u4")
        doc_starts = np.flatnonzero(batch["document_starts"].values)
        bounds = [0, *doc_starts.tolist(), batch["attention_mask"].values.true_count]
        doc_ids = batch["doc_ids"].values.to_pylist()
        # A batch's first segment, which may be empty, continues the previous document.
        for segment_idx, (start, end) in enumerate(pairwise(bounds)):
            if segment_idx:
                index_rows.append(
                    {
                        "doc_id": doc_ids[segment_idx - 1],
                        "start": entry["first_token"] + token_offset,
                        "n_tokens": 0,
                        "ids_crc32": 0,
                        "shard": entry["shard"],
                        "sequence": entry["first_sequence"] + token_offset // seq_len,
                    }
                )
            if end > start:
                index_rows[-1]["n_tokens"] += end - start
                index_rows[-1]["ids_crc32"] = zlib.crc32(
                    ids[start:end], index_rows[-1]["ids_crc32"]
                )
                token_offset += end - start
        yield index_rows[:-1]
        del index_rows[:-1]
    yield index_rows


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(use_mmap=True), str(Path(folder.removeprefix("file:")))
    return FileSystem.from_uri(folder)


def _open_input_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{file_name}")
