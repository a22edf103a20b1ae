"""Shared helpers for corpus operators: row keys, text mapping and document filtering."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint, configured

ROW_KEY = ("doc_id", "text_hash")
"""Join key for per-document decisions. The hash distinguishes rows with null or duplicate IDs."""

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
"""Word delimiters: exactly the characters that ``bytes.split()`` splits on."""

TEXT_BYTES_PER_BATCH = 8 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with null replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key_columns() -> list[Column]:
    """Return the expressions that compute a document's :data:`ROW_KEY`."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    False if ``doc_id`` is null.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a shard count."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose text size exceeds ``target_bytes`` by at most one row's text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def limit_arrow_batch_bytes(
    max_bytes: int, spark: SparkSession
) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python to reduce memory usage."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def map_texts(
    df: DataFrame, func: Callable[[Any], tuple], result_ddl: str
) -> DataFrame:
    """Replace a non-null ``text`` column with the columns in ``result_ddl``, computed by ``func``.

    ``func`` receives one text value, as ``str`` or ``bytes`` depending on the column type.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            result_columns = zip(*map(func, batch["text"].to_pylist()))
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *result_columns], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def drop_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose :data:`ROW_KEY` is in ``rejected``, preserving all columns."""
    rejected_keys = checkpoint(rejected.select(*ROW_KEY))
    return join_by_size(
        pack_documents(documents), rejected_keys, ROW_KEY, "anti"
    ).select("document.*")


def fetch_documents(
    packed_documents: DataFrame, selected: DataFrame, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Join each selected row to its deduplicated ``document`` from :func:`pack_documents` output.

    ``selected`` contains ``keys`` and ``n_rows``, the number of rows with that key. Only rows with
    duplicate keys are shuffled for deduplication.
    """
    selected = checkpoint(selected)
    unique_matches = join_by_size(packed_documents, selected.where("n_rows = 1"), keys)
    duplicates = selected.where("n_rows > 1")
    if duplicates.isEmpty():
        return unique_matches
    deduplicated = join_by_size(
        packed_documents, duplicates.select(*keys), keys, "semi"
    ).dropDuplicates(list(keys))
    return unique_matches.unionByName(join_by_size(deduplicated, duplicates, keys))


def pack_documents(documents: DataFrame, *extra_keys: Column) -> DataFrame:
    """Select :data:`ROW_KEY`, ``extra_keys`` and the full row as a ``document`` struct.

    Nesting the row avoids column name collisions.
    """
    return documents.select(
        *row_key_columns(), *extra_keys, F.struct("*").alias("document")
    )
