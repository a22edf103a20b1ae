"""Helpers for reading file streams and starting checkpointed queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from driftmend.functions.columns import any_of
from driftmend.operators.schema import Schema, to_ddl, merge_aliases, require_columns
from driftmend.sources.monthly_files import normalize_column_names

LINEAGE_COLUMNS = ("source_path", "source_row")
"""The URI of a row's source file and its row index within that file."""

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, such as "5 minutes", the query processes all available data and stops.
    """

    checkpoint_folder: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint_folder)
        return writer.trigger(**trigger).start()


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: Schema,
    aliases: Mapping[str, str] | None = None,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all Parquet files at or below ``pattern``, adding :data:`LINEAGE_COLUMNS`.

    A renamed column is also read under its new names in ``aliases``, and is null if a file has none
    of its names. Files must appear atomically, for example by being moved into place.
    """
    aliases = {alias: name for alias, name in (aliases or {}).items() if name in schema}
    read_schema = {**schema, **{alias: schema[name] for alias, name in aliases.items()}}
    stream_df = (
        _stream_reader(spark, max_files_per_batch)
        .schema(to_ddl(read_schema))
        .parquet(pattern)
    )
    return merge_aliases(with_lineage(stream_df), aliases)


def read_path_stream(
    spark: SparkSession, pattern: str, max_files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``source_path`` of each file at or below ``pattern``, regardless of its schema."""
    reader = _stream_reader(spark, max_files_per_batch).format("binaryFile")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.schema(schema)
        .load(pattern)
        .selectExpr("_metadata.file_path AS source_path")
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add :data:`LINEAGE_COLUMNS` to a DataFrame read directly from Parquet files."""
    metadata = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, metadata)))


def validate_batch_files(
    batch_df: DataFrame, required_columns: Sequence[str], aliases: Mapping[str, str]
) -> list[str]:
    """Return the paths in a :func:`read_file_stream` batch; raise if one lacks a required column.

    A fixed read schema fills missing columns with nulls, so any file with an all-null required
    column has its actual schema checked. The failed batch is replayed once a mapping is deployed
    and the stream is restarted.
    """
    has_all_null_column = any_of(F.count(name) == 0 for name in required_columns).alias(
        "suspect"
    )
    files = batch_df.groupBy("source_path").agg(has_all_null_column).collect()
    for path in (file.source_path for file in files if file.suspect):
        file_df = normalize_column_names(
            batch_df.sparkSession.read.parquet(unquote(path))
        )
        require_columns(merge_aliases(file_df, aliases), required_columns)
    return [file.source_path for file in files]


def _stream_reader(spark: SparkSession, max_files_per_batch: int) -> DataStreamReader:
    # By default Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=max_files_per_batch,
    )
