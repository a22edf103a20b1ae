"""A table stored as a directory of plain Parquet files, optionally partitioned by time.

Tables assume a single writer, and readers are not isolated from writes in progress. Every
overwrite can be safely retried after an interruption at any point.
"""

from __future__ import annotations

import dataclasses
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftmend.filesystem import Folder, ManagedFolder
from driftmend.functions.times import day_of, month_of, is_on_days
from driftmend.operators.schema import fold_case, get_column_types
from driftmend.run_window import RunWindow
from driftmend.runtime import collect_bounded

Grain = Literal["month", "day"]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PART_FILES = "part-*.parquet"
MAX_PARTITIONS = 100_000
# Markers in a rewrite's staging directory: the copy is complete; a later run has applied it.
READY, APPLIED = "_READY", "_APPLIED"
# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, partitioned by the month or day of ``time_column`` if set.

    Each partition is named after its first day in ISO format. The partition column is added on
    write and dropped on read.
    """

    spark: SparkSession
    path: str
    time_column: str | None = None
    grain: Grain = "month"

    @property
    def partition_column(self) -> str:
        """The partition column name used in directory paths and catalog views."""
        return f"partition_{self.grain}"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return any(self._files())

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def schema(self) -> dict[str, str]:
        """Return the column names and types, read from one file without listing the whole table."""
        return {
            fold_case(f.name): f.dataType.simpleString() for f in self._stored_schema()
        }

    def read(self, window: RunWindow | None = None) -> DataFrame:
        """Read all rows, or only those in ``window`` using partition pruning."""
        if window is None:
            return self.read_partitions(None)
        df = self.read_partitions(self.partitions_for(window.days()))
        return df.filter(window.contains(self.time_column))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given calendar days."""
        df = self.read_partitions(self.partitions_for(days))
        return df.filter(is_on_days(self.time_column, days))

    def read_partitions(self, partitions: Collection[str] | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is ``None``."""
        reader = self.spark.read.schema(self._stored_schema())
        if partitions is None:
            return reader.parquet(self.path).drop(self.partition_column)
        # Pass explicit paths instead of a filter so Spark does not list the other partitions.
        self._require_own_layout()
        existing_paths = {f"{self.path}/{name}" for name in self._folder.names()}
        selected_paths = sorted(
            existing_paths.intersection(map(self._partition_path, partitions))
        )
        return reader.parquet(*selected_paths)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files using the table's schema."""
        return self.spark.read.schema(self._stored_schema()).parquet(*files)

    def files_by_write(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Group the files in ``partitions``, or in the whole table, by write ID."""
        files_by_id = defaultdict(list)
        for file in map(unquote, self.read_partitions(partitions).inputFiles()):
            files_by_id[match[0] if (match := _WRITE_ID.search(file)) else file].append(
                file
            )
        return dict(files_by_id)

    def partitions_for(self, days: Iterable[date]) -> set[str]:
        """Return the partitions that cover ``days``."""
        if not self.time_column:
            raise ValueError(f"{self.path} has no time column")
        return {
            (day if self.grain == "day" else day.replace(day=1)).isoformat()
            for day in days
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        partitions_df = df.select(_partition_name(self._partition_value())).distinct()
        return {
            row[0]
            for row in collect_bounded(partitions_df, MAX_PARTITIONS, "partitions")
        }

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files. Its schema must match the table's."""
        self.prepare_for_writing()
        self._require_schema_of(df)
        self._writer(df).mode("append").parquet(self.path)
        self._keep_schema(df)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite ``partitions``, or the whole table, with ``df``.

        Listed partitions with no new rows are truncated, and rows outside them raise an error.
        Existing data is untouched until all new rows are written, so a failed job loses nothing.
        If ``df`` is derived from this table, use :meth:`rewrite`.
        """
        self.prepare_for_writing()
        if partitions is not None:
            self._require_schema_of(df)
        # Spark stages dynamic partition overwrites, but a static overwrite deletes the data first.
        if partitions is None and self.exists():
            self._overwrite_from_copy(df, None)
        else:
            self._overwrite(df, partitions)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Apply ``transform`` to ``partitions``, or the whole table, and write the result back.

        Overwriting deletes the input that the result depends on, so the result is first staged
        next to the table. If the overwrite is interrupted, the next write completes it.
        """
        self.prepare_for_writing()
        transformed_df = transform(self.read_partitions(partitions))
        if partitions is not None:
            self._require_schema_of(transformed_df)
        self._overwrite_from_copy(transformed_df, partitions)

    def prepare_for_writing(self) -> None:
        """Validate the directory layout and complete any overwrite interrupted after staging."""
        self._require_own_layout()
        rewrites_dir = self._rewrites
        for staging_dir in [rewrites_dir / name for name in rewrites_dir.names()]:
            if staging_dir.has(READY) and not staging_dir.has(APPLIED):
                self._apply(staging_dir)
                staging_dir.mark(APPLIED)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _rewrites(self) -> Folder:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, f"{parent}{separator}.{name}.rewrites")

    def _partition_value(self) -> Column:
        return (
            day_of(self.time_column)
            if self.grain == "day"
            else month_of(self.time_column)
        )

    def _partition_path(self, partition: str) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def _partition_folder(self, partition: str) -> Folder:
        return Folder(self.spark, self._partition_path(partition))

    def _files(self) -> Iterator[str]:
        folder = self._folder
        for leaf in (
            (folder / name for name in folder.names()) if self.time_column else [folder]
        ):
            yield from (f"{leaf.path}/{name}" for name in leaf.names())

    def _stored_schema(self) -> StructType:
        if not (path := next(self._files(), None)):
            raise FileNotFoundError(f"There is no table at {self.path}")
        if "schema" not in (cache := _get_schema_cache(path)):
            cache["schema"] = self.spark.read.parquet(path).schema
        return cache["schema"]

    def _require_schema_of(self, df: DataFrame) -> None:
        """Reject a schema mismatch, which Spark would miss as it infers from a single file."""
        if self.exists() and (stored_schema := self.schema()) != get_column_types(df):
            raise ValueError(
                f"{self.path} has the schema {stored_schema}, not {get_column_types(df)}"
            )

    def _require_own_layout(self) -> None:
        """Raise if the directory is not a table or has a different partition grain."""
        self._folder.require_only(
            f"{self.partition_column}=*" if self.time_column else PART_FILES
        )

    def _writer(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrameWriter:
        if not self.time_column:
            return df.write
        value = self._partition_value()
        if partitions is not None:
            partition_error = F.raise_error(
                f"A row lies outside the partitions of {self.path} to replace"
            )
            value = F.when(_partition_name(value).isin(*partitions), value).otherwise(
                partition_error
            )
        df = df.withColumn(self.partition_column, value)
        # Each task writes one file per partition. At month grain that is cheaper than a shuffle; at
        # day grain it creates small files. Rebalancing still splits a skewed day across many tasks.
        if self.grain == "day":
            df = df.hint("rebalance", self.partition_column)
        return df.write.partitionBy(self.partition_column)

    def _overwrite(self, df: DataFrame, partitions: Collection[str] | None) -> None:
        # Dynamic overwrite skips partitions with no new rows; detect them by a leftover old file.
        folders = [self._partition_folder(partition) for partition in partitions or ()]
        old_files = [next(folder.names(), None) for folder in folders]
        writer = self._writer(df, partitions).mode("overwrite")
        writer.option(
            "partitionOverwriteMode", "static" if partitions is None else "dynamic"
        )
        writer.parquet(self.path)
        for folder, old_file in zip(folders, old_files):
            if old_file and folder.has(old_file):
                _write_empty(df, folder)
        self._keep_schema(df)

    def _overwrite_from_copy(
        self, df: DataFrame, partitions: Collection[str] | None
    ) -> None:
        staging_dir = ManagedFolder(self._rewrites)
        try:
            self._save_aside(df, partitions, staging_dir)
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.mark(READY)
        self._apply(staging_dir)
        staging_dir.unmark(READY)
        staging_dir.remove()

    def _keep_schema(self, df: DataFrame) -> None:
        """Cache the schema, or persist it in an empty file if the table has no files.

        An empty partitioned write produces no files, which would leave the table unreadable.
        """
        if path := next(self._files(), None):
            _get_schema_cache(path).setdefault("schema", df.schema.toNullable())
        else:
            _write_empty(df, self._partition_folder(NULL_PARTITION))

    def _copy_in(self, staging_dir: Folder) -> Table:
        return dataclasses.replace(self, path=f"{staging_dir.path}/rows")

    def _save_aside(
        self, df: DataFrame, partitions: Collection[str] | None, staging_dir: Folder
    ) -> None:
        self._copy_in(staging_dir)._overwrite(df, partitions)
        if partitions is not None:
            (staging_dir / "partitions").create()
            for partition in partitions:
                staging_dir.mark(f"partitions/name={partition}")

    def _apply(self, staging_dir: Folder) -> None:
        partitions = None
        if staging_dir.has("partitions"):
            partitions = [
                entry.removeprefix("name=")
                for entry in (staging_dir / "partitions").names()
            ]
        self._overwrite(self._copy_in(staging_dir).read(), partitions)


def partition_of_file(file: str) -> str:
    """Extract the partition name from the path of a file in a partitioned table."""
    return file.split("/")[-2].partition("=")[2]


@lru_cache(maxsize=1024)
def _get_schema_cache(file: str) -> dict[str, StructType]:
    """Return the mutable schema cache entry for ``file``.

    Reading a Parquet footer triggers a Spark job. Part files are immutable, so caching is safe.
    """
    return {}


def _partition_name(first_day: Column) -> Column:
    return F.coalesce(first_day.cast("string"), F.lit(NULL_PARTITION))


def _write_empty(template_df: DataFrame, folder: Folder) -> None:
    template_df.limit(0).write.mode("overwrite").parquet(folder.path)
