"""An append-only table that supports schema evolution across loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftmend.filesystem import Folder
from driftmend.operators.schema import (
    fold_case,
    merge_aliases,
    find_missing_columns,
    rename_columns,
    require_columns,
    get_column_types,
    union_all,
)
from driftmend.run_window import RunWindow
from driftmend.sinks.table import Grain, Table
from driftmend.sinks.views import publish_storage, storage_view

VERSION_PREFIX = "schema_version="
# Marks a full refresh: once written, this version supersedes all earlier ones.
FULL_REFRESH_MARKER = "_REPLACES_EARLIER"


@dataclass(frozen=True)
class EvolvingTable:
    """A logical table stored as one :class:`Table` per source schema version.

    Spark infers a directory's schema from one file, so with mixed schemas a renamed column
    silently reads as null and a type change fails the scan. Here every load keeps its original
    columns and types. ``aliases`` maps a column's later names to its canonical name.
    """

    spark: SparkSession
    path: str
    time_column: str | None = None
    grain: Grain = "month"
    aliases: Mapping[str, str] = field(default_factory=dict)

    def versions(self) -> list[Table]:
        """Return one table per active schema version, oldest first."""
        active_versions = []
        for version in self._all_versions().values():
            if version.exists():
                is_full_refresh = Folder(self.spark, version.path).has(
                    FULL_REFRESH_MARKER
                )
                active_versions = (
                    [version] if is_full_refresh else [*active_versions, version]
                )
        return active_versions

    def exists(self) -> bool:
        """Return whether any load has been written, even an empty one."""
        return bool(self.versions())

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return all(version.is_empty() for version in self.versions())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the version with a matching schema, or create a new version."""
        self._prepare_for_writing()
        schema = get_column_types(df)
        matching = (
            version
            for version in reversed(self.versions())
            if version.schema() == schema
        )
        if target := next(matching, None):
            target.append(df)
        else:
            self._next_version().append(df)
            self.refresh_views()

    def replace(self, df: DataFrame) -> None:
        """Fully refresh the table with ``df``. Earlier files are retained but no longer read."""
        self._prepare_for_writing()
        target = self._next_version()
        Folder(self.spark, target.path).mark(FULL_REFRESH_MARKER)
        target.append(df)
        self.refresh_views()

    def publish(self) -> str:
        """Publish a catalog view that tracks all loads and schema changes, and return its name."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        return publish_storage(self.path, versions, self.aliases)

    def refresh_views(self) -> None:
        """Update the catalog view, if published, with the current versions and ``aliases``."""
        if self.spark.catalog.tableExists(storage_view(self.path)):
            self.publish()

    def read(
        self, window: RunWindow | None = None, required: Collection[str] = ()
    ) -> DataFrame:
        """Read all loads, optionally filtered to ``window``, filling missing columns with null.

        Raise if any selected row comes from a load that lacks a ``required`` column.
        """
        return self._united(self.read_versions(window), required)

    def read_days(
        self, days: Collection[date], required: Collection[str] = ()
    ) -> DataFrame:
        """Like :meth:`read`, but filtered to the given calendar days."""
        version_dfs = [version.read_days(days) for version in self.versions()]
        return self._united(
            [merge_aliases(df, self.aliases) for df in version_dfs], required
        )

    def read_versions(self, window: RunWindow | None = None) -> list[DataFrame]:
        """Return one DataFrame per version, each with only that version's columns."""
        return [
            merge_aliases(version.read(window), self.aliases)
            for version in self.versions()
        ]

    def rename_column(self, old_name: str, new_name: str) -> bool:
        """Rename a column in every version that has ``old_name`` but not ``new_name``.

        Return whether anything was renamed. Parquet cannot rename in place, so those versions are
        rewritten; an entry in ``aliases`` has the same effect on readers without a rewrite.
        """
        self._prepare_for_writing()
        renamed = False
        for version in self.versions():
            schema = version.schema()
            if fold_case(old_name) in schema and fold_case(new_name) not in schema:
                version.rewrite(lambda df: rename_columns(df, {old_name: new_name}))
                self.refresh_views()
                renamed = True
        return renamed

    def _prepare_for_writing(self) -> None:
        for version in self._all_versions().values():
            version.prepare_for_writing()

    def _version(self, number: int) -> Table:
        path = f"{self.path}/{VERSION_PREFIX}{number}"
        return Table(self.spark, path, self.time_column, self.grain)

    def _next_version(self) -> Table:
        return self._version(max(self._all_versions(), default=0) + 1)

    def _all_versions(self) -> dict[int, Table]:
        folder = Folder(self.spark, self.path)
        folder.require_only(f"{VERSION_PREFIX}*")
        numbers = sorted(
            int(name.removeprefix(VERSION_PREFIX)) for name in folder.names()
        )
        return {number: self._version(number) for number in numbers}

    def _united(
        self, version_dfs: list[DataFrame], required: Collection[str]
    ) -> DataFrame:
        if not version_dfs:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        for df in version_dfs:
            if find_missing_columns(df, required) and not df.isEmpty():
                require_columns(df, required)
        return union_all(version_dfs)
