"""Tests for table sinks: incremental writes, crash recovery, and exports."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from driftmend import RunWindow
from driftmend.operators.checks import CheckFailedError
from driftmend.operators.schema import MissingColumnsError
from driftmend.runtime import configured
from driftmend.sinks.evolving import EvolvingTable
from driftmend.sinks.exports import write_json_lines, write_sorted_csv
from driftmend.sinks.strategies import (
    delete_insert,
    merge,
    replace_days,
    replace_interval,
)
from driftmend.sinks.table import Table
from driftmend.sinks.views import publish_view
from driftmend.sources.text_files import read_csv, read_json
from tests.comparing import executed_plans
from tests.samples import parse_timestamp, list_data_files, table, values

MID_FEBRUARY = RunWindow.of("2022-02-09", "2022-02-25")


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_events(spark, *rows):
    return table(
        spark, "t timestamp_ntz, v string", *[(parse_timestamp(t), v) for t, v in rows]
    )


@pytest.fixture(params=["month", "day"])
def stored(request, spark, tmp_path):
    target = Table(spark, str(tmp_path / "events"), "t", request.param)
    days = {
        "jan": "2022-01-10",
        "feb1": "2022-02-01",
        "feb20": "2022-02-20",
        "mar": "2022-03-05",
    }
    target.replace(
        make_events(spark, (None, "null"), *[(day, name) for name, day in days.items()])
    )
    return target


def crash_during_overwrite(monkeypatch, path):
    """Crash the next overwrite of ``path`` after it deletes old rows, before it writes new ones."""
    original_overwrite = Table._overwrite

    def truncate_and_crash(self, df, partitions):
        if self.path != path:
            return original_overwrite(self, df, partitions)
        monkeypatch.undo()
        original_overwrite(self, df.limit(0), partitions)
        raise SimulatedCrash

    monkeypatch.setattr(Table, "_overwrite", truncate_and_crash)


def test_append_preserves_existing_files_and_rejects_schema_mismatch(spark, stored):
    files_before = list_data_files(stored.path)
    stored.append(make_events(spark, ("2022-01-10", "jan")))
    assert files_before < list_data_files(stored.path)
    assert values(stored.read(RunWindow.of("2022-01-01", "2022-02-01")), "v") == [
        "jan",
        "jan",
    ]
    renamed_df = make_events(spark).withColumnRenamed("v", "w")
    with pytest.raises(ValueError, match="has the schema"):
        stored.append(renamed_df)
    with pytest.raises(ValueError, match="has the schema"):
        stored.replace(renamed_df, ["2022-02-01"])


def test_empty_partition_directory_left_by_crash_is_ignored(spark, tmp_path):
    target = Table(spark, str(tmp_path), "t")
    (tmp_path / "partition_month=2022-02-01").mkdir()
    assert not target.exists()
    target.append(make_events(spark, ("2022-03-01", "mar")))
    replace_interval(target, make_events(spark, ("2022-02-10", "feb")), MID_FEBRUARY)
    assert values(target.read(), "v") == ["feb", "mar"]


def test_directory_with_unrelated_content_is_not_overwritten(spark, stored, tmp_path):
    files_before = list_data_files(stored.path)
    df = make_events(spark)
    parent_dir = str(tmp_path)
    other_grain = "day" if stored.grain == "month" else "month"
    for overwrite in [
        lambda: Table(spark, parent_dir).replace(df),
        lambda: Table(spark, stored.path, "t", other_grain).replace(df),
        lambda: write_sorted_csv(df, parent_dir, ["t"]),
        lambda: write_json_lines(df, stored.path),
    ]:
        with pytest.raises(ValueError, match="holds other entries"):
            overwrite()
    assert list_data_files(stored.path) == files_before


def test_replace_with_empty_dataframe_preserves_schema(spark, stored):
    stored.replace(make_events(spark))
    assert stored.exists() and stored.is_empty()
    assert stored.read().dtypes == [("t", "timestamp_ntz"), ("v", "string")]


def test_failed_replace_preserves_existing_rows(spark, stored):
    rows_before = values(stored.read())
    error_expr = "if(id < 99, 'new', raise_error('broken row')) AS v"
    with pytest.raises(PySparkException, match="broken row"):
        stored.replace(
            spark.range(100).selectExpr("TIMESTAMP_NTZ '2022-01-01' AS t", error_expr)
        )
    assert values(stored.read()) == rows_before


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, stored):
    with pytest.raises(PySparkException, match="outside the partitions"):
        stored.replace(make_events(spark, ("2022-01-10", "stray")), ["2022-02-01"])
    assert stored.read().count() == 5


@pytest.mark.parametrize(
    ("start", "kept"), [("2022-02-15", ["feb1"]), ("2022-02-01", [])]
)
def test_replace_interval_overwrites_partitions_without_new_rows(
    spark, stored, start, kept
):
    january_files = {
        file for file in list_data_files(stored.path) if "=2022-01" in str(file)
    }
    df = make_events(spark, ("2022-04-02", "new"), ("2022-05-01", "outside"))
    for _ in range(2):
        replace_interval(stored, df, RunWindow.of(start, "2022-05-01"))
        assert values(stored.read(), "v") == [*kept, "jan", "new", "null"]
    assert january_files and january_files <= list_data_files(stored.path)


def test_replace_days_overwrites_only_listed_days(spark, stored):
    replace_days(
        stored, make_events(spark, ("2022-02-20 23:59", "new")), [date(2022, 2, 20)]
    )
    replace_days(stored, make_events(spark), [date(2022, 3, 5)])
    replace_days(stored, make_events(spark), [])
    assert values(stored.read(), "v") == ["feb1", "jan", "new", "null"]


@pytest.mark.parametrize(
    "write",
    [
        lambda target, df: replace_interval(target, df, MID_FEBRUARY),
        lambda target, df: merge(target, df, ["t"]),
        lambda target, df: delete_insert(target, df, ["t"]),
    ],
    ids=["interval", "merge", "delete and insert"],
)
def test_retry_after_crash_does_not_lose_or_duplicate_rows(
    spark, stored, monkeypatch, write
):
    batch_df = make_events(spark, ("2022-02-20", "changed"), ("2022-02-21", "new"))
    crash_during_overwrite(monkeypatch, stored.path)
    with pytest.raises(SimulatedCrash):
        write(stored, batch_df)
    write(stored, batch_df)
    assert values(stored.read(), "v") == [
        "changed",
        "feb1",
        "jan",
        "mar",
        "new",
        "null",
    ]


def test_interrupted_rewrite_is_recovered_only_once(spark, stored, monkeypatch):
    crash_during_overwrite(monkeypatch, stored.path)
    with pytest.raises(SimulatedCrash):
        merge(stored, make_events(spark, ("2022-02-20", "changed")), ["t"])
    stored.append(make_events(spark, ("2022-02-20 01:00", "x")))
    stored.append(make_events(spark, ("2022-02-20 02:00", "y")))
    assert values(stored.read(), "v") == [
        "changed",
        "feb1",
        "jan",
        "mar",
        "null",
        "x",
        "y",
    ]


def test_completed_rewrite_removes_temporary_files(spark, stored, tmp_path):
    merge(stored, make_events(spark, (None, "changed")), ["t"])
    assert list_data_files(str(tmp_path)) == list_data_files(stored.path)
    assert values(stored.read(), "v") == ["changed", "feb1", "feb20", "jan", "mar"]


def test_merge_key_without_time_column_can_move_row_between_partitions(spark, stored):
    merge(stored, make_events(spark, ("2022-06-01", "jan")), ["v"])
    assert values(stored.read().filter("v = 'jan'"), "t") == [
        parse_timestamp("2022-06-01")
    ]
    assert stored.read().count() == 5


def test_merge_updates_selected_columns_even_to_null(spark, tmp_path):
    schema = "k int, a int, b int"
    target = Table(spark, str(tmp_path / "t"))
    merge(target, table(spark, schema, (None, 1, 1), (1, 1, 1)), ["k"])
    merge(target, table(spark, schema, (None, None, 2), (2, 2, 2)), ["k"], update=["a"])
    assert values(target.read()) == [(1, 1, 1), (2, 2, 2), (None, None, 1)]


def test_merge_rejects_duplicate_keys_before_writing(spark, stored):
    files_before = list_data_files(stored.path)
    with pytest.raises(CheckFailedError):
        merge(stored, make_events(spark, (None, "a"), (None, "b")), ["t"])
    assert list_data_files(stored.path) == files_before


@pytest.fixture
def evolved(spark, tmp_path):
    target = EvolvingTable(spark, str(tmp_path / "raw"), "t")
    target.append(
        table(
            spark,
            "t timestamp_ntz, code int, fee double",
            (parse_timestamp("2022-01-01"), 1, 0.5),
        )
    )
    target.append(
        table(
            spark,
            "t timestamp_ntz, kind int, fee string",
            (parse_timestamp("2022-02-01"), 2, "?"),
        )
    )
    return target


def test_schema_versions_are_preserved_and_merged_on_read(spark, evolved):
    evolved.append(
        table(spark, "fee double, CODE int, t timestamp_ntz", (None, 3, None))
    )
    assert [version.schema()["fee"] for version in evolved.versions()] == [
        "double",
        "string",
    ]
    assert values(evolved.read(), "code", "kind", "fee") == [
        (1, None, "0.5"),
        (3, None, None),
        (None, 2, "?"),
    ]


def test_missing_required_column_fails_only_reads_that_include_drifted_load(evolved):
    assert evolved.read(RunWindow.of("2022-01-01", "2022-02-01"), ["code"]).count() == 1
    with pytest.raises(MissingColumnsError, match="code"):
        evolved.read(required=["code"])


def test_aliases_resolve_renamed_columns_in_reads_and_views(spark, evolved):
    aliased = EvolvingTable(spark, evolved.path, "t", aliases={"kind": "code"})
    assert values(aliased.read(required=["code"]), "code") == [1, 2]
    publish_view(spark, "examples.healed", f"SELECT * FROM {aliased.publish()}")
    assert values(spark.table("examples.healed").drop("partition_month")) == values(
        aliased.read()
    )

    evolved.append(
        table(spark, "t timestamp_ntz, kind int, extra string", (None, 3, "new"))
    )
    view_rows = values(spark.table("examples.healed"), "code", "extra")
    assert view_rows == [(1, None), (2, None), (3, "new")]


def test_rename_column_is_idempotent_after_crash(evolved, monkeypatch):
    crash_during_overwrite(monkeypatch, evolved.versions()[1].path)
    with pytest.raises(SimulatedCrash):
        evolved.rename_column("kind", "code")
    evolved.rename_column("kind", "code")
    assert values(evolved.read().drop("t")) == [(1, "0.5"), (2, "?")]
    before = list_data_files(evolved.path)
    assert (
        not evolved.rename_column("kind", "code")
        and list_data_files(evolved.path) == before
    )


@pytest.fixture
def awkward(spark):
    """Synthetic edge-case values that naive CSV and JSON options would corrupt."""
    texts = [
        None,
        "",
        " a ",
        'say "a", b',
        "a\nb",
        "a\r\nb",
        "#a",
        "a\\",
        "null",
        "\N{TAXI}",
    ]
    timestamp = parse_timestamp("2022-03-13 02:30:00.000001")
    rows = [(text, 0.1 + 0.2, timestamp) for text in texts] + [("z", None, None)] * 2
    return table(spark, "text string, x double, t timestamp_ntz", *rows)


def test_csv_round_trip_is_lossless_and_overwrites_previous_snapshot(
    spark, awkward, tmp_path
):
    for _ in range(2):
        assert write_sorted_csv(awkward, str(tmp_path / "out"), ["text"]) == 12
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text().startswith("text,x,t\n") and "\nz,,\n" in file.read_text()
    assert read_csv(spark, str(file), dict(awkward.dtypes)).collect() == values(awkward)


def test_csv_export_writes_multiple_partitions_to_single_sorted_file(spark, tmp_path):
    assert (
        write_sorted_csv(spark.range(9999, 0, -1, 20), str(tmp_path / "out"), ["id"])
        == 9999
    )
    (file,) = tmp_path.glob("out/*.csv")
    assert list(map(int, file.read_text().split()[1:])) == list(range(1, 10_000))
    assert write_sorted_csv(spark.range(0), str(tmp_path / "out"), ["id"]) == 0


def test_csv_export_sorts_in_parallel_before_coalescing(spark, tmp_path):
    df = spark.range(0, 1000, 1, 7).selectExpr("id * 37 % 1000 AS id")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), executed_plans(spark) as plans:
        write_sorted_csv(df, str(tmp_path / "out"), ["id"])
    sort_plan, write_plan = plans[:2]
    assert "rangepartitioning" in sort_plan and "Coalesce" not in sort_plan
    assert "Coalesce" in write_plan and "Sort" not in write_plan
    (file,) = tmp_path.glob("out/*.csv")
    assert list(map(int, file.read_text().split()[1:])) == list(range(1000))


def test_json_round_trip_is_lossless_and_writes_nulls(spark, awkward, tmp_path):
    path = str(tmp_path / "out")
    write_json_lines(awkward, path)
    lines = [
        line
        for file in Path(path).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {("text", "x", "t")}
    assert values(read_json(spark, path, dict(awkward.dtypes))) == values(awkward)
