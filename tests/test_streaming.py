"""Tests for streaming: restarts, late and out-of-order rows, and batch replay after a failure."""

import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from driftmend import RunWindow
from driftmend.operators.checks import not_null, positive
from driftmend.plans.builds import rebuild_from_stored
from driftmend.plans.model import RAW
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.mapping import deploy_mapping
from driftmend.sinks.table import Table
from driftmend.streaming import trips as trip_streams
from driftmend.streaming.holding import get_quarantined_files, ingest_or_quarantine
from driftmend.streaming.ingestion import ingest_files
from driftmend.streaming.quality import (
    STATE_PARTITIONS,
    QualityGate,
    monitor_null_columns,
)
from driftmend.streaming.running import StreamConfig, read_file_stream
from driftmend.streaming.trips import maintain_report, maintain_staging
from tests.samples import YEAR, list_data_files, make_raw_df, trip, values
from tests.source_folder import publish


class Inbox:
    """A landing directory for raw rows. Each write adds one file, read as its own micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()
        folder.mkdir()

    def deliver(self, df):
        temp_file = self.folder / ".partial"
        pq.write_table(df.toArrow(), temp_file)
        temp_file.rename(self.folder / f"{next(self.numbers)}.parquet")

    def deliver_trips(self, *trips):
        self.deliver(make_raw_df(self.spark, *trips))

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), RAW.schema, max_files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "in box")


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


def make_drifted_df(spark, *trips):
    return make_raw_df(spark, *trips).withColumnRenamed(
        "payment_type", "payment_method"
    )


def wait_for_batch(query, batch_id, timeout_seconds=120):
    for _ in range(timeout_seconds * 10):
        if any(
            batch.batchId == batch_id and batch.numInputRows
            for batch in query.recentProgress
        ):
            return
        query.awaitTermination(0.1)
    raise TimeoutError(f"Batch {batch_id} did not finish")


def fail_once_after(monkeypatch, target, method_name):
    """Patch a method to raise once after it completes, so Spark replays a batch it has written."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        monkeypatch.undo()
        original(*args)
        raise OSError("stopped")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_files_are_ingested_once_regardless_of_age(
    warehouse, tmp_path, progress, monkeypatch
):
    source = tmp_path / "source"

    def run_ingestion():
        ingest_files(warehouse, str(source), progress).awaitTermination()

    run_ingestion()
    assert warehouse.raw.read().isEmpty()
    publish(source, "yellow", "2022-02", trip(), trip())
    fail_once_after(monkeypatch, Table, "append")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_ingestion()
    os.utime(publish(source, "yellow", "2022-01", trip(None)), (1e9, 1e9))
    publish(source, "green", "2022-01", trip(passenger_count=2))
    run_ingestion()
    run_ingestion()
    assert values(warehouse.raw.read(), "source_file", "passenger_count") == [
        ("green_tripdata_2022-01.parquet", 2.0),
        ("yellow_tripdata_2022-01.parquet", 1.0),
        *[("yellow_tripdata_2022-02.parquet", 1.0)] * 2,
    ]
    assert len(set(values(warehouse.raw.read(), "extracted_at"))) == 2


def test_renamed_column_blocks_ingestion_until_mapped(
    warehouse, lookup, tmp_path, progress
):
    source = tmp_path / "source"
    february = RunWindow.of("2022-02-01", "2022-03-01")
    cash_trip = trip("2022-02-02", payment_type=2)
    publish(
        source, "yellow", "2022-02", trip(), cash_trip, payment_type="payment_method"
    )
    with pytest.raises(StreamingQueryException, match="Missing column payment_type"):
        ingest_files(warehouse, str(source), progress).awaitTermination()
    deploy_mapping(warehouse, "payment_type", "payment_method")
    ingest_files(warehouse, str(source), progress).awaitTermination()

    warehouse.lookup.replace(lookup)
    rebuild_from_stored(warehouse, february)
    assert values(warehouse.report.read(), "payment_type_name") == ["cash"]
    assert all(
        "=2022-02-01/" in file for file in warehouse.raw.read(february).inputFiles()
    )


def test_bad_files_are_quarantined_and_released_once(
    spark, warehouse, inbox, progress, monkeypatch
):
    def ingest_and_read():
        ingest_or_quarantine(warehouse, str(inbox.folder), progress).awaitTermination()
        return values(warehouse.raw.read(), "payment_type")

    inbox.deliver(make_drifted_df(spark, trip(payment_type=2), trip(payment_type=2)))
    inbox.deliver(
        make_raw_df(spark, trip()).withColumn("ratecode_id", F.lit("standard"))
    )
    inbox.deliver(make_raw_df(spark, trip()).drop("fare_amount"))
    assert ingest_and_read() == [1]
    errors = [
        error.partition(";")[0]
        for error in values(get_quarantined_files(warehouse), "error")
    ]
    assert errors == ["Missing column fare_amount", "Missing column payment_type"]

    deploy_mapping(warehouse, "payment_type", "payment_method")
    inbox.deliver(make_drifted_df(spark, trip(payment_type=5)))
    fail_once_after(monkeypatch, Table, "append")
    with pytest.raises(OSError, match="stopped"):
        ingest_and_read()
    assert ingest_and_read() == [1, 2, 2, 5]
    assert values(get_quarantined_files(warehouse), "released") == [False, True]


@pytest.mark.parametrize(
    ("maintain", "name"), [(maintain_staging, "staging"), (maintain_report, "report")]
)
def test_tables_apply_corrections_regardless_of_arrival_order(
    spark, warehouse, lookup, inbox, progress, monkeypatch, maintain, name
):
    warehouse.lookup.replace(lookup)

    def refresh_and_read():
        maintain(warehouse, str(inbox.folder), YEAR, progress).awaitTermination()
        return values(
            getattr(warehouse, name).read(), "payment_type_name", "total_amount"
        )

    inbox.deliver_trips(trip(None))
    assert refresh_and_read() == []
    inbox.deliver_trips(trip(load=2), trip("2022-02-01", load=2, total_amount=5.0))
    assert refresh_and_read() == [("card", 5.0), ("card", 10.0)]

    inbox.deliver_trips(
        trip(load=3, payment_type=2), trip("2022-02-01", load=3, fare_amount=None)
    )
    fail_once_after(monkeypatch, Table, "append")
    with pytest.raises(StreamingQueryException, match="stopped"):
        refresh_and_read()
    inbox.deliver_trips(trip(total_amount=99.0), trip("2022-02-01"))
    assert refresh_and_read() == [("cash", 10.0)]

    inbox.deliver(make_drifted_df(spark, trip(load=4)))
    with pytest.raises(StreamingQueryException, match="Missing column payment_type"):
        refresh_and_read()
    deploy_mapping(warehouse, "payment_type", "payment_method")
    assert refresh_and_read() == [("card", 10.0)]


def test_batch_rewrites_and_compacts_only_affected_day(
    spark, tmp_path, lookup, inbox, monkeypatch
):
    monkeypatch.setattr(trip_streams, "APPENDS_PER_COMPACTION", 2)
    warehouse = Warehouse(spark, str(tmp_path / "by day"), "day")
    warehouse.lookup.replace(lookup)
    stream_config = StreamConfig(str(tmp_path / "progress"))

    def process_and_list_files(*trips):
        inbox.deliver_trips(*trips)
        maintain_staging(
            warehouse, str(inbox.folder), YEAR, stream_config
        ).awaitTermination()
        return list_data_files(warehouse.root)

    files_before = process_and_list_files(
        trip(load=2), *[trip("2022-01-11", total_amount=3.0)] * 2
    )
    changed_files = files_before ^ process_and_list_files(
        trip(load=3, total_amount=-1.0)
    )
    assert {file.parent.name for file in changed_files} == {"partition_day=2022-01-10"}
    versions_table = trip_streams.get_versions_table(
        warehouse, trip_streams.STAGING_VERSIONS
    )
    assert values(versions_table.read(), "total_amount") == [-1.0, 3.0]
    process_and_list_files(trip(load=1))
    assert values(warehouse.staging.read(), "total_amount") == [3.0]


def test_quality_gate_writes_and_counts_rows_once(
    spark, inbox, progress, tmp_path, monkeypatch
):
    checks = {
        "no_pickup": not_null("pickup_datetime"),
        "no_riders": positive("passenger_count"),
    }
    gate = QualityGate(spark, str(tmp_path / "gate"), checks, ["taxi_type"])
    inbox.deliver_trips(trip(), trip(), trip(None, passenger_count=0.0))
    inbox.deliver_trips(trip(None), trip(taxi_type="green", passenger_count=None))
    fail_once_after(monkeypatch, QualityGate, "take_batch")
    with pytest.raises(StreamingQueryException, match="stopped"):
        gate.start(inbox.stream(), progress).awaitTermination()
    gate.start(inbox.stream(), progress).awaitTermination()
    assert values(gate.counts()) == [
        ("green", 1, 0, 0, 0, True),
        ("yellow", 2, 2, 2, 1, False),
    ]
    assert gate.accepted().count() == 3
    assert values(gate.quarantined(), "pickup_datetime") == [None, None]


def test_null_column_monitor_detects_renamed_column(spark, inbox, progress, warehouse):
    status = warehouse.table("monitoring.status")
    columns = ["payment_type"]
    inbox.deliver_trips(trip(payment_type=None))
    query = monitor_null_columns(
        inbox.stream(), columns, "extracted_at", status, progress
    )
    query.awaitTermination()
    assert values(status.read(), "vanished") == [True]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

    drifted_df = make_raw_df(spark, trip(load=2)).withColumnRenamed(
        "payment_type", "payment_method"
    )
    inbox.deliver(drifted_df.withColumn("ratecode_id", F.lit("standard")))
    inbox.deliver_trips(trip())
    monitor_null_columns(
        inbox.stream(), columns, "extracted_at", status, progress
    ).awaitTermination()
    assert [row[2:] for row in values(status.read())] == [(2, 1, False), (1, 1, True)]


def test_stream_with_trigger_interval_keeps_running(spark, inbox, tmp_path):
    checks = {"no_pickup": not_null("pickup_datetime")}
    gate = QualityGate(spark, str(tmp_path / "gate"), checks, [])
    query = gate.start(
        inbox.stream(), StreamConfig(str(tmp_path / "progress"), "100 milliseconds")
    )
    try:
        for n_delivered in (1, 2):
            inbox.deliver_trips(trip())
            wait_for_batch(query, n_delivered - 1)
            assert gate.accepted().count() == n_delivered
    finally:
        query.stop()
