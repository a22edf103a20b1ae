"""Tests for monthly file, seed, Python and SQL sources."""

import pandas as pd
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from driftmend import RunWindow
from driftmend.operators.checks import CheckFailedError
from driftmend.operators.schema import MissingColumnsError
from driftmend.plans.ingestion import ingest_files, load_lookup
from driftmend.plans.model import LOAD_SCHEMA, STAGING_INPUTS
from driftmend.runtime import configured
from driftmend.sources.monthly_files import (
    NoFilesError,
    load_files,
    list_expected_files,
)
from driftmend.sources.python_source import read_python_source
from driftmend.sources.sql import NotAQueryError, run_query
from tests.samples import PAYMENT_NAMES, trip, values
from tests.source_folder import publish, make_source

TWO_MONTHS = RunWindow.of("2022-01-15", "2022-02-10")


def test_files_with_different_schemas_are_ingested_as_one_load(warehouse, tmp_path):
    publish(
        tmp_path,
        "yellow",
        "2022-01",
        trip(passenger_count=1.5, airport_fee=1.25),
        trip(None),
    )
    publish(
        tmp_path, "green", "2022-02", trip(trip_type=2, extra=3.0), extra="NightFee"
    )
    publish(tmp_path, "green", "2022-03", trip())
    ingest_files(warehouse, str(tmp_path), TWO_MONTHS)
    df = warehouse.raw.read()
    assert dict(df.dtypes) == {**LOAD_SCHEMA, "night_fee": "double"}
    assert len(set(values(df, "extracted_at"))) == 1
    assert values(
        df, "taxi_type", "passenger_count", "airport_fee", "trip_type", "night_fee"
    ) == [
        ("green", 1.0, None, 2, 3.0),
        ("yellow", 1.0, None, None, None),
        ("yellow", 1.5, 1.25, None, None),
    ]


@pytest.mark.parametrize("lenient_session", ["false", "true"])
def test_corrupt_files_are_logged_and_skipped(
    spark, warehouse, tmp_path, lenient_session
):
    publish(tmp_path, "yellow", "2022-01", trip(), trip())
    # Both cases are synthetic: a non-Parquet file, and corrupt data with an intact footer.
    publish(tmp_path, "green", "2022-01", trip()).write_bytes(b"<html>Not found</html>")
    corrupt_file = publish(tmp_path, "yellow", "2022-02", trip())
    content = corrupt_file.read_bytes()
    corrupt_file.write_bytes(content[:4] + b"\xff" * 60 + content[64:])

    with configured(spark, {"spark.sql.files.ignoreCorruptFiles": lenient_session}):
        ingest_files(warehouse, str(tmp_path), TWO_MONTHS)
    assert warehouse.raw.read().count() == 2
    assert values(warehouse.log("files").read(), "file_name", "status", "n_rows") == [
        ("green_tripdata_2022-01.parquet", "unreadable", 0),
        ("green_tripdata_2022-02.parquet", "missing", 0),
        ("yellow_tripdata_2022-01.parquet", "loaded", 2),
        ("yellow_tripdata_2022-02.parquet", "unreadable", 0),
    ]


def test_column_rename_in_one_file_is_not_masked_by_other_files(warehouse, tmp_path):
    publish(tmp_path, "yellow", "2022-01", trip())
    publish(
        tmp_path, "yellow", "2022-02", trip("2022-02-01"), payment_type="payment_method"
    )
    ingest_files(warehouse, str(tmp_path), TWO_MONTHS)
    assert values(warehouse.raw.read(), "payment_type", "payment_method") == [
        (1, None),
        (None, 1),
    ]
    with pytest.raises(MissingColumnsError, match="payment_type"):
        warehouse.raw.read(required=STAGING_INPUTS)


def test_ingestion_raises_when_no_files_match(warehouse, tmp_path):
    publish(tmp_path, "green", "2022-01", trip())
    with pytest.raises(NoFilesError):
        ingest_files(warehouse, str(tmp_path), TWO_MONTHS, ["yellow"])
    assert not warehouse.raw.exists()


def test_errors_unrelated_to_source_files_propagate(spark, tmp_path):
    publish(tmp_path, "yellow", "2022-01", trip())
    files = list_expected_files(["yellow"], TWO_MONTHS.months())

    def failing_write(df):
        df.selectExpr("raise_error('disk full')").collect()

    with pytest.raises(PySparkException, match="disk full"):
        load_files(spark, str(tmp_path), files, failing_write)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,name\n1,card", "header"),
        ("payment_type_id,payment_type_name\none,card", "MALFORMED"),
        ("payment_type_id,payment_type_name\n1,card,extra", "MALFORMED"),
        ("payment_type_id,payment_type_name\n1,card\n1,cash", "unique"),
        ("payment_type_id,payment_type_name\n1,", "not_null"),
    ],
)
def test_invalid_seed_leaves_lookup_table_unchanged(
    warehouse, tmp_path, content, complaint
):
    load_lookup(warehouse, make_source(tmp_path).lookup_csv)
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(
        (CheckFailedError, PySparkException, Py4JJavaError), match=complaint
    ):
        load_lookup(warehouse, str(tmp_path / "bad.csv"))
    assert dict(values(warehouse.lookup.read())) == PAYMENT_NAMES


def test_python_source_accepts_tables_generators_and_empty_results(spark):
    def produce(task):
        chunks = (
            pa.table({"x": [n], "task": [task["id"]], "extra": [0]}) for n in (7, 8)
        )
        pandas_df = pd.DataFrame({"task": [0, 0], "x": [1.5, None]})
        return [pandas_df, chunks, None, pd.DataFrame()][task["id"]]

    result_df = read_python_source(
        spark.range(4), produce, {"task": "int", "x": "double"}
    )
    assert values(result_df) == [(0, 1.5), (0, None), (1, 7.0), (1, 8.0)]


def test_python_source_enforces_declared_types(spark):
    with pytest.raises(PySparkException, match="truncated"):
        read_python_source(
            spark.range(1), lambda _: pa.table({"x": [1.5]}), {"x": "int"}
        ).collect()


@pytest.fixture
def published_lookup(warehouse, lookup):
    warehouse.lookup.replace(lookup)
    warehouse.publish_names()


def test_query_parameters_prevent_sql_injection(spark, published_lookup):
    statement = "SELECT * FROM ingestion.payment_lookup WHERE payment_type_name = :name -- note\n;"
    assert values(run_query(spark, statement, {"name": "cash"})) == [(2, "cash")]
    assert run_query(spark, statement, {"name": "x' OR 'a' = 'a"}).isEmpty()


def test_run_query_supports_describe_and_explain(spark, published_lookup):
    columns = [("payment_type_id", 1, "bigint"), ("payment_type_name", 2, "string")]
    for prefix, suffix in [
        ("DESCRIBE", ";"),
        ("/* ; */ desc table", "; -- a;\n"),
        ("Desc", ""),
    ]:
        assert (
            values(run_query(spark, f"{prefix} ingestion.payment_lookup{suffix}"))
            == columns
        )
    assert values(run_query(spark, "SELECT ';', 'it\\'s -- ;'; -- c")) == [
        (";", "it's -- ;")
    ]
    assert "Physical Plan" in run_query(spark, "EXPLAIN SELECT 1;").first()[0]
    with pytest.raises(AnalysisException, match="nowhere"):
        run_query(spark, "DESCRIBE ingestion.nowhere")


def test_run_query_rejects_write_statements(spark, published_lookup, tmp_path):
    for statement in [
        "DROP VIEW ingestion.payment_lookup",
        "EXPLAIN DROP VIEW ingestion.payment_lookup",
        "DESCRIBE ingestion.payment_lookup; DROP VIEW ingestion.payment_lookup",
        "CREATE TABLE copied AS SELECT 1",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP VIEW ingestion.payment_lookup",
        "SELECT 1); DROP VIEW ingestion.payment_lookup; (SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW ingestion.payment_lookup'",
        "BEGIN DROP VIEW ingestion.payment_lookup; END",
        f"WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv FROM a",
    ]:
        with pytest.raises(NotAQueryError):
            run_query(spark, statement)
    assert spark.table("ingestion.payment_lookup").count() == 3
