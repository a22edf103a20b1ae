"""Shared fixtures, including a single Spark session for all tests."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from driftmend import build_session
from driftmend.plans.warehouse import Warehouse
from tests.comparing import get_data_dir
from tests.odd_tables import write_fuzz_tables
from tests.samples import PAYMENT_NAMES, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST, to expose time zone dependencies."""
    session = SparkSession.getActiveSession() or build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_fuzz_tables(folder)
    return str(folder)


@pytest.fixture(scope="module", params=["sf0.01", "odd rows"])
def data_dir(request: pytest.FixtureRequest, odd_dir: str) -> str:
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)


@pytest.fixture(scope="session")
def lookup(spark: SparkSession) -> DataFrame:
    return table(
        spark,
        "payment_type_id bigint, payment_type_name string",
        *PAYMENT_NAMES.items()
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
