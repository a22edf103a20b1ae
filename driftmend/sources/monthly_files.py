"""Monthly trip files: list the expected files and load them, skipping missing or corrupt ones."""

from __future__ import annotations

import dataclasses
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftmend.filesystem import Folder
from driftmend.operators.schema import fold_case, rename_columns, snake_case, union_all
from driftmend.runtime import collect_bounded, create_dataframe, run_concurrently

logger = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"
FILE_MONTH_PATTERN = r"_tripdata_([0-9]{4}-[0-9]{2})\.parquet"
# Source to canonical column names. Yellow files use the tpep_ prefix; all others use lpep_.
SOURCE_COLUMN_MAPPING = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}
REPORT_SCHEMA = (
    "file_name string, taxi_type string, file_month date, status string, n_rows bigint, "
    "columns array<string>, error string"
)
# Spark error conditions that indicate an unreadable file. Any other failure must be re-raised.
_BAD_FILE_ERROR = re.compile(
    r"\[(FAILED_READ_FILE|UNABLE_TO_INFER_SCHEMA|PARQUET_TYPE_)[^\n]*"
)


class NoFilesError(FileNotFoundError):
    """None of the expected files could be read."""


@dataclass(frozen=True)
class MonthlyFile:
    """An expected file, or directory of Parquet part files, and its load status."""

    taxi_type: str
    month: date
    status: str = MISSING
    schema: StructType | None = None
    error: str | None = None

    @property
    def name(self) -> str:
        """The file name used by the publisher."""
        return f"{self.taxi_type}_tripdata_{self.month:%Y-%m}.parquet"


def list_expected_files(
    taxi_types: Sequence[str], months: Sequence[date]
) -> list[MonthlyFile]:
    """Return one expected file per month and taxi type."""
    return [
        MonthlyFile(taxi_type, month)
        for month in months
        for taxi_type in dict.fromkeys(taxi_types)
    ]


def our_name(column: str) -> str:
    """Return the canonical name of a source column, falling back to snake case if unmapped."""
    mapping = {
        fold_case(source): target for source, target in SOURCE_COLUMN_MAPPING.items()
    }
    return mapping.get(fold_case(column), snake_case(column))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename source columns to their canonical names."""
    return rename_columns(df, {column: our_name(column) for column in df.columns})


def extract_file_name(path: Column) -> Column:
    """Extract the monthly file name from the path of the file or one of its part files."""
    name = F.substring_index(path, "/", -1)
    folder_name = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(name.contains("_tripdata_"), name).otherwise(folder_name)


def load_files(
    spark: SparkSession,
    folder: str,
    files: Sequence[MonthlyFile],
    write: Callable[[DataFrame], None],
    essential: Collection[str] = (),
) -> DataFrame:
    """Pass the union of all readable ``files`` to ``write`` and return a per-file load report.

    Each file is read with its own schema, normalized and tagged with its ``taxi_type``. Files
    missing ``essential`` columns are passed separately, because the union would fill those columns
    with nulls. The report has each file's status (loaded, missing or unreadable), row count and
    columns.

    Only footers are checked up front, so valid data is read once. If a corrupt file fails the
    write, each file is validated individually and ``write`` is retried without the corrupt ones.
    ``write`` must therefore leave no partial output on failure, like a single Spark write.
    """
    skipped = []
    by_missing_columns = defaultdict(list)
    for file in run_concurrently(
        spark, lambda file: _read_file_schema(spark, folder, file), files
    ):
        if file.status == LOADED:
            by_missing_columns[
                frozenset(essential) - set(map(our_name, file.schema.names))
            ].append(file)
        else:
            skipped.append(file)
    attempted = [
        file
        for group in by_missing_columns.values()
        for file in _write_loaded_files(spark, folder, group, write)
    ]
    for file in skipped + attempted:
        if file.status != LOADED:
            logger.warning("Skipped %s file %s", file.status, file.name)
    if not _filter_loaded(attempted):
        raise NoFilesError(
            f"None of the {len(files)} expected files in {folder} could be read"
        )
    return _build_load_report(spark, folder, skipped + attempted)


def audit_file_months(df: DataFrame, file_column: str, time_column: str) -> DataFrame:
    """Count each file's timestamps before, within and after the month in its name, plus nulls."""
    by_month = df.groupBy(
        file_column, F.trunc(time_column, "month").alias("month")
    ).agg(
        F.count("*").alias("n"),
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
    )
    month = F.col("month")
    file_month = F.regexp_extract(file_column, FILE_MONTH_PATTERN, 1).try_cast("date")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return by_month.groupBy(file_column).agg(
        F.sum("n").alias("n_rows"),
        count_where(month < file_month).alias("n_before"),
        count_where(month == file_month).alias("n_inside"),
        count_where(month > file_month).alias("n_after"),
        count_where(month.isNull()).alias("n_no_pickup"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )


def _filter_loaded(files: Sequence[MonthlyFile]) -> list[MonthlyFile]:
    return [file for file in files if file.status == LOADED]


def _write_loaded_files(
    spark: SparkSession,
    folder: str,
    files: list[MonthlyFile],
    write: Callable[[DataFrame], None],
) -> list[MonthlyFile]:
    try:
        write(_read_files(spark, folder, files))
    except (PySparkException, Py4JJavaError) as error:
        if not _BAD_FILE_ERROR.search(str(error)):
            raise
        files = run_concurrently(
            spark, lambda file: _validate_file_data(spark, folder, file), files
        )
        if _filter_loaded(files):
            write(_read_files(spark, folder, files))
    return files


def _try_read(file: MonthlyFile, read: Callable[[], StructType]) -> MonthlyFile:
    try:
        return dataclasses.replace(file, status=LOADED, schema=read())
    except (PySparkException, Py4JJavaError) as error:
        if not (error_match := _BAD_FILE_ERROR.search(str(error))):
            raise
        return dataclasses.replace(file, status=UNREADABLE, error=error_match.group())


def _read_file_schema(
    spark: SparkSession, folder: str, file: MonthlyFile
) -> MonthlyFile:
    if not Folder(spark, folder).has(file.name):
        return file
    return _try_read(
        file, lambda: _strict_reader(spark).parquet(f"{folder}/{file.name}").schema
    )


def _validate_file_data(
    spark: SparkSession, folder: str, file: MonthlyFile
) -> MonthlyFile:
    def scan_file() -> StructType:
        df = _strict_reader(spark).schema(file.schema).parquet(f"{folder}/{file.name}")
        df.write.format("noop").mode("append").save()
        return file.schema

    return _try_read(file, scan_file)


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files instead of returning partial data."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def _build_scans(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> list[tuple[str, DataFrame]]:
    """Build one scan per taxi type and schema, so the plan does not grow with the month count."""
    paths = defaultdict(list)
    for file in _filter_loaded(files):
        paths[file.taxi_type, file.schema].append(f"{folder}/{file.name}")
    return [
        (taxi_type, _strict_reader(spark).schema(schema).parquet(*group))
        for (taxi_type, schema), group in paths.items()
    ]


def _read_files(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> DataFrame:
    return union_all(
        normalize_column_names(scan).withColumn("taxi_type", F.lit(taxi_type))
        for taxi_type, scan in _build_scans(spark, folder, files)
    )


def _count_rows_by_file(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> dict[str, int]:
    """Count rows per file name. No data columns are selected, so only footers are read."""
    scans = [
        scan.select("_metadata.file_path")
        for _, scan in _build_scans(spark, folder, files)
    ]
    part_counts = union_all(scans).groupBy("file_path").count()
    counts = part_counts.groupBy(extract_file_name(F.col("file_path"))).sum("count")
    return dict(collect_bounded(counts, len(files), "files"))


def _build_load_report(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> DataFrame:
    counts = _count_rows_by_file(spark, folder, files)
    records = [
        {
            "file_name": file.name,
            "taxi_type": file.taxi_type,
            "file_month": file.month,
            "status": file.status,
            "n_rows": counts.get(file.name, 0),
            "columns": file.schema.names if file.schema else None,
            "error": file.error,
        }
        for file in files
    ]
    return create_dataframe(spark, records, REPORT_SCHEMA)
