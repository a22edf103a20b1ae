"""Strict CSV and JSON Lines readers: a header mismatch or malformed record fails the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.operators.schema import Schema, to_ddl

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel is a
# Unicode noncharacter, so it never matches real data; an unquoted empty field is still null.
NULL_SENTINEL = chr(0xFDD0)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read UTF-8 CSV whose header matches ``schema``. Unquoted empty fields are read as null."""
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=to_ddl(schema),
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=NULL_SENTINEL,
    )


def read_numbered_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a single CSV file and add the 1-based row number as ``line_no``."""
    df = read_csv(spark, path, schema)
    if len(df.inputFiles()) != 1:
        raise ValueError(f"Line numbers need exactly one file, but {path} has several")
    # A multi-line CSV file is not splittable, so it is read into one partition in file order.
    return df.select((F.monotonically_increasing_id() + 1).alias("line_no"), "*")


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines with an explicit schema."""
    return spark.read.json(path, schema=to_ddl(schema), mode="FAILFAST")
