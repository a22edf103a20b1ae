"""Export CSV snapshots and JSON Lines for downstream tools, with lossless round trips.

An export overwrites the previous one, and fails if the directory contains anything else.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.filesystem import Folder
from driftmend.runtime import checkpoint
from driftmend.sources.text_files import CSV_DIALECT

logger = logging.getLogger(__name__)

# Spark's default format truncates to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_sorted_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """Write a single sorted CSV file to the directory ``path`` and return the row count.

    The file has a header. Nulls are written as empty fields and sort last. Rows are computed and
    sorted in parallel; a single task then streams the ordered partitions into the file.
    """
    Folder(df.sparkSession, path).require_only("part-*.csv")
    df = checkpoint(df.orderBy([F.asc_nulls_last(c) for c in order_by]))
    writer = df.coalesce(1).write.options(**CSV_DIALECT, timestampNTZFormat=TIME_FORMAT)
    writer.mode("overwrite").csv(path)
    n_rows = df.count()
    logger.info("Captured %d rows in %s", n_rows, path)
    return n_rows


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to the directory ``path``, including null fields."""
    Folder(df.sparkSession, path).require_only("part-*.json")
    writer = df.write.options(ignoreNullFields=False, timestampNTZFormat=TIME_FORMAT)
    writer.mode("overwrite").json(path)
