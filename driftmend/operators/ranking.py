"""Top-k selection and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.runtime import checkpoint

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. ``order_by`` should leave no ties.

    Each task keeps its local top ``k``, so only those rows are merged and ranked.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based row number as ``place``, using a distributed sort and per-partition offsets."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    sizes = dict(
        sorted_df.select(F.spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    local_index = F.monotonically_increasing_id() % 2**_ROW_BITS
    return sorted_df.withColumn(
        "place", F.lit(list(offsets))[F.spark_partition_id()] + local_index
    )
