"""A data source that runs user-supplied Python code on the executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmend.operators.schema import Schema, to_ddl

Chunk = pd.DataFrame | pa.Table | pa.RecordBatch
Producer = Callable[[dict[str, Any]], Chunk | Iterable[Chunk] | None]


def read_python_source(
    tasks_df: DataFrame,
    producer: Producer,
    schema: Schema,
    parallelism: int | None = None,
) -> DataFrame:
    """Call ``producer`` with each row of ``tasks_df`` as a dict and union the results.

    The producer may return a pandas DataFrame, an Arrow table or None. It may also yield chunks,
    so that a task's full output need not fit in memory. Columns in ``schema`` are selected by name
    and cast; a lossy cast raises an error. Spark retries failed tasks, so the producer should have
    no side effects.

    To parallelize one large task, split it into subtasks with a first call and pass the result to
    a second call.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(spark_schema)

    def produce_chunks(task: dict[str, Any]) -> Iterable[Chunk]:
        result = producer(task)
        if isinstance(result, (pd.DataFrame, pa.Table, pa.RecordBatch)):
            return [result]
        return result or []

    def run_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                for chunk in filter(len, produce_chunks(task)):
                    projected = pa.table(chunk).select(arrow_schema.names)
                    yield from projected.cast(arrow_schema).to_batches()

    # Task rows are tiny, so without a fixed count Spark would coalesce them into one partition.
    n_partitions = parallelism or tasks_df.sparkSession.sparkContext.defaultParallelism
    return tasks_df.repartition(n_partitions).mapInArrow(run_tasks, spark_schema)
