"""Data quality checks for streams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftmend.functions.columns import is_true
from driftmend.operators.checks import RowCheck, violates_any
from driftmend.operators.profile import count_nulls
from driftmend.runtime import configured
from driftmend.sinks.table import Table
from driftmend.streaming.running import LINEAGE_COLUMNS, StreamConfig

STATE_PARTITIONS = 4


@dataclass(frozen=True)
class QualityGate:
    """Splits a stream into accepted and quarantined rows under ``root``, and counts them.

    ``checks`` maps each violation count's column name to its check, and counts are grouped by the
    ``by`` columns. All three tables are partitioned by batch ID and a replayed batch overwrites its
    partition, so every row is written and counted exactly once.
    """

    spark: SparkSession
    root: str
    checks: Mapping[str, RowCheck]
    by: Sequence[str]

    def start(
        self, stream_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start or resume the quality checks on ``stream_df``."""
        return stream_config.start(stream_df.writeStream.foreachBatch(self.take_batch))

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the accepted rows, quarantined rows and counts for one micro-batch."""
        batch_df = batch_df.drop(*LINEAGE_COLUMNS)
        has_violation = violates_any(list(self.checks.values()))
        counts_df = batch_df.groupBy(*self.by).agg(
            F.count_if(~is_true(has_violation)).alias("n_accepted"),
            F.count_if(has_violation).alias("n_rejected"),
            *[
                F.count_if(~check.holds()).alias(metric)
                for metric, check in self.checks.items()
            ],
        )
        outputs = {
            "accepted": batch_df.filter(~is_true(has_violation)),
            "quarantine": batch_df.filter(has_violation),
            "counts": counts_df,
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(
                f"{self.root}/{name}/batch_id={batch_id}"
            )

    def accepted(self) -> DataFrame:
        """Return the rows that passed every check."""
        return self._read("accepted")

    def quarantined(self) -> DataFrame:
        """Return the rows that failed at least one check."""
        return self._read("quarantine")

    def counts(self) -> DataFrame:
        """Return total ``n_accepted``, ``n_rejected``, violations and ``passed`` for each group."""
        totals = [
            F.sum(name).alias(name)
            for name in ("n_accepted", "n_rejected", *self.checks)
        ]
        counts_df = self._read("counts").groupBy(*self.by).agg(*totals)
        return counts_df.withColumn("passed", F.col("n_rejected") == 0)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop("batch_id")


def monitor_null_columns(
    stream_df: DataFrame,
    columns: Sequence[str],
    load_time_column: str,
    status_table: Table,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Track ``n_rows`` and ``n_null`` per load and column in ``status_table``.

    With a fixed read schema, a renamed column is silently read as null, so all-null columns are
    flagged as ``vanished``. The streaming state is one row of counters per load.
    """
    counts_df = count_nulls(stream_df, columns, [load_time_column])
    flagged_df = counts_df.withColumn("vanished", F.col("n_null") == F.col("n_rows"))
    writer = flagged_df.writeStream.outputMode("complete")
    # The state partition count is fixed at query start, and every batch commits each partition.
    with configured(
        stream_df.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return stream_config.start(
            writer.foreachBatch(
                lambda batch_df, _batch_id: status_table.replace(batch_df)
            )
        )
