"""Known-good snapshots of the report, used as baselines for later builds."""

from pyspark.sql import DataFrame

from driftmend.operators.diff import diff_by_key
from driftmend.plans.model import REPORT
from driftmend.sinks.exports import write_sorted_csv
from driftmend.sources.text_files import read_csv

# Allow for floating-point rounding differences in sums between builds.
DIFF_TOLERANCE = 0.005


def capture_snapshot(report: DataFrame, path: str) -> int:
    """Overwrite the snapshot at ``path`` with ``report``, sorted by key; return the row count."""
    return write_sorted_csv(report, path, REPORT.primary_key)


def compare_with_snapshot(report: DataFrame, path: str) -> DataFrame:
    """Return the report rows added, removed or changed since the snapshot at ``path``."""
    snapshot = read_csv(report.sparkSession, path, REPORT.schema)
    diff = diff_by_key(snapshot, report, REPORT.primary_key, DIFF_TOLERANCE)
    metric_columns = [
        "old_trip_count",
        "new_trip_count",
        "old_total_amount",
        "new_total_amount",
    ]
    return diff.select(*REPORT.primary_key, "diff_kind", *metric_columns)
