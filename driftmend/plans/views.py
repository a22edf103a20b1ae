"""Views that query the current contents of the raw table."""

from driftmend.plans.model import AMOUNT_COLUMNS, TRIP_KEY, VERSION_ORDER
from driftmend.plans.warehouse import Warehouse
from driftmend.run_window import RunWindow
from driftmend.sinks.views import publish_view

DAILY_REVENUE_VIEW = "reports.daily_revenue"


def publish_daily_revenue(
    warehouse: Warehouse, window: RunWindow, view_name: str = DAILY_REVENUE_VIEW
) -> None:
    """Publish ``trip_count`` and ``gross_revenue`` per ``pickup_date`` as a view.

    The view is not materialized. It applies the staging logic on every read, so appends are visible
    immediately, regardless of their schema. Only the partitions for ``window`` are scanned.
    """
    raw_relation = warehouse.raw.publish()
    table_version = warehouse.raw.versions()[0]
    partitions = table_version.partitions_for(window.days())
    publish_view(
        warehouse.spark,
        view_name,
        f"""
        SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
               count(*) AS trip_count,
               sum(latest.total_amount) AS gross_revenue
        FROM (
            SELECT pickup_datetime, max(struct({", ".join(VERSION_ORDER)})) AS latest
            FROM {raw_relation}
            WHERE vendor_id IS NOT NULL
              AND {table_version.partition_column} >= DATE '{min(partitions)}'
              AND {table_version.partition_column} <= DATE '{max(partitions)}'
              AND pickup_datetime >= TIMESTAMP_NTZ '{window.start}'
              AND pickup_datetime < TIMESTAMP_NTZ '{window.end}'
            GROUP BY {", ".join(TRIP_KEY)}
        )
        WHERE {" AND ".join(f"latest.{amount} >= 0" for amount in AMOUNT_COLUMNS)}
        GROUP BY ALL
        """,
    )
