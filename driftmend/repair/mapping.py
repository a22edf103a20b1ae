"""Deployed column mappings. Each is an alias on the raw table, so no stored rows are rewritten."""

import dataclasses

from pyspark.sql import functions as F

from driftmend.plans.warehouse import Warehouse
from driftmend.runtime import collect_bounded, create_dataframe

MAPPING_LOG = "mappings"
MAX_ALIASES = 1000


def deploy_mapping(warehouse: Warehouse, column: str, source: str) -> None:
    """Record ``source`` as the new upstream name of the raw ``column`` and refresh the views."""
    entry = {"column_name": column, "source_column": source}
    schema = "column_name string, source_column string"
    warehouse.record(MAPPING_LOG, create_dataframe(warehouse.spark, [entry], schema))
    dataclasses.replace(warehouse, aliases={source: column}).raw.refresh_views()


def with_deployed_mappings(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse that applies all deployed column mappings when reading the raw table."""
    log = warehouse.log(MAPPING_LOG)
    if not log.exists():
        return warehouse
    latest_mappings = (
        log.read().groupBy("source_column").agg(F.max_by("column_name", "recorded_at"))
    )
    deployed_aliases = dict(
        collect_bounded(latest_mappings, MAX_ALIASES, "deployed mappings")
    )
    return dataclasses.replace(
        warehouse, aliases={**deployed_aliases, **warehouse.aliases}
    )
