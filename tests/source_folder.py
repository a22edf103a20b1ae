"""Helpers for writing synthetic monthly files in the upstream source layout."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from driftmend.plans.runs import SourcePaths
from driftmend.sources.monthly_files import SOURCE_COLUMN_MAPPING
from driftmend.streaming.ingestion import FILE_SCHEMAS
from tests.odd_tables import ARROW_TYPES
from tests.samples import PAYMENT_NAMES


def publish(
    source_dir: Path, taxi_type: str, month: str, *trips: dict, **renames: str
) -> Path:
    """Write ``trips`` as one monthly file, with ``renames`` applied to its columns."""
    columns = {
        renames.get(name, name): pa.array(
            [trip.get(SOURCE_COLUMN_MAPPING.get(name, name)) for trip in trips]
        ).cast(ARROW_TYPES[data_type])
        for name, data_type in FILE_SCHEMAS[taxi_type].items()
    }
    source_dir.mkdir(exist_ok=True)
    path = source_dir / f"{taxi_type}_tripdata_{month}.parquet"
    pq.write_table(pa.table(columns), path)
    return path


def make_source(source_dir: Path) -> SourcePaths:
    """Write the payment lookup CSV and return the source paths for ``source_dir``."""
    lines = [
        "payment_type_id,payment_type_name",
        *[f"{code},{name}" for code, name in PAYMENT_NAMES.items()],
    ]
    (source_dir / "lookup.csv").write_text("\n".join(lines))
    return SourcePaths(str(source_dir), str(source_dir / "lookup.csv"))
