"""ELT, data-quality and drift-repair jobs for taxi trips, built on Spark DataFrames."""

from driftmend.run_window import RunWindow
from driftmend.runtime import build_session

__all__ = ["RunWindow", "build_session"]
