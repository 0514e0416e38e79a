"""Readers: lake tables by name and raw JSON-lines files selected by day."""

from fleetlake.sources.lake import (
    event_lines, landed_files, latest_landings, load_runs, read_table, stored_periods,
)

__all__ = [
    "event_lines", "landed_files", "latest_landings", "load_runs",
     "read_table", "stored_periods",
]
