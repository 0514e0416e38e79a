"""Writers for lake datasets: Parquet, CSV, JSON and ORC, partitioned or not."""

from fleetlake.sinks.files import (
    CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, DEFAULT_CODECS, JSON_OPTIONS, read_dataset, write_dataset,
)

__all__ = ["CSV_READ_OPTIONS", "CSV_WRITE_OPTIONS", "DEFAULT_CODECS", "JSON_OPTIONS",
           "read_dataset", "write_dataset"]
