"""Column functions shared by the operators: time parsing, geodesy, day keys."""

from fleetlake.functions.dates import date_key, file_day, partition_date
from fleetlake.functions.times import ISO_INSTANT_PATTERN, epoch_ms, parse_instant

__all__ = [
    "ISO_INSTANT_PATTERN", "date_key", "epoch_ms", "file_day",
    "parse_instant", "partition_date",
]
