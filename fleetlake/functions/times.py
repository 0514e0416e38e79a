"""Parsing of event times written as ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spelling of an instant: yyyy-MM-ddTHH:mm:ss, an optional fraction,
# then Z or a +HH:MM / -HH:MM offset. Anything else (empty, epoch digits,
# dd/mm/yyyy, five-digit years) is not a time.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp (the instant it names); null if it does not parse.

    The pattern gate keeps Spark's lenient cast from accepting other forms,
    and ``try_cast`` turns impossible dates such as February 30 into null.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, as a bigint (microseconds truncated toward minus infinity)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")
