"""Declared schemas of the raw envelope and of the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw envelope as it is parsed. Leaves are read as text and typed
# afterwards, so a value of an unexpected JSON type nulls that value only
# instead of the whole line.
LOCATION_TEXT = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("at", T.StringType()),
])
DATA_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("location", LOCATION_TEXT),
    T.StructField("start", T.StringType()),
    T.StructField("finish", T.StringType()),
])
# A field that only the element appended to each line has; see the parser.
END_MARK = "~end"
ENVELOPE_TEXT = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("on", T.StringType()),
    T.StructField("at", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("data", DATA_TEXT),
    T.StructField(END_MARK, T.StringType()),
])

# Top-level keys of the envelope; anything else is schema drift.
ENVELOPE_KEYS = ("event", "on", "at", "organization_id", "data")

# Entity tags, compared case-sensitively.
VEHICLE_TAG = "vehicle"
PERIOD_TAG = "operating_period"

RAW_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("on", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("data_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("location_at", T.TimestampType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("finish", T.TimestampType()),
])

VEHICLE = T.StructType([
    T.StructField("organization_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("vehicle_at", T.TimestampType()),
    T.StructField("location_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])

PERIOD = T.StructType([
    T.StructField("organization_id", T.StringType()),
    T.StructField("op_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("finish", T.TimestampType()),
])

JOINED = T.StructType([
    T.StructField("organization_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_event", T.StringType()),
    T.StructField("vehicle_at", T.TimestampType()),
    T.StructField("location_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("op_id", T.StringType()),
    T.StructField("op_event", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("finish", T.TimestampType()),
])

VEHICLE_COLUMNS = VEHICLE.fieldNames()
PERIOD_COLUMNS = PERIOD.fieldNames()
JOINED_COLUMNS = JOINED.fieldNames()
