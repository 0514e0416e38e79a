"""fleetlake: a Spark-native lake and warehouse for vehicle fleet telemetry.

Raw event lines (newline-delimited JSON envelopes about vehicles and
operating periods) are parsed under a declared schema, split into flat
vehicle and operating-period tables, matched by a point-in-interval join,
published as Parquet/CSV/JSON datasets and partitioned SQL tables, and
summarised into fleet analytics such as the average distance vehicles
travel during an operating period.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
