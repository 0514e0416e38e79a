"""Point-in-interval join of vehicle events with operating periods.

A vehicle event matches a period event of the same organization when
``start <= vehicle_at <= finish`` (inclusive, all three non-null). Null
finishes and inverted periods match nothing; overlapping periods, repeated
rows and several events about one period each give their own row.

Plan. Hashing on the organization alone would send all of an organization's
events to one task and compare each with all of its periods. Instead each
valid period is exploded into the time buckets it covers (one day by
default) and the join is an equi-join on ``(organization_id, bucket)`` with
the exact range test as a residual condition. A vehicle event has exactly
one bucket, so no pair is produced twice. No broadcast is forced: adaptive
execution measures the period side at run time and broadcasts it only when
it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it
stays a sort-merge join whose skewed partitions (a hot organization-day)
are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import VEHICLE_COLUMNS

DAY_SECONDS = 86_400
_BUCKET = "_bucket"


def time_bucket(ts: Column, bucket_seconds: int = DAY_SECONDS) -> Column:
    """Index of the ``bucket_seconds``-wide slot holding ``ts`` (monotone in ts)."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def valid_periods(periods: DataFrame) -> DataFrame:
    """Period rows that can contain an event: key and both bounds set, finish >= start."""
    return periods.where(
        F.col("organization_id").isNotNull() & F.col("start").isNotNull()
        & F.col("finish").isNotNull() & (F.col("start") <= F.col("finish")))


def _period_side(periods: DataFrame, bucket_seconds: int, extra: list[str] | None = None) -> DataFrame:
    # Period columns get names of their own, so that both sides may come
    # from one parse of the same lines without ambiguous references.
    side = valid_periods(periods).select(
        F.col("organization_id").alias("_p_org"),
        "op_id",
        F.col("event").alias("op_event"),
        F.col("at").alias("_p_at"),
        F.col("start").alias("_p_start"),
        F.col("finish").alias("_p_finish"),
        *(extra or []),
    )
    span = F.sequence(time_bucket(F.col("_p_start"), bucket_seconds),
                      time_bucket(F.col("_p_finish"), bucket_seconds))
    return side.withColumn("_p_bucket", F.explode(span))


def _vehicle_side(vehicles: DataFrame, bucket_seconds: int, extra: list[str]) -> DataFrame:
    return vehicles.select(
        "organization_id", "vehicle_id",
        F.col("event").alias("vehicle_event"),
        "vehicle_at", "location_at", "lat", "lng", *extra,
        time_bucket(F.col("vehicle_at"), bucket_seconds).alias(_BUCKET),
    )


def _contains() -> Column:
    return ((F.col("organization_id") == F.col("_p_org")) & (F.col(_BUCKET) == F.col("_p_bucket"))
            & (F.col("_p_start") <= F.col("vehicle_at")) & (F.col("vehicle_at") <= F.col("_p_finish")))


def join_interval(vehicles: DataFrame, periods: DataFrame, how: str = "inner",
                  bucket_seconds: int = DAY_SECONDS, extra: list[str] | None = None,
                  period_extra: list[str] | None = None) -> DataFrame:
    """Pair each vehicle event with every period event of its organization that contains it.

    ``vehicles`` has the vehicle table's columns and ``periods`` the period
    table's. ``how='inner'`` keeps matched pairs only; ``how='left'`` also
    keeps each unmatched vehicle event once, with null period columns.
    ``extra`` and ``period_extra`` name further columns to carry from each
    side (e.g. the file day of each event). Output: the joined table's
    twelve columns, then ``extra``, then ``period_extra``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    extra = list(extra or [])
    period_extra = list(period_extra or [])
    v = _vehicle_side(vehicles, bucket_seconds, extra)
    p = _period_side(periods, bucket_seconds, period_extra)
    columns = ["organization_id", "vehicle_id", "vehicle_event", "vehicle_at", "location_at", "lat", "lng",
               "op_id", "op_event", F.col("_p_at").alias("at"), F.col("_p_start").alias("start"),
               F.col("_p_finish").alias("finish"), *extra, *period_extra]
    if how == "inner":
        return v.join(p, _contains(), "inner").select(*columns)
    # Events without an organization or a time match nothing. They skip the
    # join instead of all hashing to one partition of its shuffle.
    keyed = F.col("organization_id").isNotNull() & F.col(_BUCKET).isNotNull()
    matched = v.where(keyed).join(p, _contains(), "left").select(*columns)
    empty = {c.name: c.dataType for c in p.schema.fields}
    unkeyed = v.where(~keyed).select(
        "organization_id", "vehicle_id", "vehicle_event", "vehicle_at", "location_at", "lat", "lng",
        F.lit(None).cast(empty["op_id"]).alias("op_id"), F.lit(None).cast(empty["op_event"]).alias("op_event"),
        F.lit(None).cast(empty["_p_at"]).alias("at"), F.lit(None).cast(empty["_p_start"]).alias("start"),
        F.lit(None).cast(empty["_p_finish"]).alias("finish"), *extra,
        *[F.lit(None).cast(empty[c]).alias(c) for c in period_extra])
    return matched.unionByName(unkeyed)


def unmatched_vehicles(vehicles: DataFrame, periods: DataFrame,
                       bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Vehicle events in no period of their organization (anti join, same rule).

    Events with a null organization or time are included: they match nothing.
    """
    v = vehicles.withColumn(_BUCKET, time_bucket(F.col("vehicle_at"), bucket_seconds))
    p = _period_side(periods, bucket_seconds).select("_p_org", "_p_bucket", "_p_start", "_p_finish")
    keyed = F.col("organization_id").isNotNull() & F.col(_BUCKET).isNotNull()
    return (v.where(keyed).join(p, _contains(), "left_anti").select(*VEHICLE_COLUMNS)
            .unionByName(v.where(~keyed).select(*VEHICLE_COLUMNS)))
