"""Data-quality reports over raw lines and parsed envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import file_day
from fleetlake.functions.times import epoch_ms
from fleetlake.schema import ENVELOPE_KEYS, PERIOD_TAG, VEHICLE_COLUMNS, VEHICLE_TAG


def with_file_day(df: DataFrame) -> DataFrame:
    """Add file_day, the upload day that begins source_file."""
    return df.withColumn("file_day", file_day(F.col("source_file")))


def repeated_lines(raw_objects: DataFrame) -> DataFrame:
    """One row per distinct line text: its first occurrence and how many rows carry it.

    First is the smallest (source_file, line_no). Lines are grouped by their
    SHA-256 digest and byte length rather than by the text itself, so the
    shuffle carries 40 bytes per line instead of lines of up to several
    kilobytes. ``min`` of a struct is a partial aggregate: copies are combined
    map-side, and a text repeated in a third of all rows still reaches its
    reducer as one partial row per map task.
    """
    first = F.min(F.struct("source_file", "line_no"))
    return (raw_objects
            .groupBy(F.sha2(F.col("line"), 256).alias("_digest"), F.octet_length("line").alias("_bytes"))
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
            .select(F.col("_first.source_file").alias("source_file"),
                    F.col("_first.line_no").alias("line_no"), "n_copies"))


def late_arrivals(envelopes: DataFrame) -> DataFrame:
    """Events whose UTC day differs from the day of the file that carried them."""
    return (with_file_day(envelopes)
            .where(F.col("on").isin(VEHICLE_TAG, PERIOD_TAG) & F.col("at").isNotNull())
            .withColumn("event_day", F.to_date("at"))
            .where(F.col("event_day") != F.col("file_day"))
            .groupBy("file_day", "event_day")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select("file_day", "event_day",
                    F.datediff("file_day", "event_day").cast("int").alias("lag_days"), "n_events"))


def day_completeness(events: DataFrame, landings: DataFrame) -> DataFrame:
    """When 90 %, 99 % and all events of each UTC day had arrived.

    ``events`` has digest (equal for deliveries of one event), source_file and
    at; ``landings`` one row per file (see ``latest_landings``). An event
    arrives with the first of its files; one whose files never landed is left
    out. Columns: day, n_events, ready_90_at, ready_99_at, ready_at.

    Events are counted by arrival time first, so the running total of a day
    goes over its files' arrivals, not over its events.
    """
    arrived = (events.where(F.col("at").isNotNull()).join(landings.select("source_file", "landed_at"), "source_file")
               .groupBy("digest", F.to_date("at").alias("day")).agg(F.min("landed_at").alias("arrived_at"))
               .groupBy("day", "arrived_at").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("day")
    counted = arrived.select("day", "arrived_at", F.sum("n").over(w).alias("n_events"), F.sum("n").over(w.orderBy("arrived_at")).alias("so_far"))

    def ready(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("n_events") * percent, F.col("arrived_at")))

    return counted.groupBy("day", "n_events").agg(
        ready(90).alias("ready_90_at"), ready(99).alias("ready_99_at"), ready(100).alias("ready_at"))


def top_level_drift(raw: DataFrame) -> DataFrame:
    """Top-level keys outside the declared envelope, counted per file day.

    ``raw`` holds single-object lines (source_file, line). Each line's keys
    come from ``json_object_keys``; a key repeated within one line counts once.
    """
    keys = F.array_distinct(F.json_object_keys("line"))
    declared = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    return (with_file_day(raw)
            .select("file_day", F.explode(F.array_except(keys, declared)).alias("field_name"))
            .groupBy("file_day", "field_name")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def event_counts(envelopes: DataFrame) -> DataFrame:
    """Parsed events per file day, entity tag and event type (null forms its own group)."""
    return (with_file_day(envelopes).groupBy("file_day", "on", "event")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def location_lag(vehicles: DataFrame) -> DataFrame:
    """How far fix times (location_at) trail event times (vehicle_at), per organization."""
    lag = epoch_ms(F.col("vehicle_at")) - epoch_ms(F.col("location_at"))
    return (vehicles.where(F.col("organization_id").isNotNull() & F.col("vehicle_at").isNotNull()
                           & F.col("location_at").isNotNull())
            .select("organization_id", lag.alias("lag_ms"))
            .groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("lag_ms").alias("min_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.avg("lag_ms").alias("avg_lag_ms"),
                 F.count(F.when(F.col("lag_ms") > 60_000, 1)).alias("n_over_minute"),
                 F.count(F.when(F.col("lag_ms") < 0, 1)).alias("n_negative")))


def manifest_reconciliation(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Manifest against received lines, one row per file found in either.

    ``landings`` is one row per file (see ``latest_landings``). Lines are
    summed per file map-side first; the full outer join then pairs two
    tables of one row per file.
    """
    received = (raw.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.sum(F.octet_length("line") + 1).cast("bigint").alias("line_bytes")))
    both = received.join(landings.select("source_file", "n_landings",
                                         F.col("landed_at").alias("last_landed_at"),
                                         F.col("size_bytes").alias("last_size_bytes")),
                         "source_file", "full_outer")
    return (with_file_day(both)
            .select("source_file", "file_day",
                    F.coalesce("n_landings", F.lit(0)).cast("bigint").alias("n_landings"),
                    "last_landed_at", "last_size_bytes",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("line_bytes", F.lit(0)).cast("bigint").alias("line_bytes"))
            .withColumn("size_matches", F.when(F.col("last_size_bytes").isNotNull(),
                                               F.col("last_size_bytes") == F.col("line_bytes"))))


def day_inventory(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Files and lines per calendar day of ``days`` (a one-column ``day`` table)."""
    per_day = (with_file_day(raw).groupBy("file_day")
               .agg(F.count_distinct("source_file").alias("n_files"),
                    F.count(F.lit(1)).alias("n_lines"))
               .withColumnRenamed("file_day", "day"))
    return (days.join(per_day, "day", "left")
            .select("day",
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
            .withColumn("missing", F.col("n_files") == 0))


def case_variants(envelopes: DataFrame) -> DataFrame:
    """Organization ids that differ only in ASCII letter case, with each spelling's line count."""
    folded = F.translate("organization_id", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spellings = (envelopes.where(F.col("organization_id").isNotNull())
                 .groupBy("organization_id").agg(F.count(F.lit(1)).alias("n_lines"))
                 .withColumn("folded", folded))
    counts = spellings.groupBy("folded").agg(F.count(F.lit(1)).alias("_n_spellings"))
    return (spellings.join(counts.where(F.col("_n_spellings") > 1), "folded")
            .select("folded", "organization_id", "n_lines"))


def coordinate_problems(vehicles: DataFrame) -> DataFrame:
    """Vehicle rows with an incomplete, out-of-range or (0, 0) position, with the reason."""
    lat, lng = F.col("lat"), F.col("lng")
    reason = (F.when(lat.isNull() != lng.isNull(), F.lit("null_coordinate"))
              .when((lat < -90) | (lat > 90) | (lng < -180) | (lng > 180), F.lit("out_of_range"))
              .when((lat == 0) & (lng == 0), F.lit("null_island")))
    return (vehicles.select(*VEHICLE_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
