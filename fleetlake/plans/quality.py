"""Data-quality queries over the raw feed and the upload manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import date_key, file_day, partition_date
from fleetlake.operators import envelopes as env
from fleetlake.operators import quality
from fleetlake.plans import feed
from fleetlake.schema import PERIOD_TAG, VEHICLE_TAG
from fleetlake.session import apply_defaults
from fleetlake.sources import lake

FEED_FIRST_DAY = dt.date(2024, 3, 1)
FEED_LAST_DAY = dt.date(2024, 3, 28)


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that are single JSON objects, with their raw text."""
    apply_defaults(spark)
    raw = lake.event_lines(spark, root)
    return (env.classify_lines(raw, ["source_file", "line_no", "line"])
            .where(F.col("_is_object")).select("source_file", "line_no", "line"))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries of one raw line collapsed to its first occurrence, with the copy count."""
    return quality.repeated_lines(_objects(spark, root))


def day_ready_times(spark: SparkSession, root: str) -> DataFrame:
    """When 90 %, 99 % and all of each day's events had arrived, to choose the hour of the daily load."""
    apply_defaults(spark)
    lines = lake.event_lines(spark, root).select("source_file", "line", F.sha2("line", 256).alias("digest"))
    events = env.parse_envelopes(lines, ["source_file", "digest"]).where(F.col("on").isin(VEHICLE_TAG, PERIOD_TAG))
    return quality.day_completeness(events, lake.latest_landings(lake.landed_files(spark, root)))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Events carried by a file of another day than their own event time, per day pair."""
    return quality.late_arrivals(feed.parse_envelopes(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields outside the declared envelope, per file day."""
    return quality.top_level_drift(_objects(spark, root))


def event_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events per file day, entity tag and event type."""
    return quality.event_counts(feed.parse_envelopes(spark, root))


def location_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """How far GPS fix times trail event times, per organization."""
    return quality.location_lag(feed.vehicles(spark, root))


def file_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Bucket manifest reconciled with the lines received, one row per file."""
    apply_defaults(spark)
    landings = lake.latest_landings(lake.landed_files(spark, root))
    return quality.manifest_reconciliation(lake.event_lines(spark, root), landings)


def day_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def missing_days_report(spark: SparkSession, root: str,
                        first: dt.date = FEED_FIRST_DAY, last: dt.date = FEED_LAST_DAY) -> DataFrame:
    """Every day of the feed window with its file and line counts; days without a file flagged."""
    apply_defaults(spark)
    return quality.day_inventory(lake.event_lines(spark, root), day_range(spark, first, last))


def org_id_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Organization ids that differ only in letter case, a sign of upstream key corruption."""
    return quality.case_variants(feed.parse_envelopes(spark, root))


def invalid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle events with an incomplete, out-of-range or (0, 0) position."""
    return quality.coordinate_problems(feed.vehicles(spark, root))


def cross_day_missed_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle file day: joined rows, and those that loading each day alone misses.

    A joined row is missed when its period event came in a file of another
    day than its vehicle event.
    """
    from fleetlake.operators import intervals

    envelopes = feed.parse_envelopes(spark, root).withColumn("file_day", file_day(F.col("source_file")))
    v = env.vehicle_rows(envelopes, ["file_day"])
    p = env.period_rows(envelopes, ["file_day"]).withColumnRenamed("file_day", "op_file_day")
    pairs = intervals.join_interval(v, p, extra=["file_day"], period_extra=["op_file_day"])
    return (pairs.groupBy("file_day")
            .agg(F.count(F.lit(1)).alias("n_joined"),
                 F.count(F.when(~F.col("op_file_day").eqNullSafe(F.col("file_day")), 1)).alias("n_missed")))


def scalar_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded yyyyMMdd key of each file day."""
    return feed.file_days(spark, root).select("file_day", date_key(F.col("file_day")).alias("date_key"))


def scalar_parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Partition values of each file day, padded and plain, parsed back into a date."""
    days = feed.file_days(spark, root)
    y = F.year("file_day").cast("string")
    m, d = F.month("file_day").cast("string"), F.dayofmonth("file_day").cast("string")
    spellings = F.array(
        F.struct(F.lit("padded").alias("spelling"), F.lpad(y, 4, "0").alias("year"),
                 F.lpad(m, 2, "0").alias("month"), F.lpad(d, 2, "0").alias("day")),
        F.struct(F.lit("plain").alias("spelling"), y.alias("year"), m.alias("month"), d.alias("day")))
    return (days.select("file_day", F.inline(spellings))
            .withColumn("partition_date", partition_date(F.col("year"), F.col("month"), F.col("day"))))


_FILE_DAY_SQL = "TRY_CAST(substr(source_file, 1, 10) AS DATE)"

DEDUP_EVENTS_SQL = """
WITH o AS (
  SELECT source_file, line_no, line FROM event_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT arg_min(source_file, (source_file, line_no)) AS source_file,
       arg_min(line_no, (source_file, line_no)) AS line_no, count(*) AS n_copies
FROM o GROUP BY line
"""

LATE_ARRIVALS_REPORT_SQL = feed.FEED_TABLES_SQL + f"""
SELECT {_FILE_DAY_SQL} AS file_day, CAST("at" AS DATE) AS event_day,
       CAST(date_diff('day', CAST("at" AS DATE), {_FILE_DAY_SQL}) AS INTEGER) AS lag_days,
       count(*) AS n_events
FROM envelopes
WHERE "on" IN ('vehicle', 'operating_period') AND "at" IS NOT NULL
  AND CAST("at" AS DATE) <> {_FILE_DAY_SQL}
GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH o AS (
  SELECT source_file, line FROM event_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), k AS (
  SELECT {_FILE_DAY_SQL} AS file_day, unnest(list_distinct(json_keys(line))) AS field_name FROM o
)
SELECT file_day, field_name, count(*) AS n_lines FROM k
WHERE field_name NOT IN ('event', 'on', 'at', 'organization_id', 'data')
GROUP BY ALL
"""

EVENT_COUNTS_DAILY_SQL = feed.FEED_TABLES_SQL + f"""
SELECT {_FILE_DAY_SQL} AS file_day, "on", event, count(*) AS n_lines FROM envelopes GROUP BY ALL
"""

LOCATION_LAG_STATS_SQL = feed.FEED_TABLES_SQL + """
, lags AS (
  SELECT organization_id, epoch_ms(vehicle_at) - epoch_ms(location_at) AS lag_ms FROM vehicle
  WHERE organization_id IS NOT NULL AND vehicle_at IS NOT NULL AND location_at IS NOT NULL
)
SELECT organization_id, count(*) AS n, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms) AS avg_lag_ms, count(*) FILTER (WHERE lag_ms > 60000) AS n_over_minute,
       count(*) FILTER (WHERE lag_ms < 0) AS n_negative
FROM lags GROUP BY organization_id
"""

FILE_MANIFEST_CHECK_SQL = f"""
WITH l AS (
  SELECT source_file, count(*) AS n_landings, max(landed_at) AS last_landed_at,
         arg_max(size_bytes, landed_at) AS last_size_bytes
  FROM landed_files GROUP BY source_file
), r AS (
  SELECT source_file, count(*) AS n_lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS line_bytes
  FROM event_lines GROUP BY source_file
), f AS (SELECT source_file FROM l UNION SELECT source_file FROM r)
SELECT f.source_file, {_FILE_DAY_SQL.replace('source_file', 'f.source_file')} AS file_day,
       coalesce(l.n_landings, 0) AS n_landings, timezone('UTC', l.last_landed_at) AS last_landed_at,
       l.last_size_bytes, coalesce(r.n_lines, 0) AS n_lines, coalesce(r.line_bytes, 0) AS line_bytes,
       CASE WHEN l.last_size_bytes IS NOT NULL THEN l.last_size_bytes = coalesce(r.line_bytes, 0) END
         AS size_matches
FROM f LEFT JOIN l USING (source_file) LEFT JOIN r USING (source_file)
"""

MISSING_DAYS_REPORT_SQL = f"""
WITH d AS (SELECT CAST(unnest(range(DATE '2024-03-01', DATE '2024-03-29', INTERVAL 1 DAY)) AS DATE) AS day),
r AS (SELECT {_FILE_DAY_SQL} AS day, count(DISTINCT source_file) AS n_files, count(*) AS n_lines
      FROM event_lines GROUP BY 1)
SELECT d.day, coalesce(r.n_files, 0) AS n_files, coalesce(r.n_lines, 0) AS n_lines,
       coalesce(r.n_files, 0) = 0 AS missing
FROM d LEFT JOIN r USING (day)
"""

ORG_ID_CASE_VARIANTS_SQL = feed.FEED_TABLES_SQL + """
, s AS (
  SELECT organization_id, count(*) AS n_lines,
         translate(organization_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM envelopes WHERE organization_id IS NOT NULL GROUP BY organization_id
)
SELECT folded, organization_id, n_lines FROM s
WHERE folded IN (SELECT folded FROM s GROUP BY folded HAVING count(*) > 1)
"""

INVALID_COORDINATES_SQL = feed.FEED_TABLES_SQL + """
, r AS (
  SELECT organization_id, vehicle_id, event, vehicle_at, location_at, lat, lng,
    CASE WHEN (lat IS NULL) <> (lng IS NULL) THEN 'null_coordinate'
         WHEN lat < -90 OR lat > 90 OR lng < -180 OR lng > 180 THEN 'out_of_range'
         WHEN lat = 0 AND lng = 0 THEN 'null_island' END AS reason
  FROM vehicle
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CROSS_DAY_MISSED_MATCHES_SQL = feed.FEED_TABLES_SQL + """
SELECT TRY_CAST(substr(v_file, 1, 10) AS DATE) AS file_day, count(*) AS n_joined,
       count(*) FILTER (WHERE TRY_CAST(substr(p_file, 1, 10) AS DATE) IS DISTINCT FROM
                              TRY_CAST(substr(v_file, 1, 10) AS DATE)) AS n_missed
FROM joined GROUP BY 1
"""

SCALAR_DATE_KEY_SQL = f"""
SELECT DISTINCT {_FILE_DAY_SQL} AS file_day, strftime({_FILE_DAY_SQL}, '%Y%m%d') AS date_key FROM event_lines
"""

SCALAR_PARSE_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT {_FILE_DAY_SQL} AS file_day FROM event_lines)
SELECT file_day, 'padded' AS spelling, strftime(file_day, '%Y') AS year, strftime(file_day, '%m') AS month,
       strftime(file_day, '%d') AS day, file_day AS partition_date FROM d
UNION ALL
SELECT file_day, 'plain', CAST(year(file_day) AS VARCHAR), CAST(month(file_day) AS VARCHAR),
       CAST(day(file_day) AS VARCHAR), file_day FROM d
"""

DAY_READY_TIMES_SQL = feed.FEED_TABLES_SQL + """
, landed AS (SELECT source_file, max(landed_at) AS landed_at FROM landed_files GROUP BY source_file)
, arrived AS (
  SELECT r.line, CAST(e."at" AS DATE) AS day, min(timezone('UTC', landed_at)) AS arrived_at
  FROM envelopes e JOIN event_lines r USING (source_file, line_no) JOIN landed USING (source_file)
  WHERE e."on" IN ('vehicle', 'operating_period') AND e."at" IS NOT NULL GROUP BY ALL
)
SELECT day, count(*) AS n_events, quantile_disc(arrived_at, 0.9) AS ready_90_at,
       quantile_disc(arrived_at, 0.99) AS ready_99_at, max(arrived_at) AS ready_at
FROM arrived GROUP BY day
"""
