"""The published tables of the whole feed: envelopes, vehicle, operating_period, joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import envelopes as env
from fleetlake.operators import intervals
from fleetlake.session import apply_defaults, work_dir
from fleetlake.sources import lake


# Parsed tables written once per session and input snapshot, keyed by the
# content of the raw table.
_MATERIALIZED: dict[tuple, str] = {}


def materialized(spark: SparkSession, key: tuple, build, purpose: str) -> DataFrame:
    """Read the Parquet copy of ``build()`` for ``key``, writing it on first use.

    ``key`` names what the copy is and the :func:`~fleetlake.sources.lake.snapshot`
    it is made from, so a changed input gets a new copy.

    The copy lives in the shared work folder, so it survives lost executors
    and cuts the lineage back to the JSON parse; later queries read compact
    columns instead of parsing every line again.
    """
    path = _MATERIALIZED.get(key)
    if path is None:
        path = work_dir(spark, purpose)
        build().write.parquet(path)
        _MATERIALIZED[key] = path
    return spark.read.parquet(path)


def _snapshot(spark: SparkSession, root: str) -> tuple:
    return lake.snapshot(spark, root, "event_lines")


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    apply_defaults(spark)
    return materialized(spark, ("envelopes",) + _snapshot(spark, root),
                        lambda: env.parse_envelopes(lake.event_lines(spark, root)), "envelopes")


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is a single JSON object, typed under the declared envelope schema.

    Keyed by (source_file, line_no); malformed lines give no row.
    """
    return _envelopes(spark, root)


def vehicles(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """The vehicle table of the whole feed (one row per vehicle line, repeats kept)."""
    return env.vehicle_rows(_envelopes(spark, root), extra)


def periods(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """The operating_period table of the whole feed (one row per period line)."""
    return env.period_rows(_envelopes(spark, root), extra)


def filter_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes whose entity tag is exactly ``vehicle`` (any event), before flattening."""
    return _envelopes(spark, root).where(F.col("on") == "vehicle")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes whose entity tag is exactly ``operating_period`` (any event), before flattening."""
    return _envelopes(spark, root).where(F.col("on") == "operating_period")


def flatten_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The published vehicle table: seven flat columns per vehicle event."""
    return vehicles(spark, root)


def flatten_period(spark: SparkSession, root: str) -> DataFrame:
    """The published operating_period table: six flat columns per period event."""
    return periods(spark, root)


def joined(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """The published joined table: vehicle events paired with the periods containing them."""
    envelopes = _envelopes(spark, root)

    def build() -> DataFrame:
        return intervals.join_interval(env.vehicle_rows(envelopes), env.period_rows(envelopes), how)

    return materialized(spark, ("joined", how) + _snapshot(spark, root), build, f"joined-{how}")


def join_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle event with every period event of its organization whose interval holds it."""
    return joined(spark, root)


def join_interval_left(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`join_interval`, keeping vehicle events in no period once with null period columns."""
    return joined(spark, root, how="left")


def all_known_periods(spark: SparkSession, root: str) -> DataFrame:
    """Feed period events together with the warehouse's stored period history."""
    stored = lake.stored_periods(spark, root).select(
        "organization_id", "op_id", "event", "at", "start", "finish")
    return periods(spark, root).unionByName(stored)


def join_interval_cross_day(spark: SparkSession, root: str) -> DataFrame:
    """Feed vehicle events against every known period event, stored history included."""
    return intervals.join_interval(vehicles(spark, root), all_known_periods(spark, root))


def unmatched_vehicle_events(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle events that fall in no operating period of their organization."""
    envelopes = _envelopes(spark, root)
    return intervals.unmatched_vehicles(env.vehicle_rows(envelopes), env.period_rows(envelopes))


def quarantine_bad_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Raw lines that reach neither entity table, with reason not_object or unknown_entity.

    They are set aside in the folder ``target`` (a fresh one in the shared
    work area by default), and returned as read back from there.
    """
    apply_defaults(spark)
    target = target or work_dir(spark, "quarantine")
    env.quarantine(lake.event_lines(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def file_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct upload days of the raw files."""
    from fleetlake.functions.dates import file_day
    return (lake.event_lines(spark, root).select(file_day(F.col("source_file")).alias("file_day"))
            .distinct())


# The feed's tables stated in plain SQL (DuckDB dialect) over the raw
# ``event_lines`` table, as an independent statement of the same rules:
# single-object lines only, exact keys, ISO-8601 instants, exact entity
# tags, and the inclusive point-in-interval match. Queries below append
# their final SELECT to this common table expression.
FEED_TABLES_SQL = r"""
WITH objects AS (
  SELECT source_file, line_no, line::JSON AS j
  FROM event_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), texts AS (
  SELECT source_file, line_no,
         j->>'$.event' AS event, j->>'$.on' AS "on", j->>'$.organization_id' AS organization_id,
         j->>'$.data.id' AS data_id,
         TRY_CAST(j->>'$.data.location.lat' AS DOUBLE) AS lat,
         TRY_CAST(j->>'$.data.location.lng' AS DOUBLE) AS lng,
         j->>'$.at' AS at_t, j->>'$.data.location.at' AS loc_t,
         j->>'$.data.start' AS start_t, j->>'$.data.finish' AS finish_t
  FROM objects
), envelopes AS (
  SELECT source_file, line_no, event, "on", organization_id, data_id, lat, lng,
    CASE WHEN regexp_full_match(at_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(at_t AS TIMESTAMPTZ)) END AS "at",
    CASE WHEN regexp_full_match(loc_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(loc_t AS TIMESTAMPTZ)) END AS location_at,
    CASE WHEN regexp_full_match(start_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(start_t AS TIMESTAMPTZ)) END AS start,
    CASE WHEN regexp_full_match(finish_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(finish_t AS TIMESTAMPTZ)) END AS finish
  FROM texts
), vehicle AS (
  SELECT organization_id, data_id AS vehicle_id, event, "at" AS vehicle_at, location_at, lat, lng,
         source_file, line_no
  FROM envelopes WHERE "on" = 'vehicle'
), operating_period AS (
  SELECT organization_id, data_id AS op_id, event, "at", start, finish, source_file, line_no
  FROM envelopes WHERE "on" = 'operating_period'
), joined AS (
  SELECT v.organization_id, v.vehicle_id, v.event AS vehicle_event, v.vehicle_at, v.location_at,
         v.lat, v.lng, p.op_id, p.event AS op_event, p."at", p.start, p.finish,
         v.source_file AS v_file, p.source_file AS p_file
  FROM vehicle v JOIN operating_period p
    ON v.organization_id = p.organization_id AND p.start <= v.vehicle_at AND v.vehicle_at <= p.finish
), positions AS (
  SELECT organization_id, op_id, vehicle_id, location_at, vehicle_at, lat, lng
  FROM joined WHERE lat IS NOT NULL AND lng IS NOT NULL AND op_id IS NOT NULL AND vehicle_id IS NOT NULL
), lagged AS (
  SELECT *,
    lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng
  FROM positions
  WINDOW w AS (PARTITION BY organization_id, op_id, vehicle_id
               ORDER BY location_at NULLS FIRST, vehicle_at NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST)
), legs AS (
  SELECT *,
    CASE WHEN prev_lat IS NOT NULL THEN CAST(round(12742017.6 * asin(sqrt(least(1.0,
      pow(sin(radians(lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lng - prev_lng) / 2), 2)))) * 1000) AS BIGINT)
    END AS leg_mm
  FROM lagged
), per_vehicle AS (
  SELECT organization_id, op_id, vehicle_id, count(*) AS n_positions,
         CAST(coalesce(sum(leg_mm), 0) AS BIGINT) AS distance_mm
  FROM legs GROUP BY ALL
), per_period AS (
  SELECT organization_id, op_id, count(*) AS n_vehicles, CAST(sum(distance_mm) AS BIGINT) AS total_distance_mm,
         CAST(sum(distance_mm) AS DOUBLE) / count(*) / 1000.0 AS avg_distance_m
  FROM per_vehicle GROUP BY ALL
)
"""

PARSE_ENVELOPES_SQL = FEED_TABLES_SQL + """
SELECT source_file, line_no, event, "on", organization_id, data_id, lat, lng, "at", location_at, start, finish
FROM envelopes
"""

FILTER_VEHICLE_SQL = FEED_TABLES_SQL + """
SELECT source_file, line_no, event, "on", organization_id, data_id, lat, lng, "at", location_at, start, finish
FROM envelopes WHERE "on" = 'vehicle'
"""

FILTER_PERIOD_SQL = FEED_TABLES_SQL + """
SELECT source_file, line_no, event, "on", organization_id, data_id, lat, lng, "at", location_at, start, finish
FROM envelopes WHERE "on" = 'operating_period'
"""

FLATTEN_VEHICLE_SQL = FEED_TABLES_SQL + """
SELECT organization_id, vehicle_id, event, vehicle_at, location_at, lat, lng FROM vehicle
"""

FLATTEN_PERIOD_SQL = FEED_TABLES_SQL + """
SELECT organization_id, op_id, event, "at", start, finish FROM operating_period
"""

JOIN_INTERVAL_SQL = FEED_TABLES_SQL + """
SELECT organization_id, vehicle_id, vehicle_event, vehicle_at, location_at, lat, lng,
       op_id, op_event, "at", start, finish
FROM joined
"""

JOIN_INTERVAL_LEFT_SQL = FEED_TABLES_SQL + """
SELECT v.organization_id, v.vehicle_id, v.event AS vehicle_event, v.vehicle_at, v.location_at, v.lat, v.lng,
       p.op_id, p.event AS op_event, p."at", p.start, p.finish
FROM vehicle v LEFT JOIN operating_period p
  ON v.organization_id = p.organization_id AND p.start <= v.vehicle_at AND v.vehicle_at <= p.finish
"""

JOIN_INTERVAL_CROSS_DAY_SQL = FEED_TABLES_SQL + """
, known AS (
  SELECT organization_id, op_id, event, "at", start, finish FROM operating_period
  UNION ALL
  SELECT organization_id, op_id, event, timezone('UTC', "at"), timezone('UTC', start), timezone('UTC', finish)
  FROM stored_periods
)
SELECT v.organization_id, v.vehicle_id, v.event AS vehicle_event, v.vehicle_at, v.location_at, v.lat, v.lng,
       p.op_id, p.event AS op_event, p."at", p.start, p.finish
FROM vehicle v JOIN known p
  ON v.organization_id = p.organization_id AND p.start <= v.vehicle_at AND v.vehicle_at <= p.finish
"""

UNMATCHED_VEHICLE_EVENTS_SQL = FEED_TABLES_SQL + """
SELECT v.organization_id, v.vehicle_id, v.event, v.vehicle_at, v.location_at, v.lat, v.lng
FROM vehicle v
WHERE NOT EXISTS (
  SELECT 1 FROM operating_period p
  WHERE p.organization_id = v.organization_id AND p.start <= v.vehicle_at AND v.vehicle_at <= p.finish)
"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH classified AS (
  SELECT source_file, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM event_lines
), tagged AS (
  SELECT *, CASE WHEN is_object THEN line::JSON->>'$.on' END AS tag FROM classified
)
SELECT source_file, line_no, line,
       CASE WHEN NOT is_object THEN 'not_object' ELSE 'unknown_entity' END AS reason
FROM tagged
WHERE NOT is_object OR tag IS NULL OR tag NOT IN ('vehicle', 'operating_period')
"""
