"""Distance analytics: legs, per-vehicle and per-period distance, daily distance, outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators import distance as dist
from fleetlake.operators import envelopes as env
from fleetlake.operators import intervals, tracks
from fleetlake.plans import feed
from fleetlake.plans.periods import MERGED_PERIODS_SQL, live
from fleetlake.session import work_dir
from fleetlake.sinks.geojson import read_geojson, write_geojson
from fleetlake.sources import lake

CHECKPOINT = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)


def distance_legs(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle leg from each in-period position to its predecessor in the same period."""
    return dist.period_legs(feed.joined(spark, root))


def distance_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Distance each vehicle covered within each operating period."""
    return dist.vehicle_period_distance(feed.joined(spark, root))


def avg_distance_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Average distance travelled by the vehicles of each operating period.

    A vehicle with one position counts as 0 m; periods and vehicles without
    positions are left out; all events of one op_id form one period.
    """
    return dist.period_average_distance(distance_per_vehicle(spark, root))


def avg_distance_per_period_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Average distance per period, matching vehicle events against the stored history too.

    The flagship sees only the feed's own period events; here the periods of
    the warehouse's stored history join in as well, so a period that began
    before the feed window counts the positions reported inside the window.
    """
    joined = feed.join_interval_cross_day(spark, root)
    return dist.period_average_distance(dist.vehicle_period_distance(joined))


def restated_averages(spark: SparkSession, root: str, checkpoint: dt.datetime = CHECKPOINT) -> DataFrame:
    """Average distances per period that have changed since ``checkpoint`` because more files arrived.

    The figures before come from the files whose latest upload landed by then,
    and from those without an upload on record. Only organizations with lines in
    a later file can have changed, so only theirs are computed.
    """
    envelopes = feed.parse_envelopes(spark, root)
    later = (lake.latest_landings(lake.landed_files(spark, root))
             .where(F.col("landed_at") > F.lit(checkpoint)).select("source_file"))
    touched = (envelopes.join(later, "source_file", "left_semi").where(F.col("organization_id").isNotNull())
               .select("organization_id").distinct())
    now = envelopes.join(touched, "organization_id", "left_semi")

    def averages(lines: DataFrame) -> DataFrame:
        joined = intervals.join_interval(env.vehicle_rows(lines), env.period_rows(lines))
        return dist.period_average_distance(dist.vehicle_period_distance(joined))

    return dist.changed_averages(averages(now.join(later, "source_file", "left_anti")), averages(now))


def export_vehicle_tracks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The path each vehicle drove in each operating period, exported as GeoJSON lines and read back.

    ``target`` is a new folder (in the shared work area by default) that gets
    newline-delimited GeoJSON: one line feature per track, with its ids as properties.
    """
    target = target or work_dir(spark, "tracks")
    write_geojson(tracks.vehicle_tracks(feed.joined(spark, root)), target, tracks.TRACK_KEYS)
    return read_geojson(spark, target, tracks.TRACK_KEYS).select(
        *tracks.TRACK_KEYS, F.size("coordinates").cast("long").alias("n_points"), "coordinates")


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance each vehicle travelled per UTC day, in or out of operating periods."""
    return dist.daily_vehicle_distance(feed.vehicles(spark, root))


def distance_outside_periods(spark: SparkSession, root: str) -> DataFrame:
    """How far each vehicle drives while its organization runs no operating period, beside the distance during periods."""
    return dist.distance_by_coverage(feed.vehicles(spark, root), live(spark, root))


def top_vehicles_by_distance(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` vehicles of each organization that travelled farthest over the whole feed.

    Ties on distance go to the smaller vehicle_id. The ranking window is
    partitioned by organization but sees one row per vehicle.
    """
    totals = (vehicle_daily_distance(spark, root)
              .groupBy("organization_id", "vehicle_id")
              .agg(F.sum("distance_mm").cast("bigint").alias("total_mm")))
    w = Window.partitionBy("organization_id").orderBy(F.col("total_mm").desc(), F.col("vehicle_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("organization_id", "rank", "vehicle_id", "total_mm"))


def gps_jump_outliers(spark: SparkSession, root: str, max_kmh: float = 200.0) -> DataFrame:
    """Consecutive positions of a vehicle implying a speed above ``max_kmh``."""
    return dist.speed_outliers(feed.vehicles(spark, root), max_kmh)


def approx_leg_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of in-period leg length per organization.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    combined map-side; relative rank error is about 1 / accuracy.
    """
    legs = distance_legs(spark, root)
    q = F.percentile_approx("leg_mm", [0.5, 0.9, 0.99], accuracy)
    return (legs.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("n_legs"), q.alias("_q"))
            .select("organization_id", "n_legs",
                    F.col("_q")[0].cast("bigint").alias("p50_mm"),
                    F.col("_q")[1].cast("bigint").alias("p90_mm"),
                    F.col("_q")[2].cast("bigint").alias("p99_mm")))


def org_daily_avg_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per organization and start day, the mean of the per-period average distance.

    A period's start day is the UTC date of the earliest non-null start among
    its feed events; periods without one are left out.
    """
    avg = avg_distance_per_period(spark, root)
    starts = (feed.periods(spark, root).where(F.col("start").isNotNull())
              .groupBy("organization_id", "op_id")
              .agg(F.to_date(F.min("start")).alias("start_day")))
    return (avg.join(starts, ["organization_id", "op_id"])
            .groupBy("organization_id", "start_day")
            .agg(F.count(F.lit(1)).alias("n_periods"),
                 F.avg("avg_distance_m").alias("mean_avg_distance_m"),
                 F.sum("total_distance_mm").cast("bigint").alias("total_distance_mm")))


DISTANCE_LEGS_SQL = feed.FEED_TABLES_SQL + """
SELECT organization_id, op_id, vehicle_id, location_at, vehicle_at, lat, lng, prev_lat, prev_lng, leg_mm
FROM legs WHERE leg_mm IS NOT NULL
"""

DISTANCE_PER_VEHICLE_SQL = feed.FEED_TABLES_SQL + """
SELECT organization_id, op_id, vehicle_id, n_positions, distance_mm FROM per_vehicle
"""

AVG_DISTANCE_PER_PERIOD_SQL = feed.FEED_TABLES_SQL + """
SELECT organization_id, op_id, n_vehicles, total_distance_mm, avg_distance_m FROM per_period
"""

AVG_DISTANCE_PER_PERIOD_WITH_HISTORY_SQL = feed.FEED_TABLES_SQL.replace(
    "FROM vehicle v JOIN operating_period p",
    """FROM vehicle v JOIN (
      SELECT organization_id, op_id, event, "at", start, finish, source_file FROM operating_period
      UNION ALL
      SELECT organization_id, op_id, event, timezone('UTC', "at"), timezone('UTC', start),
             timezone('UTC', finish), NULL FROM stored_periods) p""") + """
SELECT organization_id, op_id, n_vehicles, total_distance_mm, avg_distance_m FROM per_period
"""

# The figures of the whole feed, and those of the files known at the checkpoint.
RESTATED_AVERAGES_SQL = f"""
WITH later AS (
  SELECT source_file FROM landed_files GROUP BY 1 HAVING max(landed_at) > TIMESTAMPTZ '2024-03-20 00:00:00+00'
), now AS ({AVG_DISTANCE_PER_PERIOD_SQL}), before AS (
  {AVG_DISTANCE_PER_PERIOD_SQL.replace("  FROM event_lines", "  FROM event_lines ANTI JOIN later USING (source_file)")}
)
SELECT organization_id, op_id, b.n_vehicles AS n_vehicles_before, n.n_vehicles AS n_vehicles_now,
       b.total_distance_mm AS total_distance_mm_before, n.total_distance_mm AS total_distance_mm_now,
       b.avg_distance_m AS avg_distance_m_before, n.avg_distance_m AS avg_distance_m_now
FROM before b JOIN now n USING (organization_id, op_id)
WHERE b.n_vehicles <> n.n_vehicles OR b.total_distance_mm <> n.total_distance_mm
"""

EXPORT_VEHICLE_TRACKS_SQL = feed.FEED_TABLES_SQL + """
, points AS (
  SELECT *, row_number() OVER w AS place, lag(lat) OVER w AS lat_before, lag(lng) OVER w AS lng_before
  FROM positions WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY organization_id, op_id, vehicle_id
               ORDER BY location_at NULLS FIRST, vehicle_at NULLS FIRST, lat, lng)
)
SELECT organization_id, op_id, vehicle_id, count(*) AS n_points, list([lng, lat] ORDER BY place) AS coordinates
FROM points WHERE lat_before IS NULL OR lat <> lat_before OR lng <> lng_before
GROUP BY ALL HAVING count(*) > 1
"""

# Every leg against the merged stretches that meet it.
DISTANCE_OUTSIDE_PERIODS_SQL = MERGED_PERIODS_SQL + """
, valid AS (SELECT organization_id, start, finish FROM merged WHERE start <= finish)
, reached AS (
  SELECT *, max(finish) OVER (PARTITION BY organization_id ORDER BY start, finish ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM valid
), numbered AS (
  SELECT *, count(*) FILTER (WHERE reach IS NULL OR start > reach)
            OVER (PARTITION BY organization_id ORDER BY start, finish ROWS UNBOUNDED PRECEDING) AS stretch FROM reached
), stretches AS (SELECT organization_id, stretch, min(start) AS s, max(finish) AS e FROM numbered GROUP BY ALL)
, reports AS (
  SELECT organization_id, vehicle_id, CAST(vehicle_at AS DATE) AS day, vehicle_at, lat, lng,
         lag(vehicle_at) OVER w AS prev_at, lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng, row_number() OVER w AS place
  FROM vehicle WHERE organization_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_at IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  WINDOW w AS (PARTITION BY organization_id, vehicle_id, CAST(vehicle_at AS DATE)
               ORDER BY location_at NULLS FIRST, vehicle_at, lat, lng)
), daily_legs AS (
  SELECT organization_id, vehicle_id, day, place, least(vehicle_at, prev_at) AS a, greatest(vehicle_at, prev_at) AS b,
         CASE WHEN prev_lat IS NOT NULL THEN CAST(round(12742017.6 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - prev_lat) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lng - prev_lng) / 2), 2)))) * 1000) AS BIGINT) END AS mm
  FROM reports
), met AS (
  SELECT l.organization_id, vehicle_id, day, place, mm, count(s) AS n, coalesce(bool_or(s <= a AND b <= e), false) AS inside
  FROM daily_legs l LEFT JOIN stretches t ON l.organization_id = t.organization_id AND t.s <= l.b AND t.e >= l.a GROUP BY ALL
)
SELECT organization_id, vehicle_id, day, CAST(coalesce(sum(mm) FILTER (WHERE inside), 0) AS BIGINT) AS inside_mm,
       CAST(coalesce(sum(mm) FILTER (WHERE n = 0), 0) AS BIGINT) AS outside_mm,
       CAST(coalesce(sum(mm) FILTER (WHERE n > 0 AND NOT inside), 0) AS BIGINT) AS partly_mm
FROM met GROUP BY ALL
"""
