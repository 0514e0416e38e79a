"""Warehouse and loading queries over a lake root.

Each query builds what it needs in a fresh folder of the shared work area
and a database of its own, then returns rows read back through the
catalog or from the written folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import envelopes as env
from fleetlake.plans import feed, loads, upkeep
from fleetlake.plans.quality import FEED_FIRST_DAY, FEED_LAST_DAY
from fleetlake.schema import PERIOD_COLUMNS, VEHICLE, VEHICLE_COLUMNS
from fleetlake.session import apply_defaults, work_dir
from fleetlake.sources import lake
from fleetlake.warehouse import catalog

_BACKFILLS: dict[tuple, str] = {}


def _database(spark: SparkSession, purpose: str) -> str:
    name = f"fleetlake_{purpose}_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, work_dir(spark, f"db-{purpose}"))
    return name


def _history(spark: SparkSession, root: str) -> DataFrame:
    return lake.stored_periods(spark, root).select(*PERIOD_COLUMNS)


def backfilled_lake(spark: SparkSession, root: str, first: dt.date = FEED_FIRST_DAY,
                    last: dt.date = FEED_LAST_DAY, shared: bool = True) -> str:
    """Folder holding the backfill of ``first``..``last``; reused while its inputs stay the same when ``shared``."""
    key = (first, last, *lake.snapshot(spark, root, "event_lines", "stored_periods")) if shared else ()
    if key in _BACKFILLS:
        return _BACKFILLS[key]
    apply_defaults(spark)
    out = work_dir(spark, "lake")
    loads.backfill(spark, lake.event_lines(spark, root), first, last, out, _history(spark, root))
    if shared:
        _BACKFILLS[key] = out
    return out


def land_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line stored unchanged in the lake with the day of its file."""
    apply_defaults(spark)
    target = work_dir(spark, "raw")
    loads.land_raw(lake.event_lines(spark, root), target)
    return loads.read_landed(spark, target)


def backfill_days(spark: SparkSession, root: str, first: dt.date = FEED_FIRST_DAY,
                  last: dt.date = FEED_LAST_DAY) -> DataFrame:
    """Load a range of days into date-partitioned tables; returns the joined table with year, month, day."""
    out = backfilled_lake(spark, root, first, last, shared=False)
    return loads.joined_with_days(spark, out)


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    """One SQL statement, trailing semicolons included, over the registered vehicle table."""
    feed.vehicles(spark, root).createOrReplaceTempView("vehicle")
    return catalog.run_sql(spark, "SELECT organization_id, count(*) AS n_events, count(lat) AS n_with_lat "
                                  "FROM vehicle GROUP BY organization_id;;")


PERIOD_CREATED_SELECT = ("SELECT organization_id, op_id, start, finish FROM operating_period "
                         "WHERE event = 'create'")


def table_ctas(spark: SparkSession, root: str, partitioned: bool = False) -> DataFrame:
    """A query's result stored as an external gzip Parquet table at a new location."""
    feed.periods(spark, root).createOrReplaceTempView("operating_period")
    db = _database(spark, "ctas")
    return catalog.ctas(spark, f"{db}.period_created", PERIOD_CREATED_SELECT, work_dir(spark, "ctas"),
                        partition_columns=["organization_id"] if partitioned else None)


def table_ctas_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The stored query partitioned by organization_id (which becomes the last column)."""
    return table_ctas(spark, root, partitioned=True)


def _declared(spark: SparkSession, out: str, table: str, db: str, repair: bool = True) -> str:
    name = f"{db}.{table}"
    catalog.declare_partitioned_table(spark, name, loads.partitioned_schema(loads.TABLE_SCHEMAS[table]),
                                      loads.DAY_PARTS, f"{out}/{table}")
    if repair:
        catalog.repair_table(spark, name)
    return name


def table_repair(spark: SparkSession, root: str) -> DataFrame:
    """Partition folders of the vehicle table registered by repair; rows per registered partition."""
    out = backfilled_lake(spark, root)
    db = _database(spark, "repair")
    name = _declared(spark, out, "vehicle", db, repair=False)
    before = spark.table(name).count()
    if before:
        raise RuntimeError(f"{name} returned {before} rows before its partitions were registered")
    catalog.repair_table(spark, name)
    catalog.repair_table(spark, name)
    return spark.table(name).groupBy(*loads.DAY_PARTS).agg(F.count(F.lit(1)).alias("n_rows"))


def publish(spark: SparkSession, out: str, db: str) -> dict[str, str]:
    """Declare the three lake tables, register their partitions and create partition_date views."""
    views = {}
    for table in loads.TABLES:
        name = _declared(spark, out, table, db)
        views[table] = f"{db}.{table}_v"
        catalog.create_partition_date_view(spark, name, views[table])
    return views


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The backfilled lake made SQL-queryable; rows per table and partition_date through the views."""
    out = backfilled_lake(spark, root)
    views = publish(spark, out, _database(spark, "wh"))
    counts = [spark.table(view).groupBy("partition_date").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(table).alias("table_name"), "partition_date", "n_rows")
              for table, view in views.items()]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def view_partition_date(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 5)) -> DataFrame:
    """The joined table's partition_date view, queried for one day (only its partition is read)."""
    out = backfilled_lake(spark, root)
    db = _database(spark, "view")
    name = _declared(spark, out, "joined", db)
    catalog.create_partition_date_view(spark, name, f"{db}.joined_v")
    view = catalog.create_partition_date_view(spark, name, f"{db}.joined_v")
    return view.where(F.col("partition_date") == F.lit(day))


def table_drop(spark: SparkSession, root: str) -> DataFrame:
    """A declared and repaired table dropped twice; its folder keeps every row."""
    out = backfilled_lake(spark, root)
    db = _database(spark, "drop")
    name = _declared(spark, out, "vehicle", db)
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    exists = catalog.table_exists(spark, name)
    n_rows = loads.read_lake_table(spark, out, "vehicle").count()
    return spark.createDataFrame([(exists, n_rows)], "table_exists boolean, n_rows_in_folder bigint")


def table_replace(spark: SparkSession, root: str, cleared: dt.date = dt.date(2024, 3, 5),
                  reloaded: dt.date = dt.date(2024, 3, 6)) -> DataFrame:
    """One day's partition cleared and another's rebuilt from its files; rows per day afterwards."""
    out = backfilled_lake(spark, root, shared=False)
    db = _database(spark, "replace")
    name = _declared(spark, out, "vehicle", db)
    def spec(d: dt.date) -> dict[str, int]:
        return {"year": d.year, "month": d.month, "day": d.day}

    catalog.replace_partition(spark, name, spec(cleared), spark.createDataFrame([], VEHICLE))
    # The range of file names reaches the scan, so other days' row groups are skipped.
    raw = lake.read_table(spark, root, "event_lines")
    again = env.vehicle_rows(env.parse_envelopes(loads.select_days(raw, [reloaded]))).select(*VEHICLE_COLUMNS)
    catalog.replace_partition(spark, name, spec(reloaded), again)
    return (spark.table(name)
            .groupBy(F.make_date("year", "month", "day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def full_lake(spark: SparkSession, root: str) -> str:
    """A lake of its own with the raw lines, the three loaded tables and a copy of the stored periods."""
    out = backfilled_lake(spark, root, shared=False)
    loads.land_raw(lake.event_lines(spark, root), f"{out}/raw")
    upkeep.lake_tables(out)["stored_periods"].replace(lake.stored_periods(spark, root).hint("rebalance", "load_day"))
    return out


def offboard_organization(spark: SparkSession, root: str, organization: str = "org-6a7be1b7") -> DataFrame:
    """A departed customer removed from every table of the lake; rows removed and left per table and day."""
    return upkeep.remove_organization(spark, full_lake(spark, root), organization)


_WINDOW = "TRY_CAST(substr({col}, 1, 10) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'"

LAND_RAW_SQL = """
SELECT source_file, line_no, line, TRY_CAST(substr(source_file, 1, 10) AS DATE) AS load_day FROM event_lines
"""

SQL_QUERY_SQL = feed.FEED_TABLES_SQL + """
SELECT organization_id, count(*) AS n_events, count(lat) AS n_with_lat FROM vehicle GROUP BY organization_id
"""

TABLE_CTAS_SQL = feed.FEED_TABLES_SQL + """
SELECT organization_id, op_id, start, finish FROM operating_period WHERE event = 'create'
"""

TABLE_CTAS_PARTITIONED_SQL = feed.FEED_TABLES_SQL + """
SELECT op_id, start, finish, organization_id FROM operating_period WHERE event = 'create'
"""

BACKFILLED_SQL = feed.FEED_TABLES_SQL + f"""
, wv AS (SELECT *, TRY_CAST(substr(source_file, 1, 10) AS DATE) AS fd FROM vehicle
         WHERE {_WINDOW.format(col='source_file')})
, wp AS (
  SELECT organization_id, op_id, event, "at", start, finish FROM operating_period
  WHERE {_WINDOW.format(col='source_file')}
  UNION ALL
  SELECT organization_id, op_id, event, timezone('UTC', "at"), timezone('UTC', start), timezone('UTC', finish)
  FROM stored_periods
), bf AS (
  SELECT v.organization_id, v.vehicle_id, v.event AS vehicle_event, v.vehicle_at, v.location_at, v.lat, v.lng,
         p.op_id, p.event AS op_event, p."at", p.start, p.finish,
         CAST(year(v.fd) AS INTEGER) AS year, CAST(month(v.fd) AS INTEGER) AS month, CAST(day(v.fd) AS INTEGER) AS day
  FROM wv v JOIN wp p
    ON v.organization_id = p.organization_id AND p.start <= v.vehicle_at AND v.vehicle_at <= p.finish
)
"""

BACKFILL_DAYS_SQL = BACKFILLED_SQL + "SELECT * FROM bf"

VIEW_PARTITION_DATE_SQL = BACKFILLED_SQL + """
SELECT *, make_date(year, month, day) AS partition_date FROM bf WHERE year = 2024 AND month = 3 AND day = 5
"""

TABLE_REPAIR_SQL = feed.FEED_TABLES_SQL + f"""
SELECT CAST(year(fd) AS INTEGER) AS year, CAST(month(fd) AS INTEGER) AS month, CAST(day(fd) AS INTEGER) AS day,
       count(*) AS n_rows
FROM (SELECT TRY_CAST(substr(source_file, 1, 10) AS DATE) AS fd FROM vehicle
      WHERE {_WINDOW.format(col='source_file')}) GROUP BY ALL
"""

TABLE_DROP_SQL = feed.FEED_TABLES_SQL + f"""
SELECT false AS table_exists, count(*) AS n_rows_in_folder FROM vehicle WHERE {_WINDOW.format(col='source_file')}
"""

TABLE_REPLACE_SQL = feed.FEED_TABLES_SQL + f"""
SELECT TRY_CAST(substr(source_file, 1, 10) AS DATE) AS day, count(*) AS n_rows FROM vehicle
WHERE {_WINDOW.format(col='source_file')} AND TRY_CAST(substr(source_file, 1, 10) AS DATE) <> DATE '2024-03-05'
GROUP BY 1
"""

PUBLISH_WAREHOUSE_SQL = BACKFILLED_SQL + f"""
SELECT 'vehicle' AS table_name, TRY_CAST(substr(source_file, 1, 10) AS DATE) AS partition_date, count(*) AS n_rows
FROM vehicle WHERE {_WINDOW.format(col='source_file')} GROUP BY 1, 2
UNION ALL
SELECT 'operating_period', TRY_CAST(substr(source_file, 1, 10) AS DATE), count(*)
FROM operating_period WHERE {_WINDOW.format(col='source_file')} GROUP BY 1, 2
UNION ALL
SELECT 'joined', make_date(year, month, day), count(*) FROM bf GROUP BY 1, 2
"""

OFFBOARD_ORGANIZATION_SQL = BACKFILLED_SQL + f"""
, marked AS (
  SELECT 'raw' AS table_name, TRY_CAST(substr(source_file, 1, 10) AS DATE) AS day,
         CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
              THEN coalesce(lower(line::JSON->>'$.organization_id') = 'org-6a7be1b7', false)
              ELSE contains(lower(line), 'org-6a7be1b7') END AS goes
  FROM event_lines
  UNION ALL SELECT 'vehicle', fd, coalesce(lower(organization_id) = 'org-6a7be1b7', false) FROM wv
  UNION ALL SELECT 'operating_period', TRY_CAST(substr(source_file, 1, 10) AS DATE),
                   coalesce(lower(organization_id) = 'org-6a7be1b7', false)
            FROM operating_period WHERE {_WINDOW.format(col='source_file')}
  UNION ALL SELECT 'joined', make_date(year, month, day), coalesce(lower(organization_id) = 'org-6a7be1b7', false) FROM bf
  UNION ALL SELECT 'stored_periods', load_day, coalesce(lower(organization_id) = 'org-6a7be1b7', false) FROM stored_periods
)
SELECT table_name, day, count(*) FILTER (WHERE goes) AS n_removed, count(*) FILTER (WHERE NOT goes) AS n_left
FROM marked GROUP BY 1, 2
"""
