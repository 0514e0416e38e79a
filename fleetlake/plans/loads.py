"""Loading jobs: land raw lines, the daily job, backfills, resumes and incremental loads.

Lake layout under an output root:

* ``raw/`` raw lines, partitioned by the day of their file (``load_day=``);
* ``vehicle/``, ``operating_period/``, ``joined/`` partitioned by
  ``year=/month=/day=`` of the file day of the lines that produced them.

A day is loaded from the lines of files named for that day, never by the
times inside the events. Partitions are written with dynamic overwrite, so
loading a day again replaces exactly that day and leaves the others alone,
and a loaded day whose result is empty is cleared explicitly. Vehicle
events are matched against every period event in the lake (all loaded
days) plus the warehouse's stored history, so a period crossing midnight
keeps the next day's events and overlapping reloads give identical tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import file_day
from fleetlake.operators import envelopes as env
from fleetlake.operators import intervals
from fleetlake.schema import JOINED, JOINED_COLUMNS, PERIOD, PERIOD_COLUMNS, VEHICLE, VEHICLE_COLUMNS
from fleetlake.session import apply_defaults, path_exists, work_dir
from fleetlake.sinks.files import read_dataset, write_dataset
from fleetlake.sources.raw_files import read_day_files

DAY_PARTS = ("year", "month", "day")
GROUP_DAYS = 31  # days loaded together
CODEC = "zstd"  # of the lake's Parquet files
PERIODS_SENT = 1_000_000  # period events that every executor can hold
TABLES = ("vehicle", "operating_period", "joined")
RAW_SCHEMA = "source_file string, line_no bigint, line string, load_day date"


def _with_day_parts(df: DataFrame, day_col: str = "file_day") -> DataFrame:
    return (df.withColumn("year", F.year(day_col)).withColumn("month", F.month(day_col))
            .withColumn("day", F.dayofmonth(day_col)))


def partitioned_schema(schema) -> str:
    """DDL of a table's columns followed by its integer year, month and day partition columns."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return cols + ", `year` int, `month` int, `day` int"


TABLE_SCHEMAS = {"vehicle": VEHICLE, "operating_period": PERIOD, "joined": JOINED}


def read_lake_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A lake table with its declared column types and integer partition columns."""
    return read_dataset(spark, f"{out.rstrip('/')}/{table}",
                        schema=partitioned_schema(TABLE_SCHEMAS[table]))


# ---------------------------------------------------------------- raw zone

def land_raw(raw: DataFrame, target: str) -> None:
    """Store raw lines unchanged in the lake, partitioned by the day of their file.

    Only the days of the files in ``raw`` are written. Landing a file again replaces
    its rows instead of adding copies; what the other files of its day have
    landed before is written back beside it.
    """
    spark = raw.sparkSession
    lines = raw.select("source_file", "line_no", "line", file_day(F.col("source_file")).alias("load_day"))
    if path_exists(spark, target):
        files = lines.select("source_file", "load_day").distinct()
        days = [row.load_day for row in files.select("load_day").distinct().collect()]
        same_day = F.lit(False)
        for day in days:
            same_day = same_day | F.col("load_day").eqNullSafe(F.lit(day).cast("date"))
        others = read_landed(spark, target).where(same_day).join(files.select("source_file"), "source_file", "left_anti")
        lines = lines.unionByName(others)
    (lines.hint("rebalance", "load_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
     .partitionBy("load_day").parquet(target))


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed raw table: source_file, line_no, line, load_day."""
    return (spark.read.schema(RAW_SCHEMA).parquet(target)
            .select("source_file", "line_no", "line", "load_day"))


# ---------------------------------------------------------------- daily job

def daily_etl(spark: SparkSession, folder: str, day: dt.date | str, out: str) -> DataFrame:
    """Read one day's files, split them, join them and publish the three tables.

    Writes ``vehicle`` (Parquet), ``operating_period`` (CSV with a header)
    and ``joined`` (Parquet) under ``out``; each write fails if its folder
    exists. Only that day's files are read, so periods from other days'
    files are not seen. A day without a file is an error. Returns the joined
    table as written.
    """
    apply_defaults(spark)
    envelopes = env.parse_envelopes(read_day_files(spark, folder, day), keep=[])
    envelopes = envelopes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_dataset(env.vehicle_rows(envelopes), f"{out}/vehicle")
        write_dataset(env.period_rows(envelopes), f"{out}/operating_period", "csv", compression="none")
    finally:
        envelopes.unpersist()
    vehicles = read_dataset(spark, f"{out}/vehicle", schema=VEHICLE)
    periods = read_dataset(spark, f"{out}/operating_period", "csv", schema=PERIOD)
    write_dataset(intervals.join_interval(vehicles, periods), f"{out}/joined")
    return read_dataset(spark, f"{out}/joined", schema=JOINED)


# ---------------------------------------------------------------- backfill

@dataclasses.dataclass
class LoadReport:
    """Outcome of a multi-day load."""

    loaded: list[dt.date]
    skipped: list[dt.date]


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def select_days(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """Raw lines of files named for one of ``days``.

    The string range on source_file reaches the Parquet scan as a pushed
    filter; the exact day test follows.
    """
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    return (raw.where((F.col("source_file") >= lo.isoformat()) & (F.col("source_file") < hi.isoformat()))
            .withColumn("file_day", file_day(F.col("source_file")))
            .where(F.col("file_day").isin(days)))


def days_with_files(raw: DataFrame, days: list[dt.date]) -> set[dt.date]:
    """The days among ``days`` that have at least one file (one small aggregate)."""
    found = select_days(raw.select("source_file"), days).select("file_day").distinct().collect()
    return {r.file_day for r in found}


def _overwrite_days(df: DataFrame, path: str, by_day: bool = False) -> set[tuple[int, int, int]]:
    """Replace the day partitions ``df`` has rows for; returns those days.

    Rows are gathered by day first, unless they come ``by_day`` already, from files of one day each.

    The days are gathered while the rows are written (an observed metric,
    at most one entry per day), so no second pass over the data is needed.
    """
    seen = Observation(f"days-{uuid.uuid4().hex}")
    key = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
    observed = df.observe(seen, F.collect_set(key).alias("days"))
    ((observed if by_day else observed.hint("rebalance", *DAY_PARTS))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
     .partitionBy(*DAY_PARTS).parquet(path))
    try:
        keys = seen.get.get("days") or []
    except Py4JJavaError:
        # The optimizer removed the observed plan (its input was provably
        # empty), so no metric was produced; ask the rows directly.
        keys = [r[0] for r in df.select(key.alias("k")).distinct().collect()]
    return {(k // 10_000, k // 100 % 100, k % 100) for k in keys}


def _clear_empty_days(spark: SparkSession, path: str, schema, days: Iterable[dt.date],
                      present: set[tuple[int, int, int]]) -> None:
    """Replace the partition of each loaded day that produced no rows with an empty one.

    Dynamic overwrite only touches days that have rows, so a day whose new
    result is empty would otherwise keep its old rows.
    """
    empty = spark.createDataFrame([], schema)
    for d in days:
        if (d.year, d.month, d.day) not in present:
            empty.write.mode("overwrite").parquet(f"{path}/year={d.year}/month={d.month}/day={d.day}")


def on_days(days: Iterable[dt.date]) -> Column:
    """Whether a lake row is in the partition of one of ``days``."""
    return F.struct(*DAY_PARTS).isin([F.struct(F.lit(d.year), F.lit(d.month), F.lit(d.day)) for d in days])


def days_matched(spark: SparkSession, out: str, periods: DataFrame) -> set[dt.date]:
    """The lake's file days with vehicle rows in one of ``periods``: one small row per day reaches the driver."""
    vehicles = read_lake_table(spark, out, "vehicle").select(*VEHICLE_COLUMNS, *DAY_PARTS)
    matched = intervals.join_interval(vehicles, periods, extra=list(DAY_PARTS))
    return {dt.date(r.year, r.month, r.day) for r in matched.select(*DAY_PARTS).distinct().collect()}


def _stored_envelopes(raw: DataFrame, purpose: str) -> DataFrame:
    """The envelopes of ``raw`` with their ``file_day``, from a table in the shared work folder.

    Lines that are no envelope are left out on reading: a filter before
    the write would be moved below the parse and parse every line twice.
    """
    path = work_dir(raw.sparkSession, purpose)
    env.classify_lines(raw, ["file_day"]).write.parquet(path, compression=CODEC)
    return raw.sparkSession.read.parquet(path).where("_is_object").drop("_is_object")


def load_days(spark: SparkSession, raw: DataFrame, days: Iterable[dt.date], out: str,
              history: DataFrame | None = None) -> LoadReport:
    """Load the given file days into the date-partitioned lake tables under ``out``.

    Days without files are skipped and reported. For the others, vehicle and
    period rows are written first; the joined table is then computed from
    what the lake holds (the vehicle rows of the loaded days against every
    period row in the lake, plus ``history``), so the join reads compact
    Parquet rather than parsing JSON again. Up to :data:`PERIODS_SENT` period
    events go to every executor, so that the pairs are written where the
    vehicle rows are read, without a shuffle. Repeating a load, or loading
    overlapping ranges, leaves the same tables.

    Long ranges are loaded in groups of days. A group's lines are parsed once,
    into a table in the shared work folder, so a lost executor costs no second parse.
    """
    apply_defaults(spark)
    days = sorted(set(days))
    if not days:
        return LoadReport([], [])
    present = days_with_files(raw, days)
    loaded = [d for d in days if d in present]
    skipped = [d for d in days if d not in present]
    if not loaded:
        return LoadReport(loaded, skipped)
    out = out.rstrip("/")
    groups = [loaded[i:i + GROUP_DAYS] for i in range(0, len(loaded), GROUP_DAYS)]
    for group in groups:
        envelopes = _stored_envelopes(select_days(raw, group), "parsed-days")
        for table, rows, schema in (
                ("vehicle", env.vehicle_rows(envelopes, ["file_day"]), VEHICLE),
                ("operating_period", env.period_rows(envelopes, ["file_day"]), PERIOD)):
            written = _overwrite_days(_with_day_parts(rows).drop("file_day"), f"{out}/{table}")
            _clear_empty_days(spark, f"{out}/{table}", schema, group, written)

    periods = read_lake_table(spark, out, "operating_period").select(*PERIOD_COLUMNS)
    if history is not None:
        periods = periods.unionByName(history.select(*PERIOD_COLUMNS))
    sent = periods.count() <= PERIODS_SENT
    for group in groups:
        vehicles = read_lake_table(spark, out, "vehicle").where(on_days(group))
        joined = intervals.join_interval(vehicles.select(*VEHICLE_COLUMNS, *DAY_PARTS),
                                         F.broadcast(periods) if sent else periods, extra=list(DAY_PARTS))
        written = _overwrite_days(joined, f"{out}/joined", by_day=sent)
        _clear_empty_days(spark, f"{out}/joined", JOINED, group, written)
    return LoadReport(loaded, skipped)


def due_tables(spark: SparkSession, raw: DataFrame, days: Iterable[dt.date],
               history: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rows that loading ``days`` into an empty lake would leave in each table, without touching any lake.

    The lines are parsed once, into a table in the shared work folder.
    """
    envelopes = _stored_envelopes(select_days(raw, sorted(set(days))), "due-days")
    vehicles, periods = (_with_day_parts(rows).drop("file_day") for rows in (
        env.vehicle_rows(envelopes, ["file_day"]), env.period_rows(envelopes, ["file_day"])))
    known = periods.select(*PERIOD_COLUMNS)
    if history is not None:
        known = known.unionByName(history.select(*PERIOD_COLUMNS))
    return {"vehicle": vehicles, "operating_period": periods,
            "joined": intervals.join_interval(vehicles, known, extra=list(DAY_PARTS))}


def backfill(spark: SparkSession, raw: DataFrame, first: dt.date, last: dt.date, out: str,
             history: DataFrame | None = None) -> LoadReport:
    """Load every file day from ``first`` to ``last`` (see :func:`load_days`)."""
    return load_days(spark, raw, days_between(first, last), out, history)


def joined_with_days(spark: SparkSession, out: str) -> DataFrame:
    """The lake's joined table: the joined columns plus integer year, month, day."""
    return read_lake_table(spark, out, "joined").select(*JOINED_COLUMNS, *DAY_PARTS)
