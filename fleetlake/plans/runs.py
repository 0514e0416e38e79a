"""Operational loads: resuming after a stop, and loading files that landed since a checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import file_day
from fleetlake.operators import envelopes as env
from fleetlake.plans import loads
from fleetlake.plans.feed import FEED_TABLES_SQL
from fleetlake.plans.quality import FEED_FIRST_DAY, FEED_LAST_DAY
from fleetlake.schema import PERIOD_COLUMNS
from fleetlake.session import apply_defaults, path_exists, work_dir
from fleetlake.sources import lake

RUN_LOG_SCHEMA = ("run_id bigint, day date, started_at timestamp, finished_at timestamp, "
                  "status string, message string")
CHECKPOINT_SCHEMA = "landed_at timestamp"


# ---------------------------------------------------------------- resume

def done_days(run_log: DataFrame) -> set[dt.date]:
    """Days with a succeeded run; failed and still-running (stopped) runs do not count."""
    return {r.day for r in run_log.where(F.col("status") == "succeeded").select("day").distinct().collect()}


def resume(spark: SparkSession, raw: DataFrame, run_log_path: str, out: str,
           first: dt.date, last: dt.date, history: DataFrame | None = None) -> DataFrame:
    """Load every day of ``first``..``last`` without a succeeded run, and record the attempts.

    The run log at ``run_log_path`` gets one run per attempted day:
    ``succeeded`` for a loaded day, ``failed`` with message ``no input`` for
    a day without files. If the load raises, all attempted days are recorded
    as ``failed`` with the error's message. Done days' partitions are not touched. Returns one
    row per window day: day, status (already_loaded, loaded or no_input) and
    n_vehicle_rows for loaded days.
    """
    apply_defaults(spark)
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_path)
    done = done_days(log)
    window = loads.days_between(first, last)
    pending = [d for d in window if d not in done]
    started = dt.datetime.now(dt.timezone.utc)
    next_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    try:
        report = loads.load_days(spark, raw, pending, out, history)
    except Exception as error:
        ended = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(next_id + i, d, started, ended, "failed", str(error)[:1000])
                               for i, d in enumerate(pending)], RUN_LOG_SCHEMA) \
            .write.mode("append").parquet(run_log_path)
        raise
    finished = dt.datetime.now(dt.timezone.utc)
    runs = []
    for i, d in enumerate(pending):
        ok = d in report.loaded
        runs.append((next_id + i, d, started, finished, "succeeded" if ok else "failed",
                     None if ok else "no input"))
    if runs:
        spark.createDataFrame(runs, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log_path)
    statuses = spark.createDataFrame(
        [(d, "already_loaded" if d in done else ("loaded" if d in report.loaded else "no_input"))
         for d in window], "day date, status string")
    counts = (loads.read_lake_table(spark, out, "vehicle")
              .groupBy(F.make_date("year", "month", "day").alias("day"))
              .agg(F.count(F.lit(1)).alias("_n"))) if report.loaded else None
    if counts is None:
        return statuses.withColumn("n_vehicle_rows", F.lit(None).cast("bigint"))
    return (statuses.join(counts, "day", "left")
            .select("day", "status",
                    F.when(F.col("status") == "loaded", F.coalesce("_n", F.lit(0)))
                    .cast("bigint").alias("n_vehicle_rows")))


def resume_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Restart after a stop: load each window day without a succeeded run, and report every day."""
    apply_defaults(spark)
    run_log = work_dir(spark, "run-log")
    lake.load_runs(spark, root).select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]) \
        .write.parquet(run_log)
    history = lake.stored_periods(spark, root).select(*PERIOD_COLUMNS)
    raw, out = lake.event_lines(spark, root), work_dir(spark, "lake")
    # The lake as the finished runs left it: pending days also match periods from their files.
    done = done_days(spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log))
    loads.load_days(spark, raw, [d for d in loads.days_between(FEED_FIRST_DAY, FEED_LAST_DAY) if d in done],
                    out, history)
    return resume(spark, raw, run_log, out, FEED_FIRST_DAY, FEED_LAST_DAY, history)


# ---------------------------------------------------------------- incremental

def read_checkpoint(spark: SparkSession, path: str) -> dt.datetime | None:
    """The largest landed_at loaded so far (None before the first load)."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path).agg(F.max("landed_at")).first()[0]


def write_checkpoint(spark: SparkSession, path: str, landed_at: dt.datetime) -> None:
    spark.createDataFrame([(landed_at,)], CHECKPOINT_SCHEMA).write.mode("overwrite").parquet(path)


def new_files(manifest: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Files whose latest upload landed after ``since``: source_file, landed_at."""
    latest = lake.latest_landings(manifest).select("source_file", "landed_at")
    return latest if since is None else latest.where(F.col("landed_at") > F.lit(since))


def incremental_load(spark: SparkSession, raw: DataFrame, manifest: DataFrame, out: str,
                     checkpoint_path: str, history: DataFrame | None = None) -> DataFrame:
    """Load the files that landed after the stored checkpoint into their days' partitions.

    The days of new files are reloaded from all of their files, which
    replaces the earlier rows of re-uploaded files and keeps the rest. Other
    days are reloaded too if the lake has vehicle rows of theirs in a period
    of the new files, or in one that a re-upload may have dropped, however
    far apart the files are.
    The checkpoint then advances to the largest landed_at loaded, so a rerun
    loads nothing. Returns one row per new file that has lines.
    """
    apply_defaults(spark)
    since = read_checkpoint(spark, checkpoint_path)
    fresh = new_files(manifest, since)
    lines = raw.join(fresh.select("source_file"), "source_file", "left_semi")
    parsed = env.parse_envelopes(lines, keep=["source_file"])
    per_file = (lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
                .join(parsed.groupBy("source_file").agg(
                    F.count(F.when(F.col("on") == "vehicle", 1)).alias("n_vehicle"),
                    F.count(F.when(F.col("on") == "operating_period", 1)).alias("n_period")),
                    "source_file", "left"))
    stats = (fresh.join(per_file, "source_file")
             .select("source_file", file_day(F.col("source_file")).alias("file_day"), "landed_at",
                     "n_lines",
                     F.coalesce("n_vehicle", F.lit(0)).cast("bigint").alias("n_vehicle"),
                     F.coalesce("n_period", F.lit(0)).cast("bigint").alias("n_period")))
    stats_path = work_dir(spark, "incremental-stats")
    stats.write.parquet(stats_path)
    stats = spark.read.parquet(stats_path)

    file_days = {r.file_day for r in stats.select("file_day").distinct().collect() if r.file_day}
    touched = set(file_days)
    if file_days and path_exists(spark, f"{out}/vehicle") and path_exists(spark, f"{out}/operating_period"):
        before = loads.read_lake_table(spark, out, "operating_period").where(loads.on_days(file_days))
        changed = env.period_rows(parsed).unionByName(before.select(*PERIOD_COLUMNS))
        touched |= loads.days_matched(spark, out, changed)
    loads.load_days(spark, raw, touched, out, history)
    top = stats.agg(F.max("landed_at")).first()[0]
    if top is not None:
        write_checkpoint(spark, checkpoint_path, top)
    return stats


def incremental_file_load(spark: SparkSession, root: str,
                          checkpoint: dt.datetime = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Files landed after the checkpoint, loaded into their days' partitions; one row per file.

    The lake is first brought to its state at the checkpoint (files whose
    latest upload landed by then), then the incremental load runs from it.
    """
    apply_defaults(spark)
    raw, manifest = lake.event_lines(spark, root), lake.landed_files(spark, root)
    history = lake.stored_periods(spark, root).select(*PERIOD_COLUMNS)
    out, ckpt = work_dir(spark, "lake"), work_dir(spark, "checkpoint")
    settled = lake.latest_landings(manifest).where(F.col("landed_at") <= F.lit(checkpoint))
    loads.backfill(spark, raw.join(settled.select("source_file"), "source_file", "left_semi"),
                   FEED_FIRST_DAY, FEED_LAST_DAY, out, history)
    write_checkpoint(spark, ckpt, checkpoint)
    return incremental_load(spark, raw, manifest, out, ckpt, history)


RESUME_DAILY_LOADS_SQL = FEED_TABLES_SQL + """
, w AS (SELECT CAST(unnest(range(DATE '2024-03-01', DATE '2024-03-29', INTERVAL 1 DAY)) AS DATE) AS day)
, done AS (SELECT DISTINCT day FROM load_runs WHERE status = 'succeeded')
, files AS (SELECT DISTINCT TRY_CAST(substr(source_file, 1, 10) AS DATE) AS day FROM event_lines)
, nv AS (SELECT TRY_CAST(substr(source_file, 1, 10) AS DATE) AS day, count(*) AS n FROM vehicle GROUP BY 1)
SELECT w.day,
  CASE WHEN w.day IN (SELECT day FROM done) THEN 'already_loaded'
       WHEN w.day IN (SELECT day FROM files) THEN 'loaded' ELSE 'no_input' END AS status,
  CASE WHEN w.day NOT IN (SELECT day FROM done) AND w.day IN (SELECT day FROM files)
       THEN coalesce(nv.n, 0) END AS n_vehicle_rows
FROM w LEFT JOIN nv USING (day)
"""

INCREMENTAL_FILE_LOAD_SQL = FEED_TABLES_SQL + """
, latest AS (SELECT source_file, max(landed_at) AS landed_at FROM landed_files GROUP BY 1
             HAVING max(landed_at) > TIMESTAMPTZ '2024-03-20 00:00:00+00')
, nl AS (SELECT source_file, count(*) AS n_lines FROM event_lines GROUP BY 1)
, ne AS (SELECT source_file, count(*) FILTER (WHERE "on" = 'vehicle') AS n_vehicle,
                count(*) FILTER (WHERE "on" = 'operating_period') AS n_period FROM envelopes GROUP BY 1)
SELECT l.source_file, TRY_CAST(substr(l.source_file, 1, 10) AS DATE) AS file_day,
       timezone('UTC', l.landed_at) AS landed_at, nl.n_lines,
       coalesce(ne.n_vehicle, 0) AS n_vehicle, coalesce(ne.n_period, 0) AS n_period
FROM latest l JOIN nl USING (source_file) LEFT JOIN ne USING (source_file)
"""
