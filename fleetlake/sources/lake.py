"""Tables of a lake root: one Parquet dataset per table, named after it.

A root holds the raw zone (``event_lines``: one row per line of an uploaded
file), the bucket manifest (``landed_files``), the warehouse's period
history (``stored_periods``) and the loader's run log (``load_runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def snapshot(spark: SparkSession, root: str, *names: str) -> tuple:
    """A key for the present content of tables: it changes when a file is added, dropped or replaced in place.

    Made of each file's path, size and modification time. Only the listing is
    read, in tasks, and one row comes back however many files there are.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{root.rstrip('/')}/{name}.parquet" for name in names]))
    each = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return (root, *names, *files.agg(F.count(F.lit(1)), F.sum(each)).first())


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing is the costliest step of every query, and it runs before the
    first shuffle, so its parallelism is that of the scan. A large lake has
    many files and row groups and is left as it is; a few large row groups
    (one task each) are hash-partitioned on ``keys`` over the cores first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, *keys)


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines: source_file, line_no, line."""
    raw = read_table(spark, root, "event_lines").select("source_file", "line_no", "line")
    return spread(raw, ["source_file", "line_no"])


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Upload manifest: source_file, landed_at, size_bytes, etag (one row per upload)."""
    return read_table(spark, root, "landed_files")


def stored_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period events stored before the feed window, with the day of the load that wrote them."""
    return read_table(spark, root, "stored_periods").select(
        "load_day", "organization_id", "op_id", "event", "at", "start", "finish")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """The daily loader's run log."""
    return read_table(spark, root, "load_runs")


def latest_landings(manifest: DataFrame) -> DataFrame:
    """One row per file: its latest upload (landed_at, size_bytes, etag) and n_landings.

    A re-uploaded file counts once; its latest upload is the one whose lines
    were received. Aggregated with ``max_by`` so the manifest is combined
    map-side before the shuffle.
    """
    latest = F.max_by(F.struct("landed_at", "size_bytes", "etag"), F.col("landed_at"))
    return (manifest.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_landings"), latest.alias("_last"))
            .select("source_file", "n_landings",
                    F.col("_last.landed_at").alias("landed_at"),
                    F.col("_last.size_bytes").alias("size_bytes"),
                    F.col("_last.etag").alias("etag")))
