"""Session helpers: defaults the library relies on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Times are instants compared in UTC, and
# adaptive execution re-plans joins and aggregations from runtime sizes
# (it turns the interval join into a broadcast join only when the measured
# period side is small, and splits skewed partitions otherwise).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime options the library's semantics depend on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "fleetlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session for command-line jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and scratch tables there, so that every executor
    sees them and a lost executor costs only a recomputation.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/fleetlake-{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that Spark would read ``path`` from, and the path as that file system takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, asked of the file system that Spark would read it from."""
    files, target = file_system(spark, path)
    return files.exists(target)
