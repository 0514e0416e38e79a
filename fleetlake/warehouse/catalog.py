"""Warehouse operations, run through Spark SQL and the session catalog.

Tables are external: they are declared over lake folders, so dropping a
table leaves its files, and data is replaced per partition rather than by
deleting objects. Identifiers are always quoted, never pasted in raw.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    """Quote a possibly qualified identifier (``db.table``) for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_sql(spark: SparkSession, statement: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one SQL statement and return its result; trailing semicolons are ignored."""
    text = statement.strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    return spark.sql(text, args=dict(args) if args else None)


def ctas(spark: SparkSession, table: str, select_statement: str, location: str,
         partition_columns: Sequence[str] | None = None, file_format: str = "PARQUET",
         compression: str | None = "GZIP") -> DataFrame:
    """Store a query's result as an external table at ``location``.

    Runs ``CREATE TABLE ... USING fmt [PARTITIONED BY] LOCATION ... AS SELECT``;
    Spark refuses a location that already holds files. Partition columns
    move to the end of the table's columns. ``compression`` is the codec of
    the written files (gzip means zlib for ORC).
    """
    fmt = file_format.lower()
    options = ""
    if compression:
        codec = compression.lower()
        if fmt == "orc" and codec == "gzip":
            codec = "zlib"
        options = f" OPTIONS (compression {_literal(codec)})"
    parts = ""
    if partition_columns:
        parts = " PARTITIONED BY (" + ", ".join(quote(c) for c in partition_columns) + ")"
    select = select_statement.strip().rstrip(";")
    run_sql(spark, f"CREATE TABLE {quote(table)} USING {fmt}{options}{parts} "
                   f"LOCATION {_literal(location)} AS {select}")
    return spark.table(table)


def declare_partitioned_table(spark: SparkSession, table: str, columns_ddl: str,
                              partition_columns: Sequence[str], location: str,
                              file_format: str = "PARQUET") -> None:
    """Declare an external table over existing lake folders; no partition is registered yet."""
    parts = ", ".join(quote(c) for c in partition_columns)
    run_sql(spark, f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns_ddl}) USING {file_format} "
                   f"PARTITIONED BY ({parts}) LOCATION {_literal(location)}")


def repair_table(spark: SparkSession, table: str) -> None:
    """Register the partition folders found under the table's location (idempotent)."""
    spark.catalog.recoverPartitions(table)


def create_partition_date_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Create or replace ``view``: all of ``table``'s columns plus ``partition_date``.

    partition_date is built from the year, month and day partition columns,
    padded or not. A filter on it reaches the scan as a partition filter, so
    querying one date reads one folder.
    """
    run_sql(spark, f"CREATE OR REPLACE VIEW {quote(view)} AS SELECT *, "
                   "try_to_date(concat_ws('-', CAST(year AS STRING), CAST(month AS STRING), "
                   "CAST(day AS STRING)), 'y-M-d') AS partition_date "
                   f"FROM {quote(table)}")
    return spark.table(view)


def replace_partition(spark: SparkSession, table: str, partition: Mapping[str, object],
                      rows: DataFrame) -> None:
    """Replace one partition's rows with ``rows`` (which may be empty, clearing it).

    ``rows`` holds the table's data columns; other partitions are untouched.
    """
    spec = ", ".join(f"{quote(k)} = {_literal(str(v))}" for k, v in partition.items())
    data_cols = [f.name for f in spark.table(table).schema.fields if f.name not in partition]
    view = "_fleetlake_replacement"
    rows.select(*data_cols).createOrReplaceTempView(view)
    try:
        run_sql(spark, f"INSERT OVERWRITE TABLE {quote(table)} PARTITION ({spec}) "
                       f"SELECT {', '.join(quote(c) for c in data_cols)} FROM {quote(view)}")
    finally:
        spark.catalog.dropTempView(view)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists, with PURGE; an external table's files stay in place."""
    run_sql(spark, f"DROP TABLE IF EXISTS {quote(table)} PURGE")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database; with ``location`` its managed files go there, not the default warehouse."""
    where = f" LOCATION {_literal(location)}" if location else ""
    run_sql(spark, f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")
