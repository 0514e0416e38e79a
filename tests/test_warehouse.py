"""Catalog operations: SQL entry, CTAS, declare and repair, views, replace and drop."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql.utils import AnalysisException

from fleetlake.warehouse import catalog


@pytest.fixture()
def lake(spark):
    root = tempfile.mkdtemp(prefix="fleetlake-wh-")
    rows = [(i, 2024, 3, d) for d in (5, 6, 7) for i in range(d)]
    (spark.createDataFrame(rows, "n bigint, year int, month int, day int")
     .write.partitionBy("year", "month", "day").parquet(os.path.join(root, "t")))
    db = f"test_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, os.path.join(root, "db"))
    return root, db


def test_run_sql_ignores_trailing_semicolons(spark):
    assert catalog.run_sql(spark, "SELECT 1 AS one;; ").first().one == 1


def test_repair_registers_partitions(spark, lake):
    root, db = lake
    name = f"{db}.t"
    catalog.declare_partitioned_table(spark, name, "n bigint, year int, month int, day int",
                                      ["year", "month", "day"], os.path.join(root, "t"))
    assert spark.table(name).count() == 0
    catalog.repair_table(spark, name)
    catalog.repair_table(spark, name)
    assert spark.table(name).count() == 18


def test_view_filters_one_partition(spark, lake):
    root, db = lake
    name = f"{db}.t"
    catalog.declare_partitioned_table(spark, name, "n bigint, year int, month int, day int",
                                      ["year", "month", "day"], os.path.join(root, "t"))
    catalog.repair_table(spark, name)
    catalog.create_partition_date_view(spark, name, f"{db}.t_v")
    view = catalog.create_partition_date_view(spark, name, f"{db}.t_v")
    one = view.where("partition_date = DATE'2024-03-06'")
    assert one.count() == 6
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition_date" in plan
    files = one.inputFiles()
    assert files and all("day=6" in f for f in files)


def test_replace_partition_clears_and_rebuilds(spark, lake):
    root, db = lake
    name = f"{db}.t"
    catalog.declare_partitioned_table(spark, name, "n bigint, year int, month int, day int",
                                      ["year", "month", "day"], os.path.join(root, "t"))
    catalog.repair_table(spark, name)
    catalog.replace_partition(spark, name, {"year": 2024, "month": 3, "day": 5},
                              spark.createDataFrame([], "n bigint"))
    catalog.replace_partition(spark, name, {"year": 2024, "month": 3, "day": 6},
                              spark.range(6).withColumnRenamed("id", "n"))
    counts = {r.day: r.c for r in spark.table(name).groupBy("day").count().withColumnRenamed("count", "c")
              .collect()}
    assert counts == {6: 6, 7: 7}


def test_drop_twice_keeps_files(spark, lake):
    root, db = lake
    name = f"{db}.t"
    catalog.declare_partitioned_table(spark, name, "n bigint, year int, month int, day int",
                                      ["year", "month", "day"], os.path.join(root, "t"))
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    assert not catalog.table_exists(spark, name)
    assert spark.read.parquet(os.path.join(root, "t")).count() == 18


def test_ctas_refuses_a_location_with_files(spark, lake):
    root, db = lake
    spark.range(3).createOrReplaceTempView("src")
    table = catalog.ctas(spark, f"{db}.c", "SELECT id FROM src", os.path.join(root, "c"))
    assert table.count() == 3
    assert any(f.endswith(".gz.parquet") for f in os.listdir(os.path.join(root, "c")))
    with pytest.raises(AnalysisException):
        catalog.ctas(spark, f"{db}.c2", "SELECT id FROM src", os.path.join(root, "t"))


def test_quote_escapes_backticks():
    assert catalog.quote("db.we`ird") == "`db`.`we``ird`"
