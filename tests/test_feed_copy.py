"""The parsed copy of a raw snapshot is written once and follows the snapshot's files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fleetlake.plans import feed, warehouse
from fleetlake.sources import lake
from tests.builders import raw_frame, vehicle_line


def test_parsed_copy_is_reused_and_follows_the_files(spark):
    root = tempfile.mkdtemp(prefix="fleetlake-root-")
    raw_frame(spark, [vehicle_line("o", "v", "2024-03-01T10:00:00Z", 1.0, 2.0)]).write.parquet(
        os.path.join(root, "event_lines.parquet"))
    first = feed.flatten_vehicle(spark, root)
    assert first.count() == 1
    again = feed.flatten_vehicle(spark, root)
    assert again.inputFiles() == first.inputFiles()
    raw_frame(spark, [vehicle_line("o", "v", "2024-03-01T11:00:00Z", 1.0, 2.0)],
              source_file="2024-03-01-00-001.json").write.mode("append").parquet(
        os.path.join(root, "event_lines.parquet"))
    assert feed.flatten_vehicle(spark, root).count() == 2


def test_tables_replaced_in_place_give_their_new_rows(spark):
    root = tempfile.mkdtemp(prefix="fleetlake-root-")
    lines = [vehicle_line("o", "v", f"2024-03-01T1{i}:00:00Z", 1.0, 2.0) for i in range(3)]

    def write(name, frame):
        # One file under a fixed name, so that only its size and time tell the versions apart.
        frame.toPandas().to_parquet(os.path.join(root, f"{name}.parquet"), index=False, coerce_timestamps="us")

    write("stored_periods", spark.createDataFrame(
        [(dt.date(2024, 2, 20), "o", "op_1", "create", dt.datetime(2024, 2, 20), dt.datetime(2024, 2, 20), None)],
        "load_day date, organization_id string, op_id string, event string, at timestamp, start timestamp, finish timestamp"))
    for n in (1, 3):
        write("event_lines", raw_frame(spark, lines[:n], "2024-03-01-00-000.json"))
        assert feed.flatten_vehicle(spark, root).count() == n
        assert [r.n_rows for r in warehouse.table_repair(spark, root).collect()] == [n]


def test_single_row_group_scans_are_spread(spark, small):
    raw = lake.event_lines(spark, small)
    assert raw.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
