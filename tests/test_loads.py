"""Daily job, backfills and resumes: file-day selection, repeatability, skipped and cleared days."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake import cli
from fleetlake.plans import loads, runs
from fleetlake.schema import JOINED_COLUMNS, PERIOD
from tests.builders import period_line, raw_frame, vehicle_line

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def day_lines():
    """Two days of uploads; the night period crosses midnight and the 3rd has no file."""
    return [
        ("2024-03-01-00-000.json", period_line("o", "night", "2024-03-01T20:00:00Z", "2024-03-02T04:00:00Z")),
        ("2024-03-01-00-000.json", vehicle_line("o", "v", "2024-03-01T21:00:00Z", 1.0, 1.0)),
        ("2024-03-01-00-001.json", vehicle_line("o", "v", "2024-03-01T22:00:00Z", 1.0, 2.0)),
        ("2024-03-02-00-000.json", vehicle_line("o", "v", "2024-03-02T01:00:00Z", 1.0, 3.0)),
        ("2024-03-02-00-000.json", vehicle_line("o", "v", "2024-03-02T09:00:00Z", 1.0, 4.0)),
        ("2024-03-02-00-000.json", "<html>not json</html>"),
    ]


def write_uploads(folder, lines):
    by_file = {}
    for name, text in lines:
        by_file.setdefault(name, []).append(text)
    for name, texts in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(texts) + "\n")


def test_daily_etl_sees_only_its_day(spark):
    uploads, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_uploads(uploads, day_lines())
    joined = loads.daily_etl(spark, uploads, "2024-03-01", f"{out}/d1")
    assert joined.columns == JOINED_COLUMNS
    assert joined.count() == 2
    second = loads.daily_etl(spark, uploads, "2024-03-02", f"{out}/d2")
    assert second.count() == 0
    assert spark.read.schema(PERIOD).option("header", "true").csv(f"{out}/d2/operating_period").count() == 0
    with pytest.raises(Exception):
        loads.daily_etl(spark, uploads, "2024-03-01", f"{out}/d1")
    with pytest.raises(Exception):
        loads.daily_etl(spark, uploads, "2024-03-03", f"{out}/d3")


def test_backfill_is_repeatable_and_crosses_midnight(spark):
    raw = raw_frame(spark, day_lines())
    out = tempfile.mkdtemp()
    report = loads.backfill(spark, raw, D1, D3, out)
    assert report.loaded == [D1, D2] and report.skipped == [D3]
    first = sorted(loads.joined_with_days(spark, out).collect())
    assert len(first) == 3
    assert {(r.year, r.month, r.day) for r in first} == {(2024, 3, 1), (2024, 3, 2)}
    loads.backfill(spark, raw, D1, D3, out)
    loads.load_days(spark, raw, [D2], out)
    assert sorted(loads.joined_with_days(spark, out).collect()) == first
    assert loads.read_lake_table(spark, out, "vehicle").count() == 4


def test_each_line_is_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    raw = raw_frame(spark, day_lines())
    due = loads.due_tables(spark, raw.withColumn("line", counted("line")), [D1, D2])
    assert read.value == len(day_lines())
    assert due["vehicle"].count() == sum('"on": "vehicle"' in line for _, line in day_lines())


def test_emptied_day_is_cleared(spark):
    out = tempfile.mkdtemp()
    loads.backfill(spark, raw_frame(spark, day_lines()), D1, D2, out)
    only_bad = raw_frame(spark, [("2024-03-02-00-000.json", "<html>not json</html>"),
                                 ("2024-03-01-00-000.json", day_lines()[0][1])])
    loads.load_days(spark, only_bad, [D1, D2], out)
    assert loads.read_lake_table(spark, out, "vehicle").count() == 0
    assert loads.joined_with_days(spark, out).count() == 0
    assert loads.read_lake_table(spark, out, "operating_period").count() == 1


def test_resume_loads_pending_days_once(spark):
    root = tempfile.mkdtemp()
    log = os.path.join(root, "runs")
    spark.createDataFrame([(1, D1, dt.datetime(2024, 3, 2), None, "succeeded", None),
                           (2, D2, dt.datetime(2024, 3, 3), None, "running", None)],
                          runs.RUN_LOG_SCHEMA).write.parquet(log)
    raw = raw_frame(spark, day_lines())
    result = {r.day: (r.status, r.n_vehicle_rows)
              for r in runs.resume(spark, raw, log, os.path.join(root, "lake"), D1, D3).collect()}
    assert result == {D1: ("already_loaded", None), D2: ("loaded", 2), D3: ("no_input", None)}
    again = {r.day: r.status for r in runs.resume(spark, raw, log, os.path.join(root, "lake"), D1, D3).collect()}
    assert again == {D1: "already_loaded", D2: "already_loaded", D3: "no_input"}


def test_incremental_load_advances_its_checkpoint(spark):
    root = tempfile.mkdtemp()
    raw = raw_frame(spark, day_lines())
    manifest = spark.createDataFrame(
        [("2024-03-01-00-000.json", dt.datetime(2024, 3, 2, 0, 10), 1, "e1"),
         ("2024-03-01-00-001.json", dt.datetime(2024, 3, 4, 0, 10), 1, "e2"),
         ("2024-03-02-00-000.json", dt.datetime(2024, 3, 3, 0, 10), 1, "e3"),
         ("2024-03-02-00-000.json", dt.datetime(2024, 3, 5, 0, 10), 1, "e4")],
        "source_file string, landed_at timestamp, size_bytes bigint, etag string")
    ckpt, out = os.path.join(root, "ckpt"), os.path.join(root, "lake")
    runs.write_checkpoint(spark, ckpt, dt.datetime(2024, 3, 3, 12, 0))
    stats = {r.source_file: (r.n_lines, r.n_vehicle, r.n_period)
             for r in runs.incremental_load(spark, raw, manifest, out, ckpt).collect()}
    assert stats == {"2024-03-01-00-001.json": (1, 1, 0), "2024-03-02-00-000.json": (3, 2, 0)}
    assert runs.read_checkpoint(spark, ckpt) == dt.datetime(2024, 3, 5, 0, 10)
    assert runs.incremental_load(spark, raw, manifest, out, ckpt).count() == 0


def test_incremental_load_equals_a_full_one(spark):
    root = tempfile.mkdtemp()
    # The vehicle rows of one hour come in files dated before, at and long after it; their period comes last.
    files = [("2024-02-28-00-000.json", 1), ("2024-03-01-00-000.json", 2), ("2024-03-13-00-000.json", 14), ("2024-03-02-00-000.json", 20)]
    lines = [(name, vehicle_line("org-a", f"v{day}", f"2024-03-01T10:00:{day:02}Z", 1.0, 2.0)) for name, day in files[:3]]
    lines.append((files[3][0], period_line("org-a", "op-1", "2024-03-01T09:00:00Z", "2024-03-01T11:00:00Z")))
    raw = raw_frame(spark, lines)
    manifest = spark.createDataFrame([(name, dt.datetime(2024, 3, day), 1, name) for name, day in files],
                                     "source_file string, landed_at timestamp, size_bytes bigint, etag string")
    ckpt, out, full = (os.path.join(root, name) for name in ("ckpt", "lake", "full"))
    for landed in (3, 15, 21):
        arrived = manifest.where(F.col("landed_at") < F.lit(dt.datetime(2024, 3, landed)))
        runs.incremental_load(spark, raw.join(arrived.select("source_file"), "source_file"), arrived, out, ckpt)
    loads.backfill(spark, raw, dt.date(2024, 2, 28), dt.date(2024, 3, 13), full)
    joined, expected = (sorted(loads.joined_with_days(spark, path).collect(), key=str) for path in (out, full))
    assert joined == expected and len(joined) == 3


def test_cli_rejects_bad_days_before_reading():
    assert cli.main(["--input", "x", "--output", "y"]) != 0
    assert cli.main(["--day", "2024-3-5", "--input", "x", "--output", "y"]) != 0
    assert cli.main(["--day", "2024-02-30", "--input", "x", "--output", "y"]) != 0


def test_cli_exit_status_on_failure():
    uploads, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    code = subprocess.run([sys.executable, "-m", "fleetlake.cli", "--day", "2024-03-17", "--input", uploads,
                           "--output", out, "--master", "local[1]"],
                          capture_output=True, timeout=300,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__)))).returncode
    assert code != 0


def test_cli_runs_a_day_end_to_end():
    uploads, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_uploads(uploads, day_lines())
    target = os.path.join(out, "processed")
    run = subprocess.run([sys.executable, "-m", "fleetlake.cli", "--day", "2024-03-01", "--input", uploads,
                          "--output", target, "--master", "local[2]"],
                         capture_output=True, timeout=300,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert run.returncode == 0, run.stderr[-2000:]
    assert sorted(os.listdir(target)) == ["joined", "operating_period", "vehicle"]
    again = subprocess.run([sys.executable, "-m", "fleetlake.cli", "--day", "2024-03-02", "--input", uploads,
                            "--output", target, "--master", "local[2]"],
                           capture_output=True, timeout=300,
                           cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert again.returncode != 0


def test_a_load_that_raises_is_recorded_as_failed(spark, tmp_path, monkeypatch):
    import datetime as dt

    from fleetlake.plans import loads, runs

    log = str(tmp_path / "log")
    spark.createDataFrame([], runs.RUN_LOG_SCHEMA).write.parquet(log)

    def stop(*_):
        raise ValueError("disk full")
    monkeypatch.setattr(loads, "load_days", stop)
    with pytest.raises(ValueError, match="disk full"):
        runs.resume(spark, None, log, str(tmp_path / "lake"), dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    found = spark.read.parquet(log).select("day", "status", "message").collect()
    assert sorted(map(tuple, found)) == [(dt.date(2024, 3, d), "failed", "disk full") for d in (1, 2)]


def test_pairs_are_written_where_vehicles_are_read(spark, tmp_path, monkeypatch):
    plans, write = {}, loads._overwrite_days

    def recorded(df, path, **how):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString(), how
        return write(df, path, **how)

    monkeypatch.setattr(loads, "_overwrite_days", recorded)
    raw = raw_frame(spark, [("2024-03-01-00-000.json", period_line("org-a", "op_1", "2024-03-01T09:00:00Z", "2024-03-01T11:00:00Z")),
                            ("2024-03-01-00-000.json", vehicle_line("org-a", "v1", "2024-03-01T10:00:00Z", 1.0, 2.0))])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for periods too many to be sent unasked
    try:
        loads.backfill(spark, raw, dt.date(2024, 3, 1), dt.date(2024, 3, 1), str(tmp_path / "lake"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan, how = plans["joined"]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and how == {"by_day": True}
    assert loads.joined_with_days(spark, str(tmp_path / "lake")).count() == 1
