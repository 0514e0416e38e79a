"""Physical plans: no Python in the hot path, pushed filters, pruned columns, adaptive joins."""

from __future__ import annotations

import datetime as dt

from fleetlake.plans import distance, feed, loads
from fleetlake.sources import lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python(spark, small):
    plan = executed_plan(distance.avg_distance_per_period(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" in plan


def test_small_period_side_is_broadcast(spark, small):
    from fleetlake.operators import envelopes as env
    from fleetlake.operators import intervals

    parsed = env.parse_envelopes(lake.event_lines(spark, small))
    plan = executed_plan(intervals.join_interval(env.vehicle_rows(parsed), env.period_rows(parsed)))
    assert "BroadcastHashJoin [organization_id" in plan
    assert "_p_bucket" in plan


def test_day_selection_reaches_the_scan(spark, small):
    raw = lake.event_lines(spark, small)
    selected = loads.select_days(raw, [dt.date(2024, 3, 5), dt.date(2024, 3, 6)])
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), GreaterThanOrEqual(source_file,2024-03-05)" in plan


def test_parse_reads_only_needed_columns(spark, small):
    from fleetlake.operators import envelopes as env

    parsed = env.vehicle_rows(env.parse_envelopes(lake.event_lines(spark, small), keep=[]))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan or \
        "ReadSchema: struct<source_file:string,line_no:bigint,line:string>" in plan


def test_reports_read_the_parsed_copy(spark, small):
    feed.flatten_vehicle(spark, small).count()
    plan = feed.flatten_vehicle(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "JsonToStructs" not in plan and "from_json" not in plan
