"""Parsing raw lines: objects only, exact keys, ISO instants, entity split and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.times import parse_instant
from fleetlake.operators import envelopes as env
from fleetlake.schema import ENVELOPE, JOINED_COLUMNS, PERIOD_COLUMNS, VEHICLE_COLUMNS
from tests.builders import period_line, raw_frame, t, vehicle_line
from fleetlake.operators.intervals import join_interval


def test_three_event_sample_counts_and_columns(spark):
    # Three events of one organization: two vehicle updates inside one five-minute period.
    lines = [
        vehicle_line("org-a", "veh-1", t("18:17:10.101"), 52.45, 13.46),
        vehicle_line("org-a", "veh-2", t("18:17:10.123"), 52.47, 13.24),
        period_line("org-a", "op-1", t("18:17:04.079"), t("18:22:04.079"), at=t("18:17:04.086")),
    ]
    parsed = env.parse_envelopes(raw_frame(spark, lines))
    vehicles, periods = env.vehicle_rows(parsed), env.period_rows(parsed)
    joined = join_interval(vehicles, periods)
    assert (vehicles.count(), periods.count(), joined.count()) == (2, 1, 2)
    assert vehicles.columns == VEHICLE_COLUMNS
    assert periods.columns == PERIOD_COLUMNS
    assert joined.columns == JOINED_COLUMNS
    assert parsed.schema == ENVELOPE


def test_line_ends_and_near_json(spark):
    # Odd lines made up for this test: white space at the end is allowed, anything else beside one object is not.
    good = ['{"on":"vehicle"}\r', '{"on":"vehicle"}\t', '{"on":"vehicle","data":[1]}']
    bad = ['{"on":"vehicle"}{"on":"vehicle"}', '{"on":"vehicle"},{"on":"vehicle"}', '{"on":"vehicle"} junk}',
           "{'on':'vehicle'}", '{"on":"vehicle","data":{"id":NaN}}', '{"on":"vehicle"}]', None]
    parsed = env.parse_envelopes(raw_frame(spark, good + bad))
    assert sorted((r.line_no, r.on) for r in parsed.collect()) == [(i, "vehicle") for i in (1, 2, 3)]


def test_only_single_objects_give_rows(spark):
    # Deliberately broken lines, made up for this test.
    bad = ["", "null", "[]", '[{"on":"vehicle"}]', '{"on":"vehicle"', "\x00\x00\x00",
           "<html><body>502 Bad Gateway</body></html>", '"text"', "123", '{"on":"vehicle"} trailing']
    good = ["{}", '{"on":"vehicle","data":"not an object"}', '  {"on":"Vehicle"}  ']
    parsed = env.parse_envelopes(raw_frame(spark, bad + good))
    assert sorted(r.line_no for r in parsed.collect()) == [11, 12, 13]
    reasons = {r.line_no: r.reason for r in env.quarantine(raw_frame(spark, bad + good)).collect()}
    assert reasons == {**{i: "not_object" for i in range(1, 11)}, 11: "unknown_entity",
                       13: "unknown_entity"}


def test_keys_are_exact_and_extra_fields_ignored(spark):
    line = vehicle_line(None, "v", t("10:00:00.000"), 1.0, 2.0, Organization_Id="X", api_version="2")
    row = env.parse_envelopes(raw_frame(spark, [line])).first()
    assert row.organization_id is None
    v = env.vehicle_rows(env.parse_envelopes(raw_frame(spark, [line])))
    assert v.columns == VEHICLE_COLUMNS


def test_tags_are_case_sensitive(spark):
    lines = [vehicle_line("o", "v", t("10:00:00.000"), on=tag) for tag in ("vehicle", "Vehicle", "vehicles")]
    lines.append('{"event":"update","at":"2024-01-01T10:00:00Z","organization_id":"o"}')
    parsed = env.parse_envelopes(raw_frame(spark, lines))
    assert env.vehicle_rows(parsed).count() == 1
    assert env.period_rows(parsed).count() == 0
    assert env.quarantine(raw_frame(spark, lines)).count() == 3


def test_time_parsing_rules(spark):
    cases = {
        "2024-03-05T18:17:10.101Z": dt.datetime(2024, 3, 5, 18, 17, 10, 101000),
        "2024-03-05T18:17:10Z": dt.datetime(2024, 3, 5, 18, 17, 10),
        "2024-03-05T20:17:10.500+02:00": dt.datetime(2024, 3, 5, 18, 17, 10, 500000),
        "2024-03-05T13:17:10-05:00": dt.datetime(2024, 3, 5, 18, 17, 10),
        "": None, "1709349758097": None, "05/03/2024 18:17": None, "56134-04-04T03:53:23Z": None,
        "2024-02-30T00:00:00Z": None, "2024-03-05 18:17:10Z": None, "2024-03-05T18:17:10": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ts for r in df.select("s", parse_instant(F.col("s")).alias("ts")).collect()}
    assert got == cases


def test_unparseable_times_are_null_not_quarantined(spark):
    lines = [vehicle_line("o", "v", "1709349758097", 1.0, 2.0), period_line("o", "p", "", "bad")]
    raw = raw_frame(spark, lines)
    parsed = env.parse_envelopes(raw)
    assert env.quarantine(raw).count() == 0
    assert env.vehicle_rows(parsed).first().vehicle_at is None
    p = env.period_rows(parsed).first()
    assert p.start is None and p.finish is None


def test_repeated_lines_stay_repeated(spark):
    line = vehicle_line("o", "v", t("10:00:00.000"), 1.0, 2.0)
    assert env.vehicle_rows(env.parse_envelopes(raw_frame(spark, [line, line, line]))).count() == 3


def test_numbers_as_text_and_missing_location(spark):
    lines = ['{"on":"vehicle","organization_id":"o","at":"2024-01-01T10:00:00Z",'
             '"data":{"id":"v","location":{"lat":"48.5","lng":2}}}',
             '{"on":"vehicle","organization_id":"o","at":"2024-01-01T10:00:00Z","data":{"id":"v","location":null}}']
    rows = env.vehicle_rows(env.parse_envelopes(raw_frame(spark, lines))).orderBy("lat").collect()
    assert [(r.lat, r.lng) for r in rows] == [(None, None), (48.5, 2.0)]
