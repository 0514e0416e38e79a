"""Point-in-interval join: bounds, overlaps, nulls, repeated rows; equal to a brute-force loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fleetlake.operators import envelopes as env
from fleetlake.operators import intervals
from fleetlake.schema import PERIOD, VEHICLE
from tests.builders import period_line, raw_frame, t, vehicle_line

PERIODS = [
    ("a", "p1", "create", t("10:00:00.000"), t("11:00:00.000")),
    ("a", "p2", "create", t("10:30:00.000"), t("12:00:00.000")),
    ("a", "p3", "create", t("10:00:00.000"), None),
    ("a", "p4", "create", t("11:00:00.000"), t("10:00:00.000")),
    ("b", "p1", "create", t("10:00:00.000"), t("11:00:00.000")),
    ("b", "p1", "update", t("10:00:00.000"), t("11:00:00.000")),
    (None, "p5", "create", t("10:00:00.000"), t("11:00:00.000")),
]
VEHICLES = [
    ("a", "v1", t("09:59:59.999"), 0.0, -1.0, 0),
    ("a", "v1", t("10:00:00.000"), 0.0, 0.0, 1),
    ("a", "v1", t("10:15:00.000"), None, None, 1),
    ("a", "v1", t("10:45:00.000"), 0.0, 1.0, 2),
    ("a", "v1", t("11:00:00.000"), 0.0, 2.0, 2),
    ("a", "v1", t("11:00:00.001"), 0.0, 2.0, 1),
    ("a", "v2", t("10:10:00.000"), 5.0, 5.0, 1),
    ("b", "v3", t("10:10:00.000"), 0.0, 179.5, 2),
    ("b", "v3", t("10:20:00.000"), 0.0, -179.5, 2),
    ("c", "v4", t("10:10:00.000"), 0.0, 0.0, 0),
    (None, "v5", t("10:10:00.000"), 0.0, 0.0, 0),
]


def edge_case_lines():
    lines = [period_line(o, p, s, f, event=e) for o, p, e, s, f in PERIODS]
    lines += [vehicle_line(o, v, at, lat, lng) for o, v, at, lat, lng, _ in VEHICLES]
    return lines


@pytest.fixture(scope="module")
def tables(spark):
    parsed = env.parse_envelopes(raw_frame(spark, edge_case_lines()))
    return env.vehicle_rows(parsed).cache(), env.period_rows(parsed).cache()


def test_edge_case_match_counts(tables):
    vehicles, periods = tables
    joined = intervals.join_interval(vehicles, periods)
    assert joined.count() == sum(m for *_, m in VEHICLES) == 12
    per_time = Counter((r.organization_id, r.vehicle_at) for r in joined.collect())
    for org, _, at, _, _, matches in VEHICLES:
        when = dt.datetime.fromisoformat(at.replace("Z", ""))
        assert per_time.get((org, when), 0) == matches, (org, at)


def test_left_keeps_unmatched_once(tables):
    vehicles, periods = tables
    left = intervals.join_interval(vehicles, periods, how="left")
    assert left.count() == 15
    assert left.where("op_id IS NULL").count() == 3


def test_unmatched_are_the_anti_join(tables):
    vehicles, periods = tables
    unmatched = intervals.unmatched_vehicles(vehicles, periods)
    assert unmatched.count() == sum(1 for *_, m in VEHICLES if m == 0) == 3


def test_bucket_width_does_not_change_the_result(tables):
    vehicles, periods = tables
    base = Counter(tuple(r) for r in intervals.join_interval(vehicles, periods).collect())
    for width in (60, 3_600, 7 * 86_400):
        other = intervals.join_interval(vehicles, periods, bucket_seconds=width)
        assert Counter(tuple(r) for r in other.collect()) == base


def test_join_equals_brute_force(spark):
    rng = random.Random(7)
    origin = dt.datetime(2024, 3, 1)

    def when(minutes):
        return origin + dt.timedelta(minutes=minutes)

    orgs = ["a", "b", "A", None]
    vehicles = [(rng.choice(orgs), f"v{rng.randrange(5)}", "update",
                 when(rng.randrange(0, 6 * 1440)) if rng.random() > 0.05 else None, None, 1.0, 2.0)
                for _ in range(400)]
    vehicles += vehicles[:20]
    periods = []
    for i in range(60):
        start = rng.randrange(0, 6 * 1440)
        length = rng.choice([0, 30, 600, 1440, 3 * 1440, -60])
        finish = when(start + length) if rng.random() > 0.1 else None
        periods.append((rng.choice(orgs), f"p{i}", rng.choice(["create", "update"]), when(start),
                        when(start), finish))
    periods += periods[:5]
    v = spark.createDataFrame(vehicles, VEHICLE)
    p = spark.createDataFrame(periods, PERIOD)
    expected = Counter()
    for vo, vid, _, vat, *_ in vehicles:
        for po, pid, pev, _, ps, pf in periods:
            if vo is not None and vo == po and vat is not None and ps is not None and pf is not None \
                    and ps <= vat <= pf:
                expected[(vo, vid, vat, pid, pev)] += 1
    got = Counter((r.organization_id, r.vehicle_id, r.vehicle_at, r.op_id, r.op_event)
                  for r in intervals.join_interval(v, p, bucket_seconds=3_600).collect())
    assert got == expected
