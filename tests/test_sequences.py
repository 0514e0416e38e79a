"""Predecessors found segment by segment equal those of one window over the whole group."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from fleetlake.operators.sequences import time_segment, with_previous
from fleetlake.schema import VEHICLE


def _rows(n=600, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    out = []
    for _ in range(n):
        at = base + dt.timedelta(seconds=rng.randrange(0, 5 * 86_400))
        loc = None if rng.random() < 0.05 else at - dt.timedelta(seconds=rng.randrange(0, 3))
        out.append(("o", f"v{rng.randrange(3)}", "update", at, loc,
                    float(rng.randrange(-5, 5)), float(rng.randrange(-5, 5))))
    return out + out[:30]


def test_segments_do_not_change_predecessors(spark):
    df = spark.createDataFrame(_rows(), VEHICLE)
    order = ["location_at", "vehicle_at", "lat", "lng"]
    keys = ["organization_id", "vehicle_id"]
    whole = with_previous(df, keys, order, ["lat", "lng"], segment=F.lit(0))
    for seconds in (60, 3_600, 86_400):
        split = with_previous(df, keys, order, ["lat", "lng"], segment=time_segment(F.col("location_at"), seconds))
        assert sorted(split.collect()) == sorted(whole.collect())
