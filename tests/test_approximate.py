"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import distance


@pytest.mark.parametrize("which", ["small", "medium"])
def test_leg_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    legs = {}
    for r in distance.distance_legs(spark, root).select("organization_id", "leg_mm").collect():
        legs.setdefault(r.organization_id, []).append(r.leg_mm)
    got = {r.organization_id: r for r in distance.approx_leg_quantiles(spark, root).collect()}
    assert got.keys() == legs.keys()
    for org, values in legs.items():
        values.sort()
        n = len(values)
        row = got[org]
        assert row.n_legs == n
        for q, v in ((0.5, row.p50_mm), (0.9, row.p90_mm), (0.99, row.p99_mm)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (org, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (org, q)
