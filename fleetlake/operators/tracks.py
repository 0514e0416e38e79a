"""Tracks: the path of each vehicle in each operating period, as an ordered line of points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.distance import PERIOD_VEHICLE, POSITION_ORDER, period_positions
from fleetlake.operators.sequences import with_previous

TRACK_KEYS = PERIOD_VEHICLE


def vehicle_tracks(joined: DataFrame) -> DataFrame:
    """One row per vehicle and period with at least two points: the keys and ``coordinates``, pairs of lng and lat.

    Points come in the order of their fixes. Positions outside the globe are
    left out, and successive equal positions are one point, which is why
    repeated lines change nothing. That happens per vehicle and day, before a
    track's points are brought together in its row.
    """
    points = (period_positions(joined).where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
              .select(*TRACK_KEYS, *POSITION_ORDER))
    moved = with_previous(points, TRACK_KEYS, POSITION_ORDER, ("lat", "lng")).where(
        F.col("prev_lat").isNull() | (F.col("lat") != F.col("prev_lat")) | (F.col("lng") != F.col("prev_lng")))
    # Struct comparison puts nulls first, like the order of positions.
    path = F.sort_array(F.collect_list(F.struct(*POSITION_ORDER)))
    return (moved.groupBy(*TRACK_KEYS).agg(path.alias("path")).where(F.size("path") > 1)
            .select(*TRACK_KEYS, F.transform("path", lambda p: F.array(p["lng"], p["lat"])).alias("coordinates")))
