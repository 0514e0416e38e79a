"""Small raw inputs built by the tests themselves."""

from __future__ import annotations

import json

from fleetlake.schema import RAW_LINES


def vehicle_line(org, vid, at, lat=None, lng=None, loc_at=None, event="update", on="vehicle", **extra):
    data = {"id": vid}
    if lat is not None or lng is not None or loc_at is not None:
        data["location"] = {"lat": lat, "lng": lng, "at": loc_at or at}
    env = {"event": event, "on": on, "at": at, "organization_id": org, "data": data}
    env.update(extra)
    return json.dumps(env)


def period_line(org, op_id, start, finish, at="2024-01-01T09:00:00.000Z", event="create"):
    return json.dumps({"event": event, "on": "operating_period", "at": at, "organization_id": org,
                       "data": {"id": op_id, "start": start, "finish": finish}})


def raw_frame(spark, lines, source_file="2024-01-01-00-000.json"):
    """Raw lines as the raw table holds them; ``lines`` items are text or (file, text)."""
    rows = []
    for i, item in enumerate(lines, start=1):
        name, text = item if isinstance(item, tuple) else (source_file, item)
        rows.append((name, i, text))
    return spark.createDataFrame(rows, RAW_LINES)


def t(clock: str) -> str:
    """An ISO instant on 2024-01-01 for a HH:MM:SS.fff clock."""
    return f"2024-01-01T{clock}Z"
