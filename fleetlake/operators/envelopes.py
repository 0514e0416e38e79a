"""Parse raw lines into the typed event envelope and split it by entity.

A raw line is one JSON object, the envelope
``{"event", "on", "at", "organization_id", "data": {...}}``. ``on`` names the
entity (``vehicle`` or ``operating_period``, case-sensitive); ``data`` holds
the vehicle id and GPS fix, or the period id and bounds.

Parsing runs once per line with ``from_json`` under a declared schema. Keys
match exactly (``Organization_Id`` is not ``organization_id``), unknown keys
are ignored and missing keys are null. Each line is parsed as the first
element of an array that ends in a mark: it is a single JSON object exactly if
the array comes out with two elements, an object and the mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.times import parse_instant
from fleetlake.schema import END_MARK, ENVELOPE_TEXT, PERIOD_TAG, VEHICLE_TAG

NOT_OBJECT = "not_object"
UNKNOWN_ENTITY = "unknown_entity"

_PARSED = "_env"
_IS_OBJECT = "_is_object"


def _parsed(line: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":"1"}}]')), T.ArrayType(ENVELOPE_TEXT),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _is_single_object(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))[END_MARK] == "1"), F.lit(False))


def _typed_fields(parsed: Column) -> list[Column]:
    data = parsed["data"]
    location = data["location"]
    return [
        parsed["event"].alias("event"),
        parsed["on"].alias("on"),
        parsed["organization_id"].alias("organization_id"),
        data["id"].alias("data_id"),
        location["lat"].try_cast("double").alias("lat"),
        location["lng"].try_cast("double").alias("lng"),
        parse_instant(parsed["at"]).alias("at"),
        parse_instant(location["at"]).alias("location_at"),
        parse_instant(data["start"]).alias("start"),
        parse_instant(data["finish"]).alias("finish"),
    ]


def classify_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every raw line with its parsed envelope and an ``_is_object`` flag.

    ``keep`` lists the raw columns carried along (default: all but ``line``
    plus ``line`` itself). The result has the envelope columns of
    :func:`parse_envelopes` followed by ``_is_object``.
    """
    keep = list(raw.columns) if keep is None else keep
    staged = raw.select(*keep, _parsed(F.col("line")).alias(_PARSED))
    return staged.select(*keep, *_typed_fields(F.get(_PARSED, F.lit(0))),
                         _is_single_object(F.col(_PARSED)).alias(_IS_OBJECT))


def parse_envelopes(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed envelope row per raw line that is a single JSON object.

    ``raw`` has a ``line`` column plus the columns listed in ``keep``
    (default ``source_file`` and ``line_no`` when present). Output columns:
    the kept columns, then event, on, organization_id, data_id, lat, lng,
    at, location_at, start, finish. Times are instants (see
    :func:`fleetlake.functions.parse_instant`); text that does not parse is null.
    """
    if keep is None:
        keep = [c for c in ("source_file", "line_no") if c in raw.columns]
    return classify_lines(raw, keep).where(F.col(_IS_OBJECT)).drop(_IS_OBJECT)


def vehicle_rows(envelopes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The vehicle table: envelopes tagged exactly ``vehicle``, whatever their event.

    Columns: organization_id, vehicle_id, event, vehicle_at, location_at,
    lat, lng, then any ``extra`` envelope columns (such as ``source_file``).
    Nothing is deduplicated; coordinates are kept as given.
    """
    return envelopes.where(F.col("on") == VEHICLE_TAG).select(
        "organization_id",
        F.col("data_id").alias("vehicle_id"),
        "event",
        F.col("at").alias("vehicle_at"),
        "location_at", "lat", "lng",
        *(extra or []),
    )


def period_rows(envelopes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The operating_period table: envelopes tagged exactly ``operating_period``.

    Columns: organization_id, op_id, event, at, start, finish, then any
    ``extra`` envelope columns. Create, update and delete events about one
    period stay separate rows; null and inverted bounds are kept.
    """
    return envelopes.where(F.col("on") == PERIOD_TAG).select(
        "organization_id",
        F.col("data_id").alias("op_id"),
        "event", "at", "start", "finish",
        *(extra or []),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines that reach neither entity table, with the reason.

    ``not_object`` for a line that is not a single JSON object; otherwise
    ``unknown_entity`` for a missing, null or unrecognised ``on`` tag.
    Lines with unparseable times or null ids are not quarantined.
    """
    keep = list(raw.columns)
    classified = classify_lines(raw, keep)
    reason = (F.when(~F.col(_IS_OBJECT), F.lit(NOT_OBJECT))
              .when(F.col("on").isNull() | ~F.col("on").isin(VEHICLE_TAG, PERIOD_TAG),
                    F.lit(UNKNOWN_ENTITY)))
    return (classified.select(*keep, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


__all__ = [
    "NOT_OBJECT", "UNKNOWN_ENTITY", "classify_lines", "parse_envelopes", "period_rows", "quarantine",
    "vehicle_rows",
]
