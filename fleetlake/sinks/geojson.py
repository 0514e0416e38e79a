"""Lines on a map as newline-delimited GeoJSON: one feature per line of text, so files can be split and appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_geojson(lines: DataFrame, path: str, properties: Sequence[str]) -> None:
    """Write each row's ``coordinates`` (pairs of lng and lat) as a LineString feature with ``properties``.

    ``path`` must not exist yet. Numbers are written so that they read back unchanged.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), "coordinates").alias("geometry"),
        F.struct(*properties).alias("properties"))
    lines.select(F.to_json(feature).alias("value")).write.text(path)


def read_geojson(spark: SparkSession, path: str, properties: Sequence[str]) -> DataFrame:
    """Read such features back: the text ``properties`` and ``coordinates``."""
    schema = ("geometry struct<coordinates: array<array<double>>>, properties struct<"
              + ", ".join(f"`{name}`: string" for name in properties) + ">")
    return spark.read.schema(schema).json(path).select(*(f"properties.`{name}`" for name in properties), "geometry.coordinates")
