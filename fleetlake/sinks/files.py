"""Write and read lake datasets with the library's format conventions.

* The format is chosen by name (parquet, csv, json, orc, text, ...), and any
  extra option is passed through to Spark's writer.
* Save modes are Spark's: ``errorifexists`` (the default) fails on an
  existing folder; ``append``, ``overwrite`` and ``ignore`` pass through.
* A codec of None leaves the format's own default (snappy Parquet and ORC,
  plain JSON), except CSV, which is gzip-compressed unless told otherwise.
  ``gzip`` for ORC means its zlib codec.
* CSV files carry a header and standard quoting: quotes are doubled, no
  whitespace is trimmed, and nulls are written as ``\\N`` so that an empty
  string survives a round trip as an empty string. A text that is itself
  ``\\N`` gets one more backslash in front, which reading takes off again.
* JSON and CSV times keep microseconds and their offset.
* Partitioned writes rebalance rows on the partition columns first, so that
  each folder gets few files, while adaptive execution splits a partition
  that holds a hot value instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

NULL_MARK = "\\N"

CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK,
    "multiLine": "true", "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT}

DEFAULT_CODECS = {"csv": "gzip"}
_ORC_CODECS = {"gzip": "zlib"}
_NO_CODEC = {"none", "uncompressed"}


def _codec(file_format: str, compression: str | None) -> str | None:
    fmt = file_format.lower()
    codec = DEFAULT_CODECS.get(fmt) if compression is None else compression.lower()
    if codec is None:
        return None
    if codec in _NO_CODEC:
        return "none" if fmt in ("orc", "parquet") else None
    if fmt == "orc":
        return _ORC_CODECS.get(codec, codec)
    return codec


def _format_defaults(file_format: str, for_write: bool) -> dict[str, str]:
    fmt = file_format.lower()
    if fmt == "csv":
        return dict(CSV_WRITE_OPTIONS if for_write else CSV_READ_OPTIONS)
    if fmt == "json":
        return dict(JSON_OPTIONS)
    return {}


def _with_marks(df: DataFrame, options: dict[str, str], pattern: str, change: Callable[[Column], Column],
                skip: Sequence[str] = ()) -> DataFrame:
    """Change the texts that match ``pattern`` where nulls have their usual mark in CSV."""
    if options.get("nullValue") != NULL_MARK:
        return df
    return df.select(*(
        F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in skip else F.col(f"`{f.name}`") for f in df.schema.fields))


def write_dataset(df: DataFrame, path: str, file_format: str = "parquet",
                  partition_columns: Sequence[str] | None = None, mode: str = "errorifexists",
                  compression: str | None = None, **options: str) -> None:
    """Write ``df`` to ``path`` in ``file_format``.

    ``options`` override the format conventions above (for example
    ``sep=';'``) and reach Spark's writer unchanged. With
    ``partition_columns`` the data lands in one ``col=value`` folder per
    value; null values go to ``__HIVE_DEFAULT_PARTITION__``.
    """
    opts = _format_defaults(file_format, for_write=True)
    opts.update({k: str(v) for k, v in options.items()})
    codec = _codec(file_format, compression)
    if codec is not None:
        opts["compression"] = codec
    cols = list(partition_columns or [])
    if file_format.lower() == "csv":
        df = _with_marks(df, opts, r"^\\+N\z", lambda text: F.concat(F.lit("\\"), text), cols)
    data = df.hint("rebalance", *cols) if cols else df
    writer = data.write.format(file_format).mode(mode).options(**opts)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def read_dataset(spark: SparkSession, path: str, file_format: str = "parquet",
                 schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read a dataset written by :func:`write_dataset`, with the same conventions.

    A declared ``schema`` fixes column types, including those of partition
    columns, which would otherwise be inferred from folder names.
    """
    opts = _format_defaults(file_format, for_write=False)
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.format(file_format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if file_format.lower() == "csv":
        df = _with_marks(df, opts, r"^\\{2,}N\z", lambda text: F.substring(text, 2, 2**31 - 1))
    return df
