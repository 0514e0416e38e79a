"""What the text operators share: table access, stored intermediates, measuring texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import work_dir
from fleetlake.sources.lake import read_table

# Words are runs of anything but the six ASCII white-space characters, which
# is what bytes.split() gives on UTF-8.
WORD = r"[^\x20\x09-\x0D]+"

# Frequent function words, by language.
COMMON_WORDS = {language: frozenset(word.encode() for word in words.split()) for language, words in {
    "en": "the of and to in is that for it with as was on by this are be from at an",
    "fr": "le la les de des et un une du en que qui dans pour par pas sur est au",
    "es": "el los las y del se por con para como su lo al es no más",
    "de": "der die das und den von zu mit sich auf ist ein eine im dem nicht für auch",
}.items()}


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, and what else it holds."""
    return read_table(spark, root, "documents")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of ``df``.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured(docs: DataFrame, name: str, ddl: str, measure: Callable[[list[bytes]], Sequence],
             keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct column ``name`` measured from each text.

    ``measure`` gets the UTF-8 texts of an Arrow batch and returns one Arrow
    array (or list) per field of ``ddl``. Rows keep their order; nothing is
    shuffled. ``text`` is passed on only if it is in ``keep``.
    """
    fields = T.StructType.fromDDL(ddl)
    columns = list(dict.fromkeys([*keep, text]))
    schema = T.StructType([docs.schema[c] for c in keep]).add(name, fields, False)
    types = [_arrow_type(f.dataType) for f in fields]
    names = fields.names
    keep = list(keep)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(columns.index(text)).cast(pa.binary()).fill_null(b"").to_pylist()
            values = [v if isinstance(v, pa.Array) else pa.array(v, t)
                      for v, t in zip(measure(texts), types, strict=True)]
            added = pa.StructArray.from_arrays(values, names=names)
            yield pa.RecordBatch.from_arrays([*(batch.column(columns.index(c)) for c in keep), added],
                                             names=[*keep, name])

    return docs.select(*(F.col(f"`{c}`") for c in columns)).mapInArrow(over, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
