"""Lines that repeat across documents stay in one document only.

A line's key is the line without surrounding white space, with ASCII capitals
lowered. Lines are not moved: only 128-bit key hashes with document and
position are range-partitioned and sorted, each hash's first document is
streamed off, and what comes back per document is a bitmap of dropped lines.
Everything is DataFrame functions, so it stays inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, free_name, stored

MIN_CHARS = 10  # shorter keys may repeat
HOT_KEYS = 256  # hashes that may hold a large share of all lines; they are aggregated apart


def trimmed(line: Column) -> Column:
    """The line without surrounding ASCII white space."""
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def folded(line: Column) -> Column:
    """Equal for lines that differ in the case of ASCII letters only.

    Lowering the UTF-8 bytes as if they were Latin-1 also changes lead bytes,
    but never makes two characters equal: their numbers of continuation bytes
    still differ. It is many times faster than ``translate``.
    """
    return F.lower(F.decode(F.encode(line, "UTF-8"), "ISO-8859-1"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(id_column: str, text: str) -> list[Column]:
    """Tells rows apart that share an id but not a text."""
    return [F.col(f"`{id_column}`").alias("doc"), F.xxhash64(f"`{text}`").alias("version")]


def line_hashes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line that may be dropped: doc, version, position, and the key's two hashes."""
    lines = docs.select(*_row_key(id_column, text), F.posexplode(
        F.transform(_lines(F.col(f"`{text}`")), trimmed)).alias("position", "line"))
    return (lines.where(F.char_length("line") >= MIN_CHARS).withColumn("key", folded(F.col("line")))
            .select("doc", "version", "position", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))


def hot_hashes(lines: DataFrame) -> list[int]:
    """Up to HOT_KEYS hashes that are frequent in ``lines``, by a frequent-items sketch of fixed size."""
    top = lines.agg(F.expr(f"approx_top_k(h1, {HOT_KEYS}, {64 * HOT_KEYS})").alias("top")).first().top
    return [row["item"] for row in top or [] if row["count"] > 1000]


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc, version and position of every line that an earlier document (by id) holds too.

    Rows without an id count as one document after all others. Hashes that
    hold a large share of the lines would all land in one task; their first
    documents come from a map-side combined minimum instead. Which hashes take
    that way changes the work, not the result.
    """
    lines = stored(line_hashes(docs, id_column, text), "line-hashes")
    hot = hot_hashes(lines)
    is_hot = F.col("h1").isin(hot) if hot else F.lit(False)
    # Range partitions on the hashes satisfy the window, which then only streams the sorted rows.
    window = Window.partitionBy("h1", "h2").orderBy(F.asc_nulls_last("doc"), "position")
    cold = (lines.where(~is_hot).repartitionByRange("h1", "h2")
            .withColumn("first", F.first("doc").over(window)))
    found = cold.where(~F.col("doc").eqNullSafe(F.col("first"))).select("doc", "version", "position")
    if hot:
        often = lines.where(is_hot)
        first = often.groupBy("h1", "h2").agg(F.min("doc").alias("first"))  # a row per hot hash
        found = found.unionByName(often.join(F.broadcast(first), ["h1", "h2"])
                                  .where(~F.col("doc").eqNullSafe(F.col("first")))
                                  .select("doc", "version", "position"))
    return found


def drop_bitmaps(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc, version, and ``dropped``: a map from word number to 64 bits, one per line, set where a line goes.

    Words without a set bit are left out, so long documents that lose few
    lines have short bitmaps. Documents that keep all lines have no row.
    """
    words = (repeated_lines(docs, id_column, text)
             .groupBy("doc", "version", F.expr("cast(position div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")))
    return words.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        counts: bool = False) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; with ``counts``, also n_lines and n_dropped.

    Every row stays, also one whose lines all go (its text is then empty). A
    null text without dropped lines stays null. Repeated rows with one id are
    one document: none of them takes lines from another.
    """
    doc, version, dropped = (free_name(docs, name) for name in ("doc", "version", "dropped"))
    bitmaps = drop_bitmaps(docs, id_column, text).toDF(doc, version, dropped)
    joined = (docs.withColumn(free_name(docs, "row_version"), F.xxhash64(f"`{text}`")))
    row_version = joined.columns[-1]
    joined = joined.join(bitmaps, F.col(f"`{id_column}`").eqNullSafe(F.col(doc))
                         & (F.col(row_version) == F.col(version)), "left")
    lines, bits = _lines(F.col(f"`{text}`")), F.col(dropped)

    def stays(line: Column, position: Column) -> Column:
        word = F.coalesce(F.element_at(bits, F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.call_function("getbit", word, F.pmod(position, F.lit(64))) == 0

    kept = F.when(bits.isNull(), F.col(f"`{text}`")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    extra = []
    if counts:
        n_dropped = F.aggregate(F.map_values(bits), F.lit(0).cast("long"),
                                lambda total, word: total + F.bit_count(word))
        extra = [F.size(lines).cast("long").alias("n_lines"),
                 F.coalesce(n_dropped, F.lit(0).cast("long")).alias("n_dropped")]
    return joined.select(*(kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns), *extra)


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them go, and the SHA-256 of what stays."""
    docs = documents(spark, root).select("doc_id", "text")
    return drop_repeated_lines(docs, counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
