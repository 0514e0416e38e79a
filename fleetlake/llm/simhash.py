"""Near duplicates by SimHash: exact comparison of 64-bit fingerprints, tile by tile.

Equal fingerprints are merged first. Two fingerprints within the radius agree
in at least one of radius + 1 bit bands, so each band's values bring
candidates together; there, tiles of fingerprints sorted by population count
are compared by exclusive-or and bit count, and tile pairs whose counts
differ by more than the radius are skipped. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, free_name, measured, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE = 256
_CHUNK = 1 << 16  # shingles unpacked at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles of ``text``, as an unsigned integer."""
    words = text.lower().split()  # ASCII only, on bytes
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = hashes[at:at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS,
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``name``, a struct with the text's fingerprint as a signed long ``bits``."""
    def measure(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]
    return measured(docs, name, "bits long", measure, keep)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while not np.array_equal(found, further := parent[found]):
        found = further
    return found


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while left.size:
        a, b = _roots(parent, left), _roots(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def tile_links(bits: np.ndarray, band: np.ndarray, max_bits: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the position of one it is linked to, or its own.

    ``bits`` is sorted by band value and population count. The links span the
    same groups as all pairs within ``max_bits`` that share a band value, but
    number at most one per fingerprint.
    """
    parent, counts, n = np.arange(len(bits)), np.bitwise_count(bits).astype(np.int16), len(bits)
    for a in range(0, n, tile):
        x = bits[a:a + tile, None]
        last = min(a + tile, n) - 1
        for b in range(a, n, tile):
            # Later tiles matter while they go on with the last band value, within the radius of its counts.
            if b > a and (band[b] != band[last] or counts[b] - counts[last] > max_bits):
                break
            near = np.bitwise_count(x ^ bits[None, b:b + tile]) <= max_bits
            left, right = np.nonzero(np.triu(near, 1) if a == b else near)
            _unite(parent, left + a, right + b)
    return _roots(parent, np.arange(n))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``low``, ``high``) between the nodes of ``prints`` (node, bits: distinct) within ``max_bits``.

    A task holds the 16-byte rows of its own shuffle partition.
    """
    width = -(-64 // (max_bits + 1))
    bands = [F.struct(F.lit(i).alias("band"), F.expr(
        f"shiftrightunsigned(bits, {i * width}) & {(1 << min(width, 64 - i * width)) - 1}L").alias("value"))
        for i in range(max_bits + 1)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
        if not parts:
            return
        node, bits, band, value = (np.concatenate(column) for column in zip(*parts, strict=True))
        linked = tile_links(bits.view(np.uint64), value * (max_bits + 1) + band, max_bits)
        far = np.flatnonzero(linked != np.arange(len(node)))
        ends = node[far], node[linked[far]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))],
                                         names=["low", "high"])

    keyed = prints.select("node", "bits", F.explode(F.array(*bands)).alias("at")).select("node", "bits", "at.*")
    return (keyed.repartition("band", "value").sortWithinPartitions("band", "value", F.bit_count("bits"))
            .mapInArrow(compare, "low long, high long").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (low < high), component being the smallest node reachable.

    Alternates two steps that replace each node's links by links to its
    smallest neighbour, until all links point at their component's smallest
    node. Each round is written to the shared work area.
    """
    def hook(edges: DataFrame) -> DataFrame:
        """``edges`` (high, low): each node's other smaller neighbours are linked to its smallest one."""
        smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), "least")
        return moved.union(smallest).toDF("high", "low").distinct()

    def spread(edges: DataFrame) -> DataFrame:
        """Larger neighbours of each node are linked to the smallest of its neighbours and itself."""
        least = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        return (edges.join(least, "low", "left")
                .select("high", F.coalesce("least", "low").alias("low")).distinct())

    edges = stored(links.select("high", "low"), "links")
    while True:
        chained = edges.select("high").join(edges.select(F.col("low").alias("high")), "high", "left_semi").limit(1)
        doubled = edges.groupBy("high").count().where("count > 1").select("high").limit(1)
        if chained.union(doubled).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges = stored(spread(hook(edges)), "links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          keep: tuple[str, ...] = ("doc_id",), name: str = "near") -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``name``: a struct of ``bits`` and ``component``.

    ``component`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Texts without words, null ones included, have
    fingerprint zero. A document without an id joins the group of its own
    fingerprint, and has a null component if no document there has an id.
    """
    printed = stored(add_fingerprints(docs, name, shingle_words, tuple(dict.fromkeys((*keep, "doc_id")))),
                     "fingerprints")
    prints = stored(printed.groupBy(F.col(f"{name}.bits").alias("bits")).agg(F.min("doc_id").alias("node"))
                    .where("node is not null"), "distinct-fingerprints")
    # A document id may come with several texts: their fingerprints then share a node, which links them.
    groups = smallest_reachable(linked_fingerprints(prints, max_bits).where("low < high"))
    by_bits = (prints.join(groups, "node", "left")
               .select(F.col("bits").alias("_bits"), F.coalesce("component", "node").alias("_component")))
    return (printed.join(by_bits, F.col(f"{name}.bits") == F.col("_bits"), "left")
            .select(*(f"`{c}`" for c in keep), F.struct(F.col(f"{name}.bits").alias("bits"),
                                                       F.col("_component").alias("component")).alias(name)))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group, with the same columns.

    Rows repeated with that id are cut to one; documents without an id stay
    only where no document with an id has their fingerprint.
    """
    name = free_name(docs, "near")
    groups = near_duplicate_groups(docs, shingle_words, max_bits, ("doc_id",), name)
    gone = groups.where(F.col("doc_id") != F.col(f"{name}.component")).select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
    return kept.dropDuplicates(["doc_id", "text"])


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, root).select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("near.bits")), 16, "0").alias("fingerprint"),
                         F.col("near.component").alias("component_id"))
