"""Code length of texts under a context-tree-weighting model of bytes.

Every byte is eight binary decisions. For each decision and each context of
zero to five preceding bytes, a Krichevsky-Trofimov estimate is kept, and
context-tree weighting mixes the estimates of all depths. Contexts are taken
from the running text, over the ends of words. The tree grows with the corpus.
It is spread over the tasks by the two last bytes of its contexts, and only its
two top levels, at most 2^16 contexts of 2^8 bytes, are gathered in one place.

Texts are taken in chunks. A chunk sends each of its distinct keys (contexts
with their byte, and words) once to the bucket that holds it, and gets one
value back for each, in the same order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.pu_classifier import held_out
from fleetlake.llm.text import documents, free_name, stored

DEPTH = 5  # bytes of the longest context
TOP = 2  # bytes of context that decide which bucket holds a subtree
CHUNK_BYTES = 8_000_000  # a chunk ends with the text that reaches this size,
CHUNK_TEXTS = 1 << 16  # or with this many texts, whose numbers then fit beside a code in 64 bits
WEIGHED_AT_ONCE = 1_000_000  # codes, unless one bucket has more
WORDS = 1 << 8 * TOP  # the first of the 256 buckets of words; those before it hold byte codes
END = b"\xff"  # the word that ends a text; never part of UTF-8


def tokens(text: bytes) -> list[bytes]:
    """Words of a text, with ASCII capitals lowered, and its end."""
    return [*text.lower().split(), END]


def byte_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all bytes of ``texts``, sorted, and the number of each one's text.

    A code is the DEPTH bytes before, the last one first, and then the byte.
    Zeros stand before a text.
    """
    gap = bytes(DEPTH)
    data = np.frombuffer(gap + gap.join(texts) + bytes(7 - DEPTH), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    n = len(data) - 7
    # Eight bytes read as a little-endian number have the last one in front; the shift drops those after the context.
    packed = np.ndarray(n, "<u8", data, strides=(1,)) << np.uint64(8 * (8 - DEPTH))
    packed |= data[DEPTH:DEPTH + n].astype(np.uint64) << np.uint64(16)
    packed |= np.repeat(np.arange(len(texts), dtype=np.uint64), lengths + DEPTH)[:n]
    packed = packed[np.repeat(np.tile([True, False], len(texts)), np.stack([lengths, np.full_like(lengths, DEPTH)], 1).ravel())[:n]]
    packed.sort()
    return (packed >> np.uint64(16)).view(np.int64), packed.astype(np.uint16)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, sorted, and the number of each one's text."""
    words = [text.split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, lengths.sum())
    order = np.argsort(hashes)
    return hashes[order], np.repeat(np.arange(len(words)), lengths)[order]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    low = np.log(np.multiply.reduce([x + i for i in range(8)]))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - low


@dataclass
class _Nodes:
    """One decision in all contexts of one depth, sorted by ``key``: the bits decided before, then the context."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None  # log probability of the same decisions in longer contexts

    def __post_init__(self) -> None:
        z, o = self.zeros, self.ones
        own = _log_gamma(z + 0.5) + _log_gamma(o + 0.5) - math.log(math.pi) - _log_gamma(z + o + 1.0)
        self.seen, self.one = z + o > 0, (o + 0.5) / (z + o + 1)
        if self.below is None:
            self.whole = own
        else:
            self.whole = np.logaddexp(own, self.below) - math.log(2)
            self.weight = np.exp(own - math.log(2) - self.whole)

    def shorter(self) -> tuple[_Nodes, np.ndarray]:
        """The same decision in contexts one byte shorter, and where each of these nodes has gone."""
        first, up = _runs(self.key >> 8)
        sums = (np.add.reduceat(x, first) for x in (self.zeros, self.ones, self.whole))
        return _Nodes(self.key[first] >> 8, *sums), up

    def mixed(self, up: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of a one in longer contexts mixed with that here, which stands alone where they were never seen."""
        here, weight = self.one[up], self.weight[up]
        return np.where(seen, weight * here + (1 - weight) * deeper, here)


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, and the number of each key's run."""
    new = np.append(True, key[1:] != key[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _decision(codes: np.ndarray, counts: np.ndarray, level: int, depth: int) -> tuple[_Nodes, np.ndarray, np.ndarray, np.ndarray]:
    """Bit ``level`` of the codes' last bytes: its nodes at full depth; the codes' order, their nodes and bits in it."""
    last = codes & 255
    key = (last >> 8 - level) << 8 * depth | codes >> 8
    order = np.argsort(key, kind="stable")
    key, ones = key[order], (last[order] >> 7 - level) & 1
    first, group = _runs(key)
    n = counts[order].astype(np.float64)
    return _Nodes(key[first], np.add.reduceat(n * (1 - ones), first), np.add.reduceat(n * ones, first)), order, group, ones


def top_levels(codes: np.ndarray, counts: np.ndarray) -> list[tuple[_Nodes, _Nodes, np.ndarray]]:
    """For each bit, the nodes of one-byte contexts and of the empty one, from codes with TOP bytes of context.

    They are weighted against the plain estimates of two-byte contexts.
    """
    levels = []
    for level in range(8 if len(codes) else 0):
        one_byte, _ = _decision(codes, counts, level, TOP)[0].shorter()
        levels.append((one_byte, *one_byte.shorter()))
    return levels


def byte_costs(codes: np.ndarray, counts: np.ndarray, top: list[tuple[_Nodes, _Nodes, np.ndarray]]) -> np.ndarray:
    """log10 probability of each code's byte in its context.

    ``codes`` are distinct and hold whole subtrees: all codes whose contexts
    end in the same TOP bytes. ``counts`` may be zero.
    """
    result = np.zeros(len(codes))
    for level, (one_byte, empty, above) in enumerate(top if len(codes) else []):
        nodes, order, group, ones = _decision(codes, counts, level, DEPTH)
        probability, seen, at = nodes.one, nodes.seen, np.arange(len(nodes.key))
        for _ in range(DEPTH - TOP):
            nodes, up = nodes.shorter()
            at = up[at]
            probability, seen = nodes.mixed(at, probability, seen), nodes.seen[at]
        at = np.searchsorted(one_byte.key, nodes.key >> 8)[at]
        probability = one_byte.mixed(at, probability, seen)
        probability = empty.mixed(above[at], probability, one_byte.seen[at])[group]
        result[order] += np.log10(np.where(ones == 1, probability, 1 - probability))
    return result


def _starts(key: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(values), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return _packed(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpacked_keys(data: bytes, bucket: int) -> np.ndarray:
    kind = _key_type(bucket)
    return np.cumsum(_unpacked(data, kind), dtype=kind)


def _key_type(bucket: int) -> str:
    """Byte codes leave out the bytes that their bucket stands for."""
    return "<u4" if bucket < WORDS else "<u8"


def _value_type(bucket: int) -> str:
    """log10 probabilities of byte codes, numbers of words."""
    return "<f4" if bucket < WORDS else "<i8"


def _batch(schema: dict[str, pa.DataType], **columns) -> pa.RecordBatch:
    """The given columns, and nulls in the others of ``schema``."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([c if isinstance(c := columns.get(name), pa.Array) else pa.nulls(n, kind) if c is None
                                       else pa.array(c, kind) for name, kind in schema.items()], names=[*schema])


def key_counts(docs: DataFrame, row: str, training: str) -> DataFrame:
    """The packed texts of ``docs`` with their chunk (bucket -1), and each chunk's keys by bucket.

    ``n`` has the number of each key in texts whose ``training`` is true.
    """
    schema = {"chunk": pa.int64(), "bucket": pa.int32(), "row": pa.int64(), "text": pa.binary(), "keys": pa.binary(), "n": pa.binary()}

    def chunk(rows: list[int], texts: list[bytes], training: list[bool]) -> Iterator[pa.RecordBatch]:
        yield _batch(schema, chunk=np.full(len(rows), rows[0]), bucket=np.full(len(rows), -1), row=rows, text=[zlib.compress(t, 1) for t in texts])
        counts = np.array([bool(t) for t in training], np.int64)
        for first_bucket, (keys, own) in ((0, byte_codes(texts)), (WORDS, word_hashes(texts))):
            first = _starts(keys)
            n, keys = np.add.reduceat(counts[own], first).astype("<u4"), keys[first]
            bucket = first_bucket + (keys >> (8 * (DEPTH + 1 - TOP) if first_bucket == 0 else np.uint64(56))).astype(np.int64)
            parts = _starts(bucket)
            yield _batch(schema, chunk=np.full(len(parts), rows[0]), bucket=bucket[parts],
                         keys=[*map(_packed_keys, np.split(keys.astype(_key_type(first_bucket)), parts[1:]))],
                         n=[*map(_packed, np.split(n, parts[1:]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for number, text, counts in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(),
                                            strict=True):
                waiting.append((number, b" ".join(tokens(text.as_py() or b"")), counts))
                size += len(waiting[-1][1])
                if size >= CHUNK_BYTES or len(waiting) == CHUNK_TEXTS:
                    yield from chunk(*map(list, zip(*waiting, strict=True)))
                    waiting, size = [], 0
        if waiting:
            yield from chunk(*map(list, zip(*waiting, strict=True)))

    return docs.select(row, "text", training).mapInArrow(count, "chunk long, bucket int, row long, text binary, keys binary, n binary")


def _merged(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sums of their numbers."""
    all_keys, all_n = np.concatenate(keys), np.concatenate(n).astype(np.int64)
    order = np.argsort(all_keys, kind="stable")
    all_keys = all_keys[order]
    first = _starts(all_keys)
    return all_keys[first], np.add.reduceat(all_n[order], first)


def bucket_totals(counted: DataFrame) -> DataFrame:
    """One row for each bucket of ``key_counts``: its distinct keys and their numbers ``n`` in the whole corpus.

    ``total`` is the sum of ``n``, and ``seen`` counts the keys with any.
    ``last`` and ``last_n`` have the sums by the codes' last byte.
    """
    schema = {"bucket": pa.int32(), "keys": pa.binary(), "n": pa.binary(), "total": pa.int64(), "seen": pa.int64(),
              "last": pa.binary(), "last_n": pa.binary()}

    def whole(bucket: int, keys: list[np.ndarray], n: list[np.ndarray]) -> pa.RecordBatch:
        k, sums = _merged(keys, n)
        byte = (k & k.dtype.type(255)).astype(np.int64)
        last = np.flatnonzero(np.bincount(byte))
        last_n = np.bincount(byte, sums)[last].astype(np.int64)
        return _batch(schema, bucket=[bucket], keys=[_packed_keys(k)], n=[_packed(sums)], total=[int(sums.sum())],
                      seen=[int(np.count_nonzero(sums))], last=[last.astype(np.uint8).tobytes()], last_n=[last_n.tobytes()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, n, size, limit = None, [], [], 0, 0
        for batch in batches:
            for bucket, k, m in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != current:
                    if keys:
                        yield whole(current, keys, n)
                    current, keys, n, size, limit = bucket, [], [], 0, 4_000_000
                keys.append(_unpacked_keys(k, bucket))
                n.append(_unpacked(m, "<u4"))
                size += len(keys[-1])
                if size > limit:  # memory follows the distinct keys, not the number of chunks
                    keys, n = ([x] for x in _merged(keys, n))
                    size = len(keys[0])
                    limit = 2 * size + 4_000_000
        if keys:
            yield whole(current, keys, n)

    return (counted.where("bucket >= 0").select("bucket", "keys", "n").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(add, "bucket int, keys binary, n binary, total long, seen long, last binary, last_n binary"))


def code_costs(totals: DataFrame) -> DataFrame:
    """(bucket, keys, found): ``byte_costs`` of all byte codes in ``totals``."""
    totals = totals.where(F.col("bucket") < WORDS)
    short = [(bucket << 8 | np.frombuffer(last, np.uint8).astype(np.int64), np.frombuffer(n, "<i8"))
             for bucket, last, n in zip(*(c.to_pylist() for c in totals.select("bucket", "last", "last_n").toArrow().columns), strict=True)]
    none = np.zeros(0, np.int64)
    codes, counts = (np.concatenate([none, *column]) for column in (zip(*short, strict=True) if short else ((), ())))
    sent = totals.sparkSession.sparkContext.broadcast(top_levels(codes, counts))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for place, (bucket, keys, n) in enumerate(zip(*(column.to_pylist() for column in batch.columns), strict=True), 1):
                codes = np.int64(bucket) << 8 * (DEPTH + 1 - TOP) | _unpacked_keys(keys, bucket).astype(np.int64)
                waiting.append((codes, _unpacked(n, "<i8")))
                size += len(codes)
                if size >= WEIGHED_AT_ONCE or place == batch.num_rows:
                    costs = byte_costs(*map(np.concatenate, zip(*waiting, strict=True)), sent.value).astype("<f4")
                    parts = np.split(costs, np.cumsum([len(c) for c, _ in waiting])[:-1])
                    part = batch.slice(place - len(waiting), len(waiting))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([*map(_packed, parts)], pa.binary())],
                                                     names=["bucket", "keys", "found"])
                    waiting, size = [], 0

    return totals.select("bucket", "keys", "n").mapInArrow(weigh, "bucket int, keys binary, found binary")


def answers(counted: DataFrame, known: DataFrame) -> DataFrame:
    """(chunk, bucket, found): the values in ``known`` (bucket, keys, found) of each chunk's keys, in their order."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = values = None
        for batch in batches:
            chunks, buckets, found = [], [], []
            for bucket, chunk, wanted, given in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                wanted = _unpacked_keys(wanted, bucket)
                if given is not None:  # comes before the bucket's chunks
                    keys, values = wanted, _unpacked(given, _value_type(bucket))
                else:
                    chunks.append(chunk)
                    buckets.append(bucket)
                    found.append(_packed(values[np.searchsorted(keys, wanted)]))
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(buckets, pa.int32()), pa.array(found, pa.binary())],
                                             names=["chunk", "bucket", "found"])

    asked = counted.where("bucket >= 0").select("bucket", "chunk", "keys", F.lit(None).cast("binary").alias("found"))
    return (known.select("bucket", F.lit(-1).cast("long").alias("chunk"), "keys", "found").union(asked)
            .repartition("bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(look_up, "chunk long, bucket int, found binary"))


def add_scores(docs: DataFrame, training: str, keep: tuple[str, ...] = ("doc_id",), name: str = "scores",
               from_files: bool = False) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``name``, learned from rows whose column ``training`` is true.

    ``score`` is the log10 probability of the text in lower case with single
    spaces, its end included, and ``bits_per_byte`` its code length per byte;
    ``base`` is the log10 probability under single-word frequencies.
    ``n_tokens`` and ``n_known`` count its words and end, and those seen in
    training; ``train_tokens`` counts all of training. Null texts are empty
    ones, each row is scored on its own, and without training rows all words
    are unknown.

    Rows are numbered by their place, twice. That gives the same numbers only
    for rows that come straight ``from_files``; others are stored first.
    """
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    if not from_files:
        numbered = stored(numbered, "numbered-texts")
    counted = stored(key_counts(numbered, row, training), "key-counts")
    totals = stored(bucket_totals(counted), "key-totals")
    words = totals.where(F.col("bucket") >= WORDS)
    n_all, n_words = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    share = n_all + 0.5 * (n_words + 1)
    found = answers(counted, code_costs(totals).union(words.select("bucket", "keys", "n")))

    def scored(rows: list[int], texts: list[bytes], costs: list[np.ndarray], numbers: list[np.ndarray]) -> pa.RecordBatch:
        codes, own = byte_codes(texts)
        times = np.diff(np.append(_starts(codes), len(codes)))
        score = np.bincount(own, np.repeat(np.concatenate(costs), times), len(texts))
        hashes, own = word_hashes(texts)
        n = np.repeat(np.concatenate(numbers), np.diff(np.append(_starts(hashes), len(hashes))))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        values = {"n_tokens": np.bincount(own, minlength=len(texts)), "n_known": np.bincount(own[n > 0], minlength=len(texts)),
                  "train_tokens": np.full(len(texts), n_all), "base": np.bincount(own, np.log10((n + 0.5) / share), len(texts)),
                  "score": score, "bits_per_byte": -score / math.log10(2) / sizes}
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.StructArray.from_arrays([*map(pa.array, values.values())], [*values])],
                                          names=["_row", "_scores"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, ([], [], [], [])
        for batch in batches:
            for chunk, bucket, number, text, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if chunk != current:
                    if parts[0]:
                        yield scored(*parts)
                    current, parts = chunk, ([], [], [], [])
                if bucket < 0:
                    parts[0].append(number)
                    parts[1].append(zlib.decompress(text))
                else:
                    parts[2 if bucket < WORDS else 3].append(_unpacked(values, _value_type(bucket)))
        if parts[0]:
            yield scored(*parts)

    texts = counted.where("bucket < 0").select("chunk", "bucket", "row", "text", F.lit(None).cast("binary").alias("found"))
    none = F.lit(None)
    scores = (texts.union(found.select("chunk", "bucket", none.cast("long"), none.cast("binary"), "found"))
              .repartition("chunk").sortWithinPartitions("chunk", "bucket")
              .mapInArrow(score, "_row long, _scores struct<n_tokens: long, n_known: long, train_tokens: long, base: double, "
                                 "score: double, bits_per_byte: double>"))
    # Where rows have come from the same files, they have the same numbers.
    return numbered.select(*(f"`{c}`" for c in keep), row).join(scores, F.col(row) == F.col("_row")).select(
        *(f"`{c}`" for c in keep), F.col("_scores").alias(name))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Code length of every document, beside its probability under single-word frequencies; both learn from four fifths of the ids."""
    docs = documents(spark, root).select("doc_id", "text", (~held_out(1)).alias("training"))
    return add_scores(docs, "training", ("doc_id", "training"), from_files=True).select(
        "doc_id", (~F.col("training")).alias("held_out"), "scores.n_tokens", "scores.n_known", "scores.train_tokens",
        F.col("scores.base").alias("base_score"), "scores.score", "scores.bits_per_byte")
