"""Phrases whose words keep company: contiguous word pairs and triples that are frequent and tightly bound.

Toivonen's method: a sample proposes frequent words and pairs. One pass over
all texts then counts every phrase whose parts are proposed; that
covers the proposals and their negative border, the smallest phrases that were not
proposed. Where a border phrase turns out frequent, longer phrases that hold it
may be frequent too, and a further pass counts those, until no border phrase is.

These passes count phrases by a 64-bit hash, which keeps the shuffles small. Two phrases that share a
hash can only seem more frequent than they are, so none is missed; a last pass counts
the frequent ones by their text. What is proposed or frequent reaches the tasks as bitmaps of
fixed size, where a shared bit likewise only adds phrases to count.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, stored

MIN_COUNT = 10
SAMPLE = 8  # one text in so many is in the sample
BITS = 1 << 26  # of a bitmap
PART_BYTES = 4 << 20  # of text that a task counts at a time
COVERED = 50  # percent of a phrase's occurrences within one longer phrase that make it redundant
TOP = 2_000
SPREAD = 64  # parts of a language that are ranked apart first
_STEP = np.uint64(0x9E3779B97F4A7C15)  # between the words of a phrase's hash

# Lowers A-Z, makes tabs spaces and everything that ends a piece a newline.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Phrases:
    """A set of phrases of one to three words: for each length a bitmap of fixed size over their hashes."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros((3, BITS // 64), np.uint64) if bits is None else bits

    def __reduce__(self) -> tuple:
        return _unpacked, (zlib.compress(self.bits.tobytes(), 1),)  # mostly zeros, and sent with every task

    def __or__(self, other: Phrases) -> Phrases:
        return Phrases(self.bits | other.bits)

    def __eq__(self, other: object) -> bool:
        """Whether both let the same phrases count; triples are no part of longer phrases."""
        return isinstance(other, Phrases) and np.array_equal(self.bits[:2], other.bits[:2])

    def has(self, words: int, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash's bit is set among phrases of so many words."""
        at = hashes & np.uint64(BITS - 1)
        return (self.bits[words - 1][(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _unpacked(packed: bytes) -> Phrases:
    return Phrases(np.frombuffer(zlib.decompress(packed), np.uint64).reshape(3, -1))


def as_bitmaps(hashed: DataFrame) -> Phrases:
    """The phrases of ``hashed`` (words, hash) as bitmaps, which the driver can hold however many there are."""
    at = F.col("hash").bitwiseAND(F.lit(BITS - 1))
    cells = (hashed.groupBy("words", F.shiftright(at, 6).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
             .toArrow())
    found = Phrases()
    found.bits[cells["words"].to_numpy() - 1, cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


class _Tokens:
    """One language's texts as numbered words; 0 is the end of a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        number[b"\n"]
        words = b"\n".join(texts).translate(_FOLD).replace(b"\n", b" \n ").split(b" ")
        self.ids = np.fromiter(map(number.__getitem__, filter(None, words)), np.int64)
        self.words = list(number)
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in self.words), np.uint64, len(self.words))

    def countable(self, words: int, phrases: Phrases | None) -> np.ndarray:
        """Where a phrase of so many words begins whose shorter parts are all in ``phrases``, or all phrases."""
        if words == 1:
            return self.ids > 0
        parts = self.countable(words - 1, phrases)
        if phrases is not None:
            parts &= phrases.has(words - 1, self.phrase_hashes(words - 1))
        return parts[:-1] & parts[1:]

    def phrase_hashes(self, words: int) -> np.ndarray:
        """The hash of the phrase that begins at each position."""
        of_words = self.hashes[self.ids]
        found = of_words
        for k in range(1, words):
            found = found[:-1] * _STEP + of_words[k:]
        return found


def _hashed(part: _Tokens, known: Phrases | None, before: Phrases | None) -> Iterator[tuple]:
    """(words, hashes, counts) of the phrases that ``known`` lets count and ``before`` did not."""
    if before is None:
        yield 1, part.hashes[1:].view(np.int64), np.bincount(part.ids, minlength=len(part.words))[1:]
    for words in (2,) if known is None else (2, 3):
        now = part.countable(words, known)
        if before is not None:
            now &= ~part.countable(words, before)
        hashes, n = np.unique(part.phrase_hashes(words)[now], return_counts=True)
        yield words, hashes.view(np.int64), n


def _named(part: _Tokens, frequent: Phrases) -> Iterator[tuple]:
    """(words, phrases, counts) of the phrases in ``frequent``, and the number of all words as a phrase of none."""
    names, size = pa.array(part.words, pa.binary()).cast(pa.string()), len(part.words)
    yield 0, pa.array([""]), np.array([(part.ids > 0).sum()])
    for words in (1, 2, 3):
        at = np.flatnonzero(part.countable(words, None) & frequent.has(words, part.phrase_hashes(words)))
        key = part.ids[at]
        for k in range(1, words):  # numbers of distinct beginnings stay small, so keys cannot overflow
            key = np.unique(key, return_inverse=True)[1] * size + part.ids[at + k]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        yield words, pc.binary_join_element_wise(*(names.take(pa.array(part.ids[at[first] + k])) for k in range(words)), " "), n


def _per_language(docs: DataFrame, count: Callable[[_Tokens], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``count`` finds in the texts of each language, a few megabytes at a time: lang, words, phrase or hash, n."""
    name = schema.split(", ")[2].split()[0]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            for words, found, n in count(_Tokens(lang, texts)):
                found = found if isinstance(found, pa.Array) else pa.array(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.DictionaryArray.from_arrays(np.zeros(len(n), np.int32), [lang]).cast(pa.string()),
                     pa.array(np.full(len(n), words, np.int32)), found, pa.array(n.astype(np.int64))],
                    names=["lang", "words", name, "n"])

        for batch in batches:
            texts, held = defaultdict(list), defaultdict(int)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                texts[lang].append(text.as_py())
                held[lang] += len(texts[lang][-1])
                if held.get(lang) > PART_BYTES:
                    yield from rows(lang, texts.pop(lang))
                    del held[lang]
            for lang in list(texts):
                yield from rows(lang, texts.pop(lang))

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(over, schema)


def hashed_counts(docs: DataFrame, known: Phrases | None = None, before: Phrases | None = None) -> DataFrame:
    """words, hash, n: occurrences in ``docs`` (lang, text) of the phrases that ``known`` lets count.

    All words count, pairs of known words, and triples of two known
    pairs; without ``known``, all words and pairs. With ``before``, only what
    it did not let count. A language's phrases have hashes of their own.
    """
    found = _per_language(docs, lambda part: _hashed(part, known, before), "lang string, words int, hash long, n long")
    return found.groupBy("words", "hash").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: int = SAMPLE) -> DataFrame:
    """All phrases of one to three words that occur ``min_count`` times in their language: lang, words, phrase, n.

    ``docs`` has lang (null: und) and text. Null and empty texts hold no
    phrases; repeated rows count each time. A row with 0 words holds the
    number of all words of each language.
    """
    sampled = docs.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0)
    lowered = max(2, min_count // sample // 2)
    known, before, frequent = as_bitmaps(hashed_counts(sampled).where(F.col("n") >= lowered)), None, Phrases()
    while known != before:
        found = as_bitmaps(hashed_counts(docs, known, before).where(F.col("n") >= min_count))
        known, before, frequent = known | found, known, frequent | found
    named = _per_language(docs, lambda part: _named(part, frequent), "lang string, words int, phrase string, n long")
    return stored(named.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= min_count) | (F.col("words") == 0)), "phrases")


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole² / (left * right)) in exact arithmetic."""
    whole, left, right = (x.cast("decimal(19,0)") for x in (whole, left, right))
    return F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(frequent: DataFrame, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their loosest joint binds.

    ``frequent`` comes from :func:`frequent_phrases`. Columns: lang, rank,
    phrase, a (its occurrences), l and r (those of the parts on either side of
    the joint), n (words of the language) and score. Pairs that mostly occur
    within one frequent triple are left out. Ties go to the more frequent
    phrase, then to the first in code point order.
    """
    part = F.split("phrase", " ")
    phrases = frequent.where("words > 1").withColumnRenamed("n", "a")
    joints = phrases.select("lang", "phrase", "words", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice(part, F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice(part, k + 1, F.col("words") - k), " ").alias("right")))).alias("cut")).select("*", "cut.*")
    sides = frequent.where("words in (1, 2)")
    joints = (joints.join(sides.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(sides.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    loosest = (joints.groupBy("lang", "phrase", "words", "a")
               .agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")))
    within = (phrases.where("words = 3").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(part, 1, 2), " "), F.array_join(F.slice(part, 2, 2), " "))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    kept = (loosest.join(within, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    for keys in (["lang", part_of], ["lang"]):  # no task ranks all of a language
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = frequent.where("words = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The tightest phrases of each language of the ``documents`` table."""
    return collocations(frequent_phrases(documents(spark, root).select("lang", "text")))
