"""Benchmark items in documents, also with other numbers, names or units.

Each run of name, number or unit words becomes one typed placeholder, each
other word its plain lower-case form, and windows of five such terms are hashed;
an item with fewer terms is one window of its own length. Spark joins the
windows of all texts with those of all items by hash, which gives the items
that a text may hold. These are aligned with the text: an item counts as leaked if at
least four fifths of its windows are found and the words behind the
placeholders change consistently: one value of the item stands for one value
in the document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, free_name, measured, stored
from fleetlake.sources.lake import read_table

WINDOW_WORDS = 5
MIN_SHARE = 0.8
FILTER_BITS = 1 << 27  # size of the bitmap that turns most windows of the texts away before the join: 16 MB
_BLOCK_BITS = 1 << 15  # bits that one bitmap of Spark's holds
SENT_TEXTS = 500_000  # hashes of leaking texts sent to all tasks; with more, the documents are shuffled to them
UNITS = frozenset((
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l ms s sec min h hr hrs "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms ounce ounces pound pounds liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees kmh mph w kw v a hz").split())
NUMBERS = frozenset((
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million").split())
_EDGES = " .,;:!?\"'()[]{}*#$%&|<>-_/\\"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def placeholder(word: str) -> str:
    """``<number>``, ``<unit>`` or ``<name>`` for words of these types, else the word's plain form.

    Any capitalised word counts as a name, so the first word of a sentence is
    treated alike wherever the sentence stands.
    """
    plain = word.strip(_EDGES)
    low = plain.lower()
    if low in NUMBERS or any(c.isdigit() for c in plain):
        return "<number>"
    if low in UNITS:
        return "<unit>"
    if plain[:1].isupper() and not plain[1:].isupper():
        return "<name>"
    return low


class _WordHashes(dict):
    """Hash of each word's placeholder form; forgets all words when there are many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(placeholder(word.decode("utf-8", "replace")))
        return value


_TYPED = np.array([xxhash.xxh64_intdigest(kind) for kind in ("<number>", "<unit>", "<name>")], np.uint64)


def _terms(words: list[bytes], hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's terms, and where each begins in ``words``; the end of the last one follows."""
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    again = np.append(False, values[1:] == values[:-1])[:len(words)]
    again &= (values == _TYPED[0]) | (values == _TYPED[1]) | (values == _TYPED[2])
    starts = np.flatnonzero(~again)
    return values[starts], np.append(starts, len(words))


def _windows(values: np.ndarray, width: int) -> np.ndarray:
    total = np.zeros(max(0, len(values) - width + 1), np.uint64)
    for i in range(width):
        total = (total ^ values[i:i + len(total)]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def _own_windows(values: np.ndarray) -> tuple[int, np.ndarray]:
    """The width of an item's windows, and their hashes; none without terms."""
    width = min(WINDOW_WORDS, len(values))
    return width, _windows(values, width) if width else np.zeros(0, np.uint64)


def _value(words: list[bytes], starts: np.ndarray, term: int) -> tuple[str, frozenset[str]]:
    """A term's placeholder, and its value: the words of a name, any of which may stand for it, else the whole."""
    run = [word.decode("utf-8", "replace") for word in words[starts[term]:starts[term + 1]]]
    plain = [word.strip(_EDGES) for word in run]
    kind = placeholder(run[0])
    return kind, frozenset(plain if kind == "<name>" else [" ".join(plain)])


class Templates:
    """The template windows of the items that a text may hold, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], hashes: _WordHashes):
        self.ids = [item for item, _ in items]
        self.words = [(text or "").encode().split() for _, text in items]
        terms = [_terms(words, hashes) for words in self.words]
        self.starts = [starts for _, starts in terms]
        own = [_own_windows(values) for values, _ in terms]
        self.widths = sorted({width for width, _ in own} - {0})
        self.only_values = [bool(len(values)) and bool(np.isin(values, _TYPED).all()) for values, _ in terms]
        found = [windows for _, windows in own]
        self.sizes = [len(windows) for windows in found]
        keys = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), self.sizes)[order]
        self.position = np.concatenate([np.zeros(0, int), *(np.arange(n) for n in self.sizes)])[order].astype(int)

    def leaked(self, text: bytes, hashes: _WordHashes) -> list[int]:
        """Ids of the items that ``text`` holds."""
        words = text.split()
        if not words or not len(self.keys):
            return []
        values, ends = _terms(words, hashes)
        starts: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for width in self.widths:
            windows = _windows(values, width)
            low = np.searchsorted(self.keys, windows)
            hits = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == windows)
            for at in hits.tolist():
                for entry in range(low[at], np.searchsorted(self.keys, windows[at], "right")):
                    item, position = int(self.item[entry]), int(self.position[entry])
                    starts[item][at - position].add(position)
        return sorted({self.ids[item] for item, shifts in starts.items() if self._holds(item, shifts, words, ends)})

    def _holds(self, item: int, shifts: dict[int, set[int]], words: list[bytes], ends: np.ndarray) -> bool:
        """Words added to or left out of the copy shift the alignment a little, so near shifts count together."""
        slack, least = self.sizes[item] // 5, MIN_SHARE * self.sizes[item]
        order = sorted(shifts)
        so_far = [0, *accumulate(len(shifts[s]) for s in order)]
        for shift in order:
            low, high = bisect_left(order, shift - slack), bisect_right(order, shift + slack)
            if so_far[high] - so_far[low] < least:
                continue
            near = {p: s for s in sorted(order[low:high], key=lambda s: -abs(s - shift)) for p in shifts[s]}
            if len(near) >= least and self._consistent(item, near, words, ends):
                return True
        return False

    def _consistent(self, item: int, aligned: dict[int, int], words: list[bytes], ends: np.ndarray) -> bool:
        """Four in five slots hold the value that the item's value most often stands for, and the reverse.

        Names that share a word are one value. An item of nothing but
        placeholders must stand there with its own values.
        """
        starts = self.starts[item]
        pairs = {(p + i, p + i + s) for p, s in aligned.items() for i in range(WINDOW_WORDS)
                 if p + i < len(starts) - 1 and p + i + s < len(ends) - 1}
        slots = Counter()
        for mine, theirs in pairs:
            kind, value = _value(self.words[item], starts, mine)
            if kind.startswith("<"):
                slots[value, _value(words, ends, theirs)[1]] += 1
        if self.only_values[item]:
            return sum(n for (mine, theirs), n in slots.items() if mine <= theirs) >= MIN_SHARE * slots.total()
        for side in (0, 1):
            partners: dict[frozenset[str], Counter] = defaultdict(Counter)
            for pair, n in slots.items():
                partners[pair[side]][pair[1 - side]] += n
            best = sum(max(sum(n for other, n in found.items() if other & value) for value in found) for found in partners.values())
            if best < MIN_SHARE * slots.total():
                return False
        return True


def telling_windows(items: DataFrame) -> DataFrame:
    """The rarer half of each item's windows: item, window, width, n (places in the item), and how many places are ``needed``.

    An item counts as found if at most ``missing`` of its windows lack, so of any
    ``2 * missing + 2`` of them ``missing + 2`` are there. Taking the rarest leaves
    the phrases that many items share out of the join. ``items`` has item and text.
    """
    def measure(texts: list[bytes]) -> list[list]:
        hashes = _WordHashes()
        own = [_own_windows(_terms(text.split(), hashes)[0]) for text in texts]
        return [[windows.view(np.int64).tolist() for _, windows in own], [width for width, _ in own]]

    windows = stored(measured(items, "own", "windows array<long>, width int", measure, ("item",)).select(
        "item", F.size("own.windows").alias("size"), "own.width", F.explode("own.windows").alias("window")), "item-windows")
    times = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times"))
    missing = (F.col("size") - F.ceil(F.col("size") * F.lit(MIN_SHARE))).cast("int")
    taken = F.least("size", 2 * missing + 2)
    rank = F.row_number().over(Window.partitionBy("item").orderBy("times", "window"))
    return (windows.join(times, "window").withColumn("rank", rank).where(F.col("rank") <= taken)
            .groupBy("item", "window", "width", (taken - missing).alias("needed")).agg(F.count(F.lit(1)).alias("n")))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a ``window`` take, as bytes; its size does not depend on the data."""
    place = F.col("window").bitwiseAND(FILTER_BITS - 1)
    blocks = windows.groupBy(F.floor(place / _BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(_BLOCK_BITS - 1)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for block, found in blocks:
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _texts_met(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """(key, text, windows) for each of the ``texts`` (key, text) that has a telling window; most texts have none."""
    widths = [row.width for row in telling.select("width").distinct().collect()]  # five at most
    sent = texts.sparkSession.sparkContext.broadcast(_bitmap(telling))

    def measure(batch: list[bytes]) -> list[list]:
        bits, hashes, last, result = sent.value, _WordHashes(), np.uint64(FILTER_BITS - 1), []
        for text in batch:
            values = _terms(text.split(), hashes)[0]
            windows = np.concatenate([np.zeros(0, np.uint64), *(_windows(values, width) for width in widths)])
            place = (windows & last).astype(np.int64)
            result.append(np.unique(windows[(bits[place >> 3] >> (place & 7) & 1).astype(bool)]).view(np.int64).tolist())
        return [result]

    met = measured(texts, "own", "windows array<long>", measure, ("key", "text")).where(F.size("own.windows") > 0)
    return stored(met.select("key", "text", "own.windows"), "texts-met")


def leaks_by_text(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item_ids) for the ``texts`` (key, text) that hold benchmark items; equal texts have equal keys."""
    items = (benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
             .withColumn("item", F.sha2(F.concat_ws(" ", "item_id", "text"), 256)))
    telling = stored(telling_windows(items), "telling-windows")
    met = _texts_met(texts, telling)
    # Equal texts have equal windows, so one row stands for all copies.
    windows = met.groupBy("key").agg(F.first("windows").alias("windows")).select("key", F.explode("windows").alias("window"))
    found = (windows.join(telling, "window").groupBy("key", "item", "needed").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= F.col("needed")))
    possible = found.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            keys, texts, items = batch.columns
            found = [Templates([(item["item_id"], item["text"]) for item in own], hashes).leaked(text.encode(), hashes)
                     for text, own in zip(texts.to_pylist(), items.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.list_(pa.int64()))], names=["key", "item_ids"])

    aligned = met.join(possible, "key").select("key", "text", "items").mapInArrow(align, "key string, item_ids array<long>")
    return stored(aligned.where(F.size("item_ids") > 0).groupBy("key").agg(F.first("item_ids").alias("item_ids")), "leaks")


def _sent(found: DataFrame) -> DataFrame:
    """``found``, to be sent to all tasks of a join if it has at most SENT_TEXTS rows."""
    return F.broadcast(found) if found.count() <= SENT_TEXTS else found


def add_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``name`` whose ``item_ids`` lists the items found in the text.

    Items without words or id, and null or empty texts, match nothing, and
    empty tables give no leaks. Equal texts have equal leaks, whatever their
    ids; an item that the benchmark repeats counts once.
    """
    key = free_name(docs, "text_hash")
    hashed = F.sha2("text", 256)
    found = leaks_by_text(docs.select(hashed.alias("key"), "text").where(F.col("text").isNotNull()), benchmark)
    ids = free_name(docs, "found_items")
    joined = docs.withColumn(key, hashed).join(_sent(found.withColumnsRenamed({"key": key, "item_ids": ids})), key, "left")
    none = F.expr("cast(array() as array<long>)")
    return joined.select(*(f"`{c}`" for c in keep), F.struct(F.coalesce(ids, none).alias("item_ids")).alias(name))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with the same columns."""
    name = free_name(docs, "leaks")
    return add_leaks(docs, benchmark, name, tuple(docs.columns)).where(F.size(f"{name}.item_ids") == 0).drop(name)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id) for every benchmark item found in a document."""
    found = add_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks.item_ids").alias("item_id"))
