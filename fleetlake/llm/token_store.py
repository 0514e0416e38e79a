"""Token ids of a corpus in shards of raw payload, with constant-time access by document key.

A shard is one row of a Parquet dataset: the ids of consecutive documents
(little-endian unsigned 32-bit integers), where each document's ids end, and a
minimal perfect hash over the document keys whose slots hold a fingerprint and
the document's number in the shard.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fleetlake.llm.text import documents
from fleetlake.session import work_dir

END_ID = 2
SHARD_BYTES = 4 << 20  # a shard is closed once its payload has this size
SHARD = ("first_key long, last_key long, n_ids long, payload binary, ends binary, keys binary, "
         "seeds binary, slots binary")
MEMO_WORDS = 300_000  # words and parts of words whose ids an encoder remembers
SLICE_BYTES = 4 << 20  # of text whose new words go to the tokenizer together
_BUCKET_KEYS = 4

# How a tokenizer file says that texts are composed, lower-cased and split into runs of letters, digits and runs of signs.
LOWERED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PARTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}

# What each byte of a word is. Apostrophes can start a part of letters and signs, so they are odd too, like
# all characters but those of ASCII and the letters from \u00c0 to \u00ff.
_LETTER, _SIGN, _DIGIT, _ODD = range(4)
_KINDS = np.full(256, _ODD, np.uint8)
_KINDS[33:127] = _SIGN
_KINDS[48:58] = _DIGIT
_KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3]] = _LETTER
_KINDS[ord("'")] = _ODD
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])


def _mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of ``keys`` for each seed."""
    x = keys.astype(np.uint64) + (np.atleast_1d(np.asarray(seed, np.uint64)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds per bucket, and per slot the number of the key there: a minimal perfect hash of distinct ``keys``."""
    n = len(keys)
    seeds, slots = np.zeros(-(-n // _BUCKET_KEYS), np.uint32), np.full(n, -1, np.int64)
    if not n:
        return seeds, slots
    bucket = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    for group in sorted(groups, key=len, reverse=True):
        tried = 1
        while True:  # a block of seeds at a time
            block = np.arange(tried, tried + 64)
            places = (_mixed(keys[group][None], block[:, None]) % np.uint64(n)).astype(np.int64)
            free = (slots[places] < 0).all(1)
            if len(group) > 1:
                free &= (np.diff(np.sort(places, 1), axis=1) > 0).all(1)
            if free.any():
                best = int(free.argmax())
                seeds[bucket[group[0]]], slots[places[best]] = block[best], group
                break
            tried += 64
    return seeds, slots


class Shard:
    """One row of the dataset, opened for access by key."""

    def __init__(self, row: dict):
        self.payload, self.keys = row["payload"], np.frombuffer(row["keys"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.seeds = np.frombuffer(row["seeds"], np.uint32)
        self.slots = np.frombuffer(row["slots"], [("print", np.uint32), ("number", np.uint32)])

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document with each key, -1 where its fingerprint shows that there is none."""
        if not len(self.slots):
            return np.full(len(keys), -1)
        seeds = self.seeds[(_mixed(keys, 0) % np.uint64(len(self.seeds))).astype(np.int64)]
        slot = self.slots[(_mixed(keys, seeds) % np.uint64(len(self.slots))).astype(np.int64)]
        return np.where(slot["print"] == _mixed(keys, 2 ** 32).astype(np.uint32), slot["number"].astype(np.int64), -1)

    def numbers(self) -> tuple[list[int | None], np.ndarray]:
        """All keys in order and the number of each one's document, found through the index.

        Documents without a key come first; those that share a key follow the one in its slot.
        """
        nulls = len(self.ends) - len(self.keys)
        keys, n = np.unique(self.keys, return_counts=True)
        first = self.number(keys)
        if (first < 0).any():
            raise ValueError("the shard's index does not hold its own keys")
        following = np.arange(len(self.keys)) - np.repeat(np.cumsum(n) - n, n)
        return [None] * nulls + self.keys.tolist(), np.append(np.arange(nulls), np.repeat(first, n) + following)

    def ids(self, number: int) -> bytes:
        """The raw ids of a document."""
        return self.payload[4 * (self.ends[number - 1] if number else 0):4 * self.ends[number]]


def _packed(keys: list[int | None], ids: list[bytes]) -> dict:
    """A shard of documents in order of their keys; null keys come first and are not indexed."""
    known = np.array([k for k in keys if k is not None], np.int64)
    distinct, first = np.unique(known, return_index=True)
    seeds, order = build_index(distinct)
    slots = np.empty(len(order), [("print", np.uint32), ("number", np.uint32)])
    slots["print"] = _mixed(distinct[order], 2 ** 32).astype(np.uint32)
    slots["number"] = first[order] + len(keys) - len(known)
    ends = np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
    return {"first_key": keys[0], "last_key": keys[-1], "n_ids": int(ends[-1]), "payload": b"".join(ids),
            "ends": ends.tobytes(), "keys": known.tobytes(), "seeds": seeds.tobytes(), "slots": slots.tobytes()}


class WordEncoder:
    """Encodes texts through their distinct words, asking the tokenizer once for each new part of a word.

    Right for tokenizers that never join characters across white space and drop
    it. Where the tokenizer also normalizes and splits as :data:`LOWERED` and
    :data:`PARTS` say, words of common Latin characters are lower-cased and split here,
    all at once, and only their new parts go to the tokenizer's model. Other words go through the
    whole tokenizer, with a special token between them. Sent to the tasks as a broadcast value, an
    encoder keeps what it knows from one task of a worker to the next.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        special = [token["content"] for token in parts["added_tokens"] if token["special"]]
        self.mark = special[0] if special else None
        word_end, ids = parts["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(ids.values()) + 1, bool)
        self.ends_word[[i for token, i in ids.items() if word_end and token.endswith(word_end)]] = True
        self.kinds = _KINDS.copy()
        if not word_end or parts["normalizer"] != LOWERED or parts["pre_tokenizer"] != PARTS:
            self.kinds[:] = _ODD
        self.kinds[[token["content"].encode()[0] for token in parts["added_tokens"]]] = _ODD
        self.odd = bytes(np.flatnonzero(self.kinds == _ODD).tolist())
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.memo: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.definition,)

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of parts of words, and of whole odd words."""
        plain = [part for part in new if len(part.translate(None, self.odd)) == len(part)]
        if plain:
            ids = np.array(self.model.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            self._remember(plain, ids, np.append(0, ends[:-1]), ends)
        others = set(new).difference(plain)
        odd = [word for word in others if self.mark and self.mark.encode() not in word]
        if odd:
            joined = self.mark.join(word.decode() for word in odd)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.tokenizer.token_to_id(self.mark)), len(ids))
            self._remember(odd, ids, np.append(0, ends[:-1] + 1), ends)
        for word in others.difference(odd):
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            self.memo[word] = np.array(ids, "<u4").tobytes()

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        found = (raw[i:j] for i, j in zip((4 * starts).tolist(), (4 * ends).tolist(), strict=True))
        self.memo.update(zip(words, found, strict=True))

    def _word_ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """The raw ids of each of these distinct words."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        letters = np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]].copy()
        kinds = self.kinds[letters]
        second = np.flatnonzero(letters == 0xC3) + 1  # of the two bytes of a letter from \u00c0 to \u00ff
        signs = second[np.isin(letters[second], (0x97, 0xB7))]  # the multiplication and the division sign
        kinds[signs] = kinds[signs - 1] = np.maximum(kinds[signs - 1], _SIGN)
        plain = ~np.repeat(np.logical_or.reduceat(kinds == _ODD, offsets[:-1]), np.diff(offsets))
        capital = (letters >= 65) & (letters <= 90)
        capital[second] = (letters[second] <= 0x9E) & (letters[second] != 0x97)
        letters[capital & plain] += 32

        first = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) & plain
        first[offsets[:-1]] = True
        starts = np.flatnonzero(first)
        parts = _binary(np.append(starts, len(letters)), letters).dictionary_encode()
        spelled = parts.dictionary.buffers()[2].to_pybytes()
        part_ends = np.frombuffer(parts.dictionary.buffers()[1], np.int32)[:len(parts.dictionary) + 1].tolist()
        distinct = [spelled[i:j] for i, j in pairwise(part_ends)]
        new = [part for part in distinct if part not in self.memo]
        if new:
            self._learn(new)
        ids = pa.array([self.memo[part] for part in distinct], pa.binary()).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[:len(ids) + 1]
        return _binary(ends[np.searchsorted(starts, offsets)], ids.buffers()[2])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        if len(self.memo) > MEMO_WORDS:
            for word in list(islice(self.memo, MEMO_WORDS // 2)):
                del self.memo[word]
        # A blank after each text keeps its last word apart from the next text's first.
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        letter = ~_BLANK[raw]
        first = letter & ~np.append(False, letter[:-1])
        starts = np.flatnonzero(first[letter])
        if not len(starts):
            return [b""] * len(texts)
        words = _binary(np.append(starts, np.count_nonzero(letter)), raw[letter]).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        ends = np.frombuffer(ids.buffers()[1], np.int32)[np.append(0, np.searchsorted(np.flatnonzero(first), text_ends))].tolist()
        payload = memoryview(ids.buffers()[2])
        return [bytes(payload[i:j]) for i, j in pairwise(ends)]


def _binary(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.BinaryArray:
    """The values that lie between consecutive ``offsets`` of ``data``."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in order, a few megabytes at a time, nulls as empty ones."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    yield held


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text), add the end id to each, and write them to ``path`` in order of doc_id.

    Null and empty texts have the end id alone. Repeated ids stay side by
    side, in order of their texts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = sent.value, np.array([END_ID], "<u4").tobytes()
        keys, ids, size = [], [], 0
        for batch in batches:
            encoded = chain.from_iterable(map(encoder.encode, _slices(batch.column(1).cast(pa.binary()))))
            for key, found in zip(batch.column(0).to_pylist(), encoded, strict=True):
                keys.append(key)
                ids.append(found + end)
                size += len(ids[-1])
                if size >= SHARD_BYTES:
                    yield _batch([_packed(keys, ids)])
                    keys, ids, size = [], [], 0
        if keys:
            yield _batch([_packed(keys, ids)])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, SHARD).write.parquet(path))


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in SHARD.split(", ")]))


def look_up(shards: DataFrame, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the documents with these keys; only shards whose key range holds one are opened."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.array(sorted(set(keys)), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                numbers = shard.number(wanted)
                nulls = len(shard.ends) - len(shard.keys)
                hits = [(k, n) for k, n in zip(wanted.tolist(), numbers.tolist(), strict=True)
                        if n >= 0 and shard.keys[n - nulls] == k]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in hits], pa.int64()),
                                                  pa.array([shard.ids(n) for _, n in hits], pa.binary())], names=["doc_id", "ids"])
    inside = F.exists(F.array(*map(F.lit, keys)), lambda k: k.between(F.coalesce("first_key", k), F.col("last_key")))
    return shards.where(inside).mapInArrow(fetch, "doc_id long, ids binary")


def stored_documents(shards: DataFrame) -> DataFrame:
    """Per document of the dataset: doc_id, start (ids before it), n_tokens and the CRC-32 of its raw ids."""
    order = Window.orderBy(F.asc_nulls_first("first_key"), F.asc_nulls_first("last_key"), "shard")
    named = shards.withColumn("shard", F.xxhash64("first_key", "last_key", "keys", "ends", "payload"))
    # One small row per shard: what comes before each.
    before = (named.select("shard", "first_key", "last_key", "n_ids").withColumn("base", F.sum("n_ids").over(order) - F.col("n_ids"))
              .select("shard", "base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                keys, numbers = shard.numbers()
                starts = np.append(0, shard.ends[:-1])[numbers]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(starts + row["base"]), pa.array(shard.ends[numbers] - starts),
                    pa.array([zlib.crc32(shard.ids(i)) for i in numbers.tolist()], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return named.join(before, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents, and describe each document from what the files hold."""
    path = work_dir(spark, "token-shards")
    write_shards(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return stored_documents(spark.read.schema(SHARD).parquet(path))
