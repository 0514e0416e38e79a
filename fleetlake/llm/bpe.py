"""Byte-level BPE through a lexicon: a minimal acyclic transducer for whole words, exact merging for the rest.

The words that the vocabulary holds whole are its frequent ones. They are
compiled into an automaton that shares prefixes and suffixes; outputs on its
arcs add up to the token id. Tasks map the automaton's tables into memory and
walk all new words of a batch at once. A word that the automaton does not
accept is merged pair by pair in the order of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
import tempfile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, free_name, measured

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
# A run of other characters with one space before it, or white space up to the last one before a word.
CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# How a vocabulary of this kind splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 300_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Minimal acyclic automaton over byte strings whose arc outputs add up to each string's id."""

    def __init__(self, entries: dict[bytes, int]):
        # Arcs carry how many accepted strings come before; that rank finds the id.
        words = sorted(entries)
        self.ids = np.array([entries[w] for w in words], np.int32)
        arcs: list[tuple] = []
        known: dict[tuple, int] = {}
        sizes: list[int] = []

        def close(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(arcs)
                arcs.append(key)
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
            return known[key]

        path, before = [[0, []]], b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([before, word]))
            while len(path) > shared + 1:
                node = close(path.pop())
                path[-1][1].append((before[len(path) - 1], node))
            path += [[0, []] for _ in word[shared:]]
            if word:
                path[-1][0] = 1
            before = word
        self.start = close(path[0])
        self.final = np.array([final for final, _ in arcs], np.int32)
        keys, targets, outputs = [], [], []
        for state, (final, out) in enumerate(arcs):
            rank = final
            for label, target in out:
                keys.append(state * 256 + label)
                targets.append(target)
                outputs.append(rank)
                rank += sizes[target]
        self.keys, self.targets, self.outputs = (np.array(x, np.int32) for x in (keys, targets, outputs))

    def mapped(self) -> Transducer:
        """The same automaton with its tables in a memory-mapped file that goes when the process ends."""
        for name in ("ids", "final", "keys", "targets", "outputs"):
            table = getattr(self, name)
            with tempfile.TemporaryFile() as file:
                file.write(table.tobytes())
                file.flush()
                setattr(self, name, np.memmap(file, table.dtype, "r", shape=table.shape))
        return self

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The id of each word, -1 where it is not in the lexicon; one step per byte for all words together."""
        found = np.full(len(words), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(lengths) - lengths
        alive, state, rank = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), np.int64)
        step = 0
        while alive.size:
            ended = lengths[alive] == step
            accepted = ended & (self.final[state] == 1)
            found[alive[accepted]] = self.ids[rank[accepted]]
            alive, state, rank = alive[~ended], state[~ended], rank[~ended]
            key = state * 256 + flat[at[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            alive, state, rank = alive[there], self.targets[arc[there]].astype(np.int64), (rank + self.outputs[arc])[there]
            step += 1
        return found


class Codec:
    """Encodes and decodes texts with the vocabulary of a tokenizer file."""

    def __init__(self, definition: str):
        parts, letters = json.loads(definition), byte_letters()
        self.tokens = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.lexicon = Transducer(self._whole_words())
        self._open()

    def _open(self) -> None:
        self.merges = tiktoken.Encoding("merges", pat_str=WORDS, mergeable_ranks=self.tokens, special_tokens={})
        self.pieces = {i: t for t, i in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.memo: dict[str, np.ndarray] = {}

    def __getstate__(self) -> tuple:
        return self.tokens, self.special, self.lexicon

    def __setstate__(self, state: tuple) -> None:
        self.tokens, self.special, self.lexicon = state
        self.lexicon.mapped()
        self._open()

    def _whole_words(self) -> dict[bytes, int]:
        """Tokens that a text's word can be, and that merging gives back as that one token."""
        merges = tiktoken.Encoding("merges", pat_str=WORDS, mergeable_ranks=self.tokens, special_tokens={})
        words = {}
        for token, i in self.tokens.items():
            try:
                text = token.decode()
            except UnicodeDecodeError:
                continue
            if CHUNK.fullmatch(text) and merges.encode_ordinary(text) == [i]:
                words[token] = i
        return words

    def _learn(self, chunks: set[str]) -> None:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = [chunk for chunk in chunks if chunk not in self.memo]
        ids = self.lexicon.look_up([chunk.encode() for chunk in new]).tolist()
        merge = self.merges.encode_ordinary
        self.memo.update((chunk, np.array([i] if i >= 0 else merge(chunk), "<u4").tobytes())
                         for chunk, i in zip(new, ids, strict=True))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.split_special.split(text) if self.split_special else [text]
        chunks = [CHUNK.findall(part) for part in parts[::2]]
        missing = set().union(*chunks).difference(self.memo)
        if missing:
            self._learn(set().union(*chunks))
        encoded = [b"".join(map(self.memo.__getitem__, part)) for part in chunks]
        for i, name in enumerate(parts[1::2]):
            encoded[i] += np.array([self.special[name]], "<u4").tobytes()
        return b"".join(encoded)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def add_token_ids(docs: DataFrame, tokenizer: str, name: str = "tokens", keep: tuple[str, ...] = ("doc_id",),
                  decoded: bool = False) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``name``: ``ids`` (binary) and, if asked for, ``decoded``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Null and
    empty texts have no ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Codec(read_definition(tokenizer)))

    def measure(texts: list[bytes]) -> list[pa.Array | list]:
        codec = sent.value
        ids = [codec.encode(text.decode()) for text in texts]
        return [ids, [codec.decode(i) for i in ids]] if decoded else [ids]
    return measured(docs, name, "ids binary" + ", decoded string" * decoded, measure, keep)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the columns ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` added, or replaced."""
    name = free_name(docs, "tokens")
    encoded = add_token_ids(docs, tokenizer, name, tuple(docs.columns))
    return encoded.withColumns({"token_ids": F.col(f"{name}.ids"),
                                "n_tokens": (F.octet_length(f"{name}.ids") / 4).cast("long")}).drop(name)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids, and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = add_token_ids(documents(spark, root), tokenizer, decoded=True)
    return coded.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens.ids", 256).alias("ids_sha256"),
                        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
