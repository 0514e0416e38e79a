"""Stretches of text that repeat themselves: all maximal runs of words with a period.

Short periods are found by comparing the words with themselves at each lag. For
longer ones there is a scale for every power of two: hashes of that many words,
of which the smallest in each window of as many positions is kept. Inside a run these minima come back
one period later, so equal minima at a distance that fits the scale seed all of its runs. Seeds are
extended to both sides by comparing hashes of halving lengths.

Where a text is so repetitive that equal minima outnumber its words, the scale
is seeded at every multiple of each lag instead, which a run cannot miss either.

Texts are handled many at a time, as one array of words with a mark of its own after each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import measured

MIN_WORDS = 12  # shortest run
SHORT = 16  # periods below this are found by direct comparison
PART_WORDS = 1 << 18  # words handled at a time, unless one text is longer
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _lag_runs(ids: np.ndarray, lag: int, least: int) -> np.ndarray:
    """(start, end, lag) of the maximal stretches of ``least`` words or more that repeat after ``lag`` words."""
    same = np.flatnonzero(ids[lag:] == ids[:-lag])
    if len(same) < least - lag:
        return np.empty((0, 3), np.int64)
    cuts = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.r_[0, cuts + 1]], same[np.r_[cuts, len(same) - 1]]
    long = last - first + 1 + lag >= least
    return np.stack([first[long], last[long] + 1 + lag, np.full(long.sum(), lag)], 1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags from ``2 * width`` up to ``4 * width`` that touch every run with such a period.

    ``hashes`` are those of ``width`` words from each position on.
    """
    smallest = _sliding(hashes, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)  # smallest of some window
    order = np.lexsort((at, hashes[at]))
    at, group = at[order], np.cumsum(np.diff(hashes[at[order]], prepend=np.uint64(0)) != 0)
    place = group * (len(hashes) + 4 * width) + at
    low, high = np.searchsorted(place, place + 2 * width), np.searchsorted(place, place + 4 * width)
    n = high - low
    if n.sum() <= len(hashes):
        left = np.repeat(np.arange(len(at)), n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return at[left], at[right] - at[left]
    lags = np.arange(2 * width, 4 * width)
    n = (len(hashes) + width - 2) // lags
    lag = np.repeat(lags, n)
    return (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * lag, lag


def _extended(levels: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """(start, end, lag) of the maximal stretch around each position that repeats after its lag."""
    end, start = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        hashes, width = levels[k], 1 << k
        inside = end + lag < len(hashes)
        here, there = np.where(inside, end, 0), np.where(inside, end + lag, 0)
        end += np.where(inside & (hashes[here] == hashes[there]), width, 0)
        inside = start >= width
        here = np.where(inside, start - width, 0)
        there = np.minimum(here + lag, len(hashes) - 1)
        start -= np.where(inside & (here + lag < len(hashes)) & (hashes[here] == hashes[there]), width, 0)
    return np.stack([start, end + lag, lag], 1)


def find_runs(ids: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """(start, end, period) of all maximal runs of ``least`` words and two periods or more, by start and period.

    ``longest`` bounds the length of a run.
    """
    found = [_lag_runs(ids, lag, max(least, 2 * lag)) for lag in range(1, min(SHORT, longest // 2 + 1, len(ids)))]
    if longest >= 2 * SHORT:
        levels, width = [(ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)], 1
        while 2 * width <= longest and 2 * width <= len(ids):
            mixed = (levels[-1][:-width] ^ levels[-1][:-width] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed + levels[-1][width:]) * np.uint64(0x94D049BB133111EB)
            levels.append(mixed ^ mixed >> np.uint64(32))
            width *= 2
        for k in range(SHORT.bit_length() - 2, len(levels)):
            width = 1 << k
            if 4 * width > longest or 2 * width > len(levels[k]):
                break
            at, lag = _seeds(levels[k], width)
            runs = _extended(levels, at, lag)
            runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(least, 2 * runs[:, 2])]
            found.append(runs[np.unique(runs[:, 0] * len(ids) + runs[:, 2], return_index=True)[1]])
    runs = np.concatenate(found or [np.empty((0, 3), np.int64)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period give the same stretch again, after the period itself.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _parts(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        part.append(text.split())
        size += len(part[-1])
        if size >= PART_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def runs_of_texts(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Per text: its runs as (start, length, period), and its words but for the repeats, joined by spaces."""
    all_runs, collapsed = [], []
    for part in _parts(texts):
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        sizes = np.array([len(words) for words in part])
        starts = np.cumsum(sizes + 1) - sizes - 1
        ids = np.full(sizes.sum() + len(part), -1, np.int64)
        ids[starts + sizes] = -2 - np.arange(len(part))
        ids[ids == -1] = np.fromiter((number[word] for words in part for word in words), np.int64, sizes.sum())
        runs = find_runs(ids, int(sizes.max()))
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        first = np.searchsorted(owner, np.arange(len(part) + 1))
        for i, words in enumerate(part):
            own = runs[first[i]:first[i + 1]] - [starts[i], starts[i], 0]
            if len(own):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, own[:, 0] + own[:, 2], 1)
                np.add.at(edges, own[:, 1], -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            all_runs.append([(s, e - s, p) for s, e, p in own.tolist()])
            collapsed.append(b" ".join(words))
    return all_runs, collapsed


def add_runs(docs: DataFrame, name: str = "repetition", keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``name``: ``runs`` and ``collapsed``.

    A run is a stretch of words with a smallest period, at least ``MIN_WORDS`` words
    and two periods long, that cannot grow without breaking the period; ``start`` counts words
    from 0. ``collapsed`` is the text with only the first period of every run, its words
    joined by single spaces. Null and empty texts have no runs and collapse to
    an empty text. Rows are independent of each other, so repeated rows and ids change nothing.
    """
    def measure(texts: list[bytes]) -> list[list]:
        runs, collapsed = runs_of_texts(texts)
        return [[[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs],
                [text.decode() for text in collapsed]]
    return measured(docs, name, f"runs {RUNS}, collapsed string", measure, keep, text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and checksums of all runs and of the collapsed text.

    Among equally long runs, the first counts, then the one with the smaller period.
    """
    runs = F.col("repetition.runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (add_runs(docs).select("doc_id", "repetition", best.alias("best"), lines.alias("lines"))
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"),
                    F.col("best.length").alias("length"), (-F.col("best.col3")).alias("period"),
                    F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
                    F.sha2(F.when(F.size(runs) > 0, F.concat("lines", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("repetition.collapsed", 256).alias("collapsed_sha256")))
