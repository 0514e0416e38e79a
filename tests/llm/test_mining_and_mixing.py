"""Phrases, periodic runs and source mixing against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.llm import periodic_runs, phrases, source_mix

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _phrase_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts


def _collocations(rows, least):
    found = set()
    for lang, count in _phrase_counts(rows).items():
        frequent = {p: a for p, a in count.items() if a >= least and " " in p}
        covers = Counter()
        for phrase, a in frequent.items():
            x = phrase.split(" ")
            for inner in (" ".join(x[:2]), " ".join(x[1:])) if len(x) == 3 else ():
                covers[inner] = max(covers[inner], a)
        order = []
        for phrase, a in frequent.items():
            if 100 * covers[phrase] >= 50 * a:
                continue
            x = phrase.split(" ")
            cuts = [(count[" ".join(x[:k])], count[" ".join(x[k:])]) for k in range(1, len(x))]
            score, _, left, right = min((10**6 * a * a // (c * d), k, c, d) for k, (c, d) in enumerate(cuts))
            order.append((-score, -a, phrase.encode(), phrase, a, left, right, count[""], score))
        found |= {(lang, i, *row[3:]) for i, row in enumerate(sorted(order), 1)}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_a_full_count(spark, seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "Straße", "the", "a\tb", "x.y", "of,", "end\n", "\x0b!"] + [f"w{i}" for i in range(40)]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", "one text only"), ("fr", "la la la " * 5_000)] + rows[:20]
    found = phrases.collocations(phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string")))
    assert {tuple(r) for r in found.collect()} == _collocations(rows, phrases.MIN_COUNT)


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [("en", 0, "", 9 * 10**12), ("en", 1, "a", 4 * 10**12 + 1), ("en", 1, "b", 3 * 10**12 + 7), ("en", 2, "a b", 3 * 10**12)]
    frequent = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    found = phrases.collocations(frequent).first()
    assert found.score == 10**6 * (3 * 10**12) ** 2 // ((4 * 10**12 + 1) * (3 * 10**12 + 7))


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame([], "lang string, text string"))).isEmpty()


def _runs(w):
    found = {}
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i + period < len(w):
            start = i
            while i + period < len(w) and w[i] == w[i + period]:
                i += 1
            if i > start and i + period - start >= max(periodic_runs.MIN_WORDS, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def test_runs_equal_a_search_at_every_lag():
    rng = random.Random(3)
    texts = [[], ["a"] * 11, ["a"] * 500, _fibonacci(400), _fibonacci(89) * 3, (["a", "b"] * 40)[:77] * 4]
    for _ in range(150):
        part = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randint(1, 120))]
        texts.append(["x"] * rng.randrange(4) + (part * 4)[:rng.randint(0, 400)] + part[:rng.randrange(20)])
    found, collapsed = periodic_runs.runs_of_texts([" ".join(t).encode() for t in texts])
    for words, runs, kept in zip(texts, found, collapsed, strict=True):
        assert runs == _runs(words)
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert kept.decode().split() == [w for i, w in enumerate(words) if i not in repeats]


def test_run_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (2, "so it goes on and on " * 9, 3)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs.add_runs(docs, keep=("doc_id", "runs")).collect()}
    assert [tuple(r) for r in rows[2].repetition.runs] == [(0, 54, 6)] and rows[2].runs == 3
    assert rows[None].repetition.runs == [] and rows[None].repetition.collapsed == ""
    assert periodic_runs.run_digests(docs.limit(0)).isEmpty()


def _targets(totals):
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, sum(totals.values()), set(order)
    while True:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * totals[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * totals[s] for s in over}
        left, free = left - sum(3 * totals[s] for s in over), free - over


def test_sources_reach_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abcdef"), "w " * rng.choice([1, 7, 7, 40, 300])) for i in range(900)]
    rows += [(1000 + i, "a", "the same text here") for i in range(2000)] + [(7, None, "x " * 50), (None, "", "y " * 900), (8, "", None)]
    rows += [(9, "é", "z"), (9, "é", "z"), (10, "a", "long " * 30_000), (11, "nothing", "")]
    mixed = source_mix.add_copies(spark.createDataFrame(rows, "doc_id long, source string, text string"), ("doc_id", "source"))
    found = mixed.collect()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, found)) and len(found) == len(rows)
    totals, smallest = Counter(), {}
    for _, source, text in rows:
        size = len((text or "").split())
        totals[source] += size
        smallest[source] = min(smallest.get(source, size) or size, size or 10**9)
    target, taken = _targets(totals), Counter()
    for row in found:
        assert 0 <= row.mix.copies <= 3 and row.mix.source_size == totals[row.source]
        assert row.mix.target == pytest.approx(target[row.source])
        taken[row.source] += row.mix.copies * row.mix.size
    for source in totals:
        assert abs(taken[source] - target[source]) <= max(smallest[source], 0.002 * target[source]), source
    assert source_mix.repeated(mixed).count() == sum(row.mix.copies for row in found)


def test_no_documents_no_mix(spark):
    assert source_mix.add_copies(spark.createDataFrame([], "doc_id long, source string, text string")).isEmpty()
