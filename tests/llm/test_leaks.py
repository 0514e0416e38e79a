"""Benchmark items in texts: every pair of text and item aligned directly, long repetitive texts, odd rows. All texts are made up."""

from __future__ import annotations

import random
import time

from fleetlake.llm import decontamination as dec

DOCS, ITEMS = "doc_id long, text string, found_items string", "item_id long, text string"


def _every_pair(docs, items):
    hashes = dec._WordHashes()
    return sorted(((i, dec.Templates([(item, t) for item, t in items if item is not None], hashes).leaked((text or "").encode(), hashes))
                   for i, text, *_ in docs), key=str)


def test_joined_windows_miss_no_item(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Anna", "Bert", "Paris", "12", "7", "km", "hours"]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    shared = text(12)  # begins most items, as instructions do
    items = [(i, (shared + " " if i % 3 else "") + text(rng.randint(1, 40))) for i in range(150)]
    items += [(3, items[3][1]), (None, text(20)), (500, None), (501, ""), (502, " "), (503, "w1"), (504, "Paris")]
    docs = [(i, text(rng.randint(0, 80)), "x") for i in range(100)]
    for i in range(100, 300):  # copies of items with some words changed or left out
        own = rng.choice(items[:150])[1].split()
        changed = [rng.choice(words) if rng.random() < 0.04 else word for word in own if rng.random() > 0.02]
        docs.append((i, f"{text(10)} {' '.join(changed)} {text(10)}", None))
    docs += [docs[150], (None, docs[150][1], "no id"), (900, None, "x"), (901, "", "x")]
    expected = _every_pair(docs, items)
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    found = sorted(((r.doc_id, r.leaks.item_ids) for r in dec.add_leaks(frame, benchmark).collect()), key=str)
    assert found == expected and sum(bool(ids) for _, ids in found) > 100
    kept = dec.without_leaks(frame, benchmark)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((i for i, ids in expected if not ids), key=str)
    assert dec.add_leaks(frame.limit(0), benchmark).isEmpty()
    assert dec.without_leaks(frame, benchmark.limit(0)).count() == len(docs)


def test_time_grows_with_the_length_of_repetitive_texts():
    item = " ".join(f"word{i}" for i in range(40))
    half = " ".join(item.split()[:20]) + " "
    hashes = dec._WordHashes()
    templates = dec.Templates([(1, item), (2, "Paris")], hashes)
    began = time.process_time()
    assert templates.leaked((half * 8_000).encode(), hashes) == []
    assert templates.leaked(("Rome x " * 100_000 + "Paris").encode(), hashes) == [2]
    assert time.process_time() - began < 10
