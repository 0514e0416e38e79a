"""The text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import (bpe, chat_format, context_tree, decontamination, line_dedup, pu_classifier, quality_rules,
                           simhash, surrogates, token_store)

DDL = "doc_id long, text string, bits string, counts int"  # the last two clash with names used inside
LONG = " ".join(f"word{i}" for i in range(20_000))
ROWS = [(1, "A shared line of text\nown line one", "x", 1), (2, "a SHARED line of text \nown line two", "x", 2),
        (3, None, None, None), (4, "", "x", 4), (5, LONG, "x", 5), (6, LONG, "x", 6), (None, "no id here at all", "x", 7),
        (7, "É  l'été\n\n<|endoftext|> 's 12", "x", 8), (7, "É  l'été\n\n<|endoftext|> 's 12", "x", 8)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_repeated_lines_stay_in_the_first_document(docs):
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept[1] == ROWS[0][1] and kept[2] == "own line two"
    assert kept[3] is None and kept[5] == LONG and kept[6] == ""


def test_one_near_duplicate_stays(docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 6 not in ids and 4 not in ids and ids.count(7) == 1


def test_tiles_find_the_groups_of_all_pairs():
    rng = np.random.default_rng(1)
    bits = np.unique(np.concatenate([rng.integers(0, 2**63, 300), 1 << rng.integers(0, 62, 400)]).astype(np.uint64))
    bits = bits[np.argsort(np.bitwise_count(bits), kind="stable")]
    found = simhash.tile_links(bits, np.zeros(len(bits), int), 2, tile=16)
    expected = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    for _ in bits:
        expected = np.where(near, expected, len(bits)).min(1)
    assert (found == expected).all()


def test_leaks_with_other_values_are_found(spark):
    item = "If Anna buys 12 apples for 3 dollars each and sells half of them to Peter how much money does Anna still need"
    other = item.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Paul")
    rows = [(1, f"Before it. {item} After it."), (2, f"words {other} words"), (3, "something else entirely " * 9), (4, None)]
    found = decontamination.add_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert {r.doc_id: r.leaks.item_ids for r in found.collect()} == {1: [9], 2: [9], 3: [], 4: []}


def test_leaks_with_longer_values_and_short_items_are_found(spark):
    item = "yesterday at noon our friend Anna Smith went to buy some fresh bread and then gave half of it away"
    rows = [(1, f"words {item.replace('Anna Smith', 'Maria')} words"), (2, "they asked who wrote the Iliad and left again"),
            (3, "we saw Rome and then went home again"), (4, "we saw Paris and then went home again")]
    found = decontamination.add_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(7, item), (8, "who wrote the Iliad"), (9, "Paris")], "item_id long, text string"))
    assert {r.doc_id: r.leaks.item_ids for r in found.collect()} == {1: [7], 2: [8], 3: [], 4: [9]}


def test_bpe_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, tokenizer = bpe.Codec(bpe.read_definition(path)), Tokenizer.from_file(path)
    for text in ["", " ", "a  b\n\n c \n\nd", LONG, ROWS[-1][1], "I'll they're 's\x1c\x85x", "日本 👍🏽"]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_token_store_gives_back_each_document(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), str(tmp_path / "shards")
    token_store.write_shards(docs, path, folder)
    shards = spark.read.parquet(folder)
    assert token_store.stored_documents(shards).count() == len(ROWS)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_store.look_up(shards, [1, 3, 5, 99]).collect()}
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
                     for i, t, *_ in ROWS if i in (1, 3, 5)}


def test_each_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Scene."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye")]  # made-up chat
    views = {r.speaker: r for r in chat_format.perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(views) == {"ann", "bob"}
    ann = views["ann"]
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi<|end|>\n", "Bye<|end|>\n"]
    assert "<|user name=ann|>\nHi" in views["bob"].text


def test_surrogates_keep_form_and_identity(spark):
    # Made-up addresses, not those of real people.
    rows = [(1, "Write to ann.b7@mail.example.com or 10.2.3.4"), (2, "ann.b7@mail.example.com, Mrs Smith"), (3, None), (4, "")]
    out = {r.doc_id: r.text for r in surrogates.replace_entities(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    mails = [re.search(r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com", out[i])[0] for i in (1, 2)]
    assert mails[0] == mails[1] != "ann.b7@mail.example.com"
    assert "10.2.3.4" not in out[1] and re.search(r"Mrs [A-Z][a-z]+na$", out[2])
    assert out[3] is None and out[4] == ""


def test_whole_names_and_keys_are_replaced(spark):
    # Made-up names and keys.
    secrets = ["sk_live_" + "a1B2" * 8, "0123456789abcdef" * 9, "ghp_" + "x9" * 60]
    rows = [(1, "Mr John Smith-Doe met Mr. J. Brown. Then Smith's friend John left; Doe stayed. The end"), (2, " ; ".join(secrets))]
    out = {r.doc_id: r for r in surrogates.replace_entities(
        spark.createDataFrame(rows, "doc_id long, text string"), "key", count="n").collect()}
    assert not re.search("John|Smith|Doe|Brown", out[1].text) and out[1].n == 7
    first, last, other, _, again, once_more, third = re.fullmatch(
        r"Mr (\w+) (\w+)-(\w+) met Mr\. J\. (\w+)\. Then (\w+)'s friend (\w+) left; (\w+) stayed\. The end", out[1].text).groups()
    assert (first, last, other) == (once_more, again, third)
    assert out[2].n == 3 and not any(s[8:30] in out[2].text for s in secrets)


def test_surrogates_follow_the_title_at_each_mention(spark):
    rows = [(1, "Mr Smith"), (2, "Mrs Smith"), (3, "Mrs Smith and Mr Smith")]  # made-up names
    out = {r.doc_id: r.text for r in surrogates.replace_entities(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.fullmatch("Mr [A-Z][a-z]+n", out[1]) and re.fullmatch("Mrs [A-Z][a-z]+na", out[2])
    assert out[3] == f"{out[2]} and {out[1]}"


def test_byte_probabilities_sum_to_one():
    codes = (context_tree.byte_codes([b"ab"])[0][-1] & ~255) + np.arange(256)
    counts = np.zeros(256, np.int64)
    counts[[98, 99]] = 50, 3
    short = codes >> 8 * (context_tree.DEPTH + 1 - context_tree.TOP) << 8 | codes & 255
    costs = context_tree.byte_costs(codes, counts, context_tree.top_levels(short, counts))
    assert np.isclose((10 ** costs).sum(), 1) and costs[98] > -0.1 > -1 > costs[99]


def test_text_probabilities(docs, monkeypatch):
    marked = docs.withColumn("training", F.coalesce(F.col("doc_id") < 6, F.lit(False)))

    def scores() -> list:
        found = context_tree.add_scores(marked, "training", ("counts", "text")).collect()
        return sorted(found, key=lambda r: (r.counts or 0, r.text or ""))

    rows = scores()
    times = Counter(w for i, text, *_ in ROWS if i and i < 6 for w in context_tree.tokens((text or "").encode()))
    share = times.total() + 0.5 * (len(times) + 1)
    assert len(rows) == len(ROWS)
    for row in rows:
        words, found = context_tree.tokens((row.text or "").encode()), row.scores
        assert (found.n_tokens, found.n_known) == (len(words), sum(w in times for w in words))
        assert found.base == pytest.approx(sum(np.log10((times[w] + 0.5) / share) for w in words))
        assert found.score < 0 and found.train_tokens == times.total()
        assert found.bits_per_byte == pytest.approx(-found.score * np.log2(10) / len(b" ".join(words)))
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 3)  # each text is then a chunk of its own
    assert [r.scores.score for r in scores()] == pytest.approx([r.scores.score for r in rows])


def test_contexts_run_over_the_ends_of_words(spark):
    rows = [(i, "red fox ate old hen " * 20, True) for i in range(4)]
    rows += [(8, "red fox ate old hen", False), (9, "hen ate fox old red", False)]
    scores = {r.doc_id: r.scores for r in context_tree.add_scores(
        spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training").collect()}
    assert scores[8].base == pytest.approx(scores[9].base) and scores[8].bits_per_byte < 0.7 * scores[9].bits_per_byte


def test_unlabelled_texts_separate():
    good, bad = (np.random.default_rng(0).normal(m, 0.3, (400, 3)) for m in (1, -1))
    model = pu_classifier.fit(good[:200], np.concatenate([good[200:], bad]), 1 / 3)
    assert (model.score(good) > 0.5).mean() > 0.9 and (model.score(bad) < 0.5).mean() > 0.9


def test_rules_reject_what_few_rules_object_to():
    patterns = np.array([[1, 1, 1], [-1, 1, 0], [1, 0, 1], [-1, -1, 0]], float)
    prior, tables = quality_rules.estimate(patterns, np.array([900.0, 40, 30, 30]))
    assert 0.85 < prior < 0.97 and tables[0, 0, 0] > 0.5 > tables[1, 0, 0]


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], DDL)
    for operator in (quality_rules.good_documents, line_dedup.drop_repeated_lines, simhash.one_of_each_group):
        assert operator(empty).count() == 0
    assert context_tree.add_scores(empty.withColumn("training", F.lit(True)), "training").count() == 0


def test_shuffled_texts_all_get_their_scores(spark):
    docs = spark.range(4_000).selectExpr("id doc_id", "repeat(concat(sha2(cast(id as string), 256), ' word '), 12) text", "id % 2 = 0 training")
    found = context_tree.add_scores(docs.repartition("doc_id"), "training").select("doc_id", "scores.n_tokens").collect()
    assert sorted(r.doc_id for r in found) == list(range(4_000)) and {r.n_tokens for r in found} == {25}
