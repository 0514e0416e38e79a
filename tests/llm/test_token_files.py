"""The token store against the tokenizers library, and the classifier's sample, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import pu_classifier, token_store
from fleetlake.session import work_dir


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ROWS = [(3, "I'll take THREE, won't I?"), (1, None), (2, ""), (5, "a <|startoftext|> b x<|startoftext|>y <|endoftext|>"),
        (4, "É l'été 日本 12 👍🏽 \x1c\x85 end"), (9, "same key"), (9, "same key, other text"), (None, "no key"),
        (7, " ".join(f"word{i}" for i in range(5_000)))] + [(100 + i, f"copy {i % 7} of a text") for i in range(500)]


def test_stored_documents_equal_the_library(spark, tokenizer):
    path = work_dir(spark, "token-test")
    token_store.write_shards(spark.createDataFrame(ROWS, "doc_id long, text string"), tokenizer, path)
    found = token_store.stored_documents(spark.read.schema(token_store.SHARD).parquet(path)).collect()
    library, start, expected = Tokenizer.from_file(tokenizer), 0, []
    for key, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_words_are_forgotten_but_stay_right(tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "MEMO_WORDS", 10)
    encoder, library = token_store.WordEncoder(open(tokenizer, encoding="utf-8").read()), Tokenizer.from_file(tokenizer)
    for i in range(40):
        text = f"some words stay {i} and others{i} go{i}"
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.memo) < 30


def test_common_words_need_the_tokenizer_s_model_only(tokenizer):
    encoder, library = token_store.WordEncoder(open(tokenizer, encoding="utf-8").read()), Tokenizer.from_file(tokenizer)
    encoder.tokenizer = None
    texts = ["Plain WORDS, 12 of them; 3×4÷5!", "", " \tÉté à l-Øuvre", "ÀÞÿß*×* (words)"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text.encode() for text in texts])] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]


def test_any_mix_of_characters_equals_the_library(tokenizer):
    encoder, library = token_store.WordEncoder(open(tokenizer, encoding="utf-8").read()), Tokenizer.from_file(tokenizer)
    bits = ["a", "B", "É", "é", "×", "÷", "'s", "'", "'LL", "9", ".", "*", " ", "\n", "\x85", "\xa0", "\x1c", "<|startoftext|>", "<|endoftext|>",
            "<", "T\u0308", "e\u0301", "日", "İ", "Σ", "ª", "\x7f", "\0", "the"]
    draw = random.Random(7)
    for _ in range(300):
        texts = ["".join(draw.choices(bits, k=draw.randrange(12))) for _ in range(4)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text.encode() for text in texts])] == [
            library.encode(text, add_special_tokens=False).ids for text in texts]


def test_classifier_learns_from_odd_tables(spark):
    good = [(i, "a well written text about rivers and towns " * (3 + i % 5)) for i in range(80)]
    bad = [(100 + i, "$$$ ### 0000 !!!" * (3 + i % 5)) for i in range(80)]
    odd = [(500, None), (501, ""), (None, "without an id"), (1, good[1][1]), (1, "another text with the same id")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(180) if i % 3] + [(1, None), (9_999, 1)], "doc_id long, quality int")
    model = pu_classifier.learn(docs, labels)
    scores = {r.doc_id: r.quality.score for r in pu_classifier.add_quality(docs, model).collect()}
    assert min(scores[i] for i in range(2, 80)) > max(scores[100 + i] for i in range(80))
    assert all(0 <= s <= 1 for s in scores.values())
    empty = pu_classifier.learn(docs.limit(0), labels.limit(0))
    assert {r.quality.score for r in pu_classifier.add_quality(docs, empty).collect()} == {0.5}


def test_classifier_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(3_000).selectExpr("id doc_id", "concat('text ', id) text")
    first, second = (pu_classifier._sampled(docs.repartition(n), docs.select("doc_id"), 100) for n in (3, 7))
    assert len(first) == 100 and (first == second).all()
