"""Weak supervision of text quality: rules vote or abstain, and their agreement tells how far to trust each.

Every rule looks at counts taken from the whole text and votes *good*, *bad*
or abstains. No rule is trusted by decree: expectation-maximisation estimates
each rule's accuracy and the share of good documents from how the votes agree
over the whole corpus, and a document is kept if its posterior probability of
being good is at least one half. The votes of the corpus are summed up as one
row per vote pattern, of which there are at most 3 to the number of rules,
whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import COMMON_WORDS, documents, free_name, measured, stored

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_letters long, n_capitals long, n_common long, n_distinct long")

_COMMON = frozenset().union(*COMMON_WORDS.values())

# rule: (condition of a good vote, condition of a bad vote), over the counts
RULES = {
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "word_length": ("word_chars between 3 * n_words and 10 * n_words",
                    "word_chars not between 2 * n_words and 14 * n_words"),
    "line_repeats": ("n_dup_lines = 0 and n_lines > 2", "n_dup_lines > 0.5 * n_lines"),
    "phrase_repeats": ("n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    "capitals": ("n_capitals <= 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    "common_words": ("n_common >= 0.08 * n_words", "n_common < 0.02 * n_words"),
    "vocabulary": ("n_distinct >= 0.3 * n_words", "n_distinct < 0.1 * n_words"),
}
MIN_WORDS = 50  # shorter documents fail outright
MAX_REPEAT_PERCENT = 50  # so do those with more of their words in repeated phrases

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes


def _count(texts: list[bytes]) -> list[list[int]]:
    rows = []
    for text in texts:
        words, size = text.split(), len(text)
        lines = [line for line in text.split(b"\n") if line.strip()]
        phrases = list(zip(words, words[1:], words[2:], strict=False))
        repeated = 0
        if len(set(phrases)) < len(phrases):
            times, inside = Counter(phrases), bytearray(len(words))
            for i, phrase in enumerate(phrases):
                if times[phrase] > 1:
                    inside[i:i + 3] = b"\1\1\1"
            repeated = inside.count(1)
        rows.append((len(words), len(text.translate(None, _NOT_COUNTED)), size - len(text.translate(None, _SYMBOLS)),
                     len(lines) - len(set(lines)), repeated, len(lines), size - len(text.translate(None, _LETTERS)),
                     size - len(text.translate(None, _CAPITALS)), sum(map(_COMMON.__contains__, words)),
                     len(set(words))))
    return [list(column) for column in zip(*rows, strict=True)] or [[]] * 10


def count_texts(docs: DataFrame, name: str = "counts", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and a struct ``name`` of what the rules look at, one row per document."""
    return measured(docs, name, COUNTS, _count, keep)


def vote(rule: str, counts: str = "counts") -> Column:
    """1 for good, -1 for bad, 0 where the rule abstains; every rule abstains on a text without words."""
    good, bad = (F.expr(_inside(condition, counts)) for condition in RULES[rule])
    empty = F.col(counts)["n_words"] == 0
    return F.when(empty, 0).when(bad, -1).when(good, 1).otherwise(0).cast("int")


def _inside(condition: str, struct: str) -> str:
    names = {field.split()[0] for field in COUNTS.split(", ")}
    return " ".join(f"{struct}.{word}" if word in names else word for word in condition.split())


@dataclass(frozen=True)
class RuleModel:
    """The share of good documents, and how often each rule votes -1, 0 and 1 on bad and on good ones."""

    prior: float
    votes: dict[str, tuple[tuple[float, float, float], tuple[float, float, float]]]

    def posterior(self, counts: str = "counts") -> Column:
        """Probability that a document is good, given the votes of all rules."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, (bad, good) in self.votes.items():
            against, silent, in_favour = (math.log(g / b) for b, g in zip(bad, good, strict=True))
            cast = vote(rule, counts)
            odds = odds + F.when(cast < 0, against).when(cast > 0, in_favour).otherwise(silent)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good documents, and vote frequencies [class, rule, vote + 1], by expectation-maximisation.

    ``patterns`` has a row of votes per distinct pattern, ``weights`` its number
    of documents. Each rule knows one kind of bad text and finds nothing wrong
    with the others, so a rule's accuracy is estimated apart for either class.
    The start, good unless a rule objects, fixes which class is the good one;
    a rule whose objections turn out to be commoner on good documents, or
    whose approvals on bad ones, counts for nothing. Pseudo-votes keep rules
    without votes near the start.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=-1).astype(float)
    start = np.array([[0.3, 0.2, 0.5], [0.05, 0.2, 0.75]])
    good = np.where((patterns < 0).any(1), 0.1, 0.95)
    prior, tables = 0.5, np.repeat(start[:, None], patterns.shape[1], axis=1)
    for _ in range(rounds if weights.sum() else 0):
        of_class = np.stack([1 - good, good]) * weights
        found = np.einsum("cp,prv->crv", of_class, cast) + 2 * start[:, None]
        found /= found.sum(-1, keepdims=True)
        useless = (found[1, :, 0] >= found[0, :, 0]) | (found[1, :, 2] <= found[0, :, 2])
        found[:, useless] = found[:, useless].mean(0)
        prior = float((of_class[1].sum() + 1) / (weights.sum() + 2))
        moved = np.abs(found - tables).max()
        tables = found
        odds = math.log(prior / (1 - prior)) + np.einsum("prv,rv->p", cast, np.log(tables[1] / tables[0]))
        good = 1 / (1 + np.exp(-odds))
        if moved < 1e-6:
            break
    return prior, tables


def fit(counted: DataFrame, counts: str = "counts") -> RuleModel:
    """Learn the rules' accuracies from the votes on every document of ``counted``."""
    names = list(RULES)
    rows = counted.groupBy(*(vote(rule, counts).alias(rule) for rule in names)).count().collect()
    patterns = np.array([row[:-1] for row in rows], dtype=float).reshape(-1, len(names))
    prior, tables = estimate(patterns, np.array([row[-1] for row in rows], dtype=float))
    return RuleModel(prior, {rule: tuple(tuple(map(float, row)) for row in tables[:, i])
                             for i, rule in enumerate(names)})


def base_failed(counts: str = "counts") -> Column:
    """Too few words, or mostly repeated phrases."""
    c = F.col(counts)
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def kept(model: RuleModel, counts: str = "counts") -> Column:
    """Passes the base conditions and is more likely good than not."""
    return ~base_failed(counts) & (model.posterior(counts) >= 0.5)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns.

    Null and empty texts have no words and go; repeated rows get the same
    verdict each; an empty table stays empty.
    """
    name = free_name(docs, "counts")
    model = fit(count_texts(docs, name, ()), name)
    return count_texts(docs, name, tuple(docs.columns)).where(kept(model, name)).drop(name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, posterior quality and verdict of every document."""
    counted = stored(count_texts(documents(spark, root)), "text-counts")
    model = fit(counted)
    return counted.select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
                          "counts.n_repeat_words", base_failed().alias("base_failed"), kept(model).alias("kept"),
                          model.posterior().alias("posterior"), *(vote(rule).alias(f"vote_{rule}") for rule in RULES))
