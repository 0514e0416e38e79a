"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a linear model minimises the non-negative
unbiased risk, in which unlabelled texts stand for the bad class after the
share expected to be good has been taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, measured
from fleetlake.sources.lake import read_table

SAMPLE_ROWS = 10_000  # texts of each kind that the model is fitted on
THRESHOLD = 0.3
STEPS = 600


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of all byte values, and of some figures on words and lines."""
    words, size = text.split(), max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, lines = max(len(words), 1), text.split(b"\n")
    shares = [len(set(words)) / n, len(words) / size, len(set(lines)) / len(lines),
              len(set(zip(words, words[1:], words[2:], strict=False))) / n, min(len(words), 100) / 100]
    return np.sqrt(np.concatenate([counts / size, shares])).astype(np.float32)


@dataclass(frozen=True)
class PuModel:
    """Weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good, per row of features."""
        return _sigmoid(((rows - self.mean) / self.scale) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> PuModel:
    """Minimise ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))`` with logistic loss.

    When the second part turns negative the model has begun to overfit, and
    the step goes the other way on it. Without positives, everything scores
    the prior.
    """
    width = unlabelled.shape[1]
    if not len(positive) or not len(unlabelled):
        return PuModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    p, u = ((np.c_[(x - mean) / scale, np.ones(len(x))]).astype(np.float32) for x in (positive, unlabelled))
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        rest = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        slope = -rest if negative < 0 else rest - prior * (p.T @ _sigmoid(-at_p)) / len(p)
        slope = slope + 1e-3 * np.r_[w[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return PuModel(mean, scale, w[:-1], float(w[-1]))


def _sampled(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the texts of up to ``rows`` of the ``ids``, those with the smallest hashes.

    Only ids are compared and sent around; texts are measured where they are
    read. An id that several rows hold gives one text.
    """
    draw = F.xxhash64("doc_id")
    share = min((1.2 * rows + 100) / max(ids.count(), 1), 1.0)  # leaves a few more than ``rows`` to put in order
    few = ids.where(draw <= F.lit(min(int(2**64 * share) - 2**63, 2**63 - 1)))
    chosen = few.distinct().orderBy(draw, "doc_id").limit(rows)
    found = measured(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "x", "features binary",
                     lambda texts: [[features(t).tobytes() for t in texts]])
    data = [row[1] for row in found.groupBy("doc_id").agg(F.min("x.features")).orderBy("doc_id").collect()]
    return np.frombuffer(b"".join(data), np.float32).reshape(-1, len(features(b"")))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PuModel:
    """Fit on the documents labelled good and on unlabelled ones, up to ``sample_rows`` of each.

    The share of good documents is estimated from the labels, with one
    pseudo-label of either kind. Labels that are null count for nothing, of
    several labels of one id the best counts, and texts without an id are not learned from. Without
    documents or labels, every text scores the estimated share.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good, n = known.agg(F.sum("quality"), F.count("*")).first()
    prior = ((good or 0) + 1) / (n + 2)
    return fit(_sampled(docs, known.where("quality = 1").select("doc_id"), sample_rows),
               _sampled(docs, docs.select("doc_id"), sample_rows), prior)


def add_quality(docs: DataFrame, model: PuModel, name: str = "quality", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``name`` with the text's ``score``; null texts count as empty."""
    def measure(texts: list[bytes]) -> list[pa.Array]:
        rows = np.stack([features(t) for t in texts]) if texts else np.zeros((0, len(model.mean)))
        return [pa.array(model.score(rows).astype(float))]
    return measured(docs, name, "score double", measure, keep)


def held_out(part: int, parts: int = 5) -> Column:
    """Whether a document's id falls in one of ``parts`` parts of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the ids."""
    docs = documents(spark, root).select("doc_id", "text")
    model = learn(docs.where(~held_out(0)), read_table(spark, root, "labels").where(~held_out(0)))
    scored = add_quality(docs, model)
    return scored.select("doc_id", held_out(0).alias("held_out"), "quality.score",
                         (F.col("quality.score") >= THRESHOLD).cast("int").alias("predicted"))
