"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that its predecessor kept and returns those
that stay; the last one adds their token ids. Between stages the documents
are written as Parquet, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.bpe import tokenized
from fleetlake.llm.decontamination import without_leaks
from fleetlake.llm.line_dedup import drop_repeated_lines
from fleetlake.llm.quality_rules import good_documents
from fleetlake.llm.simhash import one_of_each_group
from fleetlake.llm.text import documents, stored
from fleetlake.sources.lake import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that an earlier document holds go."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids are added."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
