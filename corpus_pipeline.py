"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns those it keeps,
with their columns; the last returns how often each document goes into the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamefold.llm.benchmark_leaks import drop_leaked
from gamefold.llm.digest_index import drop_exact_copies
from gamefold.llm.languages import drop_unlabelled
from gamefold.llm.mixing import mix_sources
from gamefold.llm.near_copies import drop_near_copies
from gamefold.llm.scratch import Scratch
from gamefold.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one or more languages; those without letters go."""
    return drop_unlabelled(spark, docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_copies(spark, docs, size=5, percent=80)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies of each document that bring the sources to their target weights."""
    return mix_sources(spark, docs)


STAGES = [
    ("language ID", with_language),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``, each stored and read again."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
