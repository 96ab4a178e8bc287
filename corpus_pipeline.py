"""From raw documents to packed token sequences for training, in five stages.

Each stage works on all that the stage before it kept, and its result is stored
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import language, quality_rules
from skyfold.llm.mixing import mixed
from skyfold.llm.packing import packed
from skyfold.llm.queries import table
from skyfold.llm.shared import stored
from skyfold.llm.similar_texts import one_per_group


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no language fits clearly better than another."""
    return docs.where(language.learn(docs).identify("text")["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules learned from the labelled ones."""
    rules = quality_rules.learn(docs, table(spark, folder, "labels"))
    return docs.withColumn("text_counts", quality_rules.statistics("text")).where(quality_rules.kept(rules, F.col("text_counts"))).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return one_per_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that the sources have even weights; none is lost."""
    return mixed(docs).select("doc.*")


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokenised documents into full windows."""
    return packed(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
