"""Prepare the documents of a corpus for training: drop toxic documents, near copies and
leaked benchmark items, mix the sources, and spread the result over shards.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which ``run`` writes as
Parquet under the session's shared folder and reads back as the next stage's input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, mixing, near_text, sharding, toxicity
from revlens.session import read_table, store_table

TOXIC = 0.7
#: Shorter passages are no leaks: a one-word item ("yes") is in every document that uses the word.
LEAK_WORDS = 6
#: Holds the documents' own ids while their rows are numbered.
GIVEN = "_given_id"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC``."""
    def toxic(rows: DataFrame) -> DataFrame:
        labels = read_table(spark, sf_dir, "labels")
        if GIVEN in rows.columns:  # labels go by the ids that the documents came with
            labels = labels.withColumnRenamed("doc_id", GIVEN).join(rows.select(GIVEN, "doc_id"), GIVEN)
        return toxicity.score_toxicity(rows, labels).where(F.col("score") >= TOXIC)

    return _without(docs, toxic)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return _without(docs, lambda rows: near_text.near_duplicates(rows).where(~F.col("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item in a passage of ``LEAK_WORDS`` words or more."""
    def leaked(rows: DataFrame) -> DataFrame:
        return decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark")).where(F.col("n_words") >= LEAK_WORDS)

    return _without(docs, leaked)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that each source meets its target."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return sharding.assign(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def _without(docs: DataFrame, reject: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows whose doc_id ``reject`` returns.

    Where ids are missing or repeated, ``reject`` sees the rows numbered in the order of
    their ids instead, so that each row is decided by itself.
    """
    rows = docs
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(0))  # equal ids may fill several tasks
        rows = store_table(ordered.withColumnRenamed("doc_id", GIVEN).withColumn("doc_id", F.monotonically_increasing_id()), "rows")
    kept = rows.join(store_table(reject(rows).select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")
    if rows is not docs:
        kept = kept.drop("doc_id").withColumnRenamed(GIVEN, "doc_id")
    return kept.select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the last stage's stored result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name)
    return docs
