"""Prepare a corpus for training: five stages from raw documents to shards.

Each stage takes the documents that the one before it kept. ``run`` applies them
in order, writing each stage's result to the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm import decontaminate, language, mixing, shards, simhash
from airpulse.llm.common import corpus, stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language: null texts and texts without letters."""
    found = language.identify_language(docs, language.learn(docs))
    return found.where(F.col("identified.lang") != language.UNKNOWN).select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    A document is known by its doc_id and text together: of rows equal in both one stays,
    different texts under one doc_id are different documents, and documents without a doc_id
    are compared like the others and stay only where no other of their group has one."""
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, distance=3)
    ids = rows.groupBy("row").agg(F.min("doc.doc_id").alias("doc_id"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_passages(docs, corpus(spark, sf_dir, "benchmark"), window=10)
    return found.where(F.size("found.spans") == 0).select("doc.*")


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw half of the tokens with sources, languages and topics in balanced shares."""
    return mixing.mix(docs, fraction=0.5).where("chosen").select("doc.*")


def write_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into eight shards of near-equal size, in shuffled order."""
    return shards.shard_by_bytes(docs, n_shards=8)


STAGES = [
    ("identify language", keep_identified),
    ("remove near-duplicates", keep_distinct),
    ("remove benchmark passages", drop_benchmark),
    ("mix sources", draw_mix),
    ("shard", write_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
