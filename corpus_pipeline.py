"""From raw documents to packed training sequences.

The stages drop documents of poor quality, then repetitive or incompressible ones, keep one document of
each group of near-duplicates, repeat small sources towards their target weights, and pack the result.
Each stage is written to the shared folder and read again by the next, so a lost executor repeats at
most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.llm import compression, mixing, quality, queries, simhash
from tokendesk.llm.text import word_count
from tokendesk.sources.tables import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on a bounded number of labelled ones, does not reject.

    The labels are broadcast, so no text is shuffled. Repeated rows are judged alike, rows without a text or
    an id like any other; without labels every document stays.
    """
    labels = F.broadcast(quality.training_labels(queries.seen_labels(spark, tables_dir), "doc_id"))
    stats = quality.text_statistics(docs.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi"))
    return quality.keep_good(docs, quality.fit(stats.join(labels, "doc_id"), "doc_id"), queries.GOOD_SCORE)


def well_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word, line and compression rules."""
    return compression.keep_passing(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each SimHash group: the one with the smallest id, the first of these if ids repeat.

    Ids may repeat or be null, so rows are told apart by a number of their own. It is written with them,
    as a number computed anew for each read could differ. A row without an id stays only if no row of its
    group has one.
    """
    folder = f"{shared_dir(spark)}/numbered-{uuid.uuid4().hex}"
    number = "_row"
    while number in docs.columns:
        number += "_"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = simhash.fingerprints(rows, queries.SHINGLE_WORDS, number)
    groups = simhash.near_duplicates(prints, queries.FINGERPRINT_DISTANCE, number)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    kept = groups.join(rows.select(number, "doc_id"), number).groupBy("component_id").agg(F.min_by(number, rank).alias(number))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources repeated towards their target weight."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("n_tokens"))
    return mixing.mix(rows, "doc_id", "source", "n_tokens").select("document.row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", well_formed),
    ("near-duplicates", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each run writes to a folder of its own."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
