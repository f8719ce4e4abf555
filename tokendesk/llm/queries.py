"""The corpus operations applied to a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.llm import chat, compression, embeddings, mixing, ngrams, packing, quality, simhash, substrings, warc
from tokendesk.llm.text import crc_bucket, word_count
from tokendesk.operators.lineage import materialize
from tokendesk.sources.tables import shared_dir, table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 4
FINGERPRINT_DISTANCE = 4
QUALITY_FOLDS = 5
GOOD_SCORE = 0.3
EMBEDDING_COSINE = 0.9
LANGUAGE_FOLDS, LANGUAGE_FOLD = 7, 2
LANGUAGE_ORDER = 3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def seen_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of all folds but the first, which stays unseen for evaluation."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return labels.where(crc_bucket(F.col("doc_id"), QUALITY_FOLDS) != 0)


def quality_model(spark: SparkSession, tables_dir: str, stats: DataFrame) -> quality.Model:
    """Fit on the labelled documents of all folds but the first."""
    return quality.fit(stats.join(seen_labels(spark, tables_dir), "doc_id"), "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and prediction, and whether its label was kept from the model."""
    stats = materialize(quality.text_statistics(read(spark, tables_dir, "documents")))
    scores = quality.score(stats, quality_model(spark, tables_dir, stats))
    return scores.select(
        "doc_id",
        (crc_bucket(F.col("doc_id"), QUALITY_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences and a checksum of their ids."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    pieces = packing.tokenized_pieces(docs, tokenizer)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.best_fit(checked, ["doc_id", "piece"])


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and compression measures of every document and whether it passes the rules."""
    return compression.apply_rules(read(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    prints = simhash.fingerprints(read(spark, tables_dir, "documents"), SHINGLE_WORDS)
    groups = simhash.near_duplicates(prints, FINGERPRINT_DISTANCE)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that is not a snapshot of a longer one, rendered as one text."""
    return chat.format_chats(read(spark, tables_dir, "conversations"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each document is shown in training so that sources reach their target weights."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_tokens"))
    return mixing.mix(docs, "doc_id", "source", "n_tokens").select("document.*", "epoch", "block", "place")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page archived as WARC below the shared folder and read back through the capture index."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    records = warc.archive_round_trip(read(spark, tables_dir, "pages"), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates, its group, and whether it represents the group."""
    groups = embeddings.near_duplicates(read(spark, tables_dir, "embeddings"), EMBEDDING_COSINE)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under an n-gram model of the documents outside one fold."""
    docs = read(spark, tables_dir, "documents")
    held_out = crc_bucket(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_FOLD
    folder = f"{shared_dir(spark)}/ngrams-{uuid.uuid4().hex}"
    model = ngrams.train(docs.where(~held_out).select("text"), folder, LANGUAGE_ORDER)
    return ngrams.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def distinct_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses to passages that stand earlier, and a checksum of the others."""
    cleaned = substrings.without_repeats(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
