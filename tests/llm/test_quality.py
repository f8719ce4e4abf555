"""Quality scores: accuracy on documents kept from training."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tokendesk.llm import quality


def test_held_out_accuracy_and_range(spark):
    good = [(i, prose(i, 120), 1) for i in range(120)]
    bad = [(1000 + i, prose(i, 80).upper().replace(" ", "!! "), 0) for i in range(60)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, label int")
    stats = quality.text_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    seen = F.col("doc_id") % 4 != 0
    scored = quality.score(stats, quality.fit(stats.where(seen), "doc_id")).join(docs, "doc_id").where(~seen)
    rows = scored.collect()
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert sum((row["score"] >= 0.5) == row["label"] for row in rows) >= 0.95 * len(rows)


def test_odd_rows(odd_documents, no_documents):
    stats = quality.text_statistics(odd_documents)
    unlabelled = quality.fit(stats.withColumn("label", F.lit(None).cast("int")), "doc_id")
    scores = quality.score(stats, unlabelled).collect()
    assert len(scores) == odd_documents.count() and {row["score"] for row in scores} == {0.5}
    single = quality.fit(stats.withColumn("label", F.lit(1)), "doc_id")
    assert all(row["score"] > 0.9 for row in quality.score(stats, single).collect())
    assert quality.keep_good(odd_documents, single, 0.3).count() == odd_documents.count()
    assert quality.keep_good(odd_documents, unlabelled, 0.6).count() == 0
    assert quality.score(quality.text_statistics(no_documents), single).count() == 0
