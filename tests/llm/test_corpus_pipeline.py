"""Stages from raw documents to training sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    """Repeated rows, null ids, and one id with two texts of which only one has a near-duplicate."""
    twice, nameless, mixed, copied, unique = (prose(seed, 300) for seed in range(20, 25))
    rows = [
        (5, twice), (5, twice), (9, twice), (None, nameless), (None, nameless), (None, mixed), (4, mixed),
        (2, copied), (7, copied), (7, unique),
    ]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, _row string").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(5, twice, "x"), (None, nameless, "x"), (4, mixed, "x"), (2, copied, "x"), (7, unique, "x")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_quality_stage_keeps_whole_rows_and_drops_junk(spark, tmp_path, odd_documents, no_documents):
    """Prose is labelled good, strings of symbols bad; one label has no document, one document no id."""
    good, bad = [prose(seed, 200) for seed in range(60)], ["#$% " * (100 + n) for n in range(60)]
    rows = [(n, text, "x", None, "y") for n, text in enumerate([*good, *bad])]
    labels = [(n, int(n < 60)) for n in range(0, 120, 2)] + [(999, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, rows[0], (None, good[1], "x", None, "y")], odd_documents.schema)
    kept = corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] is None, row["doc_id"] or 0) for row in kept.collect()) == sorted([*((False, n) for n in range(60)), (False, 0), (True, 0)])
    assert corpus_pipeline.good_quality(spark, odd_documents, str(tmp_path)).count() <= odd_documents.count()
    assert corpus_pipeline.good_quality(spark, no_documents, str(tmp_path)).count() == 0
