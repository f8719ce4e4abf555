"""Isolation forest: planted outliers rank first, and scores do not depend on partitioning."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from tokendesk.operators import evaluation, forest


def feature_frame(spark, partitions):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(1500, 6))
    outliers = rng.normal(loc=8.0, size=(15, 6))
    rows = [(f"e{i:05d}", [float(v) for v in x], 0) for i, x in enumerate(normal)]
    rows += [(f"o{i:05d}", [float(v) for v in x], 1) for i, x in enumerate(outliers)]
    df = spark.createDataFrame(rows, "event_id string, features array<double>, is_anomaly int")
    return df.repartition(partitions)


def test_scores_independent_of_partitioning(spark):
    scores = []
    for parts in (1, 5):
        df = feature_frame(spark, parts)
        nodes = forest.fit_isolation_forest(df, trees=40, sample_size=64, seed=42)
        s = forest.score_anomalies(df, nodes)
        scores.append({r.event_id: r.raw_score for r in s.collect()})
    assert scores[0].keys() == scores[1].keys()
    assert all(abs(scores[0][k] - scores[1][k]) < 1e-12 for k in scores[0])


def test_planted_outliers_rank_first_and_flag_share(spark):
    df = feature_frame(spark, 3)
    nodes = forest.fit_isolation_forest(df, trees=60, sample_size=128, seed=42)
    raw = forest.score_anomalies(df, nodes)
    flags = evaluation.flag_anomalies(raw, "raw_score", contamination=0.01)
    labelled = flags.join(df.select("event_id", "is_anomaly"), "event_id")
    assert evaluation.roc_auc(labelled).first().roc_auc > 0.99
    n = labelled.count()
    flagged = labelled.where("flagged").count()
    assert abs(flagged - 0.01 * n) <= 2
    top = labelled.orderBy(F.col("anomaly_score").desc()).limit(15).collect()
    assert sum(r.is_anomaly for r in top) >= 13
    assert nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] <= 2 * 128 - 1


def test_pool_holds_the_rows_with_the_smallest_hashes(spark):
    df = feature_frame(spark, 4)
    hashes = df.select("event_id", F.xxhash64(F.lit(9), "event_id").alias("h")).orderBy("h").limit(64).collect()
    want = df.where(F.col("event_id").isin([r.event_id for r in hashes])).orderBy("event_id").collect()
    assert np.array_equal(forest.sample_pool(df, 4, 16, 9), np.array([r.features for r in want]))
    assert forest.sample_pool(df, 100, 100, 9).shape == (1515, 6)
    assert len(forest.sample_pool(df.limit(0), 4, 16, 9)) == 0


def test_quantile_by_halving(spark):
    values = [-3.5, -3.5, 0.0, 1e-9, 2.0, 2.0, 2.0, 7.25, 1e12]
    x = spark.createDataFrame([(v,) for v in values], "_v double")
    for k in range(len(values) - 1):
        want = values[k] + (values[k + 1] - values[k]) * 0.25
        assert evaluation._halved_quantile(x, k, k + 1, 0.25) == want
    assert evaluation._halved_quantile(x, 8, 8, 0.0) == 1e12


def test_paths_equal_a_plain_walk_in_little_memory():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(5000, 6)).round(1)  # rounded, so that values repeat
    grown = [forest.grow_tree(x[rng.choice(5000, 256, replace=False)], rng, 8) for _ in range(40)]
    nodes = pd.concat([pd.DataFrame({"tree_id": i, "node_id": range(len(t["feature"])), "sample_size": 256, **t}) for i, t in enumerate(grown)])
    arrays = forest._forest_arrays(nodes)
    tracemalloc.start()
    found = forest.mean_path_length(x, arrays)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * x.nbytes

    def walk(tree, row):
        node = 0
        while tree["feature"][node] >= 0:
            side = "left_child" if row[tree["feature"][node]] < tree["threshold"][node] else "right_child"
            node = tree[side][node]
        return tree["path_length"][node]

    for i in range(0, 5000, 100):
        assert abs(found[i] - np.mean([walk(tree, x[i]) for tree in grown])) < 1e-12


def test_many_small_batches_are_scored_together():
    """Every comparison has a fixed cost, so a table in small batches took several times as long."""
    batches = [pa.RecordBatch.from_pydict({"n": list(range(at, at + 7))}) for at in range(0, 70, 7)]
    found = list(forest.gathered(batches, 30))
    assert [batch.num_rows for batch in found] == [35, 35]
    assert [n for batch in found for n in batch["n"].to_pylist()] == list(range(70))
    assert [batch.num_rows for batch in forest.gathered(batches[:3], 30)] == [21]
    assert list(forest.gathered([pa.RecordBatch.from_pydict({"n": pa.array([], pa.int64())})])) == []
