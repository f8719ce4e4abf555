"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied as Spark jobs.

* **Sample.** A tree sees ``psi = min(256, n)`` rows. The rows with the smallest seeded hash of their
  event id form a pool of at most ``trees x psi`` rows (a bounded top-k, never the whole table); each
  tree draws its ``psi`` rows from the pool without replacement with its own seeded generator. Hashes
  and generators depend only on the seed, the tree number and the event ids, so the forest does not
  depend on how the input is partitioned.
* **Fit.** Tree numbers are spread over tasks; each task grows its trees with NumPy from the broadcast
  pool. A tree has at most ``2 psi - 1`` nodes, so the whole forest is a small table.
* **Score.** The forest is broadcast and every batch of rows is compared with each split at once in
  vectorized NumPy (``mapInArrow``): map-only, no shuffle.

Raw score ``s = 2 ** (-mean path length / c(psi))``; higher means easier to isolate.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TREES = 300
SAMPLE_SIZE = 256
SEED = 42
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, "
    "size int, depth int, path_length double"
)

# Ship this module's functions to Python workers by value, so scoring works even when the
# package is not installed where the workers run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on the rows of ``x``; returns its nodes as parallel arrays."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def new_node(d: int, count: int) -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(count)
        depth.append(d)
        return len(feature) - 1

    root = new_node(0, len(x))
    stack = [(root, np.arange(len(x)))]
    while stack:
        node, rows = stack.pop()
        d = depth[node]
        if d >= max_depth or len(rows) <= 1:
            continue
        part = x[rows]
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = part[:, f] < t
        if go_left.all() or not go_left.any():
            continue
        feature[node], threshold[node] = f, t
        li = new_node(d + 1, int(go_left.sum()))
        ri = new_node(d + 1, int((~go_left).sum()))
        left[node], right[node] = li, ri
        stack.append((ri, rows[~go_left]))
        stack.append((li, rows[go_left]))
    size_a = np.asarray(size)
    depth_a = np.asarray(depth)
    return {
        "feature": np.asarray(feature, dtype=np.int32),
        "threshold": np.asarray(threshold, dtype=float),
        "left_child": np.asarray(left, dtype=np.int32),
        "right_child": np.asarray(right, dtype=np.int32),
        "size": size_a.astype(np.int32),
        "depth": depth_a.astype(np.int32),
        "path_length": depth_a + average_path_length(size_a),
    }


def sample_pool(features: DataFrame, trees: int, sample_size: int, seed: int) -> np.ndarray:
    """At most ``trees x sample_size`` feature rows with the smallest seeded hash, by event id.

    A bound on the hash, derived from the row count, leaves about as many rows as are needed, so the
    tasks do not each send a full sample to the merge. The rare bound that leaves too few is doubled.
    """
    limit = trees * sample_size
    rows = features.select("event_id", "features", F.xxhash64(F.lit(seed), "event_id").alias("_h"))
    total = rows.count()
    share, pool = (limit + 6 * math.sqrt(limit)) / max(total, 1), []
    while len(pool) < min(limit, total):
        bounded = rows if share >= 1 else rows.where(F.col("_h") < int(share * 2**64) - 2**63)
        pool = bounded.orderBy("_h", "event_id").limit(limit).collect()
        share *= 2
    pool.sort(key=lambda r: r["event_id"])
    if not pool:
        return np.zeros((0, 0))
    return np.asarray([r["features"] for r in pool], dtype=float)


def fit_isolation_forest(features: DataFrame, trees: int = TREES, sample_size: int = SAMPLE_SIZE,
                         seed: int = SEED) -> DataFrame:
    """Fit the forest on ``features(event_id, features array<double>)``; returns the node table."""
    spark = features.sparkSession
    pool = sample_pool(features, trees, sample_size, seed)
    psi = min(sample_size, len(pool))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    shared = spark.sparkContext.broadcast(pool)

    def fit(batches):
        x_all = shared.value
        for batch in batches:
            frames = []
            for tree_id in batch["tree_id"].tolist():
                rng = np.random.default_rng([seed, int(tree_id)])
                rows = rng.choice(len(x_all), size=psi, replace=False) if psi else np.arange(0)
                nodes = grow_tree(x_all[np.sort(rows)], rng, max_depth)
                n = len(nodes["feature"])
                frames.append(pd.DataFrame({
                    "tree_id": np.full(n, tree_id, dtype=np.int32),
                    "node_id": np.arange(n, dtype=np.int32),
                    **nodes,
                }))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    tree_ids = spark.range(trees).select(F.col("id").cast("int").alias("tree_id"))
    tasks = max(1, min(trees, spark.sparkContext.defaultParallelism))
    return tree_ids.repartition(tasks, "tree_id").mapInPandas(fit, NODE_SCHEMA).withColumn(
        "sample_size", F.lit(psi)
    )


# Rows scored at once. Each comparison has a fixed cost, so Arrow's batches are put together first.
ROWS_AT_ONCE = 1 << 16


def _forest_arrays(nodes: pd.DataFrame) -> dict:
    """The node table as nested splits ``(feature, cut, left, right)`` down to leaf numbers, one for each tree.

    A cut is a threshold's place among all thresholds of its feature, so rows are compared by small integers.
    """
    splits = nodes[nodes["feature"] >= 0]
    thresholds = {int(f): np.unique(t) for f, t in splits.groupby("feature")["threshold"]}
    number = np.min_scalar_type(int(nodes.groupby("tree_id").size().max()) // 2).type  # half of a tree's nodes are splits
    trees = []
    for _, tree in nodes.sort_values(["tree_id", "node_id"]).groupby("tree_id"):
        feature, threshold, left, right, path_length = (
            tree[name].tolist() for name in ("feature", "threshold", "left_child", "right_child", "path_length")
        )
        leaves = []

        def nested(node: int):
            f = feature[node]
            if f < 0:
                leaves.append(path_length[node])
                return number(len(leaves) - 1)
            return f, int(np.searchsorted(thresholds[f], threshold[node])), nested(left[node]), nested(right[node])

        trees.append((nested(0), leaves))
    return {
        "thresholds": thresholds,
        "trees": [(root, np.asarray(leaves)) for root, leaves in trees],
        "sample_size": int(nodes["sample_size"].iloc[0]),
    }


def _leaf(node, places: dict[int, np.ndarray]):
    """The number of the leaf that each row ends in: both sides are worked out, and a mask picks one for each row."""
    if not isinstance(node, tuple):
        return node
    feature, cut, left, right = node
    left, right = _leaf(left, places), _leaf(right, places)
    picked = np.less_equal(places[feature], cut).view(np.uint8).astype(right.dtype, copy=False)
    np.negative(picked, out=picked)  # all bits set where the row goes left
    picked &= left ^ right
    picked ^= right
    return picked


def mean_path_length(x: np.ndarray, plan: dict) -> np.ndarray:
    """Mean over trees of each row's path length (depth plus c(leaf size))."""
    places = {}
    for feature, thresholds in plan["thresholds"].items():
        place = np.searchsorted(thresholds, x[:, feature], side="right")
        places[feature] = place.astype(np.min_scalar_type(len(thresholds)))
    total = np.zeros(len(x))
    for root, leaves in plan["trees"]:
        total += leaves.take(_leaf(root, places))
    return total / len(plan["trees"])


def gathered(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, count = [], 0
    if count:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def score_anomalies(features: DataFrame, nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(event_id, *keep, raw_score)`` per row of ``features``; the node table is collected (it is small)."""
    spark: SparkSession = features.sparkSession
    shared = spark.sparkContext.broadcast(_forest_arrays(nodes.toPandas()))

    def score(batches):
        plan = shared.value
        norm = float(average_path_length([plan["sample_size"]])[0]) or 1.0
        for batch in gathered(batches):
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            s = np.power(2.0, -mean_path_length(x, plan) / norm)
            kept = [name for name in batch.schema.names if name != "features"]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], pa.array(s)], [*kept, "raw_score"])

    rows = features.select("event_id", *keep, "features")
    # Scoring is CPU-bound per row: spread it over every core even when the input has few files.
    target = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < target:
        rows = rows.repartition(target)
    return rows.mapInArrow(score, rows.drop("features").schema.add("raw_score", "double"))
