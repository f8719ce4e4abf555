"""Hard negatives against a search of all rows for each anchor."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tokendesk.llm import negatives

VECTORS = "vec_id long, label int, embedding array<float>, score string, anchor string"


def searched(rows: list[tuple], step: int) -> list[tuple]:
    """Every answer by sorting all rows for every anchor, in Python's whole numbers."""
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v, *_ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for at, (anchor, label, v) in enumerate(usable):
        if anchor % step:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w, strict=False)), i, other) for n, (i, other, w) in enumerate(usable) if n != at]
        scored.sort()
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            near = [row for row in scored if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive][:5]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def test_answers_equal_a_search_of_all_rows(spark, monkeypatch):
    """Clusters that span labels, copies with tied scores, opposite vectors, and several blocks and steps."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", 200)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    x = np.vstack([c + random.normal(size=(60, 8)) * 0.3 for c in centres] + [random.normal(size=(40, 8))])
    x = np.vstack([x, x[:20], -x[:20]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    order = random.permutation(len(x)).tolist()
    rows = [(i, int(random.integers(4)), x[n].tolist(), None, None) for i, n in enumerate(order)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == searched(rows, 7)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_odd_rows(spark):
    """Nulls, non-finite and very long vectors, other lengths, repeated rows, and a label of one row."""
    nan, inf = float("nan"), float("inf")
    values = [[1.0, 0.5], None, [nan, 1.0], [inf, 1.0], [1.0, None], [], [1.0], [0.9, 0.5], [0.9, 0.4, 0.1], [0.0, 0.0], [3e5, 2e5], [2.9e5, 2e5]]
    rows = [(i, i % 2, v, None, None) for i, v in enumerate(values)]
    rows += [rows[0], rows[7], rows[8], (20, None, [1.0, 0.5], None, None), (21, 9, [1.0, 0.5], None, None)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.lit(True))
    assert sorted(map(tuple, got.collect())) == searched(rows, 1)
    long = [(0, 0, [1e30], None, None), (1, 0, [1.0], None, None), (2, 1, [1.0], None, None), (3, 0, [1.0], None, None)]
    got = negatives.hard_negatives(spark.createDataFrame(long, VECTORS), F.col("vec_id") == 1).collect()
    assert [tuple(row) for row in got] == [(1, 3, 1, 2, 65536, 65536)]
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
