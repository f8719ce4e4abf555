"""Embedding groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tokendesk.llm import embeddings

VECTORS = "vec_id long, embedding array<float>, copies string"


def test_links_equal_all_pairs(spark, monkeypatch):
    """Loose and dense clusters, copies and noise, over several blocks."""
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 150)
    monkeypatch.setattr(embeddings, "PAIRS_AT_ONCE", 1000)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = np.vstack([rng.normal(size=(150, 16)), *[c + rng.normal(size=(40, 16)) * s for c, s in zip(centres, np.linspace(0.01, 0.5, 12), strict=True)]])
    x = np.vstack([x, x[:30], x[200:210] * 3]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    while (new := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = new
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, VECTORS), 0.9).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in got} == {
        i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(x))
    }


def test_vectors_meet_in_every_pair_of_blocks_they_reach(spark):
    """Cell 0 has blocks 0 and 1, cell 1 has block 2, cell 2 very many."""
    blocks = spark.createDataFrame([(0, 0, 2), (1, 2, 1), (2, 3, 3000)], "cell long, first long, blocks long")
    trees = spark.createDataFrame([(7, 1, [0, 1]), (8, 2, [1]), (9, 3, [2])], "node long, block long, reached array<long>")
    met = sorted((row["node"], row["p"], row["q"]) for row in embeddings.meetings(trees, blocks).collect())
    assert met[:4] == [(7, 0, 1), (7, 1, 1), (7, 1, 2), (8, 2, 2)]
    assert met[4:] == [(9, 3, q) for q in range(3, 3003)]


@pytest.mark.parametrize("cosine", [0.9, 0.3, -0.2])
def test_cells_out_of_reach_hold_no_partner(cosine):
    """Also for centres close to each other; clustered vectors reach few cells, however many there are."""
    rng = np.random.default_rng(5)
    tight = np.repeat(rng.normal(size=(60, 32)), 20, axis=0) + rng.normal(size=(1200, 32)) * 0.1
    for x in (rng.normal(size=(800, 3)), tight):
        x = x / np.linalg.norm(x, axis=1)[:, None]
        centres = x[::20]
        dots = x @ centres.T
        cell = dots.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * dots.max(axis=1), 0))
        radius = np.array([apart[cell == c].max(initial=-np.inf) for c in range(len(centres))])
        reached = embeddings.reachable(x, cell, centres, radius, cosine)
        i, j = np.nonzero(x @ x.T >= cosine)
        assert reached[i, cell[j]].all()
    if cosine == 0.9:
        assert reached.sum(axis=1).mean() < 3


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    values = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [2.0, 0.0], [1e-30, 0.0], [0.0, 1.0]]
    rows = [*[(i, v, "x") for i, v in enumerate(values)], (9, [0.0, 1.0], "x")]
    got = sorted(tuple(row) for row in embeddings.near_duplicates(spark.createDataFrame(rows, VECTORS), 0.9).collect())
    linked = [(6, 2, 6), (7, 2, 6), (8, 2, 6), (9, 1, 9), (9, 1, 9)]
    assert got == [*[(i, 0, i) for i in range(6)], *linked]
    assert embeddings.near_duplicates(spark.createDataFrame([], VECTORS), 0.9).count() == 0
