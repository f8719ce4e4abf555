"""Source mixtures: shares, repetition limits and balanced blocks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tokendesk.llm import mixing

ROWS = "doc_id long, source string, n_tokens long, epoch string, block string"


def test_small_sources_are_repeated_up_to_the_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_TOKENS", 500)
    sizes = {"big": 3000, "mid": 1200, "small": 300}
    rows = [(i, name, 5 + i % 11, None, None) for i, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    total = Counter()
    for _, name, n, *_ in rows:
        total[name] += n
    shown, blocks = Counter(), defaultdict(Counter)
    seen = set()
    for row in mixing.mix(spark.createDataFrame(rows, ROWS), "doc_id", "source", "n_tokens", 1.5, block_tokens=9000).collect():
        document = row["document"]
        shown[document["source"]] += document["n_tokens"]
        blocks[row["block"]][document["source"]] += document["n_tokens"]
        assert (document["doc_id"], row["epoch"]) not in seen
        seen.add((document["doc_id"], row["epoch"]))
    assert {doc for doc, _ in seen} == set(range(len(rows)))
    exponent = 1 - math.log(1.5) / math.log(total["big"] / total["small"])
    for name in sizes:
        wanted = total[name] * (total["big"] / total[name]) ** (1 - exponent)
        assert abs(shown[name] - wanted) <= 16
        assert all(abs(block[name] - wanted / len(blocks)) <= 40 for block in blocks.values())


def test_exponent_reaches_a_target_entropy(spark):
    totals = spark.createDataFrame([(1000,), (100,), (10,), (0,)], "_total long")
    exponent = mixing.find_exponent(totals, 1e9, 0.9)
    powers = [n**exponent for n in (1000, 100, 10)]
    assert abs(-sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers) - 0.9) < 1e-5
    assert mixing.find_exponent(totals, 1e9, 0.01) == 1.0


def test_odd_rows(spark):
    rows = [(1, None, 5, "x", "y"), (1, None, 5, "x", "y"), (None, "a", None, None, None), (2, "a", 0, None, None), (3, "b", 900_000, None, None)]
    got = mixing.mix(spark.createDataFrame(rows, ROWS), "doc_id", "source", "n_tokens").where("epoch = 0").collect()
    assert sorted(map(str, (tuple(row["document"]) for row in got))) == sorted(map(str, rows))
    assert mixing.mix(spark.createDataFrame([], ROWS), "doc_id", "source", "n_tokens").count() == 0
