"""Connected components of link graphs, inside one task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize


def component_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links ``left[i] - right[i]``, the smallest node reachable from each."""
    label = np.arange(n)
    while len(left):
        before = label.copy()
        low = np.minimum(before[left], before[right])
        for ends in (left, right, before[left], before[right]):
            np.minimum.at(label, ends, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps that replace each node's links by links to its smallest neighbour until the
    links are stars around the smallest nodes. A step is an aggregate and an equi-join, so a node with
    very many links is pre-aggregated and its rows can be split over tasks. The number of steps grows
    with the logarithm of the longest chain. Links with a null end are ignored.
    """
    current = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        hung = (
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = materialize(lowest.withColumnRenamed("low", "b").unionByName(moved).distinct())
        if (new := _state(current)) == state:
            break
        state = new
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
