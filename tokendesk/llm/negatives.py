"""Hard negatives: rows of other labels that score close below an anchor's positives.

A row's score for an anchor is the inner product of their vectors in whole numbers, so that ties are
exact. An anchor's positives are its best rows of the same label. Each positive opens a window of scores
that ends at its own score; the hard negatives are the best rows of other labels in that window.

Windows of one anchor overlap, so they are not searched one by one. Their upper limits cut the scores into
disjoint slots. Tasks keep the best rows of each slot, and again once the results of all tasks meet. Every
row of a slot scores higher than every row of the next one, so putting the slots one after the other merges
them, and a window's answer is the start of the list from its own limit on.

All rows are dealt once into blocks, and every block is met by all anchors in a stream. A task therefore
holds one block and a few anchors at a time, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize

BLOCK_ROWS = 100_000
SCORES_AT_ONCE = 4_000_000
SCALE = 256
FOUND = "anchor long, slot int, id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled whole numbers of each vector, as doubles; shorter vectors end in zeros."""
    sizes = np.asarray(pc.list_value_length(vectors))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(np.asarray(vectors.flatten(), float) * SCALE)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while no sum can pass their whole numbers, else in 64-bit integers."""
    largest = math.sqrt(max(np.square(a).sum(axis=1).max(), 1) * max(np.square(b).sum(axis=1).max(), 1))
    return a @ b.T if largest < 2**52 else a.astype(np.int64) @ b.astype(np.int64).T


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the ascending positions ``among`` with the highest scores; of equal ones the earlier ones."""
    if len(among) > k:
        own = scores[among]
        limit = np.partition(own, len(own) - k)[len(own) - k]
        above = among[own > limit]
        among = np.concatenate([above, among[own == limit][: k - len(above)]])
    return among


class Block:
    """Rows in order of their ids, with what is needed to compare them."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.row, self.id, self.label = (np.asarray(rows[name]) for name in ("row", "id", "label"))
        self.vectors = _matrix(pa.chunked_array(rows["vector"]).combine_chunks(), width)


def _meet(rows: DataFrame, anchors: DataFrame, width: int, blocks: int, slots, k: int) -> DataFrame:
    """The best ``k`` rows of every anchor's slots: ``(anchor, slot, id, score)``.

    ``slots(scores, block, anchor)`` yields the positions in ``block`` that belong to each slot in turn.
    """

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:  # the rows of the block come first, then the anchors
            if block is None:
                held.append(batch.filter(pc.invert(batch["asks"])))
                if not pc.any(batch["asks"]).as_py():
                    continue
                block = Block(held, width)
            asked = batch.filter(batch["asks"])
            if not len(block.id):
                continue
            step = max(1, SCORES_AT_ONCE // len(block.id))
            for first in range(0, asked.num_rows, step):
                yield found(block, asked.slice(first, step))

    def found(block: Block, asked: pa.RecordBatch) -> pa.RecordBatch:
        scores, parts = _products(_matrix(asked["vector"], width), block.vectors), []
        for own, anchor in zip(scores, asked.select(["row", "label", "limits"]).to_pylist(), strict=True):
            for slot, among in enumerate(slots(own, block, anchor)):
                at = best(own, among, k)
                parts.append((np.full(len(at), anchor["row"]), np.full(len(at), slot, np.int32), block.id[at], own[at].astype(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], ["anchor", "slot", "id", "score"])

    columns = ["asks", "row", "id", "label", "vector", "limits"]
    sides = rows.withColumns({"asks": F.lit(False), "limits": F.lit(None).cast("array<long>"), "block": F.pmod(F.xxhash64("row"), F.lit(blocks))})
    asking = anchors.withColumns({"asks": F.lit(True), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    dealt = sides.select("block", *columns).unionByName(asking.select("block", *columns)).repartition(blocks, "block")
    met = dealt.sortWithinPartitions("block", "asks", "id", "row").groupBy("block").applyInArrow(answers, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _same_label(scores: np.ndarray, block: Block, anchor: dict) -> Iterator[np.ndarray]:
    yield np.flatnonzero((block.label == anchor["label"]) & (block.row != anchor["row"]))


def _other_labels(least_percent: int):
    def slots(scores: np.ndarray, block: Block, anchor: dict) -> Iterator[np.ndarray]:
        limits = anchor["limits"]
        for high, following in zip(limits, [*limits[1:], None], strict=True):
            low = -(-high * least_percent // 100)  # no window that reaches this slot goes below
            if following is not None:
                low = max(low, following + 1)
            yield np.flatnonzero((scores <= high) & (scores >= low) & (block.label != anchor["label"]))

    return slots


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, ranks from 1.

    Each component x counts as floor(256 x). An anchor's positives are the ``positives`` best other rows of its
    label. For each of them come the ``negatives`` best rows of other labels whose score lies between
    ``least_percent`` of the positive's score and that score itself, fewer if there are fewer. Higher scores
    come first, then smaller ids.

    Ids and labels are whole numbers. Rows with a null id or label, a null vector, or a null or non-finite
    component take no part, nor do vectors so long (beyond 2^31 after scaling) that their scores may not fit
    in a long. Shorter vectors count as ending in zeros. Repeated rows are rows of their own, as anchors too.
    An empty table gives none; other columns are not read.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * SCALE, F.lit(2.0)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).where(norm < 2.0**62)
    rows = materialize(usable.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor"),
    ))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(-(-n // BLOCK_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    rows, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    unlimited = anchors.withColumn("limits", F.lit(None).cast("array<long>"))
    chosen = materialize(_meet(rows, unlimited, width or 0, blocks, _same_label, positives))
    limits = chosen.groupBy("anchor").agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    limited = anchors.join(limits, F.col("row") == F.col("anchor"))
    kept = _meet(rows, limited, width or 0, blocks, _other_labels(least_percent), negatives)

    # At most ``negatives`` rows for each of at most ``positives`` slots, best first.
    merged = kept.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "rank", "id", "score"))).alias("merged"))
    high = F.col("score")
    low = F.ceil(high.cast("decimal(20,0)") * least_percent / 100)
    window = F.slice(F.filter("merged", lambda row: (row["score"] <= high) & (row["score"] >= low)), 1, negatives)
    pairs = chosen.select("anchor", F.col("id").alias("positive_id"), "score").join(merged, "anchor")
    listed = pairs.select("anchor", "positive_id", high.alias("positive_score"), F.posexplode(window).alias("at", "negative"))
    return listed.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
