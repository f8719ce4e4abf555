"""SimHash near-duplicates: fingerprints that differ in few bits are linked, and links make groups.

Finding the pairs rests on the general pigeonhole principle. The 64 bits are dealt into parts, and part
i gets a threshold t_i with sum(t_i + 1) > the allowed distance; two fingerprints within that distance
then differ in at most t_i bits in at least one part. A part may also be left out (t_i = -1). Bits that go
together are put into the same part, so that the other parts stay selective, and thresholds are given
out by dynamic programming on the number of signatures and candidates that each would cause.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokendesk.llm.components import component_labels, connected_components
from tokendesk.llm.text import utf8
from tokendesk.operators.lineage import materialize

BITS = 64
SEED = 42
# Fingerprints that one task compares with each other; larger buckets are dealt out as pairs of blocks.
BLOCK_ROWS = 8_000
# Cost of a shuffled signature in units of one comparison inside a task.
SIGNATURE_COST = 200.0


def fingerprint(text: bytes, width: int) -> int:
    """Majority of the bits of the XXH64 hashes of all shingles of ``width`` words; 0 without words.

    A-Z are lower-cased; a text of fewer words is one shingle.
    """
    words = text.lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every whole text, the fingerprint as a signed long; a null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text, width) for text in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set, summed over all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            octets = np.asarray(batch.column(0)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "n"])

    pairs = prints.select("fingerprint").mapInArrow(counted, "i long, j long, n long")
    both = np.zeros((BITS, BITS))
    for i, j, n in pairs.groupBy("i", "j").agg(F.sum("n")).collect():  # 2,080 rows
        both[i, j] = both[j, i] = n
    return both


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near-equal size, each grown by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for k in range(parts):
        group = [min(free)]
        free -= {group[0]}
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(max(free, key=lambda bit: (correlation[bit, group].sum(), -bit)))
            free -= {group[-1]}
        out.append(group)
    return out


def allot_radii(groups: list[list[int]], share: np.ndarray, n: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest radius of each part (-1: left out) that covers every pair within ``distance``.

    Both fingerprints of a pair send all values within radius r of their own, so they meet if they
    differ in at most 2r bits there: such a part has the threshold 2r. Returns the cost and the radii.
    """
    best = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2... bits of the part
        for q in 2 * share[group] * (1 - share[group]):
            differ = np.convolve(differ, [1 - q, q])
        reached: dict[int, tuple[float, list[int]]] = {}
        for covered, (cost, radii) in best.items():
            for radius in range(-1, distance // 2 + 1):
                signatures = sum(math.comb(len(group), r) for r in range(radius + 1))
                candidates = n / 2 * differ[: 2 * radius + 1].sum() if radius >= 0 else 0.0
                total = cost + n * (signatures * SIGNATURE_COST + candidates)
                now = min(covered + (2 * radius + 1 if radius >= 0 else 0), distance + 1)
                if now not in reached or total < reached[now][0]:
                    reached[now] = (total, [*radii, radius])
        best = reached
    return best[distance + 1]


def signature_masks(prints: DataFrame, distance: int) -> list[tuple[int, int, int]]:
    """``(part, mask, flips)``: the bucket keys ``(fingerprint & mask) ^ flips`` that each fingerprint gets."""
    n, both = prints.count(), bit_counts(prints)
    share = np.diag(both) / max(n, 1)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(both, n, parts)
        plans.append((*allot_radii(groups, share, n, distance), groups))
    _, radii, groups = min(plans)
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))
    return [
        (part, signed(group), signed(flips))
        for part, (group, radius) in enumerate(zip(groups, radii, strict=True))
        for r in range(radius + 1)
        for flips in combinations(group, r)
    ]


def links_within(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of the same bucket, from rows ``(bucket, node, fingerprint)`` in bucket order.

    Returns a star for each set of linked fingerprints of a bucket rather than every pair.
    """

    def stars(rows: np.ndarray) -> pa.RecordBatch:
        bucket, node, prints = rows
        left, right, n_kept = [], [], 0
        at, shift = np.arange(len(node)), 1
        while len(at):
            at = at[at + shift < len(node)]
            at = at[bucket[at] == bucket[at + shift]]
            near = at[np.bitwise_count((prints[at] ^ prints[at + shift]).view(np.uint64)) <= distance]
            left.append(near)
            right.append(near + shift)
            shift, n_kept = shift + 1, n_kept + len(near)
            if n_kept > 4 * len(node):  # many links: a star for each set says the same
                label = component_labels(len(node), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(label != np.arange(len(node)))
                left, right, n_kept = [label[linked]], [linked], 0
        label = component_labels(len(node), np.concatenate(left), np.concatenate(right)) if left else at
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[label[linked]]), pa.array(node[linked])], ["a", "b"])

    held = np.empty((3, 0), np.int64)
    for batch in batches:
        held = np.hstack([held, [np.asarray(column) for column in batch.columns]])
        if held.shape[1] and held[0, 0] != held[0, -1]:
            whole = np.searchsorted(held[0], held[0, -1])
            yield stars(held[:, :whole])
            held = held[:, whole:]
    if held.shape[1]:
        yield stars(held)


def near_duplicates(prints: DataFrame, distance: int, id_col: str = "doc_id") -> DataFrame:
    """``(id, fingerprint, component_id)`` for ``prints(id, fingerprint)``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id reachable by links. Equal fingerprints are linked once as a group, so copies cost no
    pairs. A null id takes part through its fingerprint only; an empty table stays empty.
    """
    prints = materialize(prints.select(F.col(id_col).alias("id"), "fingerprint"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null"))
    masks = [
        F.struct(F.lit(part).alias("part"), F.lit(mask).cast("long").alias("mask"), F.lit(flips).cast("long").alias("flips"))
        for part, mask, flips in signature_masks(distinct, distance)
    ]
    value = F.col("fingerprint").bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flips"))
    signed = distinct.withColumn("s", F.explode(F.array(*masks))).select(
        F.xxhash64("s.part", value).alias("bucket"), "node", "fingerprint"
    )
    # A bucket above BLOCK_ROWS is cut into blocks, and every pair of blocks becomes a bucket of its own.
    large = signed.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("fingerprint"), blocks)
    pair = F.explode(F.when(F.col("count").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = signed.join(large, "bucket", "left").select("bucket", "node", "fingerprint", block.alias("own"), pair.alias("other"))
    key = F.when(F.col("other") < 0, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    )
    links = (
        dealt.select(key.alias("bucket"), "node", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(links_within, distance=distance), "a long, b long")
    )
    groups = connected_components(links)
    classes = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")
