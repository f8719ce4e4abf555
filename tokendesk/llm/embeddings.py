"""Near-duplicate embeddings: every pair of vectors above a cosine threshold, by cover trees.

On unit vectors a cosine of at least c means a distance of at most sqrt(2 - 2c). Vectors are dealt to the
cells of the nearest of some centres, and a vector is sent only to cells that can hold one so near to it:
for clustered vectors these are few, for evenly scattered ones nearly all. Each block of a cell gets a
cover tree, whose nested levels hold nodes that
cover all vectors within radii that halve from level to level. Two trees are walked together from the
top: a pair of nodes is followed only if the distance between them, less both covering radii, is within
the threshold. What remains at the bottom is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokendesk.llm.components import component_labels, connected_components
from tokendesk.operators.lineage import materialize

# Unit vectors are at most 2 apart, so two nodes of radius 1 could never be told apart; the levels start at half that.
RADII = (0.5, 0.25, 0.125)
BLOCK_ROWS = 8192
# Centres are a bounded sample; blocks around a crowded centre are cut by a hash.
MOST_CENTRES = 1024
PAIRS_AT_ONCE = 1 << 19
SLACK = 1e-9
# Far above the error of a single-precision product of unit vectors.
ROUNDING = 1e-4


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(x: np.ndarray, radii: tuple[float, ...] = RADII) -> np.ndarray:
    """For each level the node that covers each vector, as ``owner[level, vector]``; the levels are nested."""
    owner = np.empty((len(radii), len(x)), np.int64)
    centres = np.empty(0, np.int64)
    above = np.zeros(len(x), np.int64)
    for level, radius in enumerate(radii):
        own = np.full(len(x), -1)
        for start in range(0, len(x), 512):
            rows = np.arange(start, min(start + 512, len(x)))
            if len(centres):
                apart = np.where(above[centres] == above[rows][:, None], _distance(x[rows], x[centres]), np.inf)
                nearest = apart.argmin(axis=1)
                covered = apart[np.arange(len(rows)), nearest] <= radius
                own[rows[covered]] = centres[nearest[covered]]
                rows = rows[~covered]
            near = (_distance(x[rows], x[rows]) <= radius) & (above[rows] == above[rows][:, None])
            free, new = np.ones(len(rows), bool), []
            for i in range(len(rows)):
                if free[i]:
                    new.append(rows[i])
                    mine = near[i] & free
                    mine[i] = True
                    own[rows[mine]] = rows[i]
                    free &= ~mine
            centres = np.concatenate([centres, np.array(new, np.int64)])
        owner[level] = above = own
    return owner


def linked_pairs(x: np.ndarray, y: np.ndarray, owner_x: np.ndarray, owner_y: np.ndarray, cosine: float):
    """Yield arrays ``(i, j)`` of the pairs of vectors ``x[i]``, ``y[j]`` with at least this cosine."""
    reach = math.sqrt(2 - 2 * cosine)

    def levels(v: np.ndarray, owner: np.ndarray):
        for level in range(len(owner) + 1):
            nodes = np.unique(owner[level]) if level < len(owner) else np.arange(len(v))
            radius = np.zeros(len(v))
            if level < len(owner):
                np.maximum.at(radius, owner[level], np.linalg.norm(v - v[owner[level]], axis=1))
            parents = owner[level - 1][nodes] if level else nodes
            order = np.argsort(parents, kind="stable")
            yield nodes[order], parents[order], radius

    def walk(level: int, a: np.ndarray, b: np.ndarray):
        """Expand pairs of nodes of the level above into pairs of their children."""
        (nodes_x, parents_x, radius_x), (nodes_y, parents_y, radius_y) = tree_x[level], tree_y[level]
        from_x, to_x = np.searchsorted(parents_x, a), np.searchsorted(parents_x, a, "right")
        from_y, to_y = np.searchsorted(parents_y, b), np.searchsorted(parents_y, b, "right")
        n_y, each = to_y - from_y, (to_x - from_x) * (to_y - from_y)
        ends = np.cumsum(each)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            at = np.arange(start, min(start + PAIRS_AT_ONCE, ends[-1]))
            pair = np.searchsorted(ends, at, "right")
            nth = at - (ends[pair] - each[pair])
            i, j = nodes_x[from_x[pair] + nth // n_y[pair]], nodes_y[from_y[pair] + nth % n_y[pair]]
            yield from follow(level, i, j, np.einsum("ij,ij->i", x[i], y[j]), radius_x, radius_y)

    def follow(level: int, i, j, dots, radius_x, radius_y):
        if level == last:
            near = dots >= cosine
            yield i[near], j[near]
        else:
            apart = np.sqrt(np.maximum(2 - 2 * dots, 0))
            near = apart <= radius_x[i] + radius_y[j] + reach + SLACK
            yield from walk(level + 1, i[near], j[near])

    tree_x, tree_y, last = list(levels(x, owner_x)), list(levels(y, owner_y)), len(owner_x)
    (top_x, _, radius_x), (top_y, _, radius_y) = tree_x[0], tree_y[0]
    low_x, low_y = x.astype(np.float32), y.astype(np.float32)
    # Most nodes of scattered vectors cover only themselves; one limit then does for all of their pairs.
    for of_x in (top_x[radius_x[top_x] == 0], top_x[radius_x[top_x] > 0]):
        for of_y in (top_y[radius_y[top_y] == 0], top_y[radius_y[top_y] > 0]):
            widest = radius_x[of_x].max(initial=0) + radius_y[of_y].max(initial=0) + reach
            for start in range(0, len(of_x), 512):
                i = of_x[start : start + 512]
                dots = low_x[i] @ low_y[of_y].T
                row, column = np.nonzero(dots >= 1 - min(widest, 2) ** 2 / 2 - ROUNDING)
                bound = np.minimum(radius_x[i[row]] + radius_y[of_y[column]] + reach, 2)
                near = dots[row, column] >= 1 - bound**2 / 2 - ROUNDING
                yield from walk(1, i[row[near]], of_y[column[near]])


def _with_tree(table: pa.Table) -> pa.Table:
    owner = cover_tree(_matrix(table["unit"]))
    return table.append_column("owner", pa.array(owner.T.tolist(), pa.list_(pa.int64()))).append_column("at", pa.array(np.arange(len(table))))


def reachable(unit: np.ndarray, cell: np.ndarray, centres: np.ndarray, radius: np.ndarray, cosine: float) -> np.ndarray:
    """Which cells can hold a vector with at least this cosine to each row of ``unit``, as ``[row, cell]``.

    A cell lies within its radius of its centre, and on its centre's side of the plane midway to any other
    centre. Both the distance to the cell's ball and that to the plane must be within the threshold.
    """
    dots = unit @ centres.T
    in_ball = np.sqrt(np.maximum(2 - 2 * dots, 0)) <= radius + math.sqrt(2 - 2 * cosine) + SLACK
    beyond = dots[np.arange(len(unit)), cell][:, None] - dots
    # The plane passes through the origin, so a vector within this angle is at most its sine away.
    widest = math.sqrt(1 - cosine**2) if cosine > 0 else 2.0
    return in_ball & (beyond <= widest * _distance(centres, centres)[cell] + SLACK)


def _regrouped(owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A tree's levels for those of its vectors that stood at ``at``, ascending.

    A node is represented by its own vector, or if that is missing by the first one that it covers.
    """
    levels = np.empty_like(owner)
    for level, own in enumerate(owner):
        nodes, first, group = np.unique(own, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(at, nodes), len(at) - 1)
        levels[level] = np.where((at[place] == nodes) & (own[place] == nodes), place, first)[group]
    return levels


def _links(table: pa.Table, cosine: float) -> pa.Table:
    """Links between vectors of blocks ``p`` and ``q``, or within one: ``(node, links, root)`` per linked vector."""
    table = table.sort_by([("block", "ascending"), ("at", "ascending")])
    x, owner = _matrix(table["unit"]), np.array(table["owner"].to_pylist()).T
    node, copies, block, at = (np.asarray(table[name]) for name in ("node", "copies", "block", "at"))
    cut = int(np.searchsorted(block, block[0], "right"))
    single = table["p"][0] == table["q"][0]
    if cut == len(block) and not single:  # no vector of the other block reaches this one
        return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "root")})
    owner = np.concatenate([_regrouped(owner[:, part], at[part]) for part in (slice(cut), slice(cut, None)) if len(at[part])], axis=1)
    other = 0 if single else cut
    links, left, right = np.zeros(len(node), np.int64), [], []
    for i, j in linked_pairs(x[:cut], x[other:], owner[:, :cut], owner[:, other:], cosine):
        j = j + other
        if single:
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label = component_labels(len(node), i, j)
        linked = np.flatnonzero(label != np.arange(len(node)))
        left.append(label[linked])
        right.append(linked)
    found = np.flatnonzero(links)
    label = component_labels(len(node), np.concatenate(left), np.concatenate(right)) if left else links
    return pa.table({"node": node[found], "links": links[found], "root": node[label[found]]})


def meetings(trees: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each vector once for every pair of blocks p <= q in which it is compared.

    ``trees`` has the vector's own block and the cells it reaches, ``blocks(cell, first, blocks)`` the blocks of each cell.
    """
    others = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1))
    reached = trees.withColumn("cell", F.explode("reached")).drop("reached").join(F.broadcast(blocks), "cell")
    return reached.withColumn("other", others).drop("cell", "first", "blocks").withColumns(
        {"p": F.least("block", "other"), "q": F.greatest("block", "other")}
    ).drop("other")


def near_duplicates(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other rows with at least this cosine; ``component_id`` is the smallest id
    reachable by links. Vectors that are null, empty, zero or hold a null or non-finite number link with
    nothing. Shorter vectors count as padded with zeros. Equal vectors are compared once and counted as
    often as they occur. An empty table stays empty.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.coalesce(F.forall(value, finite) & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = materialize(
        vectors.select(
            F.col(id_col).alias("id"), F.when(usable, value).alias("v"),
            F.when(usable, F.xxhash64(F.lit(0), value)).alias("h0"), F.when(usable, F.xxhash64(F.lit(1), value)).alias("h1"),
        )
    )
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    largest = F.array_max(F.transform("v", F.abs))
    scaled = F.transform("v", lambda v: v / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, v: total + v * v))
    padded = F.concat(F.transform("scaled", lambda v: v / F.col("norm")), F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v")))
    distinct = materialize(
        rows.where("v is not null and id is not null").groupBy("h0", "h1")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .withColumn("largest", largest).withColumn("scaled", scaled).withColumn("norm", norm)
        .select("h0", "h1", "node", "copies", padded.alias("unit"))
    )
    n = distinct.count()
    wanted = min(MOST_CENTRES, -(-n // BLOCK_ROWS))
    centres = np.array([row[0] for row in distinct.orderBy("h0", "h1").limit(wanted).select("unit").collect()]).reshape(wanted, max(size, 1))

    def nearest(batches):
        for batch in batches:
            if batch.num_rows:
                dots = _matrix(batch.column(2)) @ centres.T
                cell = dots.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * dots[np.arange(len(cell)), cell], 0))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(apart)], ["node", "copies", "unit", "cell", "apart"])

    unit = "node long, copies long, unit array<double>"
    celled = materialize(distinct.select("node", "copies", "unit").mapInArrow(nearest, f"{unit}, cell long, apart double"))
    cells = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).orderBy("cell").collect()
    radius, places, first = np.full(wanted, -np.inf), [], 0  # an empty cell is out of reach
    for row in cells:
        radius[row["cell"]] = row["radius"]
        places.append((row["cell"], first, -(-row["n"] // BLOCK_ROWS)))
        first += places[-1][2]

    def with_reached(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                near = reachable(_matrix(part.column(2)), np.asarray(part.column(3)), centres, radius, cosine)
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                reached = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1]))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], reached], ["node", "copies", "unit", "cell", "reached"])

    blocks = vectors.sparkSession.createDataFrame(places, "cell long, first long, blocks long")
    block = F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks"))
    trees = materialize(
        celled.mapInArrow(with_reached, f"{unit}, cell long, reached array<long>")
        .join(F.broadcast(blocks), "cell").select(block.alias("block"), "node", "copies", "unit", "reached")
        .groupBy("block").applyInArrow(_with_tree, f"block long, {unit}, reached array<long>, owner array<long>, at long")
    )
    links = materialize(
        meetings(trees, blocks).groupBy("p", "q")
        .applyInArrow(lambda table: _links(table, cosine), "node long, links long, root long")
    )
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.select("h0", "h1", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    return rows.select("id", "h0", "h1").join(classes, ["h0", "h1"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
