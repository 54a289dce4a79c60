"""Near-duplicate vectors by dual traversal of cover trees, exact at the threshold.

Unit vectors with a cosine of at least t lie within sqrt(2 - 2t) of each other.
Vectors are dealt into blocks and each block gets a cover tree: nested levels of
centres whose radii halve from level to level, every vector within the radius of
its centre.  Two trees are walked together from their roots.  A pair of nodes is
dropped when its centres are farther apart than the threshold and both covering
radii allow, accepted whole when even its farthest vectors are near enough, and
split into its children otherwise.

Equal vectors are one vector with a weight, and a task returns sums and a spanning
forest of its links, so a large group of copies never becomes a list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.graph import Forest, connected_components
from fabline.session import materialize

#: Vectors of a block.
BLOCK = 4096
#: Radii of the levels: halved from the whole unit sphere on, then single vectors.
RADII = [2.0, 1.0, 0.5, 0.25, 0.125, 0.0]
#: Rounding room of bounds; only single vectors are compared at the threshold itself.
ROOM = 1e-7


@dataclass
class CoverTree:
    """Vectors in an order in which each node's are neighbours, and the nodes of each level.

    ``nodes[k]`` has for each node of level k: first vector, end, centre, covering radius.
    """

    order: np.ndarray
    x: np.ndarray
    nodes: list[np.ndarray]


def cover(x: np.ndarray, radius: float) -> np.ndarray:
    """Centre of each vector: centres are vectors with no earlier centre within ``radius``."""
    if radius == 0:
        return np.arange(len(x))
    own = np.full(len(x), -1)
    centres: list[int] = []
    for at in range(0, len(x), 256):
        part = x[at:at + 256]
        if centres:
            near = part @ x[centres].T
            best = near.argmax(1)
            fits = near[np.arange(len(part)), best] >= 1 - radius ** 2 / 2
            own[at:at + 256][fits] = np.array(centres)[best[fits]]
        close = part @ part.T >= 1 - radius ** 2 / 2
        for i in np.flatnonzero(own[at:at + 256] < 0):
            if own[at + i] < 0:
                centres.append(at + int(i))
                free = close[i] & (own[at:at + 256] < 0)
                free[i] = True
                own[at:at + 256][free] = at + i
    return own


def cover_tree(x: np.ndarray) -> CoverTree:
    """Tree of unit vectors: each level covers every node of the one above by its own centres."""
    order, parts = np.arange(len(x)), [(0, len(x))]
    levels = []
    for depth, radius in enumerate(RADII):
        nodes, next_parts = [], []
        for first, end in parts:
            inside = order[first:end].copy()
            own = cover(x[inside], radius) if depth and end - first > 1 else np.zeros(end - first, int)
            by = np.argsort(own, kind="stable")
            order[first:end] = inside[by]
            cuts = [0, *(np.flatnonzero(np.diff(own[by])) + 1).tolist(), end - first]
            for a, b in zip(cuts, cuts[1:]):
                centre = inside[own[by[a]]]
                reach = 0.0 if b - a == 1 else float(np.linalg.norm(x[order[first + a:first + b]] - x[centre], axis=1).max())
                nodes.append((first + a, first + b, centre, reach))
                next_parts.append((first + a, first + b))
        levels.append(np.array(nodes))
        parts = next_parts
    place = np.empty(len(x), int)
    place[order] = np.arange(len(x))
    for nodes in levels:
        nodes[:, 2] = place[nodes[:, 2].astype(int)]
    return CoverTree(order, x[order], levels)


def _children(below: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the next level under some nodes, and which of these each belongs to."""
    a, b = np.searchsorted(below[:, 0], firsts), np.searchsorted(below[:, 0], ends)
    up = np.repeat(np.arange(len(a)), b - a)
    return np.arange(len(up)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[up], up


def join_trees(a: CoverTree, b: CoverTree, cosine: float, same: bool, weight_a: np.ndarray, weight_b: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted links of the vectors of ``a`` and of ``b``, and components over both (``b`` after ``a``).

    Vectors and results are in tree order.  With ``same`` both trees are one: links
    of a vector to itself do not count, and only the first result holds links.
    """
    far = math.sqrt(max(0.0, 2 - 2 * cosine))
    links = np.zeros(len(a.x)), np.zeros(len(b.x))
    shift = 0 if same else len(a.x)
    forest = Forest(len(a.x) + (0 if same else len(b.x)))
    sums_a, sums_b = (np.concatenate([[0], np.cumsum(w)]) for w in (weight_a, weight_b))
    work = [(0, np.zeros(1, int), np.zeros(1, int), np.ones((1, 1), bool))]
    while work:
        depth, rows, cols, open_ = work.pop()
        one, two = a.nodes[depth][rows], b.nodes[depth][cols]
        (p, q, at), (r, s, to) = one[:, :3].T.astype(int), two[:, :3].T.astype(int)
        dots = a.x[at] @ b.x[to].T
        near = (dots >= cosine) & open_              # right where both nodes are single vectors
        wide_a, wide_b = one[:, 3] > 0, two[:, 3] > 0
        for i, j in ((np.flatnonzero(wide_a), np.arange(len(cols))), (np.flatnonzero(~wide_a), np.flatnonzero(wide_b))):
            if not len(i) or not len(j):
                continue
            part = np.ix_(i, j)
            apart, reach = np.sqrt(np.maximum(0, 2 - 2 * dots[part])), one[i, 3][:, None] + two[j, 3]
            near[part] = open_[part] & (apart + reach < far - ROOM)
            left = open_[part] & ~near[part] & (apart <= far + reach + ROOM)
            i, j, left = i[left.any(1)], j[left.any(0)], left[np.ix_(left.any(1), left.any(0))]
            if len(i):
                below, up_a = _children(a.nodes[depth + 1], p[i], q[i])
                beside, up_b = _children(b.nodes[depth + 1], r[j], s[j])
                work.append((depth + 1, below, beside, left[np.ix_(up_a, up_b)]))
        for i in np.flatnonzero(near.any(1)):        # all vectors of both nodes are linked
            hit = np.flatnonzero(near[i])
            links[0][p[i]:q[i]] += (sums_b[s[hit]] - sums_b[r[hit]]).sum()
            for v in range(p[i], q[i]):
                forest.join(v, shift + r[hit[0]])
            for v in np.unique(forest.up[shift + r[hit]]):
                forest.join(p[i], v)
        for j in np.flatnonzero(near.any(0)):
            hit = np.flatnonzero(near[:, j])
            if not same:
                links[1][r[j]:s[j]] += (sums_a[q[hit]] - sums_a[p[hit]]).sum()
            for v in range(r[j], s[j]):
                forest.join(p[hit[0]], shift + v)
    if same:
        links[0][:] -= weight_a                      # every vector met itself
    return links[0], links[1], forest.roots()


def unit(x: np.ndarray) -> np.ndarray:
    """Rows in double precision at length 1, whatever their size."""
    x = x / np.abs(x).max(1, keepdims=True).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links of every vector: vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine in double precision is at least
    ``cosine``; only vectors of one length are compared.  Vectors that are null,
    empty or zero, or hold a null or non-finite number, link with nothing.  Repeated
    rows count as vectors of their own.
    """
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(key).alias("vec_id"), F.when(sound, x).alias("x"))
    classes = materialize(rows.where("x is not null").groupBy("x").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
                          .withColumn("size", F.size("x")).withColumn("id", F.monotonically_increasing_id()), "vector-classes")
    sizes = classes.groupBy("size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (classes.join(sizes, "size")
             .groupBy("size", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
             .agg(F.collect_list(F.struct("id", "n", "x")).alias("rows")))
    single = vectors.schema[vector].dataType.elementType.simpleString() == "float"
    made = f"rows struct<id:array<long>,n:array<long>,x:array<{'float' if single else 'double'}>,nodes:array<array<double>>>"

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, weights, x = batch.column(3)[i].values.flatten()
                x = x.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                tree = cover_tree(unit(x))
                row = {"id": ids.to_numpy()[tree.order], "n": weights.to_numpy()[tree.order],
                       "x": x[tree.order].ravel(), "nodes": [n.ravel() for n in tree.nodes]}
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(i, 1) for k in range(3)), pa.array([row], type=tree_type)],
                                                 ["size", "blocks", "block", "rows"])

    tree_type = pa.struct({"id": pa.list_(pa.int64()), "n": pa.list_(pa.int64()), "x": pa.list_(pa.float32() if single else pa.float64()),
                           "nodes": pa.list_(pa.list_(pa.float64()))})
    blocks = materialize(dealt.mapInArrow(plant, f"size int, blocks int, block int, {made}"), "vector-blocks")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    one = blocks.select("size", "block", F.col("rows").alias("one"), partner).where("partner >= block")
    two = blocks.select("size", F.col("block").alias("partner"), F.col("rows").alias("two"))
    pairs = one.join(two, ["size", "partner"])
    tasks = max(1, blocks.agg(F.sum(F.col("blocks") + 1) / 2).first()[0] or 1)

    def tree(row: pa.StructScalar) -> tuple[CoverTree, np.ndarray, np.ndarray]:
        ids, weights, x, nodes = (row[k].values for k in ("id", "n", "x", "nodes"))
        x = unit(x.to_numpy(zero_copy_only=False).reshape(len(ids), -1))
        nodes = [n.values.to_numpy(zero_copy_only=False).reshape(-1, 4) for n in nodes]
        return CoverTree(np.arange(len(ids)), x, nodes), ids.to_numpy(), weights.to_numpy().astype(float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same = batch.column(0)[i].as_py() == batch.column(1)[i].as_py()
                a, ids, wa = tree(batch.column(2)[i])
                b, ids_b, wb = (a, ids, wa) if same else tree(batch.column(3)[i])
                la, lb, roots = join_trees(a, b, cosine, same, wa, wb)
                links = la if same else np.concatenate([la, lb])
                ids = ids if same else np.concatenate([ids, ids_b])
                some = np.flatnonzero(links > 0.5)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(np.rint(links[some]).astype(np.int64)),
                                                  pa.array(ids[roots[some]])], ["id", "links", "root"])

    found = materialize(pairs.select("block", "partner", "one", "two").repartition(int(tasks), "block", "partner")
                        .mapInArrow(compare, "id long, links long, root long"), "vector-links")
    firsts = classes.select("id", "first")
    links = (found.where("id <> root").join(firsts, "id").select("root", F.col("first").alias("a"))
             .join(firsts.select(F.col("id").alias("root"), F.col("first").alias("b")), "root").select("a", "b"))
    groups = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(connected_components(links).withColumnRenamed("id", "first"), "first", "left")
              .select("x", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(groups, "x", "left")
            .select(F.col("vec_id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
