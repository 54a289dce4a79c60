"""Mines hard negatives: vectors of another label that score nearly as high as a positive.

Scores are inner products of whole numbers, so results are exact.  A multiway tree of
hyperplanes divides the space: every node has some split points, and a vector belongs
under the nearest.  For each pair of a split point and a subtree beside it the node keeps
the least and the largest distance between them.  A request asks for the best scores
within a window; with the lengths of the vectors a window of scores is a ring around the
anchor, and every subtree whose distances cannot meet that ring is left out.

The tree is fitted on ``SAMPLE`` rows, which bounds its size; all rows are then sorted
into it and give the distances.  Rows of a leaf are cut into pieces that fit a task.  Each
piece is shipped once and meets the anchors that its leaf could serve one after another.
The sample also tells how high a score must be at least to count among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabline.session import materialize

#: Rows that the tree is fitted on, rows of a piece and split points of a node.
SAMPLE = 8192
PIECE = 4096
POINTS = 8
#: Bounds of a window that is open at one side.
LEAST, MOST = -(1 << 62), 1 << 62


@dataclass
class Node:
    """``near[i, j]`` and ``far[i, j]``: distances of split point i from the vectors under j, whose lengths
    lie between ``short[j]`` and ``long[j]``.  ``below`` has the number of a node or, as -1 - n, of leaf n."""

    points: np.ndarray
    below: list[int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)
    short: np.ndarray = field(init=False)
    long: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


class SplitTree:
    """Tree over the vectors of a sample, with at most ``size`` of them in a leaf."""

    def __init__(self, x: np.ndarray, size: int):
        self.nodes: list[Node] = []
        self.paths: list[list[tuple[int, int]]] = []     # for each leaf the nodes above it and the branch taken
        self.root = self._grow(x, size, [])

    def _grow(self, x: np.ndarray, size: int, path: list[tuple[int, int]]) -> int:
        if len(x) > size:
            chosen = [0]                                 # each further split point is the vector farthest from all others
            apart = distances(x, x[:1])[:, 0]
            while len(chosen) < POINTS and apart.max() > 1e-6:
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, distances(x, x[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                at = len(self.nodes)
                self.nodes.append(Node(x[chosen], []))
                own = distances(x, x[chosen]).argmin(1)
                self.nodes[at].below = [self._grow(x[own == j], size, [*path, (at, j)]) for j in range(len(chosen))]
                return at
        self.paths.append(path)
        return -len(self.paths)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        leaf = np.full(len(x), self.root)
        while (inner := np.unique(leaf[leaf >= 0])).size:
            for at in inner.tolist():
                rows = np.flatnonzero(leaf == at)
                leaf[rows] = np.array(self.nodes[at].below)[distances(x[rows], self.nodes[at].points).argmin(1)]
        return -1 - leaf

    def ranges(self, leaf: int, x: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """(node, branch, split point or -1 for lengths, least, largest) of vectors in ``leaf``."""
        for at, branch in self.paths[leaf]:
            apart = distances(x, self.nodes[at].points)
            sizes = np.linalg.norm(x.astype(float), axis=1)
            yield at, branch, -1, float(sizes.min()), float(sizes.max())
            for i, (least, most) in enumerate(zip(apart.min(0).tolist(), apart.max(0).tolist())):
                yield at, branch, i, least, most

    def widen(self, at: int, branch: int, point: int, least: float, most: float) -> None:
        """Takes in distances of :meth:`ranges`."""
        node = self.nodes[at]
        if point < 0:
            node.short[branch], node.long[branch] = least, most
        else:
            node.near[point, branch], node.far[point, branch] = least, most

    def reached(self, a: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf, the anchors ``a`` that may score between ``low`` and ``high`` with one of its vectors."""
        size = (a.astype(float) ** 2).sum(1)[:, None]
        work = [(self.root, np.arange(len(a)))]
        while work:
            at, rows = work.pop()
            if at < 0:
                yield -1 - at, rows
                continue
            node = self.nodes[at]
            apart = distances(a[rows], node.points)[:, :, None]
            inner = np.sqrt(np.maximum(0, size[rows] + node.short ** 2 - 2.0 * high[rows, None]))[:, None, :]
            outer = size[rows] + node.long ** 2 - 2.0 * low[rows, None]
            some = (outer > -1) & (node.long >= 0)
            outer = np.sqrt(np.maximum(0, outer))[:, None, :]
            room = 1e-6 * (1 + apart)
            open_ = some & ((np.maximum(apart - outer, inner - apart) <= node.far + room) & (apart + outer >= node.near - room)).all(1)
            work += [(below, rows[open_[:, j]]) for j, below in enumerate(node.below) if open_[:, j].any()]


def products(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    sizes = [np.linalg.norm(m.astype(float), axis=1).max(initial=0) for m in (a, x)]
    if sizes[0] * sizes[1] < 1 << 52:
        return (a.astype(float) @ x.T.astype(float)).astype(np.int64)
    return a @ x.T


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores between ``low`` and ``high``, ties by the smaller id."""
    at = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(rows, -1)


class Index:
    """All rows in pieces, and the tree that tells which pieces a request must see.

    ``rows`` is a stored table of id, label and x, vectors of whole numbers with one length.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        self.ids, self.labels = sample["id"].to_numpy(), sample["label"].to_numpy()
        self.x = matrix(sample["x"], len(self.ids)) if len(self.ids) else np.zeros((0, 0), np.int64)
        total = rows.count()
        self.tree = tree = SplitTree(self.x, max(16, SAMPLE * PIECE // max(total, 1)))

        def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves = tree.leaves(matrix(batch.column(2), batch.num_rows))
                    yield pa.RecordBatch.from_arrays([pa.array(leaves.astype(np.int32)), *batch.columns], ["leaf", "id", "label", "x"])

        sorted_ = materialize(rows.mapInArrow(sort, "leaf int, id long, label long, x array<long>"), "negatives-sorted")
        parts = sorted_.groupBy("leaf").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("parts"))
        self.parts = {r.leaf: r.parts for r in parts.collect()}          # no more leaves than sampled rows
        part = F.pmod(F.xxhash64("id", "label"), "parts").cast("int").alias("part")
        self.pieces = materialize(sorted_.join(F.broadcast(parts), "leaf").groupBy("leaf", part).agg(
            F.collect_list("id").alias("ids"), F.collect_list("label").alias("labels"), F.flatten(F.collect_list("x")).alias("x")), "negatives-pieces")

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    found = list(tree.ranges(batch.column(0)[i].as_py(), matrix(batch.column(2).slice(i, 1), len(batch.column(1)[i]))))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "branch", "point", "least", "most"])

        ranges = (self.pieces.select("leaf", "ids", "x").mapInArrow(measure, "node long, branch long, point long, least double, most double")
                  .groupBy("node", "branch", "point").agg(F.min("least"), F.max("most")))
        for r in ranges.collect():                                       # as many as the tree has pairs of branches
            tree.widen(*r)
        self.shared = spark.sparkContext.broadcast((tree, self.ids, self.labels, self.x))

    def search(self, requests: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows of the anchor's own label, or of others, in each window: anchor, window, rank, id, score.

        ``requests`` has anchor, label, x and the arrays low and high, which bound the windows.
        """
        shared, parts = self.shared, self.parts

        def fits(labels: np.ndarray, ids: np.ndarray, label: int, anchor: int) -> np.ndarray:
            return ((labels == label) == same) & (ids != anchor)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, ids, labels, x = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                anchors, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                a = matrix(batch.column(2), batch.num_rows)
                low, high = (batch.column(c).to_pylist() for c in (3, 4))
                for i, scores in enumerate(products(a, x)):
                    allowed = fits(labels, ids, own[i], anchors[i])
                    for w, (least, most) in enumerate(zip(low[i], high[i])):
                        known = best(scores, ids, allowed, least, most, k)
                        if len(known) == k:                              # others must be as good as these
                            low[i][w] = int(scores[known[-1]])
                ends = np.array([min(v, default=MOST) for v in low]), np.array([max(v, default=LEAST) for v in high])
                for leaf, rows in tree.reached(a, *ends):
                    sent = batch.take(pa.array(rows))
                    for part in range(parts.get(leaf, 0)):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(rows), leaf, np.int32)), pa.array(np.full(len(rows), part, np.int32)),
                            *(pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32), sent.column(c)) for c in (0, 1)),
                            sent.column(2), *(pa.array([v[i] for i in rows], pa.list_(pa.int64())) for v in (low, high))], names)

        names = ["leaf", "part", "ids", "labels", "x", "low", "high"]
        row = "leaf int, part int, ids array<long>, labels array<long>, x array<long>, low array<long>, high array<long>"
        none = F.lit(None).cast("array<long>")
        asked = requests.select("anchor", "label", "x", "low", "high").mapInArrow(route, row)
        both = self.pieces.select("leaf", "part", "ids", "labels", "x", none.alias("low"), none.alias("high")).unionByName(asked)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """A piece comes first, then the requests for it."""
            ids = labels = x = None
            for batch in batches:
                found = []
                pieces = np.flatnonzero(batch.column(5).is_null().to_numpy(zero_copy_only=False)).tolist()
                for first, end in zip([0, *pieces], [*pieces, batch.num_rows]):
                    if first in pieces:
                        ids, labels = (batch.column(c)[first].values.to_numpy() for c in (2, 3))
                        x = matrix(batch.column(4).slice(first, 1), len(ids))
                        first += 1
                    if first >= end:
                        continue
                    part = batch.slice(first, end - first)
                    anchors, own = (part.column(c).flatten().to_numpy() for c in (2, 3))
                    low, high = (part.column(c).to_pylist() for c in (5, 6))
                    for i, scores in enumerate(products(matrix(part.column(4), len(anchors)), x)):
                        allowed = fits(labels, ids, own[i], anchors[i])
                        for w, (least, most) in enumerate(zip(low[i], high[i])):
                            at = best(scores, ids, allowed, least, most, k)
                            found += [(int(anchors[i]), w, int(ids[p]), int(scores[p])) for p in at]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                                     ["anchor", "window", "id", "score"])

        tasks = max(1, min(sum(parts.values()), 10_000))
        found = (both.repartition(tasks, "leaf", "part").sortWithinPartitions("leaf", "part", F.col("low").isNotNull())
                 .mapInArrow(answer, "anchor long, window int, id long, score long"))
        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Numbers of a vector become ``floor(scale * x)``; a score is their inner product.  For
    each of an anchor's ``positives`` best rows of its own label come the ``negatives`` best
    rows of other labels that score between ``low`` and ``high`` percent of it.  Ties go to
    the smaller key; where there are fewer rows, all come.  ``anchors`` is a condition on the
    columns of ``vectors``.

    Rows without key, label or vector, or with a null or non-finite number, take no part.  A
    shorter vector counts as filled up with zeros.  Repeated rows can each be a result, but
    a row with the anchor's key never is.
    """
    x = F.col(f"`{vector}`")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                          F.when(sound, F.transform(x, lambda v: F.floor(v.cast("double") * scale))).alias("x"),
                          F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and x is not null")
    width = F.lit(rows.agg(F.max(F.size("x"))).first()[0] or 0)
    rows = materialize(rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x")))), "negatives-rows")
    index = Index(rows.select("id", "label", "x"))
    asking = rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", "x").dropDuplicates(["anchor"])
    every = lambda bound: F.array(F.lit(bound).cast("long"))
    good = materialize(index.search(asking.withColumns({"low": every(LEAST), "high": every(MOST)}), positives, same=True)
                       .select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "negatives-positives")
    scores = F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda s: s["positive_score"])
    windows = good.groupBy("anchor").agg(scores.alias("scores")).select(
        "anchor", F.expr(f"transform(scores, s -> -floor(-s * {low} / 100bd))").alias("low"), F.expr(f"transform(scores, s -> floor(s * {high} / 100bd))").alias("high"))
    windows = windows.select("anchor", *[F.col(c).cast("array<long>").alias(c) for c in ("low", "high")])
    found = index.search(asking.join(windows, "anchor"), negatives, same=False)
    return found.join(good, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
