"""Hard negatives against all inner products.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabline.llm import negatives


def plain_negatives(rows, anchors, scale=256):
    rows = [(i, label, np.floor(scale * np.array(x, float)).astype(np.int64)) for i, x, label in rows
            if None not in (i, x, label) and all(v is not None and np.isfinite(v) for v in x)]
    out = set()
    for a, own, x in rows:
        if not anchors(a):
            continue
        scored = sorted((-int(x @ y), i, label) for i, label, y in rows if i != a)
        for s, p, label in [r for r in scored if r[2] == own][:5]:
            hard = [(n, i) for n, i, other in scored if other != own and 80 * -s <= 100 * -n <= 100 * -s][:5]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_negatives_equal_all_products(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "SAMPLE", 200)
    monkeypatch.setattr(negatives, "PIECE", 40)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 6)) * 3
    x = centres[rng.integers(0, 12, 600)] + rng.standard_normal((600, 6)) * (0.1 if clustered else 3)
    x[100:250] = x[100]                                          # one vector very often: ties
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x)]
    rows += [(600, None, 1), (601, x[0].tolist(), None), (602, [1.0, None] * 3, 1), (603, [float("nan")] * 6, 1), (None, x[0].tolist(), 1), (604, [0.0] * 6, 9)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, score int").repartition(5)
    found = negatives.hard_negatives(docs, F.col("vec_id") % 20 == 0).collect()
    want = plain_negatives(rows, lambda i: i % 20 == 0)
    assert len(found) == len(want) > 300 and {tuple(r) for r in found} == want


def test_empty_tables_and_lone_labels(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_the_tree_leaves_out_only_what_cannot_score():
    rng = np.random.default_rng(8)
    x = (rng.integers(-200, 200, (8, 5))[rng.integers(0, 8, 900)] + rng.integers(-9, 9, (900, 5))).astype(np.int64)
    tree = negatives.SplitTree(x, 40)
    leaves = tree.leaves(x)
    for leaf in np.unique(leaves).tolist():
        for r in tree.ranges(leaf, x[leaves == leaf]):
            at, branch, point, least, most = r
            node = tree.nodes[at]
            old = (node.short[branch], node.long[branch]) if point < 0 else (node.near[point, branch], node.far[point, branch])
            tree.widen(at, branch, point, min(least, old[0]), max(most, old[1]))
    scores = x[:50] @ x.T
    low = np.sort(scores)[:, -30]
    reached = dict(tree.reached(x[:50], low, scores.max(1)))
    for leaf in np.unique(leaves).tolist():
        needed = (scores[:, leaves == leaf] >= low[:, None]).any(1)
        assert set(np.flatnonzero(needed)) <= set(reached.get(leaf, np.zeros(0, int)).tolist())
    assert sum(map(len, reached.values())) < 50 * len(np.unique(leaves)) / 2
