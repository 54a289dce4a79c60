"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id but the smallest itself.

    ``links`` has two columns of ids.  Alternates two steps until nothing changes:
    each id hands its larger neighbours, then its smaller ones, to the smallest of
    them.  Both are a grouped minimum and a join, so no id's neighbours are ever
    gathered, and the number of rounds grows with the logarithm of the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u <> v").distinct(), "components")
    mark = None
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == mark:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        mark = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        now = materialize(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")


class Forest:
    """Disjoint sets over 0 to n-1; the smallest member stands for its set."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return int(i)

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        if i != j:
            self.up[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        """Representative of every member; ids only ever point to smaller ones."""
        while (self.up != (up := self.up[self.up])).any():
            self.up = up
        return self.up
