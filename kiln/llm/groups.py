"""Groups of linked documents: runs of equal keys inside tasks, and connected
components across the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.store import stored


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that no run of equal keys is cut."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1][key].iloc[-1] != keys[0]):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield frame.iloc[:cut]
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


class Forest:
    """Disjoint sets of array positions; linking pairs in bulk."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return up
            self.parent = up

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Every pass hangs each root under the smallest root it meets."""
        while True:
            roots = self.roots()
            a, b = roots[left], roots[right]
            apart = a != b
            if not apart.any():
                return
            left, right = left[apart], right[apart]
            np.minimum.at(self.parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``, both long) can reach.

    Returns ``node`` and ``component`` for nodes other than the smallest of
    their component. Each round links all larger, then all smaller neighbours
    of a node to its smallest one, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. Minima are combined
    before the shuffle, and every round is stored in the shared folder.
    """
    edges = stored(edges.selectExpr("greatest(a, b) a", "least(a, b) b").where("a != b").distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.selectExpr("a node", "b component")
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
