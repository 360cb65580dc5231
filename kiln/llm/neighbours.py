"""Nearest neighbours by stable random projections and a kd-tree.

Unit vectors are projected to a few Gaussian directions. A projected squared
distance, divided by the true one, follows a chi-square law, so a search may
visit neighbours in order of projected distance and stop once anything still
unseen would have to be an unlikely draw to be nearer than the k found so far.

The projected space is cut by a kd-tree. Its upper cells spread the vectors
over the cluster; each task grows the tree further over its own vectors. A
query first searches the cell it falls into. The k-th distance found there
bounds the radius that the stopping test allows, and only cells within it are
searched in the second round.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.store import stored
from kiln.llm.vectors import directions, usable

#: Vectors that the upper cells are fitted on, at most; all vectors are indexed.
SAMPLE_ROWS = 20_000
PART_ROWS = 4096
LEAF_ROWS = 64


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of even degrees stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        term = total = math.exp(-x / 2)
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - total < p else (low, x)
    return low


@cache
def projection(width: int, degrees: int, seed: int = 11) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([width, seed])).standard_normal((width, degrees))


def split(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: positions halved at the median of the widest axis until they number ``size``."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= size:
            leaves.append(own)
            continue
        axis = int(np.argmax(np.ptp(points[own], axis=0)))
        own = own[np.argpartition(points[own, axis], len(own) // 2)]
        todo += [own[:len(own) // 2], own[len(own) // 2:]]
    return leaves


class Cells:
    """The upper kd-tree: axis and threshold per inner node, laid out as a heap, and a box per cell."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        degrees = sample.shape[1]
        self.axis, self.at = np.zeros(1 << depth, dtype=int), np.zeros(1 << depth)
        low, high = np.full((2 << depth, degrees), -np.inf), np.full((2 << depth, degrees), np.inf)
        members = {1: sample}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            at = float(np.median(own[:, axis])) if len(own) else 0.0
            self.axis[node], self.at[node] = axis, at
            right = own[:, axis] > at
            for child, part in ((2 * node, own[~right]), (2 * node + 1, own[right])):
                members[child] = part
                low[child], high[child] = low[node], high[node]
            high[2 * node, axis] = low[2 * node + 1, axis] = at
        self.low, self.high = low[1 << depth:], high[1 << depth:]

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - (1 << self.depth)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to every cell's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def _units(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame.unit), np.float64).reshape(len(frame), -1)


class _Part:
    """The vectors of one task's part of a cell, under a kd-tree of their projections."""

    def __init__(self, frame: pd.DataFrame, degrees: int):
        self.ids, self.units = frame.vec_id.to_numpy(), _units(frame)
        self.project = projection(self.units.shape[1], degrees)
        points = self.units @ self.project
        leaves = split(points, LEAF_ROWS)
        order = np.concatenate(leaves)
        self.ids, self.units = self.ids[order], self.units[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.stack([points[x].min(axis=0) for x in leaves])
        self.high = np.stack([points[x].max(axis=0) for x in leaves])

    def nearest(self, own: int, unit: np.ndarray, reach: float, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest; ``reach`` is a squared distance within which k are known."""
        point = unit @ self.project
        gaps = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        order = np.argsort(gaps)
        ids, scores, at, step = np.zeros(0, dtype=np.int64), np.zeros(0), 0, 1
        while at < len(order) and gaps[order[at]] <= limit * reach:
            leaves = order[at:at + step]
            rows = np.concatenate([np.arange(self.ends[x - 1] if x else 0, self.ends[x]) for x in leaves])
            rows = rows[self.ids[rows] != own]
            # Summed row by row, so that equal vectors get equal scores wherever they lie.
            ids, scores = np.append(ids, self.ids[rows]), np.append(scores, (self.units[rows] * unit).sum(axis=1))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                reach = min(reach, 2 - 2 * scores[-1] + 1e-12)
            at, step = at + step, 2 * step
        return ids, scores


def _search(k: int, degrees: int, limit: float):
    """Sorted by part, vectors before queries: index each part once, then stream its queries."""

    def run(frames):
        held, part, index = [], None, None
        for frame in frames:
            for (cell, number, query), rows in frame.groupby(["cell", "part", "is_query"], sort=False):
                if part != (cell, number):
                    held, part, index = [], (cell, number), None
                if not query:
                    held.append(rows)
                    continue
                if index is None and held:
                    index = _Part(pd.concat(held), degrees)
                if index is None:
                    continue
                out = []
                for own, unit, reach in zip(rows.vec_id, _units(rows), rows.reach):
                    out += [(own, i, s) for i, s in zip(*index.nearest(own, unit, reach, k, limit))]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, degrees: int = 8,
                       confidence: float = 0.98) -> DataFrame:
    """The ``k`` vectors of largest cosine for each row where ``is_query`` holds.

    Takes ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` may use any column, the others are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id. Each true neighbour is found
    with a probability of at least about ``confidence``. A row is never its own
    neighbour, nor is one with the same id. Repeated rows count once; an id at several
    vectors is as near as the nearest pair of them. Vectors that are null or zero or hold
    null or non-finite parts, and rows without an id, take no part. Only vectors of
    equal length are compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id is not null").where(usable("vector"))
    # Rows equal in id and vector are one. An id at several vectors may fill as many places of a search.
    rows = stored(rows.withColumn("same", F.xxhash64("vector")).groupBy("vec_id", "same").agg(
        F.first("vector").alias("vector"), F.max("is_query").alias("is_query")).drop("same"), "distinct_vectors")
    places = k * (rows.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1)
    limit = chi_square_quantile(confidence, degrees)
    sizes = {r.width: r["count"] for r in rows.groupBy(F.size("vector").alias("width")).count().collect()}
    total = sum(sizes.values())
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], empty)

    def by_width(frames):
        """Rows with vectors of one length, that length and their unit vectors."""
        for frame in frames:
            for width, part in frame.groupby(frame.vector.map(len)):
                yield part, width, directions(np.stack(part.vector.to_numpy()))

    def projected(frames):
        for _, width, units in by_width(frames):
            yield pd.DataFrame({"width": width, "point": list(units @ projection(width, degrees))})

    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < 1_000_003 * SAMPLE_ROWS / total)
    samples = {width: [] for width in sizes}
    for r in chosen.select("vector").mapInPandas(projected, "width int, point array<double>").collect():
        samples[r.width].append(r.point)
    # Each length has a tree of its own; ``first`` is the number of the tree's first cell.
    trees, first = {}, 0
    for width, points in samples.items():
        depth = min(max(0, math.ceil(math.log2(sizes[width] / PART_ROWS))), int(math.log2(len(points) / 4 + 1)))
        trees[width] = first, Cells(np.array(points).reshape(-1, degrees), depth)
        first += 1 << depth

    def place(frames):
        for part, width, units in by_width(frames):
            start, cells = trees[width]
            yield pd.DataFrame({"vec_id": part.vec_id, "is_query": part.is_query,
                                "cell": start + cells.of(units @ projection(width, degrees)), "unit": [u.tobytes() for u in units]})

    placed = stored(rows.mapInPandas(place, "vec_id long, is_query boolean, cell int, unit binary"), "placed_vectors")
    # A cell that outgrows a task, as equal vectors make it, is dealt over several parts; queries visit all of them.
    parts = {r.cell: math.ceil(r["count"] / (2 * PART_ROWS)) for r in placed.groupBy("cell").count().collect()}
    of_cell = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("cell"))
    indexed = placed.select("cell", F.pmod(F.xxhash64("vec_id"), of_cell).cast("int").alias("part"), F.lit(False).alias("is_query"),
                            "vec_id", "unit", F.lit(0.0).alias("reach"))
    queries = placed.where("is_query")

    def search(asked):
        asked = asked.select("cell", F.explode(F.sequence(F.lit(0), of_cell - 1)).alias("part"), F.lit(True).alias("is_query"),
                             "vec_id", "unit", "reach")
        return stored(indexed.unionByName(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "is_query")
                      .mapInPandas(_search(places, degrees, limit), "query_id long, vec_id long, score double"), "neighbours")

    def best(found):
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = search(queries.withColumn("reach", F.lit(float("inf"))))
    reach = best(near).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), (2 - 2 * F.col("score") + 1e-12).alias("reach"))

    def spread(frames):
        """A query once for every other cell within its radius."""
        for frame in frames:
            row, cell = [], []
            for i, (unit, reach) in enumerate(zip(frame.unit, frame.reach)):
                unit = np.frombuffer(unit, np.float64)
                start, cells = trees[len(unit)]
                near = start + np.flatnonzero(cells.distances(unit @ projection(len(unit), degrees)) <= limit * reach)
                row += [i] * len(near)
                cell += near.tolist()
            row, cell = np.array(row, dtype=int), np.array(cell, dtype=np.int32)
            other = (cell != frame.cell.to_numpy()[row]) & np.isin(cell, list(parts))
            yield frame.iloc[row[other]].assign(cell=cell[other])

    wider = queries.join(reach, "vec_id", "left").select("cell", "vec_id", "unit", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    far = search(wider.mapInPandas(spread, wider.schema))
    return best(near.unionByName(far)).select("query_id", "rank", "vec_id", "score")
