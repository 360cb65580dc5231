"""Near-duplicate embeddings with randomly rotated binary codes.

A vector's code is the signs of its coordinates after a random rotation, with
one correction factor: how well the code itself points along the vector. Code
and factor give an unbiased estimate of the inner product with any other
vector, and a bound on its error; only pairs whose upper bound reaches the
threshold are computed exactly.

Candidates share all signs of a short band of further rotated coordinates. The
number of bands is set so that a pair exactly at the threshold is missed with
a probability of one in ten million; closer pairs are safer still.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.groups import Forest, connected_components, whole_groups
from kiln.sources.store import stored
from kiln.llm.vectors import directions, rotation, usable

MISS = 1e-7
#: Standard errors of the estimate that its bound allows for.
DEVIATIONS = 6.0
TILE = 1024
#: Vectors of one group that a task compares at a time; larger groups are compared block by block in several tasks.
BLOCK_ROWS = 10_000


def band_plan(threshold: float, rows: int) -> tuple[int, int]:
    """Signs per band and number of bands for groups of up to ``rows`` vectors."""
    signs = max(6, math.ceil(math.log2(max(rows, 1) / 32 + 1)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(MISS) / math.log1p(-together))


def _band_numbers(units: np.ndarray, signs: int, bands: int) -> np.ndarray:
    """The signs of each band as one number, for every vector."""
    width = units.shape[1]
    projected = np.concatenate([units @ rotation(width, s + 1).T for s in range(math.ceil(signs * bands / width))], axis=1)
    return ((projected[:, :signs * bands] > 0).reshape(len(units), bands, signs) @ (1 << np.arange(signs))).astype(np.uint32)


def _group_sizes(signs: int, bands: int):
    """Vectors per group, counted batch by batch."""

    def run(frames):
        for frame in frames:
            for (label, width), part in frame.groupby([frame.label, frame.vector.map(len)]):
                numbers = _band_numbers(directions(np.stack(part.vector.to_numpy())), signs, bands)
                for band in range(bands):
                    number, rows = np.unique(numbers[:, band], return_counts=True)
                    yield pd.DataFrame({"label": label, "width": width, "band": band, "number": number.astype(np.int64), "rows": rows})

    return run


def _coded(signs: int, bands: int):
    """Each vector once per band, with its band numbers, code and correction factor."""

    def run(frames):
        for frame in frames:
            for width, part in frame.groupby(frame.vector.map(len)):
                units = directions(np.stack(part.vector.to_numpy()))
                numbers = _band_numbers(units, signs, bands)
                rotated = units @ rotation(width, 0).T
                factor = np.abs(rotated).sum(axis=1) / math.sqrt(width)
                code = np.packbits(rotated > 0, axis=1)
                out = pd.DataFrame({"id": part.id.to_numpy(), "label": part.label.to_numpy(), "copies": part.copies.to_numpy(),
                                    "factor": factor, "code": [c.tobytes() for c in code],
                                    "vector": [u.tobytes() for u in units], "bands": [n.tobytes() for n in numbers]})
                for band in range(bands):
                    yield out.assign(band=band, number=numbers[:, band].astype(np.int64), width=width)

    return run


def _close(rows: tuple, columns: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs at or above the threshold between two tiles."""
    (units, codes, factor), (others, _, _) = rows, columns
    width = units.shape[1]
    estimate = codes @ (others @ rotation(width, 0).T).astype(np.float32).T / factor[:, None]
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, width - 1))
    i, j = np.nonzero(estimate + error[:, None] >= threshold - 1e-5)
    exact = np.concatenate([np.einsum("ij,ij->i", units[a], others[b]) for a, b in
                            zip(np.array_split(i, len(i) // 65536 + 1), np.array_split(j, len(j) // 65536 + 1))])
    return i[exact >= threshold], j[exact >= threshold]


def _links(threshold: float):
    """Per band, how many vectors each one links to there first, and a spanning forest of the links."""

    def run(frames):
        for frame in whole_groups(frames, "key"):
            out = []
            for (*_, low, high), group in frame.groupby(["key", "width", "band", "label", "number", "low", "high"], sort=False):
                n = len(group)
                if n < 2:
                    continue
                group = group.sort_values("block")
                width, band = int(group.width.iloc[0]), int(group.band.iloc[0])
                units = np.frombuffer(b"".join(group.vector), np.float64).reshape(n, width)
                numbers = np.frombuffer(b"".join(group.bands), np.uint32).reshape(n, -1)[:, :band]
                codes = np.unpackbits(np.frombuffer(b"".join(group.code), np.uint8).reshape(n, -1), axis=1, count=width)
                codes = (codes.astype(np.float32) * 2 - 1) / math.sqrt(width)
                factor, copies, ids = group.factor.to_numpy(), group.copies.to_numpy(), group.id.to_numpy()
                links, forest = np.zeros(n, dtype=np.int64), Forest(n)
                # Two different blocks are compared with each other only; each is compared with itself elsewhere.
                cut = int((group.block == low).sum()) if low != high else 0
                tiles = [slice(s, min(s + TILE, n)) for s in range(cut, n, TILE)]
                for a in [slice(s, min(s + TILE, cut)) for s in range(0, cut, TILE)] or (tiles if low == high else []):
                    for b in (t for t in tiles if t.start >= a.start):
                        i, j = _close((units[a], codes[a], factor[a]), (units[b], codes[b], factor[b]), threshold)
                        i, j = i + a.start, j + b.start
                        i, j = i[i < j], j[i < j]
                        # A pair that shares an earlier band was counted there.
                        fresh = np.concatenate([~(numbers[x] == numbers[y]).any(axis=1) for x, y in
                                                zip(np.array_split(i, len(i) // 65536 + 1), np.array_split(j, len(j) // 65536 + 1))])
                        i, j = i[fresh], j[fresh]
                        np.add.at(links, i, copies[j])
                        np.add.at(links, j, copies[i])
                        forest.link(i, j)
                some = np.flatnonzero(links)
                out.append(pd.DataFrame({"id": ids[some], "links": links[some], "near": ids[forest.roots()[some]]}))
            if out:
                yield pd.concat(out)

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``threshold``.

    Takes ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. Returns ``vec_id``, ``n_links`` (vectors linked
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (true for that one). Equal vectors are compared as
    one and counted as many; an id at several vectors has links of its own at each. Vectors that are null or zero or hold null or
    non-finite parts, and rows without a label or id, link with nothing.
    """
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector"), "label").withColumn(
        "ok", usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    same = ["label", "hash_a", "hash_b"]
    rows = rows.withColumn("label", F.xxhash64("label")).withColumn("hash_a", F.xxhash64("vector")).withColumn(
        "hash_b", F.xxhash64(F.lit(1), "vector"))
    distinct = stored(rows.where("ok").groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn(
        "id", F.monotonically_increasing_id()), "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, bands = band_plan(threshold, largest)
    coded = distinct.select("id", "label", "copies", "vector").mapInPandas(
        _coded(signs, bands), "id long, label long, copies long, factor double, code binary, vector binary, bands binary, "
                              "band int, number long, width int")
    group = ["label", "width", "band", "number"]
    crowded = stored(distinct.select("label", "vector").mapInPandas(
        _group_sizes(signs, bands), "label long, width int, band int, number long, rows long").groupBy(*group).agg(
        F.ceil(F.sum("rows") / block_rows).alias("blocks")).where("blocks > 1"), "crowded_groups")
    # A vector of a large group meets every block of it, its own included, each time in another task.
    blocks = F.coalesce("blocks", F.lit(1))
    placed = coded.join(crowded, group, "left").withColumn("block", F.pmod(F.xxhash64(F.lit(2), "id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    links = stored(placed.withColumn("key", F.xxhash64(*group, "low", "high")).repartition("key")
                   .sortWithinPartitions("key").mapInPandas(_links(threshold), "id long, links long, near long"), "vector_links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("id a", "near b")).withColumnRenamed("node", "id")
    classes = distinct.drop("vector").join(counted, "id", "left").join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select(
        *same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id", F.lit(True).alias("ok"))
    return rows.select("vec_id", "ok", *same).join(classes, ["ok", *same], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
