"""Whitening of embeddings: principal components scaled to unit variance.

Vectors are turned into whole numbers first, so that sums over any number of rows
are exact. Every task reduces its centred rows to one small triangular matrix by QR
decompositions, block by block; the triangles are merged in two steps, and the
singular vectors of the last one are the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.bidiagonal import principal_directions
from kiln.sources.store import stored

_LIMIT = 1 << 40


def _by_width(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of equal length as matrices: (length, row numbers, values)."""
    lists = batch.column(column)
    widths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths) - widths
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield int(width), rows, values[starts[rows][:, None] + np.arange(width)]


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = {}, {}
    for batch in batches:
        for width, rows, x in _by_width(batch, "x"):
            counts[width] = counts.get(width, 0) + len(rows)
            sums[width] = sums.get(width, 0) + x.sum(axis=0)
    if counts:
        yield pa.RecordBatch.from_pydict({"width": pa.array(list(counts), pa.int32()), "n": pa.array(list(counts.values()), pa.int64()),
                                          "sums": pa.array(list(sums.values()), pa.list_(pa.int64()))})


def _triangle(*blocks: np.ndarray) -> np.ndarray:
    """A square matrix with the same products of columns as the stacked blocks."""
    r = np.linalg.qr(np.vstack(blocks), mode="r")
    return r if len(r) == r.shape[1] else np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _squares(x: np.ndarray) -> list[int]:
    """Exact sums of squares of whole numbers below 2**54, row by row."""
    high, low = x >> 26, x & ((1 << 26) - 1)
    return [(int(a) << 52) + (int(b) << 27) + int(c) for a, b, c in
            zip((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))]


def whitened(df: DataFrame, key: str, vector: str, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Project every vector on its strongest principal components, each scaled to variance one.

    An entry ``c`` counts as the whole number ``floor(scale * c) + offset``. Returns ``key`` and,
    per row, ``n`` (vectors used), ``deviation`` (``n`` squared times the squared distance from the
    mean, exact), ``whitened`` and ``explained`` (arrays, by falling variance; ``explained`` is a
    component's share of the whole variance) and ``identity_error`` (the largest entry by which
    the covariance of the results misses the identity).

    Rows whose vector is null or holds null, non-finite or unreasonably large entries (beyond
    2**40 after scaling) are left out. Vectors of another length are whitened among themselves.
    Repeated rows count each time, and keys may be null or repeated. Directions without variance
    are no components, so equal vectors, or a single one, get empty arrays.
    """
    fits = lambda c: F.coalesce(F.abs(c.cast("double") * scale) < _LIMIT, F.lit(False))
    rows = df.where(F.col(vector).isNotNull()).where(F.forall(vector, fits)).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset).alias("x"))
    vectors = rows.select("x")

    parts = vectors.mapInArrow(_sums, "width int, n long, sums array<long>")
    totals = parts.groupBy("width").agg(F.sum("n").alias("n"))
    by_place = parts.select("width", F.posexplode("sums")).groupBy("width", "pos").agg(F.sum("col").alias("s")).groupBy("width").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda p: p["s"]).alias("sums"))
    # One row per distinct vector length, each no larger than a few vectors.
    centres = {r["width"]: (r["n"], np.array(r["sums"], dtype=np.int64)) for r in totals.join(by_place, "width").collect()}

    def reduce_rows(batches):
        found = {}
        for batch in batches:
            for width, _, x in _by_width(batch, "x"):
                if width in centres:
                    n, sums = centres[width]
                    block = (n * x - sums) / n
                    found[width] = _triangle(found[width], block) if width in found else _triangle(block)
        if found:
            yield pa.RecordBatch.from_pydict({
                "width": pa.array(list(found), pa.int32()), "part": pa.array([TaskContext.get().partitionId()] * len(found), pa.int32()),
                "r": pa.array([r.ravel() for r in found.values()], pa.list_(pa.float64()))})

    def merge(table: pa.Table) -> np.ndarray:
        width, r = table.column("width")[0].as_py(), None
        for row in table.column("r"):
            block = row.values.to_numpy().reshape(width, width)
            r = block if r is None else _triangle(r, block)
        return r

    def merge_some(table: pa.Table) -> pa.Table:
        return pa.table({"width": table.column("width")[:1], "r": pa.array([merge(table).ravel()], pa.list_(pa.float64()))})

    def solve(table: pa.Table) -> pa.Table:
        r = merge(table)
        width = len(r)
        n = centres[width][0]
        squares, directions = principal_directions(r / math.sqrt(n), components)
        return pa.table({"width": table.column("width")[:1], "variances": pa.array([squares], pa.list_(pa.float64())),
                         "directions": pa.array([directions.ravel()], pa.list_(pa.float64())),
                         "trace": pa.array([float((r * r).sum() / n)], pa.float64())})

    triangles = vectors.mapInArrow(reduce_rows, "width int, part int, r array<double>")
    # Task p belongs to group floor(sqrt(p)), so neither step merges more than a few triangles per group.
    merged = triangles.groupBy("width", F.floor(F.sqrt("part")).alias("slot")).applyInArrow(merge_some, "width int, r array<double>")
    solved = {r["width"]: (np.array(r["variances"]), np.array(r["directions"]).reshape(-1, r["width"]), r["trace"])
              for r in merged.groupBy("width").applyInArrow(
                  solve, "width int, variances array<double>, directions array<double>, trace double").collect()}

    def project(batches):
        for batch in batches:
            for width, at, x in _by_width(batch, "x"):
                if width not in solved:
                    continue
                (n, sums), (variances, directions, trace) = centres[width], solved[width]
                off = n * x - sums
                flat = (off / n) @ (directions / np.sqrt(variances)[:, None]).T
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(pa.array(at)), pa.array(np.full(len(at), width, dtype=np.int32)),
                    pa.array(np.full(len(at), n)), pa.array(_squares(off), pa.decimal128(38, 0)),
                    pa.array(list(flat), pa.list_(pa.float64())),
                    pa.array([variances / trace if trace else variances] * len(at), pa.list_(pa.float64()))],
                    names=["key", "width", "n", "deviation", "whitened", "explained"])

    kind = rows.schema["key"].dataType.simpleString()
    out = stored(rows.mapInArrow(project, f"key {kind}, width int, n long, deviation decimal(38,0), whitened array<double>, "
                                          "explained array<double>"), "whitened")
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    part = lambda i: F.get("whitened", F.lit(i))
    misses = [F.coalesce(F.abs(F.covar_pop(part(i), part(j)) - float(i == j)), F.lit(0.0)) for i, j in pairs]
    errors = out.groupBy("width").agg(F.array_max(F.array(*misses)).alias("identity_error"))
    return out.join(F.broadcast(errors), "width").select(
        F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error")
