"""Pairwise Pearson correlation and greedy collinearity pruning.

Each task multiplies blocks of rows: the centred values and the marks of
present values give all sums over pairwise-complete rows as matrix products,
so a thousand columns take one pass. Tasks send one row per column, and the
rows of a column are added up as they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side counts as constant when its variance is below this share of its mean squared distance from the column's mean.
_FLAT = 1e-12


def _products(centres: np.ndarray):
    """Map task: sums over the rows in which both columns of a pair are present."""

    def run(frames):
        p = len(centres)
        both, cross, sums, squares = (np.zeros((p, p)) for _ in range(4))
        for frame in frames:
            values = frame.to_numpy(dtype=np.float64)
            present = np.isfinite(values)
            values = np.where(present, values - centres, 0)
            marks = present.astype(np.float64)
            both += marks.T @ marks
            cross += values.T @ values
            sums += values.T @ marks
            squares += (values ** 2).T @ marks
        rows = np.stack([both, cross, sums, sums.T, squares, squares.T], axis=1)
        yield pd.DataFrame({"place": np.arange(p, dtype=np.int32), "sums": [row.tobytes() for row in rows]})

    return run


def _correlations(cols: list[str]):
    """Map task: add up what all tasks sent for a column, then correlate it with every other."""

    def run(frames):
        totals = {}
        for frame in frames:
            for place, sums in zip(frame.place, frame.sums):
                totals[place] = totals.get(place, 0) + np.frombuffer(sums)
        for place, total in totals.items():
            n, cross, own, other, own_squares, other_squares = total.reshape(6, -1)
            n = np.maximum(n, 1)
            spread, other_spread = own_squares - own ** 2 / n, other_squares - other ** 2 / n
            varied = (spread > _FLAT * own_squares) & (other_spread > _FLAT * other_squares)
            corr = np.clip((cross - own * other / n) / np.sqrt(np.where(varied, spread * other_spread, 1)), -1, 1)
            corr[place] = 1
            yield pd.DataFrame({"col_a": cols[place], "col_b": cols, "corr": pd.array(np.where(varied, corr, 0), "Float64")}).assign(
                corr=lambda rows: rows["corr"].mask(~varied))

    return run


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered pair ``(col_a, col_b, corr)``; NULL with fewer than two
    complete rows or a constant side. NaN and infinite values count as missing."""
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    means = values.agg(*[F.avg(finite(c)) for c in values.columns]).first()
    centres = np.array([m or 0.0 for m in means])
    return values.mapInPandas(_products(centres), "place int, sums binary").repartition("place").mapInPandas(
        _correlations(cols), "col_a string, col_b string, corr double")


def prune_collinear(spark: SparkSession, corr: DataFrame, cols: Sequence[str], threshold: float = 0.85,
                    absolute: bool = False) -> DataFrame:
    """Walk ``cols`` in order; keep a column unless its (signed, or absolute)
    correlation with an already kept column exceeds ``threshold``. NULL
    correlation never removes. Returns ``(col, kept, removed_by)``."""
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in corr.collect()}
    kept: list[str] = []
    rows = []
    for c in cols:
        by = None
        for k in kept:
            v = m.get((k, c))
            if v is not None and (abs(v) if absolute else v) > threshold:
                by = k
                break
        if by is None:
            kept.append(c)
        rows.append((c, by is None, by))
    return spark.createDataFrame(rows, "col string, kept boolean, removed_by string")
