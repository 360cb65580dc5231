"""Embedding vectors as numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True where a vector can have a direction: no null or non-finite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def rotation(width: int, seed: int) -> np.ndarray:
    """A random rotation of the space, the same in every task."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64([width, seed])).standard_normal((width, width)))
    return q * np.sign(np.diag(r))
