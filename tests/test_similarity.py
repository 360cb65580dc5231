"""Correlations in blocks and vectors from neighbouring events, against plain versions."""

import math
import random

import numpy as np

from kiln.operators import events
from kiln.operators.correlation import correlation_long
from kiln.plans.embeddings import learn_type_vectors, neighbour_counts


def test_correlations_of_complete_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)) * [1, 1e-3, 1e6, 1, 1] + [0, 5, 1e7, 0, 0]
    x[:, 1] += 1e-3 * x[:, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 3] = 0.1
    x[:, 4] = np.where(np.isnan(x[:, 0]), x[:, 4], 0.7)  # Constant wherever the first column is present.
    rows = [tuple(None if math.isnan(v) else float(v) for v in r) for r in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_long(df, df.columns).collect()}
    assert len(got) == 25
    for i, a in enumerate("abcde"):
        for j, b in enumerate("abcde"):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            if np.ptp(both[:, i]) == 0 or np.ptp(both[:, j]) == 0:
                assert got[a, b] is None
            else:
                assert abs(got[a, b] - np.corrcoef(both[:, i], both[:, j])[0, 1]) < 1e-9
    assert all(r["corr"] is None for r in correlation_long(df.limit(0), ["a", "b"]).collect())


def histories():
    """Made-up visits: types 2 and 3 both stand between 1 and 4; 5 to 7 stay among themselves."""
    rng, rows = random.Random(4), []
    for user in range(60):
        steps = [t for _ in range(20) for t in ([1, rng.choice([2, 3]), 4] if user % 2 else [5, 6, 7])]
        rows += [(user, t, i) for i, t in enumerate(steps)]
    return [*rows, (99, 9, 0)]


def test_neighbours_across_chunks(spark):
    rows = histories()
    seq = events.sequence(spark.createDataFrame(rows, "userid long, action_type int, action_time long"))
    want = {}
    for i, (user, token, _) in enumerate(rows):
        for j in range(max(0, i - 2), min(len(rows), i + 3)):
            if j != i and rows[j][0] == user:
                want[str(token), str(rows[j][1])] = want.get((str(token), str(rows[j][1])), 0) + 1
    for chunk in (3, 7, 4096):
        assert {(r.token, r.context): r.n for r in neighbour_counts(seq, 2, chunk).collect()} == want


def test_similar_surroundings_give_similar_vectors(spark):
    seq = events.sequence(spark.createDataFrame(histories(), "userid long, action_type int, action_time long"))
    vectors = {r.token: np.array(r.vector) for r in learn_type_vectors(seq).collect()}
    assert set(vectors) == set("12345679") and all(len(v) == 300 and np.isfinite(v).all() for v in vectors.values())
    near = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert near("2", "3") > 0.8 > near("2", "6") + 0.4 and not vectors["9"].any()
    again = {r.token: np.array(r.vector) for r in learn_type_vectors(seq.repartition(7)).collect()}
    assert all(np.allclose(vectors[t], again[t]) for t in vectors)
