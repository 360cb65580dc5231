import numpy as np
import pytest
from kiln.llm.whitening import whitened


def triangles():
    rng = np.random.default_rng(5)
    wide = rng.standard_normal((300, 12))
    turned = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    near = np.diag(np.abs(np.arange(-10.0, 11)) + 12) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return {
        "even": np.linalg.qr(wide)[1], "graded": np.triu(rng.standard_normal((30, 30))) * np.logspace(0, -12, 30),
        "repeated columns": np.linalg.qr(np.hstack([wide, wide]))[1], "repeated values": turned * np.repeat([5.0, 1.0], 10) @ turned.T,
        "almost equal values": np.linalg.cholesky(near).T, "diagonal": np.diag([3.0, 0, 2, 0, 1]), "one": np.ones((1, 1)),
    }


SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def exact(rows):
    """The same by a plain eigenvalue decomposition and whole numbers of any size."""
    x = np.array([[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)], values[::-1], centred @ vectors[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))


def test_whitened_rows_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((400, 10)) * np.linspace(1, 3, 10)).astype(np.float32).tolist()
    odd = [None, [None] + [1.0] * 9, [float("nan")] * 10, [float("inf")] * 10, [1e30] * 10]
    rows = [(i, v, "extra", None) for i, v in enumerate(good + good[:5])] + [(None, v, "", "") for v in odd]
    got = {r.vec_id: r for r in whitened(spark.createDataFrame(rows, SCHEMA).repartition(7), "vec_id", "embedding").collect()}
    deviation, values, flat = exact(good + good[:5])
    assert set(got) == set(range(405))
    for i, r in got.items():
        assert r.n == 405 and int(r.deviation) == deviation[i] and r.identity_error < 1e-9
        assert np.allclose(r.explained, values[:8] / values.sum(), rtol=1e-9)
        assert np.allclose(np.abs(r.whitened), np.abs(flat[i][:8]), atol=1e-9)
    signs = {tuple(np.sign(np.array(r.whitened) * flat[i][:8])) for i, r in got.items()}
    assert len(signs) == 1


def test_other_lengths_and_vectors_without_variance(spark):
    rows = [(1, [1.0, 2.0], "", ""), (2, [1.5, 2.0], "", ""), (None, [1.0, 3.0, 4.0], "", ""), (3, [], "", "")]
    got = {r.vec_id: r for r in whitened(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()}
    assert len(got[1].whitened) == 1 and np.isclose(abs(got[1].whitened[0]), 1) and got[1].whitened[0] == -got[2].whitened[0]
    assert got[None].whitened == [] and got[None].n == 1 and got[None].deviation == 0
    assert whitened(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").count() == 0
