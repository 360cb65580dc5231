import numpy as np
from pyspark.sql import functions as F

from kiln.llm import neighbours
from kiln.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"



def brute(rows, k=5):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    found = {}
    for width in {len(v) for _, v in good}:
        ids = np.array([i for i, v in good if len(v) == width])
        units = np.stack([v / np.linalg.norm(v) for _, v in good if len(v) == width])
        for i, u in zip(ids, units):
            if i % 10 == 0:
                scores = (units * u).sum(axis=1)
                order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
                found[i] = [(int(ids[j]), scores[j]) for j in order]
    return {i: near for i, near in found.items() if near}


def check(spark, rows, least):
    out = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    got, want = {}, brute(rows)
    for r in sorted(out, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert set(got) == set(want) and all(len(got[q]) == len(want[q]) for q in want)
    shared = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert shared >= least * sum(map(len, want.values()))
    exact = {(q, i): s for q, near in want.items() for i, s in near}
    assert all(abs(s - exact[q, i]) < 1e-12 for q, near in got.items() for i, s in near if (q, i) in exact)


def test_recall_over_several_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 200)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + 0.6 * rng.standard_normal(24)).tolist(), "x") for i in range(3000)]
    rows += [(5000 + i, rows[7][1], "x") for i in range(900)]
    check(spark, rows, 0.95)


def test_few_and_unusable_rows(spark):
    rows = [(0, [1.0, 0.0], None), (10, [1.0, 0.1], None), (3, [0.0, -2.0], None), (20, None, None), (30, [0.0, 0.0], None),
            (40, [float("nan"), 1.0], None), (50, [None, 1.0], None), (None, [1.0, 1.0], None), (60, [1.0], None), (70, [], None)]
    check(spark, rows, 1.0)
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_each_length_is_searched(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(6 if i % 3 else 4).tolist(), "x") for i in range(900)]
    check(spark, [*rows, (1000, [1.0] * 7, "x")], 0.95)


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.5073) < 1e-3 and abs(chi_square_quantile(0.5, 2) - 1.3863) < 1e-3


def test_repeated_rows_take_one_place(spark):
    vectors = [(10, [1.0, 0.0])] * 4 + [(i, [1.0, i / 10]) for i in (1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6)] + [(1, [0.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA), F.col("vec_id") % 10 == 0)
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]
