import numpy as np
import pytest

from kiln.llm.vector_duplicates import band_plan, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute(rows, threshold=0.98):
    """Links by the full matrix of cosines, components by repeated minima."""
    good = {}
    for i, v, label, _ in rows:
        if v is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v, dtype=np.float32).astype(float)
            good[i] = (v / np.linalg.norm(v), label)
    near = {i: {j for j in good if i != j and good[i][1] == good[j][1] and len(good[i][0]) == len(good[j][0])
                and good[i][0] @ good[j][0] >= threshold} for i in good}
    label = {r[0]: r[0] for r in rows}
    for _ in rows:
        label = {i: min([label[i], *(label[j] for j in near.get(i, ()))]) for i in label}
    return {i: (len(near.get(i, ())), label[i], i == label[i]) for i in label}


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_matches_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(120):
        centre = rng.standard_normal(32)
        for _ in range(60 if g == 0 else int(rng.integers(1, 5))):
            v = centre + rng.uniform(0, 0.25) * rng.standard_normal(32)
            rows.append((len(rows) * 2, v.astype(np.float32).tolist(), int(g % 3), None))
    rows += [(1001 + 2 * i, rows[0][1], 0, None) for i in range(5)] + [(2001, rows[0][1], None, None), (2003, rows[0][1], 1, None)]
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 0.0], [2.0, 0.0]]
    rows += [(3001 + 2 * i, v, 0, None) for i, v in enumerate(bad)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()}
    assert got == brute(rows)
    assert max(n for n, _, _ in got.values()) > 20


def test_rare_misses_at_the_threshold():
    for rows in (10, 10_000, 10_000_000):
        signs, bands = band_plan(0.98, rows)
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** signs) ** bands <= 1e-7


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_an_id_at_two_vectors_keeps_their_links_apart(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (2, [1.0, 0.01], 0, ""), (3, [0.01, 1.0], 0, ""), (4, [0.02, 1.0], 0, ""), (5, [1.0, 0.0], 0, "")]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 1), (5, 2, 1)]
