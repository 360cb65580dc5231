import numpy as np
import pytest

from kiln.operators import tracks as T


def _parsed(spark, rows):
    df = spark.createDataFrame(rows, "id long, trajectory string, aim string, label int")
    return T.parse_tracks(df)


def test_parse_quarantines_malformed_and_ignores_space(spark):
    # Made-up tracks: a clean one, one with a missing field, one with extra empty fields,
    # one with spaces around numbers and a single point.
    p = _parsed(spark, [
        (1, "1,2,3;4,5,6;", "7,8", 1),
        (2, "1,2,3;4,5;", "7,8", 0),
        (3, "1,2,3;4,5,6,,;", "7,8", None),
        (4, " 10 , 20 , 30 ;", " 1 , 2 ", 1),
    ])
    ok = {r["id"]: r["ok"] for r in p.collect()}
    assert ok == {1: True, 2: False, 3: False, 4: True}
    pts = T.points(T.well_formed(p)).orderBy("id", "pos").collect()
    assert [(r["id"], r["pos"], r["x"], r["t"]) for r in pts] == [(1, 0, 1.0, 3.0), (1, 1, 4.0, 6.0), (4, 0, 10.0, 30.0)]


def test_single_point_track_features(spark):
    p = T.well_formed(_parsed(spark, [(5, "3,4,100;", "0,0", 1)]))
    slope = T.slope_stats(p).first()
    assert slope["nonzero"] == 0 and slope["s_mean"] == 0.0 and slope["s_var_pop"] == 0.0
    appr = T.target_approach_stats(p).first()
    assert (appr["c_min"], appr["c_last"], appr["c_var"]) == (-1.0, -1.0, None)
    d = {r["axis"]: r for r in T.delta_stats(p).collect()}
    assert d["x"]["d_var_pop"] == 0.0 and d["x"]["d_min"] is None
    z = T.zscore(p).first()
    assert (z["zx"], z["zy"], z["zt"]) == (0.0, 0.0, 0.0)


def test_polyfit_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = np.arange(20, dtype=float) * 3 + rng.integers(0, 2, 20)
    t = 0.01 * x ** 3 - x + rng.normal(0, 1, 20)
    traj = "".join(f"{int(a)},{i},{b:.6f};" for i, (a, b) in enumerate(zip(x, t)))
    p = T.well_formed(_parsed(spark, [(1, traj, "0,0", 1), (2, "1,1,1;1,2,3;2,2,2;", "0,0", 0)]))
    got = {r["id"]: r for r in T.polyfit(p, 6).collect()}
    tt = np.array([float(f"{b:.6f}") for b in t])
    coef = np.polyfit(x, tt, 6)
    expected = np.polyval(coef, x)
    assert np.allclose(got[1]["fitted"], expected, rtol=1e-6, atol=1e-6)
    assert got[1]["rss"] == pytest.approx(float(((tt - expected) ** 2).sum()), rel=1e-6)
    assert got[2]["fitted"] is None and got[2]["rss"] is None


def test_feature_table_is_one_row_per_track(spark):
    p = T.well_formed(_parsed(spark, [(1, "1,2,3;4,5,6;9,9,9;", "7,8", 1), (4, "10,20,30;", "1,2", 0)]))
    ft = T.feature_table(p)
    assert ft.count() == 2
    assert len(ft.columns) > 100
