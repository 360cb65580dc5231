import math

import pytest

from kiln.operators import metrics


def test_roc_auc_example_and_ties(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.5), (1, 1, 0.5), (1, 1, 0.9), (2, 1, 0.3), (2, 1, 0.4)],
                               "g int, y int, s double")
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, "y", "s", "g").collect()}
    assert got[1] == pytest.approx(0.875)
    assert got[2] is None  # one class only
    pos, neg = [0.5, 0.9, 0.3, 0.4], [0.1, 0.5]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert got[None] == pytest.approx(brute)


def test_roc_auc_drops_null_rows(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 0.8), (None, 0.1), (1, None)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(1.0)


def test_classification_metrics(spark):
    df = spark.createDataFrame([(0, 0, 0.2), (0, 1, 0.6), (1, 1, 0.9), (1, 1, 1.0)], "y int, p int, q double")
    rows = {r["class"]: r for r in metrics.classification_metrics(df, "y", "p", "q").collect()}
    assert rows[0]["precision"] == pytest.approx(1.0)
    assert rows[0]["recall"] == pytest.approx(0.5)
    assert rows[1]["precision"] == pytest.approx(2 / 3)
    assert rows[1]["accuracy"] == pytest.approx(0.75)
    ll = -(math.log(0.8) + math.log(0.4) + math.log(0.9) + math.log(1 - 1e-15)) / 4
    assert rows[1]["logloss"] == pytest.approx(ll)


def test_weighted_f_score(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1), (0, 0)], "y int, p int")
    r = metrics.weighted_f_score(df, "y", "p").first()
    p, rec = 2 / 3, 2 / 3
    assert r["score"] == pytest.approx(100 * 5 * p * rec / (2 * p + 3 * rec))
    none = spark.createDataFrame([(1, 1)], "y int, p int")
    assert metrics.weighted_f_score(none, "y", "p").first()["score"] is None


def test_minmax_stretch_constant_and_null(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "id long, s double")
    got = {r["id"]: r["scaled"] for r in metrics.minmax_stretch(df, "id", "s").collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def test_class_histogram_bins(spark):
    rows = [(0, float(v)) for v in range(11)] + [(1, 5.0), (1, 5.0), (None, 1.0), (0, None)]
    df = spark.createDataFrame(rows, "label int, v double")
    h = metrics.class_histogram(df, "v", "label").collect()
    zero = {r["bin"]: r["cnt"] for r in h if r["label"] == 0}
    assert sum(zero.values()) == 11 and zero[10] == 2 and len(zero) == 10
    one = {r["bin"]: r["cnt"] for r in h if r["label"] == 1}
    assert one[1] == 2 and sum(one.values()) == 2


def test_threshold_separation_missing_class(spark):
    df = spark.createDataFrame([(1, 0.95), (1, 0.5)], "label int, v double")
    r = metrics.threshold_separation(df, "v", "label", 0.9).first()
    assert r["share_1"] == pytest.approx(0.5) and r["share_0"] is None and r["gap"] is None


def test_flagged_counts(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.7), (3, None), (4, 0.49)], "id long, prob double")
    got = sorted((r["id"], r["flagged"]) for r in metrics.flagged(df, "id", "prob").collect())
    assert got == [(1, 2), (4, 2)]
