"""Small rows built here show that the stack finds a signal and that none is found where none is."""

import math
import random

import pytest

from kiln.operators import models
from kiln.plans import bots


def _tracks(spark, seed, signal):
    rnd = random.Random(seed)
    rows = []
    for i in range(260):
        x, label = rnd.gauss(0, 1), rnd.randint(0, 1)
        rows.append((i, x + (1.5 * label if signal else 0), rnd.gauss(0, 1), label if i < 220 else None))
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    data = models.assemble(df, ["a", "b"], keep=["id", "label"])
    return data.filter("label IS NOT NULL"), data.filter("label IS NULL"), {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("signal", [True, False])
def test_stack_finds_only_real_signals(spark, signal):
    train, test, a = _tracks(spark, 4, signal)
    scores, report = bots.stack(train, test, k=3)
    aucs = {r.model: r.auc for r in report.collect()}
    assert set(aucs) == {*bots.BASES, "stack"}
    assert aucs["stack"] > 0.75 if signal else 0.3 < aucs["stack"] < 0.65
    probs = {r.id: r.prob for r in scores.collect()}
    assert set(probs) == set(range(220, 260)) and all(0 <= p <= 1 for p in probs.values())
    if signal:
        ranked = sorted(probs, key=a.get)
        assert sum(probs[i] for i in ranked[:10]) < sum(probs[i] for i in ranked[-10:])


def test_length_scores_by_hand(spark):
    points = lambda n: [(0.0, 0.0, float(t)) for t in range(n)]
    rows = [(1, 0, points(19)), (2, 1, points(20)), (3, None, points(50)), (4, 1, []), (5, 0, points(60))]
    df = spark.createDataFrame(rows, "id long, label int, points array<struct<x:double,y:double,t:double>>")
    got = {r.id: (r.prob, r.pred) for r in bots.length_scores(df).collect()}
    assert got == {1: (19 / 39, 0), 2: (0.5, 1), 5: (0.75, 1)}


def test_replayed_tracks_by_hand(spark):
    path = lambda x, y, pace: [(x + i * i, y - i, float(i * pace)) for i in range(12)]
    rows = [(1, 0, path(0.0, 0.0, 1)), (2, None, path(30.0, 7.0, 5)), (3, 1, path(0.0, 0.0, 1)[::-1]), (4, 0, path(0.0, 0.0, 1)[:9]),
            (5, 1, path(-4.0, 2.0, 2)), (6, 0, [])]
    df = spark.createDataFrame(rows, "id long, label int, points array<struct<x:double,y:double,t:double>>")
    assert sorted(map(tuple, bots.replayed_groups(df).collect())) == [(i, 1, 3, 1, 1) for i in (1, 2, 5)]
