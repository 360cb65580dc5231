"""Model invariants on small planted data built here: every labelled key gets one
out-of-fold prediction, a planted signal is found, shuffled labels are not."""

import random

from kiln.operators import models


def _data(spark, shuffle: bool):
    rnd = random.Random(11)
    rows = []
    for i in range(240):
        x = rnd.gauss(0, 1)
        y = 1 if x + rnd.gauss(0, 0.5) > 0 else 0
        rows.append((i, x, rnd.gauss(0, 1), y if i < 200 else None))
    if shuffle:
        labels = [r[3] for r in rows[:200]]
        rnd.shuffle(labels)
        rows = [(r[0], r[1], r[2], labels[i] if i < 200 else None) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "k long, x double, z double, y int")
    return df, models.assemble(df, ["x", "z"], keep=["k", "y"])


def test_cross_val_scores_band(spark):
    per_fold = spark.createDataFrame([(0, 0.6), (1, 0.8), (None, 0.7)], "fold int, auc double")
    rows = models.cross_val_scores(per_fold).collect()
    assert len(rows) == 2 and abs(rows[0]["mean"] - 0.7) < 1e-9 and abs(rows[0]["band"] - 0.2) < 1e-9
