"""Skew-safe ordering: splitting a hot key into buckets must not change ranks,
previous values or running totals."""

import random

import pandas as pd
import pytest

from kiln.operators.sequence import _bucketed, group_median, ordered, running_total


def _rows():
    rnd = random.Random(3)
    rows = []
    for t in range(400):  # one heavy key
        rows.append((1, rnd.randint(0, 50), t * 7 + rnd.randint(0, 3)))
    for k in range(2, 30):  # light keys, with ties on time
        for _ in range(rnd.randint(1, 6)):
            rows.append((k, rnd.randint(1, 9), rnd.randint(0, 20)))
    rows.append((31, 4, 5))  # a key with one row
    return rows


def test_ordered_matches_plain_ranking_under_splitting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v int, t long").repartition(5)
    got = ordered(df, ["k"], ["t", "v"], spread="t", lags=["t"], rows_per_task=25).toPandas()
    exp = pd.DataFrame(rows, columns=["k", "v", "t"]).sort_values(["k", "t", "v"], kind="mergesort")
    exp["pos"] = exp.groupby("k").cumcount() + 1
    exp["n"] = exp.groupby("k")["t"].transform("size")
    exp["prev_t"] = exp.groupby("k")["t"].shift(1)
    got = got.sort_values(["k", "pos"]).reset_index(drop=True)
    exp = exp.sort_values(["k", "pos"]).reset_index(drop=True)
    assert list(got["pos"]) == list(exp["pos"])
    assert list(got["n"]) == list(exp["n"])
    assert list(got["t"]) == list(exp["t"])
    assert got["prev_t"].fillna(-1).tolist() == exp["prev_t"].fillna(-1).tolist()


def test_running_total_matches_cumulative_sum(spark):
    rows = [(1 if i < 300 else 2, float(i), i % 5) for i in range(330)]
    df = spark.createDataFrame(rows, "k long, s double, w long")
    got = running_total(df, ["k"], ["s"], "s", ["w"], rows_per_task=40).toPandas().sort_values(["k", "s"])
    exp = pd.DataFrame(rows, columns=["k", "s", "w"]).sort_values(["k", "s"])
    exp["cum_w"] = exp.groupby("k")["w"].cumsum() - exp["w"]
    assert got["cum_w"].tolist() == exp["cum_w"].tolist()


def test_event_features_unchanged_when_a_hot_user_is_split(spark):
    from kiln.operators import events

    rnd = random.Random(5)
    rows = [(1, rnd.randint(1, 9), 1_500_000_000 + rnd.randint(0, 40 * 86400)) for _ in range(300)]
    rows += [(u, rnd.randint(1, 9), 1_500_000_000 + rnd.randint(0, 9 * 86400)) for u in range(2, 40) for _ in range(3)]
    rows += rows[:10]  # exact repeated rows stay separate events
    acts = spark.createDataFrame(rows, "userid long, action_type int, action_time long")

    def run(rows_per_task):
        seq = events.sequence(acts, rows_per_task=rows_per_task)
        out = (events.decayed_sums(seq).join(events.gaps_since_last(seq, wide=True), "userid")
               .join(events.edge_gaps(seq), "userid").join(events.trailing_counts(seq, wide=True), "userid"))
        return sorted(tuple(r) for r in out.collect())

    split, whole = run(25), run(1_000_000)
    assert len(split) == len(whole)
    for a, b in zip(split, whole):
        for x, y in zip(a, b):
            # sums run in a different order when a user is split, so compare floats relatively
            assert x == pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(x, float) else x == y


@pytest.mark.parametrize("values", [
    [i / 40_000 for i in range(2000)],                      # scores in a narrow range
    [*range(1999), 10 ** 12],                               # one stray time
    [*range(0, 10 ** 9, 10 ** 7), *range(500, 2400)],       # a burst
])
def test_buckets_of_a_hot_key_are_even(spark, values):
    df = spark.createDataFrame([(1, float(v)) for v in values] + [(2, 0.0)] * 5, "k long, v double").repartition(4)
    rows = _bucketed(df, ["k"], "v", 250).toPandas()
    hot = rows[rows.k == 1]
    assert len(rows) == len(values) + 5 and set(rows[rows.k == 2]._bucket) == {0}
    assert hot.groupby("_bucket").size().max() <= 500
    assert hot.sort_values("v")._bucket.is_monotonic_increasing


def test_group_median_and_latest(spark):
    rows = [(1, float(v)) for v in [5, 1, 1, 9] + [3] * 50 + list(range(10, 62))] + [(2, 4.0), (2, None), (3, None), (4, 1.0), (4, 2.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    for limit in (10, 1000):
        got = {r.k: r.m for r in group_median(df, ["k"], "v", "m", limit).collect()}
        assert got == {1: pd.Series([v for k, v in rows if k == 1]).median(), 2: 4.0, 4: 1.5}
    steps = spark.createDataFrame([(1, i, i % 7) for i in range(60)], "k long, t long, v long")
    last = {r.t: r.last_v for r in running_total(steps, ["k"], ["t"], "t", [], 10, latest=["v"]).collect()}
    assert last == {t: max((i % 7 for i in range(t)), default=None) for t in range(60)}
