"""Event features in long form on one small history, worked out by hand."""

from kiln.plans import travel


def test_long_features_of_a_short_history(spark, tmp_path):
    rows = [(1, 5, 100), (1, 6, 160), (1, 5, 400), (2, 1, 50)]
    spark.createDataFrame(rows, "userid long, action_type int, action_time long").write.parquet(str(tmp_path / "user_actions.parquet"))
    found = travel.user_sequence_features_long(spark, str(tmp_path)).collect()
    got = {(r.userid, r.feature): r.value for r in found}
    assert len(found) == len(got)
    assert {u for u, _ in got} == {1, 2}
    want = {"nth_events.first_1_type": 5.0, "nth_events.last_1_time": 400.0, "edge_gaps.first_gap": 60.0, "gap_stats.gap_mean": 150.0,
            "time_to_first_target.6.seconds": 60.0, "time_to_first_target.6.reached": 1.0, "steps_since_last.6.steps": 1.0,
            "steps_since_last.steps_5_to_6": -1.0, "time_since_last.6.secs": 240.0, "recurrence_stats.5.rec_mean": 2.0,
            "mean_gap_by_type.6.mean_gap": 60.0}
    assert {k: got.get((1, k)) for k in want} == want
    assert (2, "gap_stats.gap_mean") not in got
