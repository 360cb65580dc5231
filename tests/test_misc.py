import tempfile

import pytest
from pyspark.sql import functions as F
from kiln.operators import encoders
from kiln.plans.embeddings import pool_sequences
from kiln.session import fresh_path
from kiln.sources import store


def test_one_hot_long_flags_sum_to_one(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k long, c string")
    got = encoders.one_hot_long(df, "k", ["c"]).groupBy("k").agg(F.sum("flag").alias("s")).collect()
    assert all(r["s"] == 1 for r in got) and len(got) == 3


def test_pooling_with_fixed_vectors(spark):
    vecs = spark.createDataFrame([("1", [1.0, 0.0]), ("2", [0.0, 2.0])], "token string, vector array<double>")
    pad = spark.createDataFrame([(7, [0, 0, 1, 2, 2])], "userid long, seq array<int>")
    r = pool_sequences(pad, vecs).first()
    assert r["mean_vec"] == pytest.approx([1 / 3, 4 / 3]) and r["max_vec"] == [1.0, 2.0]


def test_pooling_moves_no_vectors_between_tasks(spark):
    vecs = spark.createDataFrame([("1", [1.0, -1.0]), ("2", [0.0, 2.0])], "token string, vector array<double>")
    pad = spark.createDataFrame([(2 ** 60 + 1, [0, 1, 2]), (None, [0, 0, 2]), (3, [0, 0, 0])], "userid long, seq array<int>")
    pooled = pool_sequences(pad, vecs)
    assert {r.userid: (r.mean_vec, r.max_vec) for r in pooled.collect()} == {2 ** 60 + 1: ([0.5, 0.5], [1.0, 2.0]), None: ([0.0, 2.0], [0.0, 2.0])}
    assert "Exchange" not in pooled._jdf.queryExecution().executedPlan().toString()


def test_materialize_builds_once(spark):
    path = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/t"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.materialize(spark, path, build, columns=["id"]).count() == 5
    assert store.materialize(spark, path, build, columns=["id"]).count() == 5
    assert len(calls) == 1


def test_changed_inputs_change_the_fingerprint(spark):
    folder = fresh_path(spark, "inputs")
    spark.range(5).write.parquet(f"{folder}/a.parquet")
    before = store.fingerprint(spark, folder)
    assert store.fingerprint(spark, folder) == before
    spark.range(5).write.mode("append").parquet(f"{folder}/a.parquet")
    assert store.fingerprint(spark, folder) != before
