"""Jobs keep every row and every value that they are meant to keep."""

import os

from pyspark.sql import functions as F
from kiln.plans import credit, tracks
from kiln.session import fresh_path


def test_applications_of_unknown_gender_get_features(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "tables")
    for name in ("bureau_loans", "bureau_balance", "previous_applications", "instalment_payments", "pos_cash_balance", "credit_card_balance"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{source}/loan_applications.parquet")
    rows = rows.withColumn("code_gender", F.when(F.col("sk_id_curr") % 7 == 0, "XNA").otherwise(F.col("code_gender")))
    rows.write.parquet(f"{folder}/loan_applications.parquet")
    table = credit.credit_feature_table(spark, folder)
    assert table.select(credit.KEY).distinct().count() == rows.count()
    ratios = credit.log_ratio_features(spark, folder)
    filled = ratios.agg(*[F.count(c).alias(c) for c in ratios.columns]).first().asDict()
    assert all(filled.values()) and credit.clean_applications(rows).where("code_gender = 'XNA'").count() == 0


def test_malformed_tracks_are_set_aside(spark, monkeypatch):
    rows = [(1, "1,2,3;4,5,6;", "7,8", 1), (2, "1,2;", "7,8", 0), (3, " 1 , 2 , 3 ;" * 400, "7,8", None)]
    folder, out = fresh_path(spark, "tables"), fresh_path(spark, "out")
    spark.createDataFrame(rows, "id long, trajectory string, aim string, label int").write.parquet(f"{folder}/mouse_tracks.parquet")
    monkeypatch.setattr(tracks, "fresh_path", lambda *_: out)
    assert tracks.track_parse(spark, folder).groupBy("id").count().orderBy("id").collect() == [(1, 2), (3, 400)]
    assert [r.id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]
    padded = {r.id: r.points for r in tracks.padded_track_points(spark, folder).collect()}
    assert padded[1] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], *[[0.0] * 3] * 298] and padded[3] == [[1.0, 2.0, 3.0]] * 300
