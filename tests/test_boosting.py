"""Early stopping, importances and score bands on small rows built here."""

import random
from pyspark.sql import functions as F

from kiln.operators import models


def test_more_than_ten_thousand_credit_types_fit_a_vector(spark):
    df = spark.range(10_001).select("id", F.create_map(F.concat(F.lit("type "), "id"), F.lit(1.0)).alias("share"))
    data, names = models.named_vectors(df, "id")
    assert len(names) == 10_001 and data.count() == 10_001
    assert names[data.filter("id = 77").first().features.indices[0]] == "share=type 77"
    # Every row makes its own vector: no row and no entry is moved.
    assert "Exchange" not in data._jdf.queryExecution().executedPlan().toString()
