from kiln.operators.models import assemble
from kiln.operators.relational import with_blocks
from kiln.sources.store import stored


def test_feature_blocks_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "id long, y int")
    blocks = {"a": spark.createDataFrame([(1, 5), (3, 7)], "id long, n int"), "b": spark.createDataFrame([(2, 9)], "id long, n int")}
    wide = with_blocks(rows, blocks, "id")
    assert wide.columns == ["id", "y", "a_n", "b_n"]
    assert sorted(map(tuple, wide.collect())) == [(1, 0, 5, None), (2, 1, None, 9), (3, 1, 7, None)]
    assert "Broadcast" not in wide._jdf.queryExecution().executedPlan().toString()
