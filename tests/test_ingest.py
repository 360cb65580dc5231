import os
import tempfile
from kiln.sources.ingest import ingest_events


def test_event_ingest_quarantines_and_ranks(spark):
    rows = [(1, 5, 1500000000), (1, 5, 1500000000), (1, 2, 1400000000), (2, 10, 1500000000),
            (None, 1, 1500000000), (3, 1, 100), (3, 1, 1500000100)]
    src = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    spark.createDataFrame(rows, "userid long, action_type int, action_time long").write.mode("overwrite").parquet(src)
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for _ in range(2):  # a re-run replaces the output
        events, bad = ingest_events(spark, src, out)
    assert events.count() + bad.count() == len(rows)
    assert sorted(r["reason"] for r in bad.collect()) == ["action_time out of range", "action_type out of range",
                                                          "userid missing"]
    got = sorted((r["userid"], r["pos"], r["action_time"]) for r in events.collect())
    assert got == [(1, 1, 1400000000), (1, 2, 1500000000), (1, 3, 1500000000), (3, 1, 1500000100)]
    assert os.path.isdir(os.path.join(out, "events", "month=2017-07"))


def test_streaming_ingest_processes_each_file_once(spark):
    from kiln.streaming.events import start_event_ingest

    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    schema = "userid long, action_type int, action_time long"
    spark.createDataFrame([(1, 1, 1500000000), (2, 12, 1500000000)], schema).write.parquet(f"{base}/landing/a")
    q = start_event_ingest(spark, f"{base}/landing/*", f"{base}/out", f"{base}/ckpt", available_now=True)
    q.awaitTermination(120)
    spark.createDataFrame([(3, 2, 1500000500)], schema).write.parquet(f"{base}/landing/b")
    q = start_event_ingest(spark, f"{base}/landing/*", f"{base}/out", f"{base}/ckpt", available_now=True)
    q.awaitTermination(120)
    events = spark.read.parquet(f"{base}/out/events")
    assert sorted(r["userid"] for r in events.collect()) == [1, 3]
    assert spark.read.parquet(f"{base}/out/quarantine").count() == 1
