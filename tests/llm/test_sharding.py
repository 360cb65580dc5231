from collections import Counter
from zlib import crc32

from kiln.llm.shards import stratified_shards

SCHEMA = "doc_id long, text string, source string, shard string, before int"


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "x" * (i % 7), "big" if i % 3 else f"s{i % 5}", "kept", 1) for i in range(1003)]
    rows += [(2000 + i, None, None, None, None) for i in range(40)] + [(5, "é", "big", None, None)] * 3
    out = stratified_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert len(out) == len(rows)
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in range(8):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(counts[shard]))
    totals = Counter(r.source for r in out)
    for (source, shard), n in Counter((r.source, r.shard) for r in out).items():
        # Each cut can fall between rows of equal depth: half a row of every source, shared out by size.
        assert abs(n - totals[source] / 8) <= 1 + len(totals) * totals[source] / len(rows)
    by_id = {r.doc_id: r for r in out}
    assert by_id[5].size == 3 and by_id[5].text_crc32 == crc32("é".encode())
    assert by_id[2000].size == 1 and by_id[2000].text_crc32 == 0


def test_reruns_agree_and_empty_table(spark):
    df = spark.range(500).selectExpr("id as doc_id", "cast(id as string) text", "'a' source")
    one, two = (sorted(map(tuple, stratified_shards(df.repartition(n)).collect())) for n in (2, 7))
    assert one == two
    assert stratified_shards(df.limit(0)).count() == 0
