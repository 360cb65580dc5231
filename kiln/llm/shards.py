"""Cut a corpus into shards that all carry the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A rank
divided by the source's size says how far through the source a row stands; in
that order the sources interleave in proportion everywhere, so any
stretch of the sequence holds every source at its overall share, to within a
few rows (fewer than there are sources).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.ranks import hash_slice, running_total, slices
from kiln.sources.store import stored


def stratified_shards(docs: DataFrame, n_shards: int = 8, seed: int = 17) -> DataFrame:
    """The shard of every document, and its place there.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot``, counted from 0 without gaps. Row
    counts of shards differ by one at most. A null source is a source of its
    own, and a null text counts as empty. Repeated rows are placed one by one.
    """
    n = slices(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id", F.crc32(text)).alias("shuffle_key"), F.lit(1).cast("long").alias("one")), "shard_rows")
    ranked = running_total(rows, hash_slice("shuffle_key", n), ["shuffle_key", "doc_id"], "one", "source")
    ranked = ranked.withColumn("depth", (F.col("before") + 0.5) / F.col("total")).drop("before", "total")
    placed = running_total(ranked, F.floor(F.col("depth") * n).cast("int"), ["depth", "source", "shuffle_key", "doc_id"], "one")
    return placed.selectExpr(
        "doc_id", "source", "size", "text_crc32", f"cast(before * {n_shards} div total as int) as shard",
        f"before - ((before * {n_shards} div total) * total + {n_shards - 1}) div {n_shards} as slot")
