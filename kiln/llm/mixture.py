"""Mix sources to target weights, measured in words.

Documents get hash-random keys and are ordered by them within their source.
Running totals of their sizes then say where each source's budget ends: the
source is taken as often as it fits whole, and once more up to the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.ranks import hash_slice, running_total, slices
from kiln.sources.store import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn. Together
    they get ``share`` of all words. No source gives more than ``most`` times
    its size; what is left over goes to the others by weight. The table has one
    row per source, so its windows are small.
    """
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))) - 1
    cap = F.col("source_size") * F.lit(float(most))
    # Sources reach their caps in the order of cap to weight. With the first k capped, the others share the rest;
    # the right k is the first at which the next source stays below its own cap.
    ordered = everywhere.orderBy("fills_at", "place")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "place", "level")))
                        .over(everywhere)["level"])
            .select("source", "source_size",
                    F.when(F.col("level").isNull(), F.col("cap"))
                    .otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target")))


def mixture(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
            seed: int = 29) -> DataFrame:
    """How much of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id``, ``text_key`` (a hash of the text that tells rows with
    equal ids apart), ``source``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` (words, repeats counted), ``copies`` (how often it is taken
    whole) and ``rest`` (words taken of one more copy). The document at the end of a
    source's budget is taken in part, so every source gives its target exactly, rounded
    to a word. A null text has no words. A source without words costs nothing and is
    taken once.
    """
    n = slices(docs.sparkSession)
    rows = stored(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle_key")), "mixture_rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "source_")
    summed = running_total(rows, hash_slice("shuffle_key", n), ["shuffle_key", "doc_id"], "size", "source").drop("total")
    whole = F.floor(F.try_divide("target", "source_size"))
    # Words wanted of the last, unfinished round through the source.
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    empty = F.col("source_size") == 0
    own = F.when(empty, 0).otherwise(F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
    full = (F.col("size") > 0) & (own == F.col("size")) | (F.col("size") == 0) & (F.col("before") < rest)
    return (summed.join(targets, F.col("source").eqNullSafe(F.col("source_")))
            .withColumn("copies", F.when(empty, 1).otherwise(whole + full.cast("int")).cast("int"))
            .withColumn("rest", F.when(full, 0).otherwise(own).cast("long"))
            .select("doc_id", "text_key", "source", "size", "source_size", "target",
                    (F.col("copies") * F.col("size") + F.col("rest")).alias("taken"), "copies", "rest"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with the columns of ``docs``.

    Of a document taken in part the first words stay, with single spaces between them.
    """
    plan = (mixture(docs, **options).where("copies > 0 OR rest > 0").groupBy(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"))
            .agg(F.max(F.struct("copies", "rest")).alias("plan_")))
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & (F.xxhash64("text") == F.col("key_"))
    copies, rest = F.col("plan_.copies"), F.col("plan_.rest").cast("int")
    some = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), rest), " ")
    turns = F.sequence(F.lit(1), copies + (rest > 0).cast("int"))
    text = F.when(F.col("copy_") > copies, some).otherwise(F.col("text"))
    taken = docs.join(plan, same).withColumn("copy_", F.explode(turns))
    return taken.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
