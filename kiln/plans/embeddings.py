"""Event-type embeddings learned from users' ordered action sequences, and
per-user pooling of those vectors over the last 50 events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators import events
from kiln.plans import travel
from kiln.sources import store

USER, TYPE = travel.USER, events.TYPE


def neighbour_counts(seq: DataFrame, window: int = 2, chunk: int = 4096) -> DataFrame:
    """How often each type has each other type at most ``window`` events away: ``(token, context, n)``.

    Histories are cut into chunks, so no task holds all events of a user. The
    first events of a chunk also end the one before, whose last events need them.
    """
    own = F.floor((F.col("pos") - 1) / chunk)
    early = (own > 0) & ((F.col("pos") - 1) % chunk < window)
    rows = seq.select(USER, "pos", F.col(TYPE).cast("string").alias("token"), own.alias("own"),
                      F.explode(F.when(early, F.array(own, own - 1)).otherwise(F.array(own))).alias("chunk"))
    order = Window.partitionBy(USER, "chunk").orderBy("pos")
    following = rows.select("token", "own", "chunk", F.array(*[F.lead("token", i + 1).over(order) for i in range(window)]).alias("next"))
    pairs = following.where("own = chunk").select("token", F.explode("next").alias("context")).where(
        "token is not null and context is not null").groupBy("token", "context").agg(F.count(F.lit(1)).alias("n"))
    both = F.explode(F.array(F.struct("token", "context"), F.struct(F.col("context").alias("token"), F.col("token").alias("context"))))
    return pairs.select(both.alias("pair"), "n").groupBy("pair.token", "pair.context").agg(F.sum("n").alias("n"))


def learn_type_vectors(seq: DataFrame, size: int = 300, window: int = 2) -> DataFrame:
    """A vector per event type of an ordered sequence: ``(token, vector)``.

    A type is described by how much more often than by chance each other type
    stands near it. Random signs, fixed by a hash, project these descriptions
    onto ``size`` numbers and nearly keep their distances. The result doesn't depend on
    partitions or cluster size. A type that never has a neighbour gets zeros.
    """
    counts = neighbour_counts(seq, window)
    totals = counts.groupBy("token").agg(F.sum("n").alias("total"))
    every = totals.agg(F.sum("total").alias("every"))
    # The only row of all events' total.
    lift = (counts.join(totals, "token").join(totals.select(F.col("token").alias("context"), F.col("total").alias("other")), "context")
            .join(F.broadcast(every), F.lit(True))
            .select("token", "context", F.log1p(F.col("n") * F.col("every") / F.col("total") / F.col("other")).alias("lift")))
    sign = F.when(F.xxhash64("context", "at") % 2 == 0, 1.0).otherwise(-1.0)
    parts = lift.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))).groupBy("token", "at").agg(
        (F.sum(sign * F.col("lift")) / size ** 0.5).alias("part"))
    vectors = parts.groupBy("token").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    present = seq.select(F.col(TYPE).cast("string").alias("token")).where("token is not null").distinct()
    return present.join(vectors, "token", "left").select(
        "token", F.coalesce(F.col("parts.part"), F.array_repeat(F.lit(0.0), size)).alias("vector"))


def action_embeddings(spark, root, size: int = 300):
    """A vector per event type: types that occur in similar surroundings get similar vectors."""
    return learn_type_vectors(travel.seq(spark, root), size=size)


def pool_sequences(padded: DataFrame, vectors: DataFrame, key: str = USER) -> DataFrame:
    """Element-wise mean and max of the token vectors of each row's non-padding tokens.

    ``padded`` has one row per key. Only the vector table, with one row per token, travels to the
    tasks: a row's vectors are looked up and reduced on the spot, never shuffled. Rows
    without a known token are left out.
    """
    known = vectors.select("token", "vector").collect()
    at = {r["token"]: i for i, r in enumerate(known)}
    shared = padded.sparkSession.sparkContext.broadcast((at, np.array([r["vector"] for r in known], dtype=float)))

    def pooled(frames):
        places, table = shared.value
        for frame in frames:
            ids, means, tops = [], [], []
            for own, seq in zip(frame["key"], frame["seq"]):
                found = [places[t] for t in seq if t in places]
                if found:
                    rows = table[found]
                    ids.append(own)
                    means.append(rows.sum(axis=0) / len(rows))
                    tops.append(rows.max(axis=0))
            yield pd.DataFrame({"key": ids, "mean_vec": means, "max_vec": tops}, dtype=object)

    tokens = F.transform(F.filter("seq", lambda t: t != 0), lambda t: t.cast("string"))
    # As text, long keys survive beside missing ones.
    rows = padded.select(F.col(key).cast("string").alias("key"), tokens.alias("seq")).where("seq is not null")
    return rows.mapInPandas(pooled, "key string, mean_vec array<double>, max_vec array<double>").select(
        F.col("key").cast(padded.schema[key].dataType).alias(key), "mean_vec", "max_vec")


def pooled_sequence_embeddings(spark, root, size: int = 300):
    """Per user, mean and max pooling of the learned event-type vectors over the last 50 events."""
    seq = store.stored(travel.seq(spark, root).select(USER, TYPE, "pos", "n"), "event_sequence")
    vectors = learn_type_vectors(seq, size=size)
    return pool_sequences(events.padded_sequences(seq, 50), vectors)
