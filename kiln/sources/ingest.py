"""Validated ingest of the app event log.

Rows are read under a declared schema (nothing inferred), checked, and split
into a typed event table and a quarantine table that keeps each bad row with
its reason. The event table gets each row's rank within its user (skew-safe,
see :func:`kiln.operators.sequence.ordered`) and is written partitioned by
event month; writing replaces the previous output, so a re-run never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.sequence import ordered

#: Declared schema of a raw event file.
EVENT_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("action_time", T.LongType()),
])

#: Accepted event time range, epoch seconds UTC: [2000-01-01, 2030-01-01).
TIME_FROM, TIME_TO = 946_684_800, 1_893_456_000


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw events under :data:`EVENT_SCHEMA`."""
    return spark.read.schema(EVENT_SCHEMA).format(fmt).load(path)


def reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a row is invalid, or NULL for a valid row."""
    t = F.col("action_time")
    r = (F.when(F.col("userid").isNull(), F.lit("userid missing"))
         .when(F.col("action_type").isNull(), F.lit("action_type missing"))
         .when(t.isNull(), F.lit("action_time missing"))
         .when(~F.col("action_type").between(1, 9), F.lit("action_type out of range"))
         .when((t < TIME_FROM) | (t >= TIME_TO), F.lit("action_time out of range")))
    return df.withColumn("reason", r)


def typed_events(valid: DataFrame) -> DataFrame:
    """Valid events with ``ts`` (UTC timestamp) and ``pos`` (1-based rank within the user)."""
    seq = ordered(valid.select("userid", "action_type", "action_time"), keys=["userid"],
                  order=["action_time", "action_type"], spread="action_time")
    return seq.select("userid", "action_type", "action_time",
                      F.timestamp_seconds("action_time").alias("ts"), F.col("pos").cast("int").alias("pos"))


def ingest_events(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Validate ``source`` and write ``<out_dir>/events`` (partitioned by ``month``) and
    ``<out_dir>/quarantine``. Returns the two written tables read back."""
    checked = reason(read_events(spark, source, fmt))
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    events = typed_events(good).withColumn("month", F.date_format("ts", "yyyy-MM"))
    events.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/events")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return (spark.read.parquet(f"{out_dir}/events").drop("month"), spark.read.parquet(f"{out_dir}/quarantine"))
