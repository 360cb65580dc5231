"""Incremental ingest of arriving app event files with Structured Streaming.

New Parquet files in a landing folder are read under the declared event
schema, checked with the same rules as the batch ingest, and appended per
micro-batch: valid events to a month-partitioned table, invalid ones with
their reason to a quarantine table. The streaming checkpoint records which
files were processed, so a restart after a failure neither skips nor repeats
a file. Ranks within a user need the whole history and stay with the batch
ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.sources.ingest import EVENT_SCHEMA, reason


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = reason(batch)
        good = checked.filter(F.col("reason").isNull()).drop("reason").withColumns({
            "ts": F.timestamp_seconds("action_time"),
            "month": F.date_format(F.timestamp_seconds("action_time"), "yyyy-MM"),
            "batch_id": F.lit(batch_id).cast("long")})
        good.write.mode("append").partitionBy("month").parquet(f"{out_dir}/events")
        checked.filter(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(f"{out_dir}/quarantine")
    return write


def start_event_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = False, max_files_per_trigger: int = 100) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes the files present and stops."""
    stream = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
