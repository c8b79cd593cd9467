"""Hourly counts of activity events by type, kept current while event files keep arriving.

An event counts in the hour it was created, whenever its file arrives, and an
event delivered again counts once. Both hold for ever, so the job remembers
every event id, on executor disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import activity
from batchlens.streaming.common import line_stream, use_disk_state
from batchlens.streaming.totals import SNAPSHOT_EVERY, latest_totals, totals_writer

KEY = ["hour", "event_type"]
_HOUR = 3600


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what has arrived and stops."""
    use_disk_state(spark)
    events = activity.valid_events(activity.parse_events(line_stream(spark, source_dir, file_glob, max_files_per_trigger)))
    created = F.unix_seconds("created_at")
    counts = (events.where("event_id IS NOT NULL AND created_at IS NOT NULL")
              .select(F.timestamp_seconds(created - F.pmod(created, F.lit(_HOUR))).alias("hour"), "event_type", "event_id")
              .dropDuplicates(["hour", "event_type", "event_id"])
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("events")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(totals_writer(out_dir, KEY, snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every hour and event type."""
    return latest_totals(spark, out_dir, KEY)
