"""Visits of web clients, kept current while access-log files keep arriving.

A late request can lengthen a visit, or join two into one, long after both
ended. The stream therefore keeps totals per client and slot of time instead of
visits, and a late request only changes its own slot. Visits are put together
from the slots when they are read. A line delivered again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import weblogs
from batchlens.sources.lines import LINE_KEY
from batchlens.streaming.common import line_stream, use_disk_state
from batchlens.streaming.totals import SNAPSHOT_EVERY, latest_totals, totals_writer

KEY = ["ip", "slot"]


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True, gap_seconds: int = 1800,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what has arrived and stops.

    A restart on the same checkpoint must keep ``gap_seconds``.
    """
    use_disk_state(spark)
    lines = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    requests = weblogs.timed(weblogs.parse_access_log(lines)).select(*LINE_KEY, "ip", "event_time", "bytes").dropDuplicates(LINE_KEY)
    writer = (weblogs.request_slots(requests, gap_seconds).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(totals_writer(out_dir, KEY, snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_sessions(spark: SparkSession, out_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """All visits as far as requests have arrived; ``gap_seconds`` as at the start of the job."""
    return weblogs.sessions_of_slots(latest_totals(spark, out_dir, KEY), gap_seconds)
