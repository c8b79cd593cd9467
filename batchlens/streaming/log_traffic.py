"""Log traffic totals kept current while access-log files keep arriving.

Copies of a line are removed with a streaming dedupe on ``(file_name,
line_pos)``, so a file delivered again, even much later, adds nothing. The
totals per (ip, user, request) are a streaming aggregation in update mode:
each micro-batch emits only the keys it changed, with their new totals, and
:func:`current_totals` reads the latest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import weblogs
from batchlens.sources.lines import LINE_KEY
from batchlens.streaming.common import line_stream, use_disk_state
from batchlens.streaming.totals import SNAPSHOT_EVERY, latest_totals, totals_writer

KEY = ["ip", "user", "request"]


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True, redelivery_horizon: str | None = None,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what has arrived and stops.

    By default every line key ever seen stays in the dedupe state, so a file
    delivered again at any later time adds nothing. ``redelivery_horizon``
    (for example ``"2 days"``) bounds that state instead: copies are
    remembered for that long after their first arrival, and a copy arriving
    later would be counted again.
    """
    use_disk_state(spark)
    lines = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    keyed = weblogs.traffic_key(weblogs.parse_access_log(lines))
    if redelivery_horizon:
        keyed = (keyed.withColumn("_arrived", F.current_timestamp())
                 .withWatermark("_arrived", redelivery_horizon)
                 .dropDuplicatesWithinWatermark(LINE_KEY)
                 .drop("_arrived"))
    else:
        keyed = keyed.dropDuplicates(LINE_KEY)
    totals = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(totals_writer(out_dir, KEY, snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals of every key."""
    return latest_totals(spark, out_dir, KEY)
