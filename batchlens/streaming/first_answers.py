"""Waiting times of forum questions, kept current while dump rows keep arriving.

A question and its answers may arrive in any order and any time apart, and a
post may be replaced by a later row with its id, which can even belong to
another question. The stream therefore keeps the current row of every post, on
executor disk, and waiting times are read from these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import forum
from batchlens.streaming.common import line_stream, use_disk_state
from batchlens.streaming.totals import SNAPSHOT_EVERY, latest_totals, totals_writer

KEY = ["id"]
FACTS = ["post_type_id", "parent_id", "creation_date"]


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what has arrived and stops."""
    use_disk_state(spark)
    lines = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    posts = forum.valid_rows(forum.parse_dump(lines, forum.POSTS, {"ParentId": "parent_id"}), forum.POSTS, "parent_id")
    writer = (forum.last_of_id(posts, *FACTS).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(totals_writer(out_dir, KEY, snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_waits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The time from each question to its first answer, as far as rows have arrived."""
    return forum.first_answers(latest_totals(spark, out_dir, KEY))
