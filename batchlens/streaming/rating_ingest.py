"""Continuous rating ingestion with validation, quarantine and restart.

Every micro-batch is validated like the batch ingestion and written in one
pass, valid rows and quarantined lines side by side
(``<out>/batch_id=<n>/outcome=valid|rejected``). A replayed batch replaces its
own folder, so each input row lands at most once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import ratings
from batchlens.sources.sinks import OUTCOME_COL, REJECTED, VALID
from batchlens.streaming.common import batch_writer, line_stream


# Declared, as a table without rows has no files to infer it from.
TABLE_SCHEMA = ("file_name string, line_pos bigint, user_id int, movie_id int, rating int, rated_at bigint, "
                f"line string, reason string, batch_id bigint, {OUTCOME_COL} string")


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what has arrived and stops."""
    parsed = ratings.parse_ratings(line_stream(spark, source_dir, file_glob, max_files_per_trigger))
    ok = F.col("reason").isNull()
    rows = parsed.select(
        "file_name", "line_pos",
        *[F.when(ok, F.col(c)).alias(c) for c in ["user_id", "movie_id", "rating", "rated_at"]],
        F.when(~ok, F.col("line")).alias("line"), "reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias(OUTCOME_COL))
    writer = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(out_dir, [OUTCOME_COL])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def valid_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(TABLE_SCHEMA).parquet(out_dir).where(F.col(OUTCOME_COL) == VALID)
            .select(*ratings.RATING_COLUMNS))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(TABLE_SCHEMA).parquet(out_dir).where(F.col(OUTCOME_COL) == REJECTED)
            .select("file_name", "line_pos", "line", "reason"))
