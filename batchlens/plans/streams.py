"""The streaming jobs, run over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import new_output_dir, table_path
from batchlens.sources.sinks import write_and_read
from batchlens.streaming import client_sessions, event_counts, first_answers, log_traffic, rating_ingest


def _files_of(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder to watch for a table and the pattern of its files, be it one file or a folder of parts."""
    path = table_path(tables_dir, name)
    if all(file.endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles()):
        return tables_dir, f"{name}.parquet"
    return path, "*.parquet"


def streaming_log_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming traffic job over the access log as it stands and return the current totals.

    The job is started twice on the same checkpoint: the second run resumes
    from the recorded progress and finds nothing new, so totals stay unchanged.
    """
    out = new_output_dir(spark, "stream-traffic")
    folder, files = _files_of(spark, tables_dir, "access_log")
    for _ in range(2):
        log_traffic.start(spark, folder, f"{out}/totals", f"{out}/checkpoint", file_glob=files).awaitTermination()
    return log_traffic.current_totals(spark, f"{out}/totals")


def streaming_client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream of visits over the access log as it stands, resume once, and return each client's visits."""
    out = new_output_dir(spark, "stream-sessions")
    folder, files = _files_of(spark, tables_dir, "access_log")
    for _ in range(2):
        client_sessions.start(spark, folder, f"{out}/slots", f"{out}/checkpoint", file_glob=files).awaitTermination()
    return client_sessions.current_sessions(spark, f"{out}/slots")


def streaming_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming rating ingestion over the rating lines as they stand; return the valid rows."""
    out = new_output_dir(spark, "stream-ratings")
    folder, files = _files_of(spark, tables_dir, "rating_lines")
    for _ in range(2):
        rating_ingest.start(spark, folder, f"{out}/table", f"{out}/checkpoint", file_glob=files).awaitTermination()
    return rating_ingest.valid_ratings(spark, f"{out}/table")


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming event counts over the activity events as they stand, resume once, and return the counts."""
    out = new_output_dir(spark, "stream-events")
    folder, files = _files_of(spark, tables_dir, "activity_json")
    for _ in range(2):
        event_counts.start(spark, folder, f"{out}/counts", f"{out}/checkpoint", file_glob=files).awaitTermination()
    return event_counts.current_counts(spark, f"{out}/counts")


def streaming_first_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream of forum posts over the dump as it stands, resume once, and write how long questions waited for an answer."""
    out = new_output_dir(spark, "stream-answers")
    folder, files = _files_of(spark, tables_dir, "forum_dump")
    for _ in range(2):
        first_answers.start(spark, folder, f"{out}/posts", f"{out}/checkpoint", file_glob=files).awaitTermination()
    return write_and_read(first_answers.current_waits(spark, f"{out}/posts"), f"{out}/waits")
