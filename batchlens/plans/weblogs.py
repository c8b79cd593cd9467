"""Queries over web access logs (``access_log``), where whole files may arrive twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import weblogs
from batchlens.operators.paths import frequent_paths
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import distinct_lines, read_lines
from batchlens.sources.sinks import read_text_lines, write_text_lines

PATH_SHARE = 0.001


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines, copies included; each query removes copies where it is cheapest."""
    return read_lines(spark, table_path(tables_dir, "access_log"))


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log lines, one per distinct line; unmatched lines also go to the quarantine."""
    parsed = weblogs.parse_access_log(distinct_lines(access_lines(spark, tables_dir)))
    checked = parsed.withColumn("reason", F.when(~F.col("matched"), F.lit("no_match")))
    return _ingest_keep_all(spark, checked)


def _ingest_keep_all(spark: SparkSession, checked: DataFrame) -> DataFrame:
    out = new_output_dir(spark, "access-log")
    # Every line is part of the typed table (unmatched ones flagged); the
    # quarantine folder holds the text of the unmatched lines.
    rows = checked.select(*weblogs.ACCESS_LOG_COLUMNS, F.when(~F.col("matched"), F.col("line")).alias("line"),
                    F.when(F.col("matched"), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
                    "reason")
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*weblogs.ACCESS_LOG_COLUMNS)


def log_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per client IP, user and request."""
    return weblogs.log_traffic(weblogs.traffic_key(weblogs.parse_access_log(access_lines(spark, tables_dir))))


def log_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic totals as report lines, written as text part files to a new folder."""
    out = new_output_dir(spark, "log-report")
    write_text_lines(weblogs.report_lines(log_traffic(spark, tables_dir)), "report", out)
    return read_text_lines(spark, out, "report")


def error_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matched lines with status 400 or above."""
    return weblogs.error_request_count(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client IPs per UTC day."""
    return weblogs.approx_distinct_clients(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits, apart by more than 30 minutes, with their length, requests and bytes."""
    return weblogs.client_sessions(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def errors_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with status 400 or above, beside the same client's last request before it that worked."""
    return weblogs.errors_in_context(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme response sizes per hour, per day and per client."""
    return weblogs.traffic_quantiles(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def traffic_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a client sent far more requests than in the day before."""
    return weblogs.traffic_bursts(weblogs.parse_access_log(access_lines(spark, tables_dir)))


def request_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-path job: sequences of pages that at least one visit in a thousand requests one after another."""
    views, visits = weblogs.page_views(weblogs.parse_access_log(access_lines(spark, tables_dir)))
    return frequent_paths(views, PATH_SHARE * visits)
