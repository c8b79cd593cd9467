"""Queries over code-hosting activity events (``activity_json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from batchlens.operators import activity
from batchlens.plans.common import ingest_checked
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_and_read, write_text_lines


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.parse_events(read_lines(spark, table_path(tables_dir, "activity_json")))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.valid_events(_events(spark, tables_dir))


def ingest_activity_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed nested events; lines that are not one JSON object go to the quarantine."""
    return ingest_checked(spark, _events(spark, tables_dir), activity.EVENT_COLUMNS, "activity")


def infer_activity_schema(spark: SparkSession, tables_dir: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The schema Spark infers from the event lines, one row per leaf field.

    The lines are written as a JSON-lines folder and read back with schema
    inference, a distributed pass on the executors over every line (or the
    ``sampling_ratio`` share of them).
    """
    out = new_output_dir(spark, "activity-json")
    write_text_lines(read_lines(spark, table_path(tables_dir, "activity_json")), "line", out)
    schema = spark.read.option("samplingRatio", str(sampling_ratio)).json(out).schema
    fields = T.StructType([T.StructField("field", T.StringType()), T.StructField("data_type", T.StringType()),
                           T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(activity.inferred_fields(schema), fields)


def actor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actor attribute fields of every event."""
    return activity.actor_profiles(events(spark, tables_dir))


def actor_blogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity job: actor name and blog per event, written as text part files."""
    blogs = write_and_read(activity.actor_blogs(events(spark, tables_dir)), new_output_dir(spark, "actor-blogs-table"))
    write_text_lines(activity.blog_lines(blogs), "value", new_output_dir(spark, "actor-blogs"))
    return blogs


def repo_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository organization of every event that has one."""
    return activity.repo_organizations(events(spark, tables_dir))


def name_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor display names with handles, written to a new folder."""
    return write_and_read(activity.name_handles(events(spark, tables_dir)), new_output_dir(spark, "name-handles"))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five events by numeric id."""
    return activity.head_rows(events(spark, tables_dir))


def actor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the actors first seen on each day, how many have events on each later day."""
    return activity.actor_retention(events(spark, tables_dir))
