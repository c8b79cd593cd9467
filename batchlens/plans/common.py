"""Helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import new_output_dir
from batchlens.sources.sinks import read_valid, write_checked


def ingest_checked(spark: SparkSession, parsed: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Write typed rows and their quarantine to a new folder; return the typed rows read back."""
    out = new_output_dir(spark, name)
    schema = write_checked(parsed, out, columns)
    return read_valid(spark, out, columns, schema)
