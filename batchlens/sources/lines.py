"""Line tables: one row per physical line of a delivered file.

Every raw input is stored as ``(file_name STRING, line_pos BIGINT, line STRING)``;
``line_pos`` is the 0-based line number inside ``file_name``. Some feeds deliver
whole files twice, so two rows with the same ``(file_name, line_pos)`` are one
line; ``read_lines(..., dedupe=True)`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_pos", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LINE_KEY = ["file_name", "line_pos"]


def read_lines(spark: SparkSession, path: str, dedupe: bool = False) -> DataFrame:
    """Read a Parquet line table with its declared schema.

    ``dedupe`` drops repeated deliveries of the same line. It costs one shuffle
    on the whole row with map-side pre-aggregation, so tables that never
    repeat a row skip it.
    """
    df = spark.read.schema(LINE_SCHEMA).parquet(path)
    if dedupe:
        df = distinct_lines(df)
    return df


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file_name, line_pos)``.

    Copies of a line are identical rows, so removing duplicate rows is the
    same as keeping one row per key; as a plain distinct it is a hash
    aggregation on the row, where ``dropDuplicates`` would sort.
    """
    return df.distinct()


def lines_from_rows(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    """A small line table built in memory, for examples and tests."""
    return spark.createDataFrame(rows, LINE_SCHEMA)
