"""Result writers.

Every writer refuses to overwrite: a job writes into a new folder and fails if
the folder already exists, so a rerun never mixes its output with an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOME_COL = "outcome"
VALID = "valid"
REJECTED = "rejected"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` into a new folder and return it as read from there, also if it has no rows."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row into part files of a new folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Read back lines written by :func:`write_text_lines` (split on ``\\n`` only)."""
    return spark.read.schema("value string").option("lineSep", "\n").text(path).withColumnRenamed("value", name)


def write_checked(parsed: DataFrame, path: str, valid_cols: list[str],
                  reason_col: str = "reason", line_col: str = "line") -> T.StructType:
    """Write parsed rows and their quarantine in one pass over the input.

    ``parsed`` holds every input line with its typed fields and a ``reason``
    that is null for valid lines. Rows land in ``path/outcome=valid`` with the
    typed columns, or in ``path/outcome=rejected`` with the raw line and the
    reason. One partitioned write avoids scanning or caching the input twice.
    Returns the schema of the folder, which a folder without rows does not tell.
    """
    valid = F.col(reason_col).isNull()
    out = parsed.select(
        *[F.when(valid, F.col(c)).alias(c) if c not in ("file_name", "line_pos") else F.col(c)
          for c in valid_cols if c not in (line_col, reason_col)],
        F.when(~valid, F.col(line_col)).alias(line_col),
        F.col(reason_col),
        F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias(OUTCOME_COL),
    )
    out.write.mode("errorifexists").partitionBy(OUTCOME_COL).parquet(path)
    return out.schema


def read_valid(spark: SparkSession, path: str, valid_cols: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The valid rows of a folder written by :func:`write_checked`, whose result is ``schema``.

    Without it, the schema is taken from the files, of which there must be one.
    """
    return (spark.read.load(path, format="parquet", schema=schema).where(F.col(OUTCOME_COL) == VALID).select(*valid_cols))


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of a folder written by :func:`write_checked`."""
    return (spark.read.parquet(path).where(F.col(OUTCOME_COL) == REJECTED)
            .select("file_name", "line_pos", "line", "reason"))
