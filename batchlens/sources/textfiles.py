"""Folders of raw text files, plain or gzip-compressed, as a line table.

Spark splits a plain text file into blocks that different tasks read; a gzip
file is one block. A line belongs to the block it starts in, and blocks of a
file are ordered by their start offset. The position of a line inside its file
is therefore its position inside its block plus the number of lines in the
file's earlier blocks. Where blocks begin depends on the executors at hand, so
the folder is read once and stored with its blocks; counting them and placing
the lines both use what was stored.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.session import new_output_dir
from batchlens.sources.sinks import write_and_read

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` into ``(file_name, line_pos, line)``.

    The lines are stored in a new folder under the shared folder first.
    ``file_name`` is the path relative to ``folder`` with a ``.gz`` suffix
    removed; lines are split on ``\\n`` only, so a trailing ``\\r`` stays.
    """
    raw = (spark.read.schema(TEXT_SCHEMA)
           .option("lineSep", "\n")
           .option("recursiveFileLookup", "true")
           .text(folder)
           .select(F.col("value").alias("line"),
                   _decoded(F.col("_metadata.file_path")).alias("path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("read_seq")))
    anchor = _path_part(folder) + "/"
    start = F.instr(F.col("path"), F.lit(anchor)) + F.lit(len(anchor))
    rel = F.regexp_replace(F.col("path").substr(start, F.lit(1 << 30)), r"\.gz$", "")
    raw = write_and_read(raw.withColumn("file_name", rel), new_output_dir(spark, "text-blocks"))

    # Rows of one block are read by one task in file order, so their read
    # sequence numbers are consecutive: the first number of a block and the
    # line counts of earlier blocks place every line without a shuffle of lines.
    blocks = raw.groupBy("path", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("read_seq").alias("first_seq"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "block_start", "first_seq",
        F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)).alias("block_offset"))

    return (raw.join(offsets, ["path", "block_start"])
            .select("file_name",
                    (F.col("block_offset") + F.col("read_seq") - F.col("first_seq")).cast("bigint").alias("line_pos"),
                    "line"))


def _decoded(path: Column) -> Column:
    """A file path as it was written; Spark gives it with spaces and other characters as %xx, but + as itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _path_part(folder: str) -> str:
    """The folder without URI scheme or trailing slash, as it appears in file paths."""
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", folder)
    if not path.startswith("/"):
        path = os.path.abspath(path)
    return path.rstrip("/")


def ingest_text_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read a text folder with :func:`read_text_files` and write it as a Parquet line table.

    The table goes to a new folder (the write fails if it exists) and is
    returned as read back from there.
    """
    read_text_files(spark, folder).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
