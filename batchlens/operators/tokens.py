"""Corpus lines, line numbers and tokens.

A corpus line is one document. Tokens are the pieces between single spaces
(U+0020) with empty pieces dropped; case, punctuation, tabs and ``\\r`` stay
part of a token, and tokens compare by exact code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.relational import count_each, ranked_desc


_BLOCK_BITS = 16  # lines of a file are numbered in blocks of 65,536 positions


def token_array(line: Column) -> Column:
    """The kept tokens of a line, in order."""
    return F.array_remove(F.split(line, " ", -1), "")


def line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: 0..N-1 by (file_name, line_pos), in code-point order, for distinct lines.

    Lines are counted per block of a file, from their keys alone. The counts
    tell where each block starts, and lines are ranked inside their block. No
    task ever holds more than one block, and nothing is sorted as a whole.
    """
    block = F.shiftright("line_pos", _BLOCK_BITS).alias("_block")
    blocks = lines.groupBy("file_name", block).agg(F.count(F.lit(1)).alias("_lines"))
    # One row per file, whose running sum is taken in one task.
    files = blocks.groupBy("file_name").agg(F.sum("_lines").alias("_lines"))
    earlier_files = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier_files), F.lit(0))
    inside = F.coalesce(F.sum("_lines").over(earlier_blocks), F.lit(0))
    starts = (blocks.select("file_name", "_block", inside.alias("_inside"))
              .join(files.select("file_name", before.alias("_before")), "file_name")
              .select("file_name", "_block", (F.col("_before") + F.col("_inside")).alias("_first")))
    place = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_pos"))
    return (lines.select("*", block).join(starts, ["file_name", "_block"])
            .withColumn("line_no", F.col("_first") + place - 1).select(*lines.columns, "line_no"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their number: file_name, line_pos, line_no, line."""
    return line_numbers(lines).select("file_name", "line_pos", "line_no", "line")


def corpus_tokens(numbered: DataFrame) -> DataFrame:
    """One row per token occurrence: line_no, token_pos (0-based among kept tokens), token."""
    return numbered.select(
        "line_no",
        F.posexplode(token_array(F.col("line"))).alias("token_pos", "token"),
    ).select("line_no", F.col("token_pos").cast("int"), "token")


def tokens(lines: DataFrame) -> DataFrame:
    """Token occurrences without line numbers (``token``), for counting."""
    return lines.select(F.explode(token_array(F.col("line"))).alias("token"))


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token: token, n."""
    return count_each(tokens(lines), "token", name="n")


def token_ranking(lines: DataFrame) -> DataFrame:
    """Every distinct token with its count and 1-based rank (n desc, token asc)."""
    return ranked_desc(token_counts(lines), "n", ["token"]).select("token", "n", "rank")


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row: vocabulary = number of distinct tokens."""
    return token_counts(lines).agg(F.count(F.lit(1)).alias("vocabulary"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct-token count.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside a 5% error bound while the sketch stays a few KB.
    """
    return tokens(lines).agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("vocabulary_estimate"))
