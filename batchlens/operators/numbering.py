"""Dense positions and ranks over a total order, without a one-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
:func:`number_rows` instead range-partitions and sorts the rows (a parallel
sort), tags each row with its partition and its index inside the partition
(``monotonically_increasing_id``), and freezes that result with a reliable
checkpoint into the shared folder so that recomputation after an executor loss
cannot reshuffle it. The per-partition row counts form a table with one row
per partition; their running sum is each partition's first position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column | str], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: consecutive positions ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (no two rows equal in every sort key) for
    the numbering to be reproducible.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_seq"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of ``tagged``: its size is bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    index = F.col("_seq") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_first") + index + F.lit(start)).cast("bigint"))
            .drop("_part", "_seq", "_first"))


def rank_bounded(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """1-based ``row_number`` in ``order`` for a result with few rows.

    For rankings whose row count is bounded by a validated key domain (for
    example user ids 1..6040); the single-task window then stays small.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
