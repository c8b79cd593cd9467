"""Running sums over a sorted order, computed by all executors together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import shared_dir


def sum_before(df: DataFrame, value: str, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that sort earlier.

    Rows are range-partitioned by group and order, so a large group spans many
    partitions. Each partition is summed on its own; the sums of a group's
    earlier partitions, at most one row for each, give where it starts. The
    partitioning is checkpointed, because sampling it anew after the loss of an
    executor could move its borders. ``group`` and ``order`` must not be null.
    """
    shared_dir(df.sparkSession)
    dealt = (df.repartitionByRange(*group, *order)
             .withColumn("_part", F.spark_partition_id())
             .checkpoint())
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
              .select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(starts, [*group, "_part"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_start"))
