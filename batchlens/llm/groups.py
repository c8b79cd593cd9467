"""Attach what is known of a group to each of its rows, however large the group is.

A shuffle join sends all rows of a key to one task, and adaptive execution
cannot split a side that an aggregation has just produced. The groups that hold
more than one part in ``SHARES`` of all rows are therefore joined by broadcast:
there are fewer than ``SHARES`` of them at any scale. The rest go through a
shuffle join in which rows already served are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 5_000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """Left-join ``groups`` (one row per value of ``on``) to ``rows``; ``size`` is the rows of each group.

    The columns ``on`` must not be null. ``groups`` is read three times, so
    callers hand over a checkpointed or cheap table. Rows without a group get
    nulls, and columns of ``groups`` beside ``on`` must be new to ``rows``.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > F.lit(total / SHARES)
    values = [c for c in groups.columns if c not in on]
    heavy = groups.where(large).select(*on, F.struct(*values).alias("_heavy"))
    # Always 0, but not a constant: the planner would drop a constant from the join's keys, and with it the spreading.
    zero = F.pmod(F.xxhash64(*on), F.lit(1)).cast("int")
    light = groups.where(~large).select(*on, F.struct(*values).alias("_light"), zero.alias("_lane"))
    served = F.col("_heavy").isNotNull()
    lane = F.when(served, F.lit(1) + F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)).cast("int")).otherwise(0)
    joined = (rows.join(F.broadcast(heavy), on, "left")
              .withColumn("_lane", lane)
              .join(light, [*on, "_lane"], "left"))
    group = F.coalesce("_heavy", "_light")
    return joined.select(*rows.columns, *[group[c].alias(c) for c in values])
