"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups
from batchlens.session import shared_dir


def _nearest_to_least(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Reconnect each node's neighbours to the least node among it and them.

    With ``all_neighbours`` the larger neighbours move, otherwise the smaller
    ones and the node itself. Either keeps every component connected.
    """
    if all_neighbours:
        edges = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        at, other = "low", "high"
    else:
        at, other = "high", "low"
    least = edges.groupBy(F.col(at).alias("node")).agg(F.min(other).alias("least"), F.count(F.lit(1)).alias("degree"))
    near = join_groups(edges.select(F.col(at).alias("node"), F.col(other).alias("near")), least, ["node"], "degree")
    target = F.least("node", "least")
    if all_neighbours:
        moved = near.where("near > node").select(target.alias("low"), F.col("near").alias("high"))
    else:
        moved = near.select(F.explode(F.array("near", "node")).alias("high"), target.alias("low"))
    return moved.where("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (``low`` < ``high``).

    Both kinds of reconnection alternate until nothing moves; then every
    component is a star around its least node. Each pass is checkpointed, and
    only a count and a checksum of the edges come to the driver.
    """
    shared_dir(edges.sparkSession)
    edges, before = edges.select("low", "high").distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == before:
            break
        before = now
        edges = _nearest_to_least(_nearest_to_least(edges, True).checkpoint(), False).checkpoint()
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
