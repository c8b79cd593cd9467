"""Frequent paths: what many visitors view one after another.

A path can only be frequent if it is without its last step and without its first
one. So frequent paths grow by one step at a time: where a path starts and
another starts at the next place, both are joined to a longer one, which is
kept if enough visits hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import shared_dir


def _frequent(seen: DataFrame, key: list[str], least_visits: float) -> DataFrame:
    """Values of ``key`` that at least ``least_visits`` visits hold, with the number of these ``visits`` and a ``code`` for each."""
    return (seen.select("visit", *key).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("visits"))
            .where(F.col("visits") >= least_visits).withColumn("code", F.monotonically_increasing_id()).checkpoint())


def frequent_paths(views: DataFrame, least_visits: float) -> DataFrame:
    """``path`` (two or more pages in a row) and ``visits`` of all paths that at least ``least_visits`` visits hold.

    ``views`` has ``visit``, ``place`` and ``page``; the view after a place
    in the same visit has the next place.

    Frequent pages and paths are broadcast. If ``least_visits`` is a share of all
    visits, their number is at most the length of an average visit divided by that
    share, however many visits there are.
    """
    spark = views.sparkSession
    shared_dir(spark)
    pages = _frequent(views, ["page"], least_visits)
    starts = views.join(F.broadcast(pages), "page").select("visit", "place", "code")
    paths, found = pages.select("code", F.array("page").alias("path")), spark.createDataFrame([], "path array<string>, visits long")
    while True:
        onward = starts.select("visit", (F.col("place") - 1).alias("place"), F.col("code").alias("after"))
        longer = starts.join(onward, ["visit", "place"]).withColumnRenamed("code", "before").checkpoint()
        kept = _frequent(longer, ["before", "after"], least_visits)
        if kept.isEmpty():
            return found
        starts = longer.join(F.broadcast(kept), ["before", "after"]).select("visit", "place", "code")
        ends = paths.select(F.col("code").alias("after"), F.element_at("path", -1).alias("page"))
        paths = (kept.join(paths.withColumnRenamed("code", "before"), "before").join(ends, "after")
                 .select("code", F.array_append("path", F.col("page")).alias("path"), "visits").checkpoint())
        found = found.union(paths.select("path", "visits"))
        paths = paths.drop("visits")
