"""Generic table operations used across the jobs.

Callers pass ``Column`` expressions where a job would otherwise pass a
closure: a predicate, a sort key, or an array to explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.numbering import number_rows


def count_each(df: DataFrame, *cols: str | Column, name: str = "count") -> DataFrame:
    """Occurrences of each distinct value (combination) of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows satisfying ``predicate``."""
    return df.agg(F.count_if(predicate).alias(name))


def sort_desc(df: DataFrame, key: Column | str, *tie_breakers: Column | str) -> DataFrame:
    """Rows sorted by ``key`` descending, ties broken by ``tie_breakers`` ascending."""
    k = F.col(key) if isinstance(key, str) else key
    return df.orderBy(k.desc(), *tie_breakers)


def ranked_desc(df: DataFrame, key: str, tie_breakers: list[str], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based rank by ``key`` descending then ``tie_breakers``, computed in parallel."""
    return number_rows(df, [F.col(key).desc(), *[F.col(c).asc() for c in tie_breakers]], name, start=1)


def explode_with_parent(df: DataFrame, items: Column, name: str = "item") -> DataFrame:
    """Each generated item beside all columns of its source row; an empty or null array emits nothing."""
    return df.select(F.explode(items).alias(name), "*")


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def head_rows(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-partition top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


def query_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)


def merge_latest(table: DataFrame, updates: DataFrame, key: list[str], values: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``updates`` into a table keyed by ``key``: the latest row of each key wins.

    ``table`` holds ``key + values``; ``updates`` holds ``key + values`` and
    the ``order`` columns. Among a key's updates the greatest ``order`` wins,
    and any update replaces the row already in the table. The merge is one
    ``max_by`` aggregation, so a key with many updates combines map-side.
    """
    rank = F.struct(F.col("_src"), *[F.col(c) for c in order])
    old = table.select(*key, *values, F.lit(0).alias("_src"), *[F.lit(None).alias(c) for c in order])
    new = updates.select(*key, *values, F.lit(1).alias("_src"), *order)
    latest = F.max_by(F.struct(*values), rank)
    return (old.unionByName(new, allowMissingColumns=False)
            .groupBy(*key).agg(latest.alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]))
