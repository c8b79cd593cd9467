"""Attaching groups to rows, also when one group holds half of them."""

from statistics import median

from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups


def rows_and_groups(spark, count):
    """Half of the rows are in group 0, the rest in groups of ten; the last group is unknown."""
    rows = spark.range(count).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.floor(F.col("id") / 20) + 1).alias("group"))
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("last"))
    return rows, sizes.where("last < " + str(count - 1))


def test_a_large_group_is_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows, _ = rows_and_groups(spark, 100_000)
        groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).checkpoint()
        joined = join_groups(rows, groups, ["group"], "size")
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == 100_000
    assert max(tasks) < 3 * median(tasks)


def test_every_row_gets_its_group(spark):
    rows, groups = rows_and_groups(spark, 1_000)
    known = {r.group: (r.size, r.last) for r in groups.collect()}
    found = join_groups(rows, groups, ["group"], "size").collect()
    assert len(found) == 1_000
    assert all((r.size, r.last) == known.get(r.group, (None, None)) for r in found)
    assert any(r.size is None for r in found)
