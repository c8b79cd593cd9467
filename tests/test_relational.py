"""Generic table helpers and the parallel numbering."""

from pyspark.sql import functions as F

from batchlens.operators import relational
from batchlens.operators.numbering import number_rows, rank_bounded


def test_counting_sorting_and_exploding(spark):
    df = spark.createDataFrame([("a", 3, [1, 2]), ("b", 1, []), ("a", 2, None), ("c", 3, [5])],
                               "k string, v int, xs array<int>")
    assert sorted(tuple(r) for r in relational.count_each(df, "k").collect()) == [("a", 2), ("b", 1), ("c", 1)]
    assert relational.count_where(df, F.col("v") >= 2).first()[0] == 3
    assert [r.k for r in relational.sort_desc(df, "v", "k").collect()] == ["a", "c", "a", "b"]
    ranked = relational.ranked_desc(df, "v", ["k"])
    assert [(r.k, r.v, r.rank) for r in ranked.orderBy("rank").collect()] == \
        [("a", 3, 1), ("c", 3, 2), ("a", 2, 3), ("b", 1, 4)]
    exploded = relational.explode_with_parent(df, F.col("xs"))
    assert sorted((r.item, r.k) for r in exploded.collect()) == [(1, "a"), (2, "a"), (5, "c")]
    assert relational.distinct_rows(df.select("k")).count() == 3
    assert [r.k for r in relational.head_rows(df, 2, F.col("v").desc(), "k").collect()] == ["a", "c"]
    out = relational.query_view(spark, df, "helper_view", "SELECT k FROM helper_view WHERE v = 1")
    assert [r.k for r in out.collect()] == ["b"]


def test_numbering_empty_and_bounded_ranks(spark):
    empty = spark.createDataFrame([], "a string, b bigint")
    assert number_rows(empty, ["a", "b"], "n").count() == 0
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "g int, v int")
    ranks = [r.r for r in rank_bounded(df, [F.col("v").desc()], "r").orderBy("r").collect()]
    assert ranks == list(range(1, 11))


def test_merge_latest_prefers_updates(spark):
    table = spark.createDataFrame([(1, "old", 5), (2, "keep", 1)], "id int, name string, n int")
    updates = spark.createDataFrame([(1, "new", 1, "f", 2), (1, "newer", 1, "f", 9), (3, "added", 7, "a", 0)],
                                    "id int, name string, n int, file string, pos int")
    merged = relational.merge_latest(table, updates, ["id"], ["name", "n"], ["file", "pos"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "newer", 1), (2, "keep", 1), (3, "added", 7)]
