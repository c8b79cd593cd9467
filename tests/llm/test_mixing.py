"""Mixing sources to weights, on small made-up sources."""

import random

import pytest
from pyspark.sql import functions as F

from batchlens.llm.mixing import first_words, mix_sources, repeat_documents
from batchlens.llm.prefix_sums import sum_before
from batchlens.llm.text import word_count

SCHEMA = "doc_id long, text string, source string"


def shares(sizes, weights, budget, most):
    """Share a budget by weight, again and again, until no source is above its limit."""
    targets, free = {}, dict(weights)
    while free:
        left = budget - sum(targets.values())
        above = [s for s in free if left * free[s] / sum(free.values()) > most * sizes[s]]
        if not above:
            return targets | {s: left * w / sum(free.values()) for s, w in free.items()}
        for s in above:
            targets[s] = most * sizes[s]
            free.pop(s)
    return targets


@pytest.fixture
def rows():
    rng = random.Random(1)
    counts = {"a": 10, "b": 150, "c": 40, None: 25}
    return [(i, " ".join(["word"] * rng.randrange(1, 60)), source)
            for i, source in enumerate(s for s, n in counts.items() for _ in range(n))] + [(9000, None, "a"), (9001, "", "empty")]


WEIGHTS = {"a": 9, "b": 1, "c": 2, None: 1, "empty": 3}


def test_targets_and_totals(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    taken = mix_sources(docs, weights, word_count("text")).collect()
    assert len(taken) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, source in rows if source == s) for s in WEIGHTS}
    expected = shares(sizes, WEIGHTS, sum(sizes.values()), 3)
    for source, size in sizes.items():
        mine = [r for r in taken if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert mine[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in mine) - expected[source]) <= 0.5
    assert all(0 <= r.taken <= 3 * r.size for r in taken)
    again = mix_sources(docs.repartition(7), weights, word_count("text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))


def test_repeated_documents_hold_what_is_taken(spark, rows):
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn("size", F.lit("extra"))
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    mixed = repeat_documents(docs, weights, word_count("text"))
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(word_count("text")).alias("n")).collect()}
    taken = mix_sources(docs, weights, word_count("text")).groupBy("source").agg(F.sum("taken").alias("n"))
    for r in taken.collect():
        assert abs(words.get(r.source, 0) - r.n) <= 6
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6


@pytest.mark.parametrize("text, count, expected", [
    ("one  two\tthree", 2, "one  two\t"), (" one two", 1, " one "), ("one", 1, "one"), ("é\nü x", 2, "é\nü ")])
def test_first_words(spark, text, count, expected):
    row = spark.createDataFrame([(text, count)], "t string, n long").select(first_words(F.col("t"), F.col("n"))).first()
    assert row[0] == expected


def test_running_sums_cross_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xxxy"), i, rng.randrange(10)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    for r in sum_before(df, "v", ["g"], ["k"], "before").collect():
        assert r.before == sum(v for g, k, v in rows if g == r.g and k < r.k)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_sources(docs, weights, word_count("text")).count() == 0
    assert repeat_documents(docs, weights, word_count("text")).count() == 0
