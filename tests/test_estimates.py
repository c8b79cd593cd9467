"""Sketch-based estimates stay within 5% of the exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from batchlens.plans import corpus, weblogs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_within_five_percent(spark, test_data_dir, scale):
    d = os.path.join(test_data_dir, scale)
    vocab = corpus.vocabulary_size(spark, d).first().vocabulary
    est = corpus.approx_vocabulary_size(spark, d).first().vocabulary_estimate
    assert abs(est - vocab) <= 0.05 * vocab
    pairs = corpus.bigram_distinct(spark, d).first().distinct_pairs
    est = corpus.approx_distinct_bigrams(spark, d).first().distinct_pairs_estimate
    assert abs(est - pairs) <= 0.05 * pairs


def test_distinct_clients_per_day(spark, test_data_dir):
    from batchlens.operators import weblogs as ops
    d = os.path.join(test_data_dir, "sf0.01")
    parsed = ops.parse_access_log(weblogs.access_lines(spark, d))
    timed = parsed.where(F.col("matched") & F.col("event_time").isNotNull())
    exact = {r.day: r.n for r in timed.select(
        F.to_date(F.col("event_time")).alias("day"), "ip").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    est = {r.day: r.clients_estimate for r in weblogs.approx_distinct_clients(spark, d).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_inferred_schema_has_the_nested_actor_fields(spark, test_data_dir):
    from batchlens.plans import activity
    fields = {r.field: r.data_type for r in activity.infer_activity_schema(
        spark, os.path.join(test_data_dir, "sf0.01")).collect()}
    for f in ["id", "type", "created_at", "actor_attributes.login", "actor_attributes.name"]:
        assert f in fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_of_sizes_have_the_right_rank(spark, test_data_dir, scale):
    d = os.path.join(test_data_dir, scale)
    lines = weblogs.ingest_access_log(spark, d).where("matched AND event_time IS NOT NULL AND bytes IS NOT NULL").toPandas()
    grains = {"hour": lines["event_time"].dt.floor("h"), "day": lines["event_time"].dt.floor("D"), "client": lines["ip"]}
    sizes = {(grain, key): group.to_numpy() for grain, keys in grains.items() for key, group in lines["bytes"].groupby(keys)}
    found = weblogs.traffic_quantiles(spark, d).toPandas()
    assert len(found) == len(sizes)
    for r in found.itertuples():
        group = sizes.pop((r.grain, r.ip if r.grain == "client" else r.starts_at))
        assert r.requests == len(group) and r.p50 <= r.p90 <= r.p99
        for q, size in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (group < size).mean() <= q + 0.005 and (group <= size).mean() >= q - 0.005
