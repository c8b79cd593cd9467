"""Near duplicates against brute force over all pairs of small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.simhash import close_pairs, drop_near_duplicates, grids, near_duplicates, shared_bands, simhash


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def bits_apart(a, b):
    return ((a ^ b) & ((1 << 64) - 1)).bit_count()


def smallest_reachable(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def neighbours(seed, count):
    """Fingerprints around a few centres, so that many lie near the limit."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = set()
    for _ in range(count):
        value = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randrange(8)):
            value ^= 1 << bit
        values.add(signed(value))
    return sorted(values)


@pytest.mark.parametrize("max_bits, shared", [(0, 3), (1, 3), (4, 3), (4, 5)])
def test_close_pairs_are_complete_and_given_once(spark, max_bits, shared):
    values = neighbours(max_bits, 150)
    found = [(r.low, r.high) for r in close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits, shared).collect()]
    expected = {(a, b) for a in values for b in values if a < b and bits_apart(a, b) <= max_bits}
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_every_grid_spans_three_bands():
    masks = [mask & ((1 << 64) - 1) for mask, _ in grids(4)]
    assert len(set(masks)) == 35
    assert all(24 <= mask.bit_count() <= 30 for mask in masks)


def test_chance_meetings_stay_rare(spark):
    """Random fingerprints share the bits of a grid with few others, and grids span more bands when there are more."""
    meetings = []
    for size in (50_000, 200_000):
        prints = spark.range(size).select(F.xxhash64("id").alias("fingerprint"))
        shared = shared_bands(size, 4)
        keys = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(mask).bitwiseAND(F.col("fingerprint")).alias("bits")) for i, (mask, _) in enumerate(grids(4, shared))])
        cells = prints.select(F.explode(keys).alias("at")).groupBy("at").count()
        meetings.append(cells.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] / size)
    assert max(meetings) < 0.5
    assert [shared_bands(10 ** n, 4) for n in (5, 7, 8, 10)] == [3, 3, 4, 6]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = chain + star + [(201, 202), (200, 202)]
    found = connected_components(spark.createDataFrame(links + links[:5], "low long, high long"))
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(links, nodes)


def test_documents_link_through_others(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(200)]
        for copy in range(4):
            rows.append((base * 10 + copy, " ".join(words)))
            words[rng.randrange(200)] = "changed"
    rows += [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one TWO"), (905, "word " * 20_000), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {i: simhash(text, 4) for i, text in rows if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and bits_apart(prints[a], prints[b]) <= 4]
    least = smallest_reachable(links, prints)
    found = near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {i: (prints[i], least[i]) for i in prints}
    assert least[902] == 900 and least[904] == 903
    kept = drop_near_duplicates(docs, 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_rows_that_share_an_id_are_judged_each(spark):
    rng = random.Random(8)
    first, second, third = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(3))
    rows = [(1, first), (2, first), (2, second), (2, second + " "), (None, third), (None, third + " "), (None, first)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted((r.doc_id or 0, r.text.strip().lower()) for r in kept) == sorted([(1, first), (2, second), (0, third)])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).count() == 0
