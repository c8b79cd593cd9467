"""The filter audit against running every order one document at a time, over made-up texts."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from batchlens.llm.filter_audit import failed_filters, order_report
from batchlens.llm.term_matrix import document_term_matrix, row_totals

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(5)
    rows = [None, "", " \t\n", "é è ü \x0b\x1c x", "A" * 50, "word " * 30_000]
    for _ in range(120):
        words = [rng.choice(["Alpha", "beta", "γ", "$5", "x" * rng.randrange(1, 400), str(rng.random())]) for _ in range(rng.choice([20, 199, 200, 500]))]
        rows.append(rng.choice([" ", "\n", "  "]).join(w for w in words if rng.random() < 0.95 or w != "$5"))
    return rows + rows[:40] + rows[:10]


def fails(rows, i):
    text = rows[i] or ""
    words = WORD.findall(text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((other or "") == text for other in rows[:i])}.items() if failed}


def test_every_order(spark):
    rows = texts()
    docs = [(i, text, (None, "", "a", "b")[i % 4]) for i, text in enumerate(rows)]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)}
    found = order_report(failed_filters(spark.createDataFrame(docs, "doc_id long, text string, source string")),
                         spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, False, False)], "id long, good boolean, toxic boolean")).collect()
    failed = {i: fails(rows, i) for i in range(len(rows))}
    expected, shapley = {}, {}
    for part in ("", "a", "b"):
        members = [i for i, _, source in docs if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                redundant = sum(name in failed[i] for i in members) - len(gone)
                left -= gone
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, order, step] = (len(left), len(gone), redundant, sum(failed[i] == {name} for i in members),
                                               sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert tuple(r)[3:] == (*expected[r.part, r.filter_order, r.step], shapley[r.part, r.filter_order[r.step - 1]])


def test_matrix_holds_every_word(spark):
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(t or "" for t in rows)), "id long, text string").repartition(3)
    matrix = document_term_matrix(docs, F.col("text"), F.struct("id"), entries=500)
    words, shards = {}, matrix.collect()
    for shard in shards:
        assert len(shard.starts) == len(shard.rows) + 1
        for row, start, end in zip(shard.rows, shard.starts, shard.starts[1:]):
            seen = WORD.findall(rows[row.id] or "")
            assert len(set(shard.terms[start:end])) == end - start == len(set(seen))
            assert sorted(shard.counts[start:end]) == sorted(map(seen.count, set(seen)))
            words[row.id] = frozenset(shard.terms[start:end])
    assert len(shards) > 10 and len(words) == len(rows)
    # Equal texts in different shards have equal terms, so the dictionary is common to all.
    assert words[len(rows) - 1] == words[9] and len(frozenset().union(*words.values())) == len({w for t in rows for w in WORD.findall(t or "")})
    assert {r.id: r.words for r in row_totals(matrix).collect()} == {i: len(WORD.findall(t or "")) for i, t in enumerate(rows)}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (2, "same"), (None, "same"), (None, "other")], "doc_id long, text string").withColumn("source", F.lit("s"))
    found = [(r.id, r.failed) for r in failed_filters(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "A"), (1, "A"), (2, "AE"), (None, "AE"), (None, "A")], key=str)


def test_no_documents(spark):
    failed = failed_filters(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert order_report(failed, spark.createDataFrame([], "id long, good boolean, toxic boolean")).count() == 0
