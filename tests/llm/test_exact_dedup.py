"""Exact duplicates against a brute-force grouping of small made-up rows."""

from pyspark.sql import functions as F

from batchlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [
    (1, "one two"), (2, "onetwo"), (3, " one\ttwo\n"), (4, "one two!"), (5, None), (6, ""), (7, " \r\n"),
    (8, "é two"), (9, "é  two"), (10, "é  two"), (11, "unlike"), (None, "onetwo"), (12, "x" * 50_000), (13, "x" * 50_000),
]
SCHEMA = "doc_id long, text string"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    return {(doc_id, min(group)[2], len(group), min(group) == (-len(text or ""), doc_id is None, doc_id))
            for doc_id, text in rows for group in [groups["".join((text or "").split())]]}


def found(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_groups_match_brute_force(spark):
    result = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert result.count() == len(ROWS)
    assert found(result) == expected(ROWS)


def test_colliding_hashes_do_not_join_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert found(exact_duplicates(docs, content_hash=lambda text: F.lit("same"))) == expected(ROWS)


def test_one_whole_row_of_each_group_stays(spark):
    rows = [(d, t, "kept" if d == 3 else "other") for d, t in ROWS] + [(3, " one\ttwo\n", "kept")]
    docs = spark.createDataFrame(rows, SCHEMA + ", group_size string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 9, 11, 12]
    assert [r.group_size for r in kept.where("doc_id = 3").collect()] == ["kept"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
