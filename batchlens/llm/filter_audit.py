"""How quality filters overlap, and what each removes depending on the order in which they run.

Documents that fail the same filters are alike in every order, so the corpus is
first counted by source and set of failed filters. All orders are then read from
these few counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups
from batchlens.llm.term_matrix import document_term_matrix, row_totals
from batchlens.llm.text import text_of
from batchlens.session import shared_dir

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
# A: few words. B: few different words. C: many capitals. D: symbols. E: the text of an earlier document.
FILTERS = "ABCDE"


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part`` and ``failed`` of each document: the letters of the filters that it fails, in order.

    A null text is an empty one, a null part the empty string. A null id comes
    after all others. Rows with equal id and text are no copies of each other.
    """
    shared_dir(docs.sparkSession)
    text = text_of(text_col)
    row = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.sha2(text, 256).alias("content"),
                   (100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text)).alias("capitals"),
                   F.regexp_like(text, F.lit(SYMBOLS)).alias("symbols"))
    read = row_totals(document_term_matrix(docs, text, row)).checkpoint()
    copies = read.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    fails = {
        "A": F.col("words") < LEAST_WORDS,
        "B": 100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("first").isNotNull() & F.coalesce(F.col("id") > F.col("first"), F.lit(True)),
    }
    return join_groups(read, copies, ["content"], "copies").select(
        "id", "part", F.concat(*[F.when(fails[name], name).otherwise("") for name in FILTERS]).alias("failed"))


def _total(kinds: Column, field: str) -> Column:
    return F.aggregate(kinds, F.lit(0).cast("long"), lambda total, kind: total + kind[field])


def order_report(failed: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, by part of the corpus.

    ``failed`` has ``id``, ``part`` and ``failed`` (letters of ``filters``, each
    naming one), ``labels`` has ``id`` and the booleans ``good`` and ``toxic``; a
    document has a label if any row of its id says so. One row per ``part``,
    ``filter_order`` and ``step`` counts documents: ``kept`` after this step,
    ``removed`` by it, ``redundant`` (fail its filter but were gone before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed here), and ``shapley``, the filter's ``removed`` summed over all
    orders.
    """
    known = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    # Rows that share an id are added up first, so that none fills a task of the join.
    rows = failed.groupBy("id", "part", "failed").agg(F.count(F.lit(1)).alias("docs")).join(known, "id", "left")
    kinds = rows.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *[
        F.sum(F.when(F.col(label), F.col("docs")).otherwise(0)).alias(label) for label in ("good", "toxic")])
    parts = (kinds.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("kinds"))
             .withColumn("filter", F.explode(F.array(*[F.lit(name) for name in filters])))
             .withColumn("failing", F.filter("kinds", lambda kind: F.contains(kind["failed"], F.col("filter")))))
    orders = ["".join(order) for order in permutations(filters)]
    # A document goes to whichever of its failed filters comes first, in an equal share of all orders.
    share = F.transform("failing", lambda kind: F.struct((kind["docs"] * F.lit(factorial(len(filters))) / F.length(kind["failed"])).cast("long").alias("docs")))
    steps = failed.sparkSession.createDataFrame(
        [(order[step], order, step + 1, order[:step]) for order in orders for step in range(len(order))],
        "filter string, filter_order string, step int, earlier string")

    def unseen(kind: Column, seen: Column) -> Column:
        return F.call_function("translate", kind["failed"], seen, F.lit("")) == kind["failed"]

    return (parts.join(F.broadcast(steps), "filter")
            .withColumn("removed", F.filter("failing", lambda kind: unseen(kind, F.col("earlier"))))
            .select("part", "filter_order", "step",
                    _total(F.filter("kinds", lambda kind: unseen(kind, F.concat("earlier", "filter"))), "docs").alias("kept"),
                    _total(F.col("removed"), "docs").alias("removed"),
                    (_total(F.col("failing"), "docs") - _total(F.col("removed"), "docs")).alias("redundant"),
                    _total(F.filter("failing", lambda kind: kind["failed"] == F.col("filter")), "docs").alias("unique_fails"),
                    _total(F.col("removed"), "good").alias("good_lost"), _total(F.col("removed"), "toxic").alias("toxic_lost"),
                    _total(share, "docs").alias("shapley")))
