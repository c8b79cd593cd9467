"""Mix the documents of several sources to target weights.

Sources share a budget of words by weight. None may be repeated more than
``max_epochs`` times; what a source cannot use goes to the others, again by
weight. Inside a source, documents are ordered by a hash of their id. The mix
takes whole epochs of the source and then its first documents up to the exact
budget, which running sums of the sizes tell; the document at the cut is taken
in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups
from batchlens.llm.prefix_sums import sum_before
from batchlens.llm.text import SPACE_CLASS, text_of, whole_row
from batchlens.session import shared_dir

MAX_EPOCHS = 3


def share_budget(sources: DataFrame, budget: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (columns ``source_size`` and ``weight``).

    A source gets ``level * weight`` words, or ``max_epochs`` times its size if
    that is less. Each pass fixes the sources that reach their limit and shares
    the rest anew, until no further source reaches it. Only two sums a pass
    come to the driver.
    """
    limit, weight = F.col("source_size") * max_epochs, F.col("weight").cast("double")
    level, limited = -1.0, -1
    while True:
        at_limit = limit <= F.lit(level) * weight
        fixed, open_weight, count = sources.agg(
            F.sum(F.when(at_limit, limit).otherwise(0)), F.sum(F.when(at_limit, 0.0).otherwise(weight)),
            F.count_if(at_limit)).first()
        if not open_weight:
            level = float("inf")
        if not open_weight or count == limited:
            break
        level, limited = (budget - fixed) / open_weight, count
    return sources.withColumn("target", F.when(weight > 0, F.least(limit.cast("double"), F.lit(level) * weight)).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, budget: float | None = None,
                max_epochs: int = MAX_EPOCHS, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``weights`` holds ``source`` (null for documents without one) and
    ``weight``; ``size`` is a document's number of words, and ``budget`` the
    words of the whole mix (default: as many as there are). Returns one row per
    document: id, ``source``, ``size``, ``source_size``, ``target`` (words for
    its source) and ``taken`` (words the mix takes, repeats counted). Empty
    documents and sources missing from ``weights`` are taken 0 times. Repeated
    rows count each; the order depends on ids and sizes alone, so reruns agree.
    """
    shared_dir(docs.sparkSession)
    # A null source is a source of its own: the flag lets it be joined and sorted like any other.
    named = [F.col(source_col).isNull().alias("_none"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_name")]
    sizes = docs.select(F.col(id_col).alias("_id"), *named, size.cast("long").alias("size")).checkpoint()
    weight_of = weights.select(F.col("source").isNull().alias("_none"),
                               F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_name"), "weight")
    sources = (sizes.groupBy("_none", "_name").agg(F.sum("size").alias("source_size"))
               .join(weight_of, ["_none", "_name"], "left")
               .withColumn("weight", F.coalesce("weight", F.lit(0)))
               .checkpoint())
    if budget is None:
        budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = share_budget(sources, budget, max_epochs)

    keyed = sizes.withColumn("_key", F.xxhash64(F.lit(seed), "_id"))
    placed = sum_before(keyed, "size", ["_none", "_name"], ["_key", "size"], "_before")
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("_before")
    taken = F.col("size") * epochs + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    totals = targets.select("_none", "_name", "source_size", "target")
    return (join_groups(placed, totals, ["_none", "_name"], "source_size")
            .select(F.col("_id").alias(id_col), F.when(~F.col("_none"), F.col("_name")).alias("source"),
                    "size", "source_size", "target", taken.cast("long").alias("taken")))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space kept."""
    starts = f"(?<=[{SPACE_CLASS}])(?=[^{SPACE_CLASS}])"
    pieces = F.split(text, starts)
    leading = F.regexp_like(text, F.lit(f"^[{SPACE_CLASS}]")).cast("int")
    return F.array_join(F.slice(pieces, F.lit(1), (count + leading).cast("int")), "")


def repeat_documents(docs: DataFrame, weights: DataFrame, size: Column, text_col: str = "text",
                     id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    The last copy of a document holds only its first words where the budget
    ends inside it. Rows with equal id and text share what they are given.
    """
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text")).alias("_key"),
                        F.col(source_col).alias("_source"), size.alias("_text_size"), whole_row(docs))
    shares = (mix_sources(keyed, weights, F.col("_text_size"), id_col="_key", source_col="_source")
              .groupBy(F.xxhash64("_key").alias("_hash"), "_key")
              .agg(F.floor(F.avg("taken")).cast("long").alias("_taken")).where("_taken > 0"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_text_size")).cast("int")))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_text_size")
    text = F.col("_row")[text_col]
    cut = F.when(left < F.col("_text_size"), first_words(text, left)).otherwise(text)
    return (keyed.withColumn("_hash", F.xxhash64("_key")).join(shares.drop("_key"), "_hash")
            .withColumn("_copy", copies)
            .select(*[(cut if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns]))
