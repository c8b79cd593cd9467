"""Adjacent word pairs (bigrams) and the statistics built on them.

A pair ``(w1, w2)`` is two adjacent tokens of one line; pairs never cross
lines and a line with fewer than two tokens has none. Every statistic except
the vocabulary derives from one table, :func:`bigram_counts`, whose
aggregation combines map-side, so a very common pair never concentrates rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.relational import count_each, count_where, sort_desc
from batchlens.operators.tokens import token_array, tokens


def bigrams(lines: DataFrame) -> DataFrame:
    """One row per pair occurrence: w1, w2.

    The token array is projected once and then sliced; Catalyst keeps the
    separate projection because the array is used four times.
    """
    words = lines.select(token_array(F.col("line")).alias("_words"))
    w = F.col("_words")
    n = F.size(w)
    pairs = F.when(n > 1, F.arrays_zip(F.slice(w, 1, n - 1).alias("w1"), F.slice(w, 2, n - 1).alias("w2")))
    return words.select(F.inline(pairs))


# Groups among which the pairs of one first word are split.
JOIN_SALTS = 16


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Each distinct pair with its occurrences: w1, w2, n."""
    return count_each(bigrams(lines), "w1", "w2", name="n")


def first_word_totals(counts: DataFrame, *others: Column) -> DataFrame:
    """Pair occurrences per first word: w1, total, and the aggregates ``others``."""
    return counts.groupBy("w1").agg(F.sum("n").alias("total"), *others)


def bigram_probabilities(counts: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Next-word probability of each pair: w1, w2, n, total, p = n / total.

    The totals are joined back. As one first word may start a large share of
    all pairs, its pairs are dealt to ``JOIN_SALTS`` groups by their second
    word, and each total is repeated for every group from the word's first to
    its last: once for a word that starts a single pair.

    With ``pairs``, the :func:`bigrams` that were counted, the totals are summed
    up from these. That moves one row per word, where a second use of ``counts``
    would move all pairs again to count them.
    """
    salt = F.pmod(F.hash("w2"), F.lit(JOIN_SALTS))
    counted = counts if pairs is None else pairs.withColumn("n", F.lit(1))
    totals = (first_word_totals(counted, F.min(salt).alias("first"), F.max(salt).alias("last"))
              .select(F.col("w1").alias("word"), "total", F.explode(F.sequence("first", "last")).alias("salt")))
    return (counts.join(totals, (F.col("w1") == F.col("word")) & (salt == F.col("salt")))
            .select("w1", "w2", "n", "total", (F.col("n") / F.col("total")).alias("p")))


def successor_lists(counts: DataFrame) -> DataFrame:
    """For each first word, its successors with counts sorted by w2: w1, successors.

    This nests all successors of a word into one array value; the flat
    :func:`bigram_counts` table is the form to use when one word may have more
    successors than a task can hold.
    """
    return counts.groupBy("w1").agg(
        F.array_sort(F.collect_list(F.struct("w2", "n"))).alias("successors"))


def top_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent pairs by n desc, w1, w2: rank, w1, w2, n.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition; the rank is then numbered over those k rows.
    """
    order = [F.col("n").desc(), F.col("w1"), F.col("w2")]
    top = sort_desc(counts, "n", "w1", "w2").limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "w1", "w2", "n")


def top_successors(counts: DataFrame, words: list[str], k: int = 10) -> DataFrame:
    """For each given word, its k most likely successors: w1, rank, w2, n, p.

    The word filter reaches below the pair aggregation, so only pairs starting
    with a given word are counted. The rank filter plans as a window group
    limit that keeps at most k rows per word in each partition before the
    shuffle; the totals (one row per given word) are broadcast.
    """
    chosen = counts.where(F.col("w1").isin(words))
    totals = first_word_totals(chosen)
    ranked = (chosen
              .withColumn("rank", F.row_number().over(Window.partitionBy("w1").orderBy(F.col("n").desc(), "w2")))
              .where(F.col("rank") <= k))
    return (ranked.join(F.broadcast(totals), "w1")
            .select("w1", F.col("rank").cast("int"), "w2", "n", (F.col("n") / F.col("total")).alias("p")))


def next_word(counts: DataFrame) -> DataFrame:
    """For each first word, its most frequent successor (ties: smallest w2): w1, w2, n, p.

    ``min_by`` over the key (-n, w2) is an ordinary aggregate, so it combines
    map-side like a count and a very common first word stays cheap.
    """
    best = F.min_by(F.struct("w2", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("w2")))
    return (counts.groupBy("w1")
            .agg(best.alias("best"), F.sum("n").alias("total"))
            .select("w1", "best.w2", "best.n", (F.col("best.n") / F.col("total")).alias("p")))


def bigram_summary(lines: DataFrame, k: int = 10) -> DataFrame:
    """All pair statistics in one row.

    occurrences, distinct_pairs, singletons, top10_sum, top_share, vocabulary,
    density. The pair statistics come from one aggregation over the counts; the
    top-k sum from a per-partition top-k; the vocabulary from its own distinct
    count. The three single-row results are combined with cross joins of one
    row each.
    """
    counts = bigram_counts(lines)
    stats = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )
    top = (counts.select("n").orderBy(F.col("n").desc()).limit(k)
           .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(f"top{k}_sum")))
    vocab = tokens(lines).groupBy("token").count().agg(F.count(F.lit(1)).alias("vocabulary"))
    v = F.col("vocabulary").cast("double")
    return (stats.crossJoin(top).crossJoin(vocab)
            .select("occurrences", "distinct_pairs", "singletons", f"top{k}_sum",
                    F.try_divide(F.col(f"top{k}_sum").cast("double"), F.nullif(F.col("occurrences"), F.lit(0)))
                    .alias("top_share"),
                    "vocabulary",
                    F.try_divide(F.col("distinct_pairs").cast("double"), F.nullif(v * v, F.lit(0.0)))
                    .alias("density")))


def bigram_total(counts: DataFrame) -> DataFrame:
    """One row: occurrences = all pair occurrences (0 when there are none)."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("occurrences"))


def bigram_distinct(counts: DataFrame) -> DataFrame:
    """One row: distinct_pairs."""
    return counts.agg(F.count(F.lit(1)).alias("distinct_pairs"))


def bigram_singletons(counts: DataFrame) -> DataFrame:
    """One row: singletons = distinct pairs seen exactly once."""
    return count_where(counts, F.col("n") == 1, "singletons")


def bigram_top_share(counts: DataFrame, k: int = 10) -> DataFrame:
    """One row: top_share = sum of the k largest pair counts / all occurrences."""
    total = counts.agg(F.sum("n").alias("occurrences"))
    top = counts.select("n").orderBy(F.col("n").desc()).limit(k).agg(F.sum("n").alias("top_sum"))
    return total.crossJoin(top).select(
        F.try_divide(F.col("top_sum").cast("double"), F.col("occurrences").cast("double")).alias("top_share"))


def bigram_density(lines: DataFrame) -> DataFrame:
    """One row: density = distinct pairs / vocabulary², in double precision."""
    distinct = bigram_distinct(bigram_counts(lines))
    vocab = tokens(lines).groupBy("token").count().agg(F.count(F.lit(1)).alias("vocabulary"))
    v = F.col("vocabulary").cast("double")
    return distinct.crossJoin(vocab).select(
        F.try_divide(F.col("distinct_pairs").cast("double"), F.nullif(v * v, F.lit(0.0))).alias("density"))


def approx_distinct_bigrams(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct-pair count.

    The pair is hashed as a two-field struct, so ``("a b", "c")`` and
    ``("a", "b c")`` stay different pairs.
    """
    return bigrams(lines).agg(
        F.approx_count_distinct(F.struct("w1", "w2"), rsd).cast("bigint").alias("distinct_pairs_estimate"))
