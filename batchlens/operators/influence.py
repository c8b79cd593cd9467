"""Rank members of a network by votes, where the votes of highly ranked members count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.numbering import number_rows
from batchlens.session import shared_dir

DAMPING = 0.85
# Rounds that run as one job.
ROUNDS = 8


def rank_by_votes(votes: DataFrame, tolerance: float = 1e-4, most_jobs: int = 50) -> DataFrame:
    """``member``, ``votes`` received, ``score`` and ``rank`` of everyone who cast or received a vote.

    ``votes`` has ``voter``, ``chosen`` and ``n``, one row per pair of different
    members. Each member passes ``DAMPING`` of their score on to those they voted
    for, in proportion to the votes; what members without votes of their own hold
    is shared by all. Scores average 1.

    What is shared by all raises every score in the same proportion, so rounds
    leave it out and scores are scaled at the end. Rounds go on until a job
    changes no score by more than ``tolerance`` of itself.
    """
    shared_dir(votes.sparkSession)
    votes = votes.checkpoint()
    cast = votes.groupBy("voter").agg(F.sum("n").alias("cast"))
    # Kept by voter for all rounds; a lost part is computed again.
    shares = votes.join(cast, "voter").select("voter", "chosen", (F.col("n") / F.col("cast")).alias("share")).repartition("voter").persist()
    members = (votes.select(F.col("voter").alias("member"), F.lit(0).cast("bigint").alias("votes")).union(votes.select("chosen", "n"))
               .groupBy("member").agg(F.sum("votes").alias("votes")).checkpoint())
    own = members.select("member", F.lit(1.0).alias("score"))
    scores = own
    for _ in range(most_jobs):
        before = scores.select("member", F.col("score").alias("before"))
        for _ in range(ROUNDS):
            passed = (shares.join(scores.withColumnRenamed("member", "voter"), "voter")
                      .select(F.col("chosen").alias("member"), (DAMPING * F.col("score") * F.col("share")).alias("score")))
            scores = own.union(passed).groupBy("member").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        change, mean = scores.join(before, "member").agg(F.max(F.abs(F.col("score") / F.col("before") - 1)), F.avg("score")).first()
        if not change or change <= tolerance:
            break
    shares.unpersist()
    scaled = scores.join(members, "member").select("member", "votes", (F.col("score") / F.lit(mean)).alias("score"))
    return number_rows(scaled, [F.desc("score"), "member"], "rank", start=1).select("member", "votes", "score", "rank")
