"""Ranking by votes against the exact solution of its equations."""

import random
from collections import Counter

import numpy as np

from batchlens.operators.influence import rank_by_votes


def exact(votes):
    members = sorted({m for pair in votes for m in pair})
    place, count = {m: i for i, m in enumerate(members)}, len(members)
    passed = np.zeros((count, count))
    for (voter, chosen), n in votes.items():
        passed[place[chosen], place[voter]] = n
    cast = passed.sum(axis=0)
    passed = np.where(cast > 0, passed / np.where(cast > 0, cast, 1), 1 / count)
    return dict(zip(members, np.linalg.solve(np.eye(count) - 0.85 * passed, np.full(count, 0.15))))


def test_scores_solve_the_equations(spark):
    rng = random.Random(9)
    votes = Counter()
    for _ in range(300):
        voter, chosen = rng.randrange(-1, 60), rng.choice([7, rng.randrange(90)])
        if voter != chosen:
            votes[voter, chosen] += 1
    found = rank_by_votes(spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "voter long, chosen long, n long")).collect()
    scores = exact(votes)
    assert {r.member for r in found} == set(scores)
    assert all(abs(r.score / scores[r.member] - 1) < 1e-4 for r in found)
    assert {r.member: r.votes for r in found} == {m: sum(n for (_, chosen), n in votes.items() if chosen == m) for m in scores}
    assert [r.rank for r in sorted(found, key=lambda r: (-r.score, r.member))] == list(range(1, len(found) + 1))


def test_nobody_voted(spark):
    assert rank_by_votes(spark.createDataFrame([], "voter long, chosen long, n long")).count() == 0
