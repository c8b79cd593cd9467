"""Visits, searches, similar movies, forum statistics and line numbers on small made-up rows."""

import math
import random

from batchlens.operators import forum, ratings, search, tokens, weblogs
from batchlens.sources.lines import lines_from_rows


def test_visits_end_after_the_gap_and_cross_slots(spark):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:00:01", "23:59:59", "00:10:00"]
    rows = [("s/a.log", i, f'192.0.2.7 - "-" [{"06" if t[0] == "0" else "05"}/Mar/2026:{t} +0000] "GET / HTTP/1.1" 200 {"-" if i else 5} "x" "y"')
            for i, t in enumerate(times)]
    lines = lines_from_rows(spark, rows + rows[:2] + [("s/a.log", 9, "noise")])
    got = sorted((f"{r.started_at:%d %H:%M:%S}", f"{r.ended_at:%d %H:%M:%S}", r.requests, r.bytes)
                 for r in weblogs.client_sessions(weblogs.parse_access_log(lines)).collect())
    assert got == [("05 10:00:00", "05 10:30:00", 2, 5), ("05 11:00:01", "05 11:00:01", 2, 0),
                   ("05 23:59:59", "06 00:10:00", 2, 0)]


def test_search_ranks_ties_by_place_and_skips_unknown_words(spark):
    texts = ["red fox", "red fox", "fox fox den", "", "blue  sky", "Red"]
    lines = lines_from_rows(spark, [("b", i, t) for i, t in enumerate(texts)] + [("a", 3, "red fox")])
    got = search.search_lines(lines, ["red qqq", "qqq"], 2).orderBy("rank").collect()
    assert [(r.query, r.rank, r.file_name, r.line_pos) for r in got] == [("red qqq", 1, "a", 3), ("red qqq", 2, "b", 0)]
    mean = (2 * 4 + 3 + 0 + 1) / 7
    want = math.log(1 + (7 - 3 + 0.5) / 3.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / mean))
    assert abs(got[0].score - want) < 1e-6
    assert search.search_lines(lines.limit(0), ["red"]).count() == 0


def test_similar_movies_match_a_plain_computation(spark):
    rng = random.Random(3)
    rated = {(user, movie): rng.randint(1, 5) for user in range(1, 40) for movie in range(1, 60) if rng.random() < 0.1 or user == 7}
    rated[6040, 3952] = 4
    latest = spark.createDataFrame([(u, m, s) for (u, m), s in rated.items()], "user_id int, movie_id int, rating int")
    by_movie = {}
    for (user, movie), stars in rated.items():
        by_movie.setdefault(movie, {})[user] = stars
    want = set()
    for movie, mine in by_movie.items():
        near = []
        for other, theirs in by_movie.items():
            both = mine.keys() & theirs.keys()
            if other != movie and both:
                size = sum(s * s for s in mine.values()) * sum(s * s for s in theirs.values())
                near.append((-round(sum(mine[u] * theirs[u] for u in both) / math.sqrt(size), 6), -len(both), other))
        want |= {(movie, rank, other, -n, -s) for rank, (s, n, other) in enumerate(sorted(near)[:10], 1)}
    assert {(r[0], r[1], r[2], r[3], round(r[4], 6)) for r in ratings.similar_movies(latest).collect()} == want
    assert ratings.similar_movies(latest.limit(0)).count() == 0


def test_forum_statistics_on_orphans_repeats_and_foreign_answers(spark):
    def post(i, kind, more=""):
        return ("d/Posts.xml", i, f'<row Id="{kind[0]}" PostTypeId="{kind[1]}" CreationDate="2026-01-02T03:04:05.000" {more}/>')
    lines = lines_from_rows(spark, [
        post(1, (1, 1), 'AcceptedAnswerId="11" Tags="&lt;a&gt;&lt;b&gt;&lt;a&gt;"'), post(2, (11, 2), 'ParentId="1"'),
        post(3, (12, 2), 'ParentId="1"'), post(4, (2, 1), 'AcceptedAnswerId="12" Tags="&lt;a&gt;"'),
        post(5, (13, 2), 'ParentId="99"'), post(6, (14, 2)), post(7, (15, 2), 'ParentId="x"'), post(8, (3, 5)),
        post(9, (12, 2), 'ParentId="1"')])
    parsed = forum.parse_dump(lines, forum.POSTS, {"ParentId": "parent_id"})
    questions = forum.answered_questions(forum.valid_rows(parsed, forum.POSTS, "parent_id"))
    assert {tuple(r) for r in questions.select("question_id", "answers", "has_accepted").collect()} == {(1, 2, True), (2, 0, False)}
    assert {tuple(r) for r in forum.tag_stats(questions).collect()} == {("a", 2, 1, 1, 2), ("b", 1, 1, 1, 2)}


def test_line_numbers_cross_blocks_and_gaps(spark):
    places = [("b", p) for p in (0, 5, 65_535, 65_536, 200_000)] + [("a", 70_000), ("a", 3), ("é", 0)]
    got = tokens.line_numbers(lines_from_rows(spark, [(f, p, "x") for f, p in places]).repartition(5)).collect()
    assert [(r.file_name, r.line_pos) for r in sorted(got, key=lambda r: r.line_no)] == sorted(places)
    assert sorted(r.line_no for r in got) == list(range(len(places)))
