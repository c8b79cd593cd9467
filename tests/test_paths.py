"""Frequent paths against a count of every run of pages in made-up visits."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from batchlens.operators import weblogs
from batchlens.operators.paths import frequent_paths
from batchlens.sources.lines import lines_from_rows

TARGETS = ["/a", "/b?x=1", "/b", "/c", "?only=query", ""]


def test_every_frequent_path_is_found(spark):
    rng, start = random.Random(3), datetime(2026, 3, 1)
    rows, clients = [], defaultdict(list)
    for client in range(12):
        now = start
        for place in range(rng.choice([1, 5, 40])):
            now += timedelta(seconds=rng.choice([0, 20, 600, 1800, 1801, 9000]))
            target = rng.choice(TARGETS[:3] if client % 2 else TARGETS)
            rows.append((f"{client % 3}.log", len(rows), f'192.0.2.{client} - - [{now:%d/%b/%Y:%H:%M:%S} +0000] "GET {target} HTTP/1.1" 200 1 "-" "a"'))
            clients[client].append((now, *rows[-1][:2], target.split("?")[0]))
    visits = []
    for views in clients.values():
        for view in sorted(views):
            if view == min(views) or view[0] - last > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(view)
            last = view[0]
    counts = Counter()
    for visit in visits:
        pages = [page for *_, page in visit if page]
        counts.update({tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 2, len(pages) + 1)})
    views, total = weblogs.page_views(weblogs.parse_access_log(lines_from_rows(spark, rows + rows[:20])))
    assert total == len(visits)
    found = {tuple(r.path): r.visits for r in frequent_paths(views, 3).collect()}
    assert found == {path: n for path, n in counts.items() if n >= 3}
    assert max(map(len, found)) >= 3


def test_no_requests(spark):
    views, total = weblogs.page_views(weblogs.parse_access_log(lines_from_rows(spark, [])))
    assert total == 0 and frequent_paths(views, 0).count() == 0


def test_only_copies_of_a_line_are_one_view(spark):
    # Made-up requests of one client in one second, some without a position in their file.
    requests = [(1, "GET /a"), (1, "GET /a"), (None, "GET /b"), (None, "GET /b"), (None, "POST /b"), (None, "GET /b?x=1"), (2, "GET"), (3, "GET  /c")]
    lines = spark.createDataFrame([("f", at, f'192.0.2.1 - - [01/Mar/2026:10:00:00 +0000] "{request}" 200 1 "-" "a"') for at, request in requests],
                                  "file_name string, line_pos long, line string")
    views, total = weblogs.page_views(weblogs.parse_access_log(lines))
    assert total == 1
    assert [(r.place, r.page) for r in views.orderBy("place").collect()] == [(0, "/b"), (1, "/b"), (2, "/b"), (3, "/a")]


def test_views_are_read_without_moving_them_again(spark):
    lines = lines_from_rows(spark, [("f", 0, '192.0.2.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "a"')])
    views, _ = weblogs.page_views(weblogs.parse_access_log(lines))
    assert "Exchange" not in views._jdf.queryExecution().executedPlan().toString()
