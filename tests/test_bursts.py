"""Bursts of traffic against a plain computation over made-up requests."""

import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest

from batchlens.operators import weblogs
from batchlens.sources.lines import lines_from_rows

START = datetime(2026, 3, 1)


def log_lines(hourly: dict[tuple[int, int], int]) -> list[tuple[str, int, str]]:
    """Made-up log lines: so many requests for each client and hour, hours from different zones."""
    hits = [(client, START + timedelta(hours=hour, seconds=i % 3600)) for (client, hour), n in hourly.items() for i in range(n)]
    return [("a.log", i, f'192.0.2.{client} - - [{at + timedelta(hours=i % 3):%d/%b/%Y:%H:%M:%S} +0{i % 3}00] "GET / HTTP/1.1" 200 1 "-" "a"')
            for i, (client, at) in enumerate(hits)]


def test_bursts_equal_a_plain_computation(spark):
    rng = random.Random(5)
    hourly = Counter({(client, hour): rng.choice([0, 1, 2, 3, 3 + client * 2]) for client in range(6) for hour in range(40)})
    hourly[0, 0], hourly[7, 30], hourly[8, 11], hourly[9, 12] = 1, 9, 50, 50  # clients seen once; one of them in the first hours
    hourly[1, 35] = 60
    rows = log_lines(hourly)
    want = {}
    for (client, hour), n in hourly.items():
        before = [hourly.get((client, h), 0) for h in range(hour - 12, hour)]
        if hour >= 12 and n >= 4 and n > fmean(before) + 2 * pstdev(before):
            want[f"192.0.2.{client}", START + timedelta(hours=hour)] = (n, pytest.approx(fmean(before)), pytest.approx(pstdev(before)))
    # Some lines are delivered twice, and some are no requests.
    lines = lines_from_rows(spark, rows + rows[:100] + [("b.log", 0, "noise"), ("b.log", 1, "")])
    found = weblogs.traffic_bursts(weblogs.parse_access_log(lines), hours=12, deviations=2, least_requests=4).collect()
    assert {(r.ip, r.starts_at): (r.requests, r.usual, r.deviation) for r in found} == want
    assert len(found) == len(want) and {("192.0.2.7", START + timedelta(hours=30)), ("192.0.2.1", START + timedelta(hours=35)),
                                        ("192.0.2.9", START + timedelta(hours=12))} <= set(want)


def test_no_requests(spark):
    assert weblogs.traffic_bursts(weblogs.parse_access_log(lines_from_rows(spark, []))).count() == 0
