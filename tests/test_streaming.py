"""Streaming jobs resume after a stop without losing or double counting lines."""

import os

from pyspark.sql import functions as F

from batchlens.operators import activity, ratings, weblogs
from batchlens.sources.lines import lines_from_rows, read_lines
from batchlens.streaming import client_sessions, event_counts, first_answers, log_traffic, rating_ingest
from batchlens.streaming.totals import latest_totals, totals_writer
from tests.oracle import rows_of_spark


def split_into_files(spark, table, folder, parts):
    """Write ``table`` as ``parts`` Parquet files, one per bucket of file names."""
    bucket = F.abs(F.hash("file_name")) % parts
    for b in range(parts):
        table.where(bucket == b).coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return [os.path.join(folder, f"part{b}") for b in range(parts)]


def move_files(src_dir, dst_dir, prefix):
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_dir, name), os.path.join(dst_dir, f"{prefix}-{name}"))


def test_log_traffic_resumes_and_ignores_redelivered_files(spark, test_data_dir, tmp_path):
    table = read_lines(spark, os.path.join(test_data_dir, "sf0.01", "access_log.parquet"))
    parts = split_into_files(spark, table, str(tmp_path / "parts"), 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    move_files(parts[0], inbox, "a")
    log_traffic.start(spark, str(inbox), out, ck).awaitTermination()
    move_files(parts[1], inbox, "b")
    move_files(parts[2], inbox, "c")
    move_files(parts[0], inbox, "again")
    log_traffic.start(spark, str(inbox), out, ck, max_files_per_trigger=1).awaitTermination()
    log_traffic.start(spark, str(inbox), out, ck).awaitTermination()
    want = weblogs.log_traffic(weblogs.traffic_key(weblogs.parse_access_log(table)))
    assert rows_of_spark(log_traffic.current_totals(spark, out)) == rows_of_spark(want)


def test_rating_ingest_resumes_without_duplicates(spark, test_data_dir, tmp_path):
    table = read_lines(spark, os.path.join(test_data_dir, "sf0.01", "rating_lines.parquet"))
    parts = split_into_files(spark, table, str(tmp_path / "parts"), 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    move_files(parts[0], inbox, "a")
    rating_ingest.start(spark, str(inbox), out, ck).awaitTermination()
    move_files(parts[1], inbox, "b")
    rating_ingest.start(spark, str(inbox), out, ck).awaitTermination()
    rating_ingest.start(spark, str(inbox), out, ck).awaitTermination()
    parsed = ratings.parse_ratings(table)
    assert rows_of_spark(rating_ingest.valid_ratings(spark, out)) == \
        rows_of_spark(ratings.valid(parsed, ratings.RATING_COLUMNS))
    rejected = rating_ingest.quarantine(spark, out)
    assert rejected.count() == parsed.where("reason is not null").count()
    assert rejected.where("reason is null or line is null").count() == 0


def test_log_traffic_with_a_redelivery_horizon(spark, test_data_dir, tmp_path):
    table = read_lines(spark, os.path.join(test_data_dir, "sf0.01", "access_log.parquet"))
    parts = split_into_files(spark, table, str(tmp_path / "parts"), 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    move_files(parts[0], inbox, "a")
    log_traffic.start(spark, str(inbox), out, ck, redelivery_horizon="1 day").awaitTermination()
    move_files(parts[1], inbox, "b")
    move_files(parts[0], inbox, "again")
    log_traffic.start(spark, str(inbox), out, ck, redelivery_horizon="1 day").awaitTermination()
    want = weblogs.log_traffic(weblogs.traffic_key(weblogs.parse_access_log(table)))
    assert rows_of_spark(log_traffic.current_totals(spark, out)) == rows_of_spark(want)


def test_totals_fold_into_snapshots_and_survive_a_replay(spark, tmp_path):
    out, want = str(tmp_path / "totals"), {}
    write = totals_writer(out, ["k"], snapshot_every=3)
    for batch in range(8):
        changed = {"all": batch, f"k{batch % 4}": 10 * batch}
        rows = spark.createDataFrame(list(changed.items()), "k string, n int")
        write(rows, batch)
        if batch in (3, 4, 6):
            write(rows, batch)
        want |= changed
        assert dict(map(tuple, latest_totals(spark, out, ["k"]).collect())) == want
    assert sorted(os.listdir(tmp_path / "totals" / "kind=snapshot")) == ["batch_id=2", "batch_id=5"]


def test_event_counts_take_late_and_repeated_events(spark, test_data_dir, tmp_path):
    table = read_lines(spark, os.path.join(test_data_dir, "sf0.001", "activity_json.parquet"))
    parts = split_into_files(spark, table, str(tmp_path / "parts"), 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    move_files(parts[1], inbox, "b")
    event_counts.start(spark, str(inbox), out, ck).awaitTermination()
    move_files(parts[0], inbox, "a")
    move_files(parts[1], inbox, "again")
    event_counts.start(spark, str(inbox), out, ck, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    events = activity.valid_events(activity.parse_events(table)).where("event_id IS NOT NULL AND created_at IS NOT NULL")
    want = events.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "event_type").agg(F.count_distinct("event_id"))
    assert rows_of_spark(event_counts.current_counts(spark, out)) == rows_of_spark(want)


def test_rating_ingest_of_a_table_without_rows(spark, tmp_path):
    lines_from_rows(spark, []).write.parquet(str(tmp_path / "inbox"))
    out = str(tmp_path / "out")
    rating_ingest.start(spark, str(tmp_path / "inbox"), out, str(tmp_path / "ck")).awaitTermination()
    assert rating_ingest.valid_ratings(spark, out).count() == rating_ingest.quarantine(spark, out).count() == 0


def test_first_answers_take_posts_in_any_order(spark, tmp_path):
    def post(place, post_id, kind, minute, parent=""):
        return ("d/Posts.xml", place, f'  <row Id="{post_id}" PostTypeId="{kind}" CreationDate="2026-01-01T00:{minute:02}:00.000" Score="0" {parent}/>')

    # Made-up posts. Answer 11 comes before its question; 12 is later moved to question 2; question 3 stays open.
    arrivals = [
        ([post(5, 11, 2, 9, 'ParentId="1" '), post(6, 3, 1, 0)], [(None, None)]),
        ([post(1, 1, 1, 4), post(2, 2, 1, 30)], [(1, 300_000)]),
        ([post(7, 12, 2, 2, 'ParentId="1" '), post(0, 11, 2, 1, 'ParentId="2" ')], [(1, -120_000)]),
        ([post(8, 12, 2, 31, 'ParentId="2" ')], [(1, 300_000), (2, 60_000)]),
    ]
    inbox, out, ck = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ck")
    inbox.mkdir()
    for i, (rows, waits) in enumerate(arrivals):
        lines_from_rows(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        move_files(str(tmp_path / f"part{i}"), inbox, str(i))
        first_answers.start(spark, str(inbox), out, ck).awaitTermination()
        found = first_answers.current_waits(spark, out).orderBy("question_id").collect()
        assert [(r.question_id, r.wait_ms) for r in found] == [w for w in waits if w[0]]


def test_late_requests_join_visits(spark, tmp_path):
    def request(place, ip, minute, size):
        return "a.log", place, f'{ip} - - [01/Jan/2026:{minute // 60:02}:{minute % 60:02}:00 +0000] "GET / HTTP/1.1" 200 {size} "-" "test"'

    # Made-up requests. Minute 40 comes late and joins two visits; the last file delivers a line again.
    arrivals = [
        ([request(0, "10.0.0.1", 10, 1), request(1, "10.0.0.1", 70, 2), request(2, "10.0.0.2", 59, "-")],
         [("10.0.0.1", 10, 10, 1, 1), ("10.0.0.1", 70, 70, 1, 2), ("10.0.0.2", 59, 59, 1, 0)]),
        ([request(3, "10.0.0.1", 40, 4), request(4, "10.0.0.2", 90, 8)],
         [("10.0.0.1", 10, 70, 3, 7), ("10.0.0.2", 59, 59, 1, 0), ("10.0.0.2", 90, 90, 1, 8)]),
        ([request(1, "10.0.0.1", 70, 2), ("a.log", 5, "no request")],
         [("10.0.0.1", 10, 70, 3, 7), ("10.0.0.2", 59, 59, 1, 0), ("10.0.0.2", 90, 90, 1, 8)]),
    ]
    inbox, out, ck = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ck")
    inbox.mkdir()
    minute = [((F.unix_seconds(c) - 1767225600) / 60).cast("int") for c in ("started_at", "ended_at")]
    for i, (rows, visits) in enumerate(arrivals):
        lines_from_rows(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        move_files(str(tmp_path / f"part{i}"), inbox, str(i))
        client_sessions.start(spark, str(inbox), out, ck).awaitTermination()
        found = client_sessions.current_sessions(spark, out).select("ip", *minute, "requests", "bytes")
        assert sorted(map(tuple, found.collect())) == visits
