"""Reading line tables as they stand, and jobs over tables without rows or stored as folders."""

from batchlens.plans import activity, forum, movies, streams, weblogs, words
from batchlens.sources.lines import LINE_SCHEMA, read_lines


def test_rows_that_arrive_between_reads_are_seen(spark, tmp_path):
    path = str(tmp_path / "growing.parquet")
    for file in ("a", "b"):
        rows = [(file, i, f"line {i}") for i in range(5000)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        df = read_lines(spark, path)
        assert df.count() == (5000 if file == "a" else 10_000)
        assert not df.is_cached


def test_ingestion_of_tables_without_rows(spark, tmp_path):
    jobs = {"medal_lines": words.ingest_medals, "access_log": weblogs.ingest_access_log, "forum_dump": forum.ingest_badges,
            "rating_lines": movies.ingest_ratings, "activity_json": activity.ingest_activity_events}
    for table, job in jobs.items():
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(str(tmp_path / f"{table}.parquet"))
        assert job(spark, str(tmp_path)).count() == 0


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    lines = [("r", i, f"{i + 1}::7::5::1750000000") for i in range(20)]
    spark.createDataFrame(lines, LINE_SCHEMA).repartition(3).write.parquet(str(tmp_path / "rating_lines.parquet"))
    assert streams.streaming_rating_ingest(spark, str(tmp_path)).count() == 20


def test_copies_of_a_line_count_once(spark, tmp_path):
    rows = [("a", 0, "x"), ("a", 0, "x"), ("a", 1, "y"), ("b", 0, "x")]
    path = str(tmp_path / "copies.parquet")
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(path)
    got = sorted(tuple(r) for r in read_lines(spark, path, dedupe=True).collect())
    assert got == [("a", 0, "x"), ("a", 1, "y"), ("b", 0, "x")]
