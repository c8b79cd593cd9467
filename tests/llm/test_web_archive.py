"""Pages written as archives and read back."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from batchlens.llm.web_archive import SEGMENT_BYTES, VERSION, archived_pages, http_payload, read_archives, write_archives


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Made-up pages: large, empty and missing ones, copies, and one that holds an archive's own marks.
PAGES = [
    (5, "http://a.example/\r\nWARC-Type: x", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "http://b.example/", None), (9, "http://c.example/", ""),
    (7, "http://d.example/", "ż€𝄞" * 30_000), (8, "http://e.example/", f"a\r\n\r\n{VERSION}\r\nWARC-Type: response\r\n\r\n{VERSION}\r\n" * 900),
    (11, "http://f.example/", f"{VERSION}\r\n"), (12, "http://g.example/", "x" * SEGMENT_BYTES), (13, "http://g.example/", "ż€𝄞" * 30_000),
]


def archived(spark, tmp_path, pages):
    path = f"{tmp_path}/archive"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    return path


def test_pages_come_back(spark, tmp_path):
    found = archived_pages(spark, archived(spark, tmp_path, PAGES)).collect()
    expected = set()
    for page, _, html in PAGES:
        first = min(p for p, _, other in PAGES if (other or "") == (html or ""))
        data = (html or "").encode()
        expected.add((str(page), len(data), digest(data), *(("response", None) if page == first else ("revisit", str(first)))))
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_payloads_come_back(spark, tmp_path):
    found = read_archives(spark, archived(spark, tmp_path, PAGES)).where("type = 'response'").collect()
    texts = {int(r.page): bytes(r.payload).decode() for r in found}
    assert texts == {page: html or "" for page, _, html in PAGES if page not in (5, 9, 13)}


def test_rows_repeated_or_without_id(spark, tmp_path):
    pages = [(1, None, "a")] * 3 + [(None, None, "a"), (2, None, "z" * 40_000), (2, None, "z" * 40_000)]
    found = archived_pages(spark, archived(spark, tmp_path, pages)).select("page", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == [("1", 1, "response", None), ("2", 40_000, "response", None), (None, 1, "revisit", "1")]


def test_a_missing_segment_is_noticed(spark, tmp_path):
    path = archived(spark, tmp_path, [(1, None, "q" * 50_000), (2, None, "short")])
    records = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).where("value <> ''")
    kept = records.where("NOT contains(value, 'WARC-Segment-Number: 2')").select(F.concat(F.lit(f"{VERSION}\r\n"), F.expr("rtrim('\\r\\n', value)")))
    kept.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{path}-damaged")
    found = {r.page: r.payload for r in read_archives(spark, f"{path}-damaged").collect()}
    assert found["1"] is None and bytes(found["2"]) == b"short"


def test_files_hold_records_of_the_format(spark, tmp_path):
    path = archived(spark, tmp_path, [(1, "http://a.example/", "body")])
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archive").glob("*.gz"))
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert head.startswith(VERSION.encode()) and fields["WARC-Target-URI"] == "http://a.example/"
    assert block.endswith(b"\r\n\r\n") and int(fields["Content-Length"]) == len(block) - 4
    assert http_payload(block[:-4]) == b"body"
    assert path


def test_chunks_with_extensions_and_cut_off():
    head = b"HTTP/1.1 200 OK\r\nTRANSFER-Encoding: Chunked\r\n\r\n"
    assert http_payload(head + b"3;a=b\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n") == b"abc0123456789"
    assert http_payload(head + b"5\r\nab") is None and http_payload(head) is None
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"


def test_no_pages(spark, tmp_path):
    assert archived_pages(spark, archived(spark, tmp_path, [])).count() == 0
