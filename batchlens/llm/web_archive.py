"""Write web pages as WARC records, and read archives back.

A page's record holds an HTTP response whose body is sent in chunks. Large
records are cut into segments: the first keeps the type of the record, and
continuation records name it as their origin. Pages with the payload of another
page are stored as revisits of that page's record.

To read, the segments of a record are grouped by their origin, put in order and
checked against the total length; then the chunks are joined to the payload.

Records are written with Spark's text sink: what ends a record in the format,
two line breaks, is the sink's line separator. Files are gzipped, so one task
reads each from start to end, holding one record at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups
from batchlens.session import shared_dir

VERSION = "WARC/1.1"
BREAK = "\r\n"
CHUNK_BYTES = 4096
SEGMENT_BYTES = 1 << 14
HTTP_HEAD = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD = "record_id string, type string, page string, origin string, segment int, total long, refers_to string, block binary"
# The header field behind each column of a record; Page-ID is an extension of the format.
_FIELDS = {"record_id": b"warc-record-id", "type": b"warc-type", "page": b"page-id", "origin": b"warc-segment-origin-id",
           "segment": b"warc-segment-number", "total": b"warc-segment-total-length", "refers_to": b"warc-refers-to"}


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _pieces(data: Column, size: int) -> Column:
    """Binary data cut into an array of strings of ``size`` bytes; empty data has no piece."""
    starts = F.filter(F.sequence(F.lit(0), F.octet_length(data), F.lit(size)), lambda at: at < F.octet_length(data))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)).cast("string"))


def _chunked(payload: Column) -> Column:
    chunks = F.transform(_pieces(payload, CHUNK_BYTES), lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(BREAK), c, F.lit(BREAK)))
    return F.concat(F.array_join(chunks, ""), F.lit(f"0{BREAK}{BREAK}"))


def _urn(*parts: Column) -> Column:
    """A record's name: a hash of what identifies it, in the form of a UUID."""
    digest = F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _header(fields: dict[str, Column]) -> Column:
    """Header lines of a record; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat_ws(BREAK, F.lit(VERSION), *lines, F.lit(BREAK))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   written_at: datetime | None = None) -> None:
    """Write a record for each page to gzipped archives in the new folder ``path``.

    Of pages with equal bodies, the one with the smallest id is stored and the
    others refer to it; a null body is an empty one and a null id comes last. Line
    breaks in addresses are percent-encoded. Rows that repeat both id and body get
    equal records.
    """
    shared_dir(pages.sparkSession)
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), body.alias("body"), F.sha2(body, 256).alias("content"))
    copies = rows.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    first = F.coalesce("first", "id")
    named = (join_groups(rows, copies, ["content"], "copies")
             .withColumn("name", _urn(F.col("id"), F.col("content"))).withColumn("revisit", ~F.col("id").eqNullSafe(first))
             .withColumn("block", F.when(F.col("revisit"), HTTP_HEAD).otherwise(F.concat(F.lit(HTTP_HEAD), _chunked(F.col("body")))).cast("binary"))
             .select("id", "url", "name", "revisit", _urn(first, F.col("content")).alias("stored"), payload_digest(F.col("body")).alias("digest"),
                     F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("at", "piece")))
    whole, later, last = F.col("total") <= SEGMENT_BYTES, F.col("at") > 0, (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    header = _header({
        "WARC-Type": F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(later, _urn(F.col("name"), F.col("at"))).otherwise(F.col("name")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "Page-ID": F.when(~later, F.col("id")),
        "WARC-Payload-Digest": F.when(~later, F.concat(F.lit("sha1:"), F.col("digest"))),
        "WARC-Profile": F.when(F.col("revisit"), SAME_PAYLOAD),
        "WARC-Refers-To": F.when(F.col("revisit"), F.col("stored")),
        "WARC-Segment-Number": F.when(~whole, F.col("at") + 1),
        "WARC-Segment-Origin-ID": F.when(later, F.col("name")),
        "WARC-Segment-Total-Length": F.when(later & last, F.col("total")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("piece"),
    })
    named.select(F.concat(header, "piece")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[bytes, bytes]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _read_record(text: bytes) -> tuple[dict[bytes, bytes], bytes | None]:
    """Header and block of what stands between two version marks; the block is null if some of it is missing."""
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields.get(b"content-length", 0))
    return fields, rest[:size] if len(rest) >= size else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("page", pa.string()), ("origin", pa.string()),
                        ("segment", pa.int32()), ("total", pa.int64()), ("refers_to", pa.string()), ("block", pa.binary())])
    mark, file, text = f"{VERSION}{BREAK}".encode(), None, b""
    for batch in batches:
        rows = []
        for now, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            # A block may hold the version mark itself; its record then goes on behind it.
            text = text + mark + piece if text and now == file else piece
            file = now
            fields, block = _read_record(text)
            if block is None:
                continue
            text = b""
            if fields.get(b"warc-type"):
                row = {column: fields[name].decode() if name in fields else None for column, name in _FIELDS.items()}
                rows.append(row | {c: int(row[c]) if row[c] else None for c in ("segment", "total")} | {"block": block})
        yield pa.RecordBatch.from_pylist(rows, schema)


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, without the framing of its chunks; null if it breaks off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"chunked" not in _fields(head).get(b"transfer-encoding", b"").lower():
        return body
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        at = end + 2 + size + 2
        if at > len(body):
            return None
        chunks.append(body[end + 2:end + 2 + size])
    return None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the gzipped archives of a folder, one row per record.

    Returns ``record_id``, ``type``, ``page`` (the id given when written),
    ``refers_to`` (the record that a revisit repeats) and ``payload``, which is
    null for revisits and for records of which a part is missing. Records that
    occur twice, as in a file delivered again, are returned twice unless they are
    in segments.
    """

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else http_payload(bytes(b)) for b in blocks], dtype=object)

    text = spark.read.option("lineSep", f"{VERSION}{BREAK}").text(path)
    records = text.select("_metadata.file_path", F.col("value").cast("binary").alias("value")).mapInArrow(_records, _RECORD)
    kept = ["record_id", "type", "page", "refers_to"]
    single = records.where("segment IS NULL AND type IN ('response', 'revisit')").select(*kept, "block")
    # As strings, equal segments of a record delivered twice count once.
    segments = F.sort_array(F.collect_set(F.struct("segment", F.col("block").cast("string").alias("text"))))
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(F.max(F.when(F.col("origin").isNull(), F.col("type"))).alias("type"), F.max("page").alias("page"),
                   F.max("refers_to").alias("refers_to"), F.max("total").alias("total"), segments.alias("segments"))
              .withColumn("block", F.array_join(F.transform("segments", lambda s: s["text"]), "").cast("binary"))
              .where("type IN ('response', 'revisit')")
              .select(*kept, F.when(F.octet_length("block") == F.col("total"), F.col("block")).alias("block")))
    return single.union(joined).select(*kept, F.when(F.col("type") == "response", payload("block")).alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Size and digest of each archived page's payload, read from the archives.

    Returns ``page``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page whose payload a revisit repeats. Sizes and digests of
    revisits come from there, and are null if that record is missing. Rows that
    are equal are returned once.
    """
    shared_dir(spark)
    read = (read_archives(spark, path)
            .select("record_id", "type", "page", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                    payload_digest(F.col("payload")).alias("payload_digest")).distinct().checkpoint())
    facts = ["payload_bytes", "payload_digest"]
    responses = read.where("type = 'response'").select("page", *facts, F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"))
    revisits = read.where("type = 'revisit'").select("page", F.col("refers_to").alias("stored"))
    stored = read.where("type = 'response'").select(F.col("record_id").alias("stored"), F.col("page").alias("refers_to"), *facts)
    sizes = revisits.groupBy("stored").agg(F.count(F.lit(1)).alias("visits")).join(stored, "stored").checkpoint()
    found = join_groups(revisits, sizes, ["stored"], "visits")
    return responses.union(found.select("page", *facts, F.lit("revisit"), "refers_to"))
