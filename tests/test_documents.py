"""JSON events, forum XML rows and text folders on small hand-built inputs."""

import datetime as dt
import gzip
import json

import pytest

from batchlens.operators import activity, forum
from batchlens.sources.lines import lines_from_rows
from batchlens.sources.sinks import read_text_lines, write_table, write_text_lines
from batchlens.sources.textfiles import read_text_files


def event(i, **extra):
    base = {"id": str(i), "type": "PushEvent", "created_at": "2026-03-01T10:00:00Z", "actor": f"a{i}"}
    base.update(extra)
    return json.dumps(base)


ATTRS = {"blog": "B", "company": "C", "email": "E", "gravatar_id": "G", "location": "L", "login": "LG",
         "name": "N", "type": "T"}


def test_events_select_fields_by_name(spark):
    # Made-up events; every attribute has its own value so a positional binding would show.
    rows = [("e", 0, event(12, actor_attributes=ATTRS, repository={"organization": "org"},
                           payload={"actor": "handle"})),
            ("e", 1, event(3, actor_attributes={"login": "only-login"})),
            ("e", 2, event(3, actor_attributes={"login": "only-login"})),
            ("e", 3, event(100)),
            ("e", 4, '{"id": "7", "type": "X", "actor_attributes": {"name": "\\u03bb"'),
            ("e", 5, "[1, 2]"), ("e", 6, ""), ("e", 7, "null"), ("e", 8, '{"id": "0011"}')]
    parsed = activity.parse_events(lines_from_rows(spark, rows))
    reasons = {r.line_pos: r.reason for r in parsed.collect()}
    assert [p for p, why in reasons.items() if why] == [4, 5, 6, 7]
    ev = activity.valid_events(parsed)
    prof = activity.actor_profiles(ev.where("event_id = '12'")).first()
    assert tuple(prof) == ("B", "C", "E", "G", "L", "LG", "N", "T")
    handles = sorted((r.name or "", r.handle or "") for r in activity.name_handles(ev).collect())
    assert handles == [("", ""), ("", ""), ("", "only-login"), ("", "only-login"), ("N", "handle")]
    assert [r.organization for r in activity.repo_organizations(ev).collect()] == ["org"]
    head = [r.event_id for r in activity.head_rows(ev, 3).orderBy("event_id").collect()]
    assert sorted(head, key=int) == ["3", "0011", "12"]
    assert ev.where("event_id = '12'").first().created_at == dt.datetime(2026, 3, 1, 10, 0, 0)


# Invented forum rows in the dump layout.
DUMP = [
    ("d/Comments.xml", 0, '﻿<?xml version="1.0" encoding="utf-8"?>'),
    ("d/Comments.xml", 1, "<comments>"),
    ("d/Comments.xml", 2, '  <row Id="61" PostId="40" Score="7" Text="x &quot;y&quot; &amp; z " '
                          'CreationDate="2025-04-09T06:21:55.250" UserId="505" />'),
    ("d/Comments.xml", 3, '  <row Id="2" CreationDate="2025-04-09T06:21:55.250" UserDisplayName="x" />'),
    ("d/Comments.xml", 4, '  <row Id="3" Score="1e3" CreationDate="2025-04-09T06:21:55.250" />'),
    ("d/Comments.xml", 5, '  <row Id="4" PostId="3" />'),
    ("d/Comments.xml", 6, "</comments>"),
    ("d/Posts.xml", 2, '  <row Id="40" PostTypeId="1" AcceptedAnswerId="44" CreationDate="2025-08-20T11:03:27.045" '
                       'Score="6" ViewCount="812" Body="&lt;p&gt;x&lt;/p&gt;&#xA;" OwnerUserId="77" '
                       'Tags="&lt;sourdough&gt;&lt;ovens&gt;" AnswerCount="2" CommentCount="9" FavoriteCount="4" />'),
    ("d/Users.xml", 2, '  <row Id="-1" Reputation="1" CreationDate="2025-08-20T11:03:27.045" DisplayName="C" '
                       'LastAccessDate="2025-08-20T11:03:27.045" Views="3" UpVotes="31" DownVotes="12" '
                       'AccountId="-1" />'),
    ("d/Users.xml", 3, '  <row Id="5" Reputation="lots" CreationDate="2025-08-20T11:03:27.045" DisplayName="C" '
                       'LastAccessDate="2025-08-20T11:03:27.045" Views="0" UpVotes="1" DownVotes="1" AccountId="9" />'),
]


def test_a_line_must_hold_one_json_object(spark):
    # Deliberately odd lines; the first three are valid objects with fields of another shape.
    texts = ['{"id":"1","repository":"none"}', '{"id":"2","payload":[1]}', '{"id":"3","actor_attributes":7}',
             '{"id":"4"} trailing', '{"id":"5"}{"id":"6"}', "{'id':'7'}", '{"id":"8"}] junk', '{"id":"9"},{"id":"10"}']
    parsed = activity.parse_events(lines_from_rows(spark, [("e", i, t) for i, t in enumerate(texts)]))
    assert sorted(r.event_id for r in activity.valid_events(parsed).collect()) == ["1", "2", "3"]


def test_text_that_looks_like_an_object_is_text(spark):
    # Made-up events; in the first, objects are written as text.
    texts = ['{"id":"1","repository":"{\\"organization\\":\\"o\\"}","actor_attributes":"{\\"name\\":\\"n\\"}","payload":"{\\"actor\\":\\"a\\"}"}',
             '{"id":"2","repository":{"organization":"o"},"actor_attributes":"none","payload":{"actor":"a"}}',
             '{"id":"3","repository":[1],"actor_attributes":{"name":5,"blog":null,"more":{}},"payload":null}']
    parsed = activity.parse_events(lines_from_rows(spark, [("e", i, t) for i, t in enumerate(texts)]))
    found = [(r.organization, r.payload_actor, r.actor_attributes and r.actor_attributes.name) for r in activity.valid_events(parsed).orderBy("event_id").collect()]
    assert found == [(None, None, None), ("o", "a", None), (None, None, "5")]


def test_file_names_are_given_as_written(spark, tmp_path):
    folder = tmp_path / "my texts+50%"
    folder.mkdir()
    names = ["a b.txt", "100%.txt", "c+d.txt", "é.txt", "e%20f.txt"]
    for name in names:
        (folder / name).write_text("line\n")
    assert sorted(r.file_name for r in read_text_files(spark, str(folder)).collect()) == sorted(names)


def test_forum_rows(spark):
    df = lines_from_rows(spark, DUMP)
    assert forum.row_lines(df).count() == 7
    comments = {r.line_pos: r for r in forum.parse_dump(df, forum.COMMENTS).collect()}
    c = comments[2]
    assert (c.id, c.post_id, c.score, c.user_id, c.reason) == (61, 40, 7, 505, None)
    assert c.text == 'x "y" & z '
    assert c.creation_date == dt.datetime(2025, 4, 9, 6, 21, 55, 250000)
    d = comments[3]
    assert (d.post_id, d.score, d.text, d.user_id, d.reason) == (0, 0, "", None, None)
    assert comments[4].reason == "bad Score"
    assert comments[5].reason == "missing CreationDate"
    post = forum.parse_dump(df, forum.POSTS).first()
    assert post.body == "<p>x</p>\n" and post.tags == "<sourdough><ovens>" and post.view_count == 812
    users = {r.line_pos: r for r in forum.parse_dump(df, forum.USERS).collect()}
    assert (users[2].id, users[2].account_id, users[2].up_votes, users[2].website_url) == (-1, -1, 31, None)
    assert users[3].reason == "bad Reputation"


def test_white_space_in_forum_values(spark):
    # Literal tabs and carriage returns are white space to XML; character references keep theirs.
    lines = lines_from_rows(spark, [("d/Badges.xml", 2, '  <row Id="1" UserId="2" Name=" a\tb\rc&#x9;d&#xA;e  " />\r')])
    row = forum.valid_rows(forum.parse_dump(lines, forum.BADGES), forum.BADGES).first()
    assert (row.id, row.user_id, row.name) == (1, 2, " a b c\td\ne  ")


def test_comments_per_user_count_an_id_once(spark):
    row = '<row Id="{}" CreationDate="2025-04-09T06:21:55.250"{} />'
    rows = [("b/Comments.xml", 0, row.format(1, ' UserId="8"')), ("a/Comments.xml", 5, row.format(1, ' UserId="7"')),
            ("a/Comments.xml", 6, row.format(2, ' UserId="8"')), ("a/Comments.xml", 7, row.format(3, "")),
            ("a/Comments.xml", 8, row.format(4, ' UserId="-1"'))]
    comments = forum.valid_rows(forum.parse_dump(lines_from_rows(spark, rows), forum.COMMENTS), forum.COMMENTS)
    assert {r.user_id: r.comments for r in forum.comments_per_user(comments).collect()} == {8: 2, -1: 1}


def test_text_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "texts"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.txt").write_bytes(b"one\r\ntwo\n\nlast\n")
    with gzip.open(folder / "sub" / "b.txt.gz", "wb") as fh:
        fh.write("é\nsecond line\n".encode("utf-8"))
    big = "".join(f"line {i}\n" for i in range(3000))
    (folder / "big.txt").write_text(big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.file_name, r.line_pos, r.line) for r in read_text_files(spark, str(folder)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted([("a.txt", 0, "one\r"), ("a.txt", 1, "two"), ("a.txt", 2, ""), ("a.txt", 3, "last"),
                   ("sub/b.txt", 0, "é"), ("sub/b.txt", 1, "second line")] +
                  [("big.txt", i, f"line {i}") for i in range(3000)])
    assert got == want


def test_writers_refuse_existing_folders(spark, tmp_path):
    df = spark.createDataFrame([("a\tb",), ("c\r",)], "value string")
    write_text_lines(df, "value", str(tmp_path / "t"))
    assert sorted(r.line for r in read_text_lines(spark, str(tmp_path / "t")).collect()) == ["a\tb", "c\r"]
    with pytest.raises(Exception):
        write_text_lines(df, "value", str(tmp_path / "t"))
    write_table(df, str(tmp_path / "p"))
    with pytest.raises(Exception):
        write_table(df, str(tmp_path / "p"))


def test_head_rows_keeps_differently_written_ids_apart(spark):
    rows = [("e", i, event(v)) for i, v in enumerate(["011", "11", "9", "100", "011", "12", "0"])]
    ev = activity.valid_events(activity.parse_events(lines_from_rows(spark, rows)))
    got = sorted(r.event_id for r in activity.head_rows(ev, 4).collect())
    assert got == sorted(["0", "9", "011", "11"])


def test_raw_json_and_xml_folders(spark, tmp_path):
    folder = tmp_path / "raw"
    (folder / "events").mkdir(parents=True)
    (folder / "dump1").mkdir()
    # Made-up events; the second line is deliberately broken JSON.
    with gzip.open(folder / "events" / "a.json.gz", "wt", encoding="utf-8") as fh:
        fh.write(event(5, actor_attributes=ATTRS) + "\n" + "{broken\n")
    # Made-up dump rows.
    (folder / "dump1" / "Badges.xml").write_text(
        '<?xml version="1.0" encoding="utf-8"?>\n<badges>\n  <row Id="1" UserId="2" Name="Critic" />\n</badges>\n')
    lines = read_text_files(spark, str(folder))
    ev = activity.valid_events(activity.parse_events(lines))
    assert [(r.file_name, r.line_pos, r.event_id) for r in ev.collect()] == [("events/a.json", 0, "5")]
    badges = forum.valid_rows(forum.parse_dump(lines, forum.BADGES), forum.BADGES)
    assert [(r.file_name, r.line_pos, r.id, r.name, r.user_id) for r in badges.collect()] == \
        [("dump1/Badges.xml", 2, 1, "Critic", 2)]


def test_forum_times_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F
    from batchlens.functions.parse import iso_millis_ntz
    df = spark.createDataFrame([("2025-03-09T02:30:00.000",), ("2025-02-30T01:00:00.000",),
                                ("2025-01-16T24:00:00.000",), ("2025-01-16T14:59:60.000",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.t for r in df.select(iso_millis_ntz(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2025, 3, 9, 2, 30), None, None, None]
