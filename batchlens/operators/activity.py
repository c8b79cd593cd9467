"""Code-hosting activity events, one JSON object per line.

Events are parsed with a declared, narrow schema: only the fields the queries
use are materialised, and a line that is not a JSON object is caught by the
corrupt-record column instead of failing the job. Every field is read as text,
so one odd value cannot turn a valid object into a corrupt record; times are
converted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.operators.relational import query_view

ACTOR_FIELDS = ["blog", "company", "email", "gravatar_id", "location", "login", "name", "type"]
CORRUPT = "_corrupt_record"

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

# The objects inside an event, and their fields in use.
NESTED_SCHEMA = (f"actor_attributes struct<{', '.join(f'{field}: string' for field in ACTOR_FIELDS)}>, "
                 "repository struct<organization: string>, payload struct<actor: string>")
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

EVENT_COLUMNS = ["file_name", "line_pos", "event_id", "event_type", "created_at", "actor", "actor_attributes",
                 "organization", "payload_actor"]


def parse_events(lines: DataFrame) -> DataFrame:
    """Typed events beside their line; ``reason`` is null for a line holding one JSON object.

    Nested fields are parsed on their own, so that one of another shape, text that
    looks like an object included, gives null and not an invalid line. Spark's parser stops at
    the end of the first value; set inside an array and inside an object, a line
    with anything after its object no longer parses as one element.
    """
    j = F.from_json(F.col("line"), EVENT_SCHEMA, STRICT_JSON)
    listed = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"v":'), "line", F.lit("}")), "v string, _corrupt_record string", STRICT_JSON)
    alone = (F.size(listed) == 1) & held[CORRUPT].isNull()
    nested = F.from_json("line", NESTED_SCHEMA)
    parsed = lines.select("file_name", "line_pos", "line", j.alias("j"), nested.alias("nested"), alone.alias("alone"))
    ok = F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull() & F.coalesce("alone", F.lit(False))
    return parsed.select(
        "file_name", "line_pos", "line",
        F.col("j.id").alias("event_id"),
        F.col("j.type").alias("event_type"),
        F.try_to_timestamp(F.col("j.created_at")).alias("created_at"),
        F.col("j.actor").alias("actor"),
        F.col("nested.actor_attributes").alias("actor_attributes"),
        F.col("nested.repository.organization").alias("organization"),
        F.col("nested.payload.actor").alias("payload_actor"),
        F.when(~ok, F.lit("not_a_json_object")).alias("reason"))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def actor_profiles(events: DataFrame) -> DataFrame:
    """The eight actor attribute fields of every event, taken by name."""
    return events.select(*[F.col(f"actor_attributes.{f}").alias(f) for f in ACTOR_FIELDS])


def actor_blogs(events: DataFrame) -> DataFrame:
    return events.select(F.col("actor_attributes.name").alias("name"), F.col("actor_attributes.blog").alias("blog"))


def blog_lines(blogs: DataFrame) -> DataFrame:
    """``name TAB blog`` text lines; a null field is written as ``null``."""
    def text(c):
        return F.coalesce(F.col(c), F.lit("null"))
    return blogs.select(F.concat(text("name"), F.lit("\t"), text("blog")).alias("value"))


REPO_ORGANIZATIONS_SQL = "SELECT organization FROM {view} WHERE organization IS NOT NULL"


def repo_organizations(events: DataFrame, view: str = "activity_events") -> DataFrame:
    """Organizations of event repositories, as SQL over a temporary view of the events."""
    return query_view(events.sparkSession, events, view, REPO_ORGANIZATIONS_SQL.format(view=view))


def name_handles(events: DataFrame) -> DataFrame:
    """Display name and handle: ``payload.actor`` when present, else the login."""
    return events.select(F.col("actor_attributes.name").alias("name"),
                         F.coalesce(F.col("payload_actor"), F.col("actor_attributes.login")).alias("handle"))


def head_rows(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct event ids by numeric value, one row each.

    Ids are decimal digit strings, so ordering by (length without leading
    zeros, digits) is numeric order for any length; ids of equal value
    written differently ("11", "011") are distinct ids, ordered by their text. The smallest ids come from
    a distinct, whose map-side combine collapses copies of an id, followed by
    a top-n; those at most ``n`` ids are broadcast back to the events, and one
    row per id (the first in file order) is chosen with a ``min_by``
    aggregate, so even an id repeated across a large share of the rows never
    gathers its copies in one task.
    """
    digits = F.regexp_replace(F.col("event_id"), r"^0+(?=.)", "")
    keyed = events.where(F.col("event_id").isNotNull()).withColumns({"_len": F.length(digits), "_digits": digits})
    smallest = (keyed.select("_len", "_digits", "event_id").distinct()
                .orderBy("_len", "_digits", "event_id").limit(n).select("event_id"))
    chosen = keyed.join(F.broadcast(smallest), "event_id")
    first = F.min_by(F.struct("event_type", "created_at", "actor"), F.struct("file_name", "line_pos"))
    return (chosen.groupBy("event_id").agg(first.alias("e"))
            .select("event_id", "e.event_type", "e.created_at", "e.actor"))


def actor_retention(events: DataFrame) -> DataFrame:
    """How many actors come back: first_day, days_later, actors, share (of all actors first seen that day).

    Days are UTC days of ``created_at``. What is gathered per actor is bounded by
    the days that the events span.
    """
    day = F.floor(F.unix_seconds("created_at") / 86_400).cast("int")
    seen = (events.where("actor IS NOT NULL AND created_at IS NOT NULL").groupBy("actor").agg(F.collect_set(day).alias("days"))
            .select(F.array_min("days").alias("first"), F.explode("days").alias("day")))
    counts = seen.groupBy("first", (F.col("day") - F.col("first")).alias("days_later")).agg(F.count(F.lit(1)).alias("actors"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("actors"))).over(Window.partitionBy("first"))
    return counts.select(F.date_from_unix_date("first").alias("first_day"), "days_later", "actors", (F.col("actors") / everyone).alias("share"))


def inferred_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, str, bool]]:
    """Leaf fields of a schema as (dotted path, type, nullable)."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(inferred_fields(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString(), f.nullable))
    return out
