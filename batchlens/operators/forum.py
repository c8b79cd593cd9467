"""Q&A forum XML dumps: one ``<row .../>`` element per line, per dump file.

Each dump file (Badges.xml, Comments.xml, Posts.xml, Users.xml) has a
declaration, a root tag, row lines and a closing tag. Row lines are parsed by
Spark's XML expression with every attribute read as text (a malformed number
in a typed schema would null the whole row), values keep their surrounding
spaces, and entities are decoded by the XML parser. Typing and the
required/default rules are then plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.parse import iso_millis_ntz, strict_int

ROW_LINE = r"^\s*<row\b"
REQUIRED = "required"
NULL_IF_ABSENT = "null"
QUESTION, ANSWER = 1, 2  # values of PostTypeId


@dataclass(frozen=True)
class Attr:
    name: str        # XML attribute
    column: str      # output column
    kind: str        # "int" (bigint), "str" or "time" (timestamp_ntz)
    absent: object = REQUIRED   # REQUIRED, NULL_IF_ABSENT or a default value


@dataclass(frozen=True)
class Dump:
    file: str
    attrs: tuple[Attr, ...]

    @property
    def columns(self) -> list[str]:
        return ["file_name", "line_pos"] + [a.column for a in self.attrs]


BADGES = Dump("Badges.xml", (
    Attr("Id", "id", "int"), Attr("Name", "name", "str"), Attr("UserId", "user_id", "int")))

COMMENTS = Dump("Comments.xml", (
    Attr("Id", "id", "int"), Attr("PostId", "post_id", "int", 0), Attr("Score", "score", "int", 0),
    Attr("Text", "text", "str", ""), Attr("CreationDate", "creation_date", "time"),
    Attr("UserId", "user_id", "int", NULL_IF_ABSENT)))

POSTS = Dump("Posts.xml", (
    Attr("Id", "id", "int"), Attr("PostTypeId", "post_type_id", "int"),
    Attr("CreationDate", "creation_date", "time"),
    Attr("AcceptedAnswerId", "accepted_answer_id", "int", 0), Attr("Score", "score", "int", 0),
    Attr("ViewCount", "view_count", "int", 0), Attr("AnswerCount", "answer_count", "int", 0),
    Attr("CommentCount", "comment_count", "int", 0), Attr("FavoriteCount", "favorite_count", "int", 0),
    Attr("Body", "body", "str", ""), Attr("Tags", "tags", "str", "")))

USERS = Dump("Users.xml", (
    Attr("Id", "id", "int"), Attr("Reputation", "reputation", "int"),
    Attr("CreationDate", "creation_date", "time"), Attr("DisplayName", "display_name", "str"),
    Attr("LastAccessDate", "last_access_date", "time"),
    Attr("WebsiteUrl", "website_url", "str", NULL_IF_ABSENT), Attr("Location", "location", "str", NULL_IF_ABSENT),
    Attr("AboutMe", "about_me", "str", NULL_IF_ABSENT),
    Attr("Views", "views", "int"), Attr("UpVotes", "up_votes", "int"), Attr("DownVotes", "down_votes", "int"),
    Attr("AccountId", "account_id", "int")))


def row_lines(lines: DataFrame) -> DataFrame:
    """Only ``row`` element lines; declarations (with or without a byte-order mark) and root tags drop."""
    return lines.where(F.col("line").rlike(ROW_LINE))


def _typed(raw: Column, kind: str) -> Column:
    if kind == "int":
        return strict_int(raw, "bigint")
    if kind == "time":
        return iso_millis_ntz(raw)
    return raw


def parse_dump(lines: DataFrame, dump: Dump, links: dict[str, str] | None = None) -> DataFrame:
    """Typed rows of one dump file kind; ``reason`` names the first failing attribute, null when valid.

    ``links`` maps further attributes that hold ids to column names. They do not
    decide whether a row is valid: one that is absent or unreadable gives null.
    """
    links = links or {}
    mine = row_lines(lines).where(F.element_at(F.split(F.col("file_name"), "/"), -1) == dump.file)
    names = [a.name for a in dump.attrs] + list(links)
    schema = T.StructType([T.StructField("_" + name, T.StringType()) for name in names])
    xml = F.from_xml(F.col("line"), schema, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"})
    rows = mine.select("file_name", "line_pos", "line", xml.alias("x"))
    cols, reason = [], F.lit(None).cast("string")
    for a in reversed(dump.attrs):
        raw = F.col(f"x._{a.name}")
        typed = _typed(raw, a.kind)
        if a.absent == REQUIRED:
            value = typed
            missing = raw.isNull()
        else:
            default = F.lit(None) if a.absent == NULL_IF_ABSENT else F.lit(a.absent)
            value = F.when(raw.isNull(), default).otherwise(typed)
            missing = F.lit(False)
        bad = raw.isNotNull() & typed.isNull()
        reason = (F.when(missing, F.lit(f"missing {a.name}"))
                  .when(bad, F.lit(f"bad {a.name}")).otherwise(reason))
        cast_to = {"int": "bigint", "str": "string", "time": "timestamp_ntz"}[a.kind]
        cols.insert(0, value.cast(cast_to).alias(a.column))
    cols += [strict_int(F.col(f"x._{name}"), "bigint").alias(column) for name, column in links.items()]
    return rows.select("file_name", "line_pos", "line", *cols, reason.alias("reason"))


def valid_rows(parsed: DataFrame, dump: Dump, *links: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*dump.columns, *links)


def last_of_id(rows: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of the last row, by file and line, of each id."""
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_pos"))
    return rows.groupBy("id").agg(last.alias("_last")).select("id", "_last.*")


def comments_per_user(comments: DataFrame) -> DataFrame:
    """Comments of each user: user_id, comments. Of comments that repeat an id, the last line counts."""
    return (last_of_id(comments, "user_id").where("user_id IS NOT NULL")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("comments")))


def answered_questions(posts: DataFrame) -> DataFrame:
    """One row per question: question_id, tags, answers and has_accepted.

    ``posts`` are valid posts with ``parent_id``. A question meets its accepted
    answer by grouping on the ids of both, which needs no join and combines
    map-side however many answers one question has.
    """
    asked = F.col("post_type_id") == QUESTION
    pairs = (last_of_id(posts, "post_type_id", "accepted_answer_id", "parent_id", "tags")
             .where(F.col("post_type_id").isin(QUESTION, ANSWER))
             .select(F.when(asked, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
                     F.when(asked, F.col("accepted_answer_id")).otherwise(F.col("id")).alias("answer_id"),
                     asked.alias("asked"), F.when(asked, F.col("tags")).alias("tags"))
             .where("question_id IS NOT NULL")
             .groupBy("question_id", "answer_id")
             .agg(F.count_if(~F.col("asked")).alias("answers"), F.bool_or("asked").alias("asked"), F.max("tags").alias("tags")))
    return (pairs.groupBy("question_id")
            .agg(F.bool_or("asked").alias("asked"), F.max("tags").alias("tags"), F.sum("answers").alias("answers"),
                 F.bool_or(F.col("asked") & (F.col("answers") > 0)).alias("has_accepted"))
            .where("asked").drop("asked"))


def answer_votes(posts: DataFrame) -> DataFrame:
    """How often each user was answered by another: voter (who asked), chosen (who answered), n.

    ``posts`` are valid posts with ``parent_id`` and ``owner_user_id``.
    """
    latest = last_of_id(posts, "post_type_id", "parent_id", "owner_user_id").where("owner_user_id IS NOT NULL")
    questions = latest.where(F.col("post_type_id") == QUESTION).select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("voter"))
    # One user's answers to one question are added up before they meet it.
    answers = (latest.where(F.col("post_type_id") == ANSWER).groupBy("parent_id", F.col("owner_user_id").alias("chosen"))
               .agg(F.count(F.lit(1)).alias("n")))
    return answers.join(questions, "parent_id").where("voter <> chosen").groupBy("voter", "chosen").agg(F.sum("n").alias("n"))


def first_answers(posts: DataFrame) -> DataFrame:
    """How long each answered question waited: question_id, asked_at, first_answer_at, wait_ms.

    ``posts`` has one row per id: ``post_type_id``, ``parent_id`` and ``creation_date``.
    """
    asked, answered = F.col("post_type_id") == QUESTION, F.col("post_type_id") == ANSWER
    waits = (posts.where(asked | answered).groupBy(F.when(asked, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"))
             .agg(F.min(F.when(asked, F.col("creation_date"))).alias("asked_at"), F.min(F.when(answered, F.col("creation_date"))).alias("first_answer_at")))
    return (waits.where("question_id IS NOT NULL AND asked_at IS NOT NULL AND first_answer_at IS NOT NULL")
            .withColumn("wait_ms", F.timestamp_diff("MILLISECOND", F.col("asked_at"), F.col("first_answer_at"))))


def tag_stats(questions: DataFrame) -> DataFrame:
    """Per tag of :func:`answered_questions`: questions, those answered, those with an accepted answer, and answers."""
    tags = F.array_distinct(F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), 1))
    return (questions.select(F.explode(tags).alias("tag"), "answers", "has_accepted").groupBy("tag")
            .agg(F.count(F.lit(1)).alias("questions"), F.count_if(F.col("answers") > 0).alias("answered"),
                 F.count_if("has_accepted").alias("accepted"), F.sum("answers").alias("answers")))


def user_summary(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame) -> DataFrame:
    """Each user's profile beside the numbers of their questions, answers, comments and badges.

    ``posts`` carry ``owner_user_id``. Users without a profile have null
    ``display_name`` and ``reputation``. All rows are counted in one grouping.
    """
    counts = ("questions", "answers", "comments", "badges")

    def rows(user: str, table: DataFrame, **given: Column) -> DataFrame:
        profile = [given.get("display_name", F.lit(None).cast("string")).alias("display_name"),
                   given.get("reputation", F.lit(None).cast("bigint")).alias("reputation")]
        return table.select(F.col(user).alias("user_id"), *profile,
                            *[given.get(name, F.lit(False)).cast("int").alias(name) for name in counts])

    kind = F.col("post_type_id")
    every = (rows("id", last_of_id(users, "display_name", "reputation"),
                  display_name=F.col("display_name"), reputation=F.col("reputation"))
             .unionByName(rows("owner_user_id", last_of_id(posts, "post_type_id", "owner_user_id"),
                               questions=kind == QUESTION, answers=kind == ANSWER))
             .unionByName(rows("user_id", last_of_id(comments, "user_id"), comments=F.lit(True)))
             .unionByName(rows("user_id", last_of_id(badges, "user_id"), badges=F.lit(True))))
    return (every.where("user_id IS NOT NULL").groupBy("user_id")
            .agg(F.max("display_name").alias("display_name"), F.max("reputation").alias("reputation"),
                 *[F.sum(name).alias(name) for name in counts]))
