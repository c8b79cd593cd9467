"""Queries over Q&A forum XML dumps (``forum_dump``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import forum
from batchlens.operators.influence import rank_by_votes
from batchlens.operators.relational import head_rows
from batchlens.plans.common import ingest_checked
from batchlens.session import table_path
from batchlens.sources.lines import read_lines


def _forum(spark: SparkSession, tables_dir: str, dump: forum.Dump) -> DataFrame:
    return forum.parse_dump(read_lines(spark, table_path(tables_dir, "forum_dump")), dump)


def xml_row_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the row element lines of the forum dumps."""
    return forum.row_lines(read_lines(spark, table_path(tables_dir, "forum_dump")))


def ingest_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed badges; invalid rows go to the quarantine."""
    return ingest_checked(spark, _forum(spark, tables_dir, forum.BADGES), forum.BADGES.columns, "badges")


def ingest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comments with defaults; invalid rows go to the quarantine."""
    return ingest_checked(spark, _forum(spark, tables_dir, forum.COMMENTS), forum.COMMENTS.columns, "comments")


def comment_activity_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of forum comments each user wrote, the system account included."""
    return forum.comments_per_user(forum.valid_rows(_forum(spark, tables_dir, forum.COMMENTS), forum.COMMENTS))


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = forum.parse_dump(read_lines(spark, table_path(tables_dir, "forum_dump")), forum.POSTS, {"ParentId": "parent_id"})
    return forum.answered_questions(forum.valid_rows(parsed, forum.POSTS, "parent_id"))


def forum_answer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many answers each question has, and whether the one it accepted is among them."""
    return _questions(spark, tables_dir).select("question_id", "answers", "has_accepted")


def forum_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: its questions, how many were answered or have an accepted answer, and all answers."""
    return forum.tag_stats(_questions(spark, tables_dir))


def forum_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forum job: load all four dumps, quarantine invalid rows, and sum up what each user wrote and earned."""
    lines = read_lines(spark, table_path(tables_dir, "forum_dump"))
    owned = forum.parse_dump(lines, forum.POSTS, {"OwnerUserId": "owner_user_id"})
    posts = ingest_checked(spark, owned, [*forum.POSTS.columns, "owner_user_id"], "posts")
    return forum.user_summary(ingest_forum_users(spark, tables_dir), posts, ingest_comments(spark, tables_dir),
                              ingest_badges(spark, tables_dir))


def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts with defaults; invalid rows go to the quarantine."""
    return ingest_checked(spark, _forum(spark, tables_dir, forum.POSTS), forum.POSTS.columns, "posts")


def forum_post_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five valid posts with the smallest ids (ties by file and line), as a preview of the dump."""
    posts = forum.valid_rows(_forum(spark, tables_dir, forum.POSTS), forum.POSTS)
    return head_rows(posts, 5, "id", "file_name", "line_pos")


def ingest_forum_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed forum user profiles; invalid rows go to the quarantine."""
    return ingest_checked(spark, _forum(spark, tables_dir, forum.USERS), forum.USERS.columns, "forum-users")


def forum_expert_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum users ranked by whom they answer: an answer counts for more if its asker is relied on for answers too."""
    lines = read_lines(spark, table_path(tables_dir, "forum_dump"))
    posts = forum.valid_rows(forum.parse_dump(lines, forum.POSTS, {"ParentId": "parent_id", "OwnerUserId": "owner_user_id"}),
                             forum.POSTS, "parent_id", "owner_user_id")
    return rank_by_votes(forum.answer_votes(posts)).withColumnRenamed("member", "user_id")
