"""Queries over the movie catalog, viewer profiles and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import ratings as r
from batchlens.plans.common import ingest_checked
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_table


def _parsed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.parse_ratings(read_lines(spark, table_path(tables_dir, "rating_lines")))


def _parsed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.parse_movies(read_lines(spark, table_path(tables_dir, "movie_lines")))


def _parsed_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.parse_viewers(read_lines(spark, table_path(tables_dir, "viewer_lines")))


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.valid(_parsed_ratings(spark, tables_dir), r.RATING_COLUMNS)


def valid_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.valid(_parsed_movies(spark, tables_dir), r.MOVIE_COLUMNS)


def valid_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.valid(_parsed_viewers(spark, tables_dir), r.VIEWER_COLUMNS)


def ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog rows; bad lines go to the quarantine with a reason."""
    return ingest_checked(spark, _parsed_movies(spark, tables_dir), r.MOVIE_COLUMNS, "movies")


def ingest_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer profiles with decoded codes; unknown codes go to the quarantine."""
    return ingest_checked(spark, _parsed_viewers(spark, tables_dir), r.VIEWER_COLUMNS, "viewers")


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings table; malformed and out-of-range lines go to the quarantine."""
    return ingest_checked(spark, _parsed_ratings(spark, tables_dir), r.RATING_COLUMNS, "ratings")


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating line with the reason it fails validation (null when valid)."""
    return _parsed_ratings(spark, tables_dir).select("file_name", "line_pos", "reason")


def split_title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles split into title and year."""
    return r.split_title_year(read_lines(spark, table_path(tables_dir, "movie_lines")))


def dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings without exact repeats."""
    return r.dedup_ratings(valid_ratings(spark, tables_dir))


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table keyed by (user, movie), later ratings replacing earlier ones.

    The valid ratings are merged into an empty ratings table stored under the
    shared folder (:func:`run_rating_merge`); the merged table is read back.
    """
    out = new_output_dir(spark, "latest-ratings")
    write_table(spark.createDataFrame([], "user_id int, movie_id int, rating int, rated_at bigint"), f"{out}/v0")
    return run_rating_merge(spark, f"{out}/v0", valid_ratings(spark, tables_dir), f"{out}/v1")


def run_rating_merge(spark: SparkSession, table_dir: str, new_ratings: DataFrame, new_dir: str) -> DataFrame:
    """Merge ``new_ratings`` into the ratings table at ``table_dir``, writing the new version to ``new_dir``."""
    write_table(r.merge_ratings(spark.read.parquet(table_dir), new_ratings), new_dir)
    return spark.read.parquet(new_dir)


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per user, largest first."""
    return r.ratings_per_user(valid_ratings(spark, tables_dir))


def most_rated_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie with the most ratings."""
    return r.most_rated_movie(valid_ratings(spark, tables_dir))


def five_star_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-star ratings per movie, ranked."""
    return r.five_star_counts(valid_ratings(spark, tables_dir))


def favourite_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's highest-rated movie."""
    return r.favourite_movie(valid_ratings(spark, tables_dir))


def user_rated_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per user and genre."""
    return r.user_rated_genres(valid_ratings(spark, tables_dir), valid_movies(spark, tables_dir))


def genre_five_star_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each genre's ratings that give five stars."""
    return r.genre_five_star_share(valid_ratings(spark, tables_dir), valid_movies(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, mean rating and raters per genre."""
    return r.genre_rating_stats(valid_ratings(spark, tables_dir), valid_movies(spark, tables_dir))


def age_band_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating per viewer age band and genre."""
    return r.age_band_genre_ratings(valid_ratings(spark, tables_dir), valid_movies(spark, tables_dir),
                                    valid_viewers(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation job: for each movie the ten that the same viewers rated most alike."""
    return r.similar_movies(r.latest_ratings(valid_ratings(spark, tables_dir)))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal recommendation job: the ten unseen movies that suit each user best, by the movies they rated."""
    latest = r.latest_ratings(valid_ratings(spark, tables_dir))
    return r.recommended_movies(latest, r.similar_movies(latest))
