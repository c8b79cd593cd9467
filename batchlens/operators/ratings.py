"""Movie catalog, viewer profiles and ratings, all ``::``-separated.

Ratings grow with the data; the catalog (a few thousand movies) and the viewer
table (a few thousand viewers) do not. Spark broadcasts them where their size
allows, and ratings are pre-aggregated per (user, movie) before any join so that repeated and hot keys
shrink before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.codes import AGE_BANDS, GENDERS, GENRES, OCCUPATIONS, decode, literal_map
from batchlens.functions.parse import field, split_fields, strict_int
from batchlens.operators.numbering import rank_bounded
from batchlens.operators.relational import count_each, distinct_rows, head_rows

SEP = "::"
# Valid id and rating ranges, inclusive.
USER_RANGE = (1, 6040)
MOVIE_RANGE = (1, 3952)
RATING_RANGE = (1, 5)
# Catalog titles end in the release year: "Title (1995)". Any character may appear in the title.
TITLE_YEAR = r"(?s)^(.*)\s\((\d+)\)\z"

MOVIE_COLUMNS = ["file_name", "line_pos", "movie_id", "title", "year", "genres"]
VIEWER_COLUMNS = ["file_name", "line_pos", "user_id", "gender", "age", "occupation", "zip"]
RATING_COLUMNS = ["file_name", "line_pos", "user_id", "movie_id", "rating", "rated_at"]


def split_title(raw):
    """(title, year) of a catalog title; the whole text and null when no year ends it."""
    has_year = raw.rlike(TITLE_YEAR)
    title = F.when(has_year, F.regexp_extract(raw, TITLE_YEAR, 1)).otherwise(raw)
    year = F.when(has_year, F.regexp_extract(raw, TITLE_YEAR, 2).try_cast("int"))
    return title, year


def split_title_year(lines: DataFrame) -> DataFrame:
    """Lines with at least two fields: file_name, line_pos, raw_title, title, year."""
    f = split_fields(F.col("line"), SEP)
    raw = field(f, 2)
    title, year = split_title(raw)
    return (lines.where(F.size(f) >= 2)
            .select("file_name", "line_pos", raw.alias("raw_title"), title.alias("title"), year.alias("year")))


def parse_movies(lines: DataFrame) -> DataFrame:
    """``movie_id::Title (Year)::Genre|Genre``; ``reason`` is null for valid lines.

    Genres must all be known; they are relabelled, made distinct and sorted.
    """
    f = split_fields(F.col("line"), SEP)
    movie_id = strict_int(field(f, 1), "int")
    title, year = split_title(field(f, 2))
    raw_genres = F.split(field(f, 3), r"\|", -1)
    labels = literal_map(GENRES)
    known = F.forall(raw_genres, lambda g: F.array_contains(F.map_keys(labels), g))
    genres = F.array_sort(F.array_distinct(F.transform(raw_genres, lambda g: F.try_element_at(labels, g))))
    reason = (F.when(F.size(f) != 3, F.lit("field_count"))
              .when(movie_id.isNull(), F.lit("bad_movie_id"))
              .when(~known, F.lit("unknown_genre")))
    return lines.select("file_name", "line_pos", "line", movie_id.alias("movie_id"), title.alias("title"),
                        year.alias("year"), genres.alias("genres"), reason.alias("reason"))


def parse_viewers(lines: DataFrame) -> DataFrame:
    """``user_id::gender::age_code::occupation_code::zip`` with codes decoded."""
    f = split_fields(F.col("line"), SEP)
    user_id = strict_int(field(f, 1), "int")
    gender = field(f, 2)
    age = decode(field(f, 3), AGE_BANDS)
    occupation = decode(field(f, 4), OCCUPATIONS)
    reason = (F.when(F.size(f) != 5, F.lit("field_count"))
              .when(user_id.isNull(), F.lit("bad_user_id"))
              .when(~gender.isin(GENDERS), F.lit("unknown_gender"))
              .when(age.isNull(), F.lit("unknown_age"))
              .when(occupation.isNull(), F.lit("unknown_occupation")))
    return lines.select("file_name", "line_pos", "line", user_id.alias("user_id"), gender.alias("gender"),
                        age.alias("age"), occupation.alias("occupation"), field(f, 5).alias("zip"),
                        reason.alias("reason"))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``user_id::movie_id::rating::epoch_seconds`` with the first failing check as ``reason``.

    Reasons: ``malformed`` (not exactly four strict integers in range of int,
    int, int, bigint), then ``user_out_of_range``, ``movie_out_of_range``,
    ``rating_out_of_range``; null when valid.
    """
    f = split_fields(F.col("line"), SEP)
    user_id = strict_int(field(f, 1), "int")
    movie_id = strict_int(field(f, 2), "int")
    rating = strict_int(field(f, 3), "int")
    rated_at = strict_int(field(f, 4), "bigint")
    malformed = ((F.size(f) != 4) | user_id.isNull() | movie_id.isNull() | rating.isNull() | rated_at.isNull())
    reason = (F.when(malformed, F.lit("malformed"))
              .when(~user_id.between(*USER_RANGE), F.lit("user_out_of_range"))
              .when(~movie_id.between(*MOVIE_RANGE), F.lit("movie_out_of_range"))
              .when(~rating.between(*RATING_RANGE), F.lit("rating_out_of_range")))
    return lines.select("file_name", "line_pos", "line", user_id.alias("user_id"), movie_id.alias("movie_id"),
                        rating.alias("rating"), rated_at.alias("rated_at"), reason.alias("reason"))


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    return distinct_rows(ratings.select("user_id", "movie_id", "rating", "rated_at"))


RATING_KEY = ["user_id", "movie_id"]
LATEST_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, movie) the rating with the greatest rated_at, then the last in file order."""
    latest = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "file_name", "line_pos"))
    return (ratings.groupBy("user_id", "movie_id").agg(latest.alias("r"))
            .select("user_id", "movie_id", "r.rating", "r.rated_at"))


def merge_ratings(table: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Merge newly arrived ratings into a ratings table keyed by (user, movie).

    A newer ``rated_at`` replaces the stored rating; among the new ratings the
    greatest rated_at wins, then the last in file order. A stored rating
    newer than every arriving one is kept.
    """
    old = table.select(*LATEST_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("file_name"),
                       F.lit(None).cast("bigint").alias("line_pos"))
    new = new_ratings.select(*LATEST_COLUMNS, F.lit(1).alias("_src"), "file_name", "line_pos")
    latest = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "_src", "file_name", "line_pos"))
    return (old.unionByName(new).groupBy(*RATING_KEY).agg(latest.alias("r"))
            .select("user_id", "movie_id", "r.rating", "r.rated_at"))


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Ratings per user with a rank; at most 6040 users, so the ranking window stays small."""
    counts = count_each(ratings, "user_id", name="ratings")
    return rank_bounded(counts, [F.col("ratings").desc(), F.col("user_id")], "rank")


def most_rated_movie(ratings: DataFrame) -> DataFrame:
    return head_rows(count_each(ratings, "movie_id", name="ratings"), 1, F.col("ratings").desc(), "movie_id")


def five_star_counts(ratings: DataFrame, stars: int = 5) -> DataFrame:
    """Movies by number of top ratings; at most 3952 movies, so the ranking window stays small."""
    counts = (ratings.where(F.col("rating") == stars)
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("five_stars")))
    return rank_bounded(counts, [F.col("five_stars").desc(), F.col("movie_id")], "rank")


_LOW32 = (1 << 32) - 1
_MOVIE_SLICES = 16


def favourite_movie(ratings: DataFrame) -> DataFrame:
    """Each user's highest-rated movie, ties to the smallest movie id.

    Rating and movie id (both validated, non-negative ints) are packed into
    one long, ``rating * 2^32 + (2^32 - 1 - movie_id)``, whose maximum is the
    highest rating with the smallest movie id. A plain ``max`` over a long is a
    code-generated hash aggregate that combines map-side, so a user with a
    large share of all ratings stays cheap and no partition is sorted.
    """
    packed = (F.col("rating").cast("bigint") * F.lit(1 << 32)) + (F.lit(_LOW32) - F.col("movie_id").cast("bigint"))
    best = ratings.groupBy("user_id").agg(F.max(packed).alias("_best"))
    return best.select(
        "user_id",
        (F.lit(_LOW32) - F.col("_best").bitwiseAND(F.lit(_LOW32))).cast("int").alias("movie_id"),
        F.shiftright(F.col("_best"), 32).cast("int").alias("rating"))


def similar_movies(latest: DataFrame, k: int = 10) -> DataFrame:
    """For each movie the ``k`` others that its viewers rated most alike: movie_id, rank, similar_movie_id, raters, similarity.

    ``latest`` has one valid rating per user and movie. Similarity is the cosine
    of two movies' ratings. Listing all pairs of movies that each user rated
    would grow with the square of a busy user's ratings. The movies are dealt to
    slices instead, and each group multiplies the ratings of two slices; valid
    ids bound the users of a movie and so the size of a group.
    """
    vectors = latest.groupBy("movie_id").agg(F.collect_list("user_id").alias("users"), F.collect_list("rating").alias("stars"))
    mine, other = (F.col("movie_id") % _MOVIE_SLICES).alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(_MOVIE_SLICES - 1))).alias("other")

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        # Sums of products of ratings stay far below 2**24, so 32-bit floats hold them exactly.
        stars = np.zeros((len(rows), USER_RANGE[1] + 1), dtype=np.float32)
        for row, (users, given) in enumerate(zip(rows["users"], rows["stars"])):
            stars[row, users] = given
        return stars

    def best(ids: np.ndarray, others: np.ndarray, raters: np.ndarray, cosine: np.ndarray) -> Iterator[pd.DataFrame]:
        """The nearest of ``others`` for each of ``ids``."""
        for at, movie in enumerate(ids):
            shared = np.flatnonzero((raters[at] > 0) & (others != movie))
            top = shared[np.lexsort((others[shared], -raters[at, shared], -cosine[at, shared]))][:k]
            yield pd.DataFrame({"movie_id": movie, "similar_movie_id": others[top], "raters": raters[at, top].astype(np.int64), "similarity": cosine[at, top]})

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        first, second = (group[group["slice"] == s] for s in (low, high))
        a, b = matrix(first), matrix(second)
        squares = [np.square(m).sum(axis=1, dtype=np.float64) for m in (a, b)]
        raters = (a > 0).astype(np.float32) @ (b > 0).astype(np.float32).T
        cosine = np.floor((a @ b.T) / np.sqrt(squares[0][:, None] * squares[1]) * 1e6 + 0.5) / 1e6
        ids, others = first["movie_id"].to_numpy(), second["movie_id"].to_numpy()
        found = [*best(ids, others, raters, cosine), *(best(others, ids, raters.T, cosine.T) if low != high else [])]
        return pd.concat(found) if found else pd.DataFrame(columns=["movie_id", "similar_movie_id", "raters", "similarity"])

    pairs = (vectors.select(mine, other, "movie_id", "users", "stars")
             .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}).drop("other")
             .groupBy("low", "high").applyInPandas(nearest, "movie_id int, similar_movie_id int, raters long, similarity double"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("raters"), "similar_movie_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "similar_movie_id", "raters", "similarity"))


def recommended_movies(latest: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies that suit each user best of those they have not rated: user_id, rank, movie_id, score.

    Each rated movie speaks for its neighbours in ``similar``, or against them if
    it was rated below three stars. Similarities have six decimals, so scores are
    added up as whole millionths. Movies that do not score above 0 are left out.
    """
    votes = (latest.where("rating <> 3").join(similar, "movie_id")
             .select("user_id", F.col("similar_movie_id").alias("movie_id"),
                     (F.round(F.col("similarity") * 1_000_000).cast("bigint") * (F.col("rating") - 3)).alias("vote")))
    scores = votes.groupBy("user_id", "movie_id").agg(F.sum("vote").alias("score")).where("score > 0")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return (scores.join(latest.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", (F.col("score") / 1_000_000).alias("score")))


def _per_user_movie(ratings: DataFrame) -> DataFrame:
    """Ratings pre-aggregated per (user, movie): n and the rating sum."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("rating_sum"))


def _movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) of the valid catalog; only ids a valid rating can carry."""
    return (movies.where(F.col("movie_id").between(*MOVIE_RANGE))
            .select("movie_id", F.explode("genres").alias("genre")))


def user_rated_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per (user, genre); a rating counts once for each genre of its movie."""
    joined = _per_user_movie(ratings).join(_movie_genres(movies), "movie_id")
    return joined.groupBy("user_id", "genre").agg(F.sum("n").cast("bigint").alias("ratings"))


def genre_five_star_share(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings, those of five stars, and their share."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") == 5).alias("best"))
    totals = (per_movie.join(_movie_genres(movies), "movie_id").groupBy("genre")
              .agg(F.sum("n").alias("ratings"), F.sum("best").alias("five_stars")))
    return totals.withColumn("share", F.col("five_stars") / F.col("ratings"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings, mean rating and distinct raters, from two combining aggregations."""
    joined = _per_user_movie(ratings).join(_movie_genres(movies), "movie_id")
    per_user = joined.groupBy("genre", "user_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("s"))
    return per_user.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("s").cast("double") / F.sum("n").cast("double")).alias("mean_rating"),
        F.count(F.lit(1)).alias("raters"))


def age_band_genre_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings and mean rating per (viewer age band, genre)."""
    ages = viewers.where(F.col("user_id").between(*USER_RANGE)).select("user_id", "age")
    joined = _per_user_movie(ratings).join(_movie_genres(movies), "movie_id").join(ages, "user_id")
    return joined.groupBy("age", "genre").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("rating_sum").cast("double") / F.sum("n").cast("double")).alias("mean_rating"))
