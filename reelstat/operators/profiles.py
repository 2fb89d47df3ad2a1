"""Profiles of cleaned ratings: per user, per month, per value, per genre, per year.

All means are half-up rounded means of exact decimal sums
(:func:`reelstat.functions.stats.mean_half_up`).  Wherever the catalogue takes
part, ratings are aggregated to one row per movie first, so joins see a few rows
per movie rather than the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.config import NO_GENRES, RankingRules
from reelstat.functions.genres import genre_tokens
from reelstat.functions.stats import exact_sum, mean_half_up
from reelstat.operators.integrity import catalogue_keys
from reelstat.operators.ranking import rated_movies, ranking_order, top_k, top_n_per_group

_DEFAULT = RankingRules()


def user_activity(clean: DataFrame, places: int = 2) -> DataFrame:
    """Per user: ``n_ratings``, ``avg_rating``, ``first_date``, ``last_date`` (null dates ignored)."""
    return (
        clean.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            exact_sum(F.col("rating")).alias("_sum"),
            F.min("rating_date").alias("first_date"),
            F.max("rating_date").alias("last_date"),
        )
        .select(
            "user_id",
            "n_ratings",
            mean_half_up(F.col("_sum"), F.col("n_ratings"), places).alias("avg_rating"),
            "first_date",
            "last_date",
        )
    )


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Number of ratings holding each distinct value (values compared exactly)."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_histogram(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie and rating value: ``n_ratings``; absent combinations have no row."""
    counts = clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(catalogue_keys(movies), "movie_id", "left_semi")


def monthly_ratings(clean: DataFrame, places: int = 2) -> DataFrame:
    """Per calendar month of ``rating_date``: ratings, distinct raters and movies, mean.

    Rows without a date are left out; unknown movies count.
    """
    dated = clean.where(F.col("rating_date").isNotNull()).select(
        F.year("rating_date").alias("rating_year"),
        F.month("rating_date").alias("rating_month"),
        "user_id",
        "movie_id",
        "rating",
    )
    return (
        dated.groupBy("rating_year", "rating_month")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            exact_sum(F.col("rating")).alias("_sum"),
        )
        .select(
            F.col("rating_year").cast("int"),
            F.col("rating_month").cast("int"),
            "n_ratings",
            "n_users",
            "n_movies",
            mean_half_up(F.col("_sum"), F.col("n_ratings"), places).alias("avg_rating"),
        )
    )


def movie_genres(movies: DataFrame, sentinel: str = NO_GENRES) -> DataFrame:
    """Distinct (movie_id, genre) pairs: a movie carries every token of any of its rows.

    Null genres and the sentinel carry none; empty tokens are genres.
    """
    return (
        movies.select("movie_id", F.explode(genre_tokens(F.col("genres"))).alias("genre"))
        .where(F.col("genre") != F.lit(sentinel))
        .distinct()
    )


def genre_summary(clean: DataFrame, movies: DataFrame, places: int = 2) -> DataFrame:
    """Per genre: ``n_movies`` rated, ``n_ratings`` and their ``avg_rating``.

    Ratings are reduced to (count, exact sum) per movie, joined to the movie's
    genres, and summed per genre.
    """
    per_movie = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("rating")).alias("s")
    )
    return (
        per_movie.join(movie_genres(movies), "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n").cast("bigint").alias("n_ratings"),
            F.sum("s").alias("_sum"),
        )
        .select("genre", "n_movies", "n_ratings", mean_half_up(F.col("_sum"), F.col("n_ratings"), places).alias("avg_rating"))
    )


def user_genre_preferences(clean: DataFrame, movies: DataFrame, places: int = 2) -> DataFrame:
    """Per (user, genre): ``n_ratings`` of catalogue movies carrying the genre and their mean.

    The rating side is one row per (user, movie); the genre side is catalogue
    sized.  A movie holding a large share of ratings is split across tasks by
    adaptive skew-join handling, and each task pre-aggregates per (user, genre).
    """
    rows = clean.select("user_id", "movie_id", "rating").join(movie_genres(movies), "movie_id", "inner")
    return (
        rows.groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), exact_sum(F.col("rating")).alias("_sum"))
        .select("user_id", "genre", "n_ratings", mean_half_up(F.col("_sum"), F.col("n_ratings"), places).alias("avg_rating"))
    )


def movie_rating_trend(clean: DataFrame, movies: DataFrame, places: int = 2) -> DataFrame:
    """Per catalogue movie and rating year (null years left out): ``n_votes``, ``avg_rating``."""
    dated = clean.where(F.col("rating_year").isNotNull())
    stats = rated_movies(dated, ["movie_id", "rating_year"], places)
    return stats.join(catalogue_keys(movies), "movie_id", "left_semi").select(
        "movie_id", "rating_year", "n_votes", "avg_rating"
    )


def top_rated_per_year(clean: DataFrame, movies: DataFrame, rules: RankingRules = _DEFAULT) -> DataFrame:
    """Per rating year, the best ``top_n`` catalogue movies with ``min_votes`` ratings that year."""
    dated = clean.where(F.col("rating_year").isNotNull())
    stats = (
        rated_movies(dated, ["rating_year", "movie_id"], rules.places)
        .where(F.col("n_votes") >= rules.min_votes)
        .join(catalogue_keys(movies), "movie_id", "left_semi")
    )
    ranked = top_n_per_group(stats, ["rating_year"], ranking_order(), rules.top_n, "year_rank")
    return ranked.select("rating_year", "year_rank", "movie_id", "avg_rating", "n_votes")


def most_rated(clean: DataFrame, movies: DataFrame, k: int = 10, places: int = 2) -> DataFrame:
    """The ``k`` catalogue movies with the most ratings: ``position, movie_id, n_votes, avg_rating``."""
    stats = rated_movies(clean, places=places).join(catalogue_keys(movies), "movie_id", "left_semi")
    order = [F.col("n_votes").desc(), F.col("movie_id").asc()]
    return top_k(stats, k, order).select("position", "movie_id", "n_votes", "avg_rating")


def best_rated(top: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a top-rated table: ``position, movie_id, avg_rating, n_votes``."""
    return top_k(top, k, ranking_order()).select("position", "movie_id", "avg_rating", "n_votes")


def genre_token_profile(movies: DataFrame) -> DataFrame:
    """Every distinct genre token with ``n_rows`` (rows holding it) and ``n_occurrences``.

    Tokens compare exactly; the sentinel is a token like any other.  Each row
    contributes its distinct tokens with their count in that row.
    """
    tokens = genre_tokens(F.col("genres"))
    per_row = movies.where(F.col("genres").isNotNull()).select(
        F.explode(
            F.transform(
                F.array_distinct(tokens),
                lambda t: F.struct(t.alias("genre"), F.size(F.filter(tokens, lambda x: x == t)).alias("n")),
            )
        ).alias("t")
    )
    return per_row.groupBy(F.col("t.genre").alias("genre")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("t.n").cast("bigint").alias("n_occurrences")
    )


def genre_trend_per_year(clean: DataFrame, movies: DataFrame, places: int = 2) -> DataFrame:
    """Per genre and rating year (null years left out): rated movies, ratings and their mean.

    Ratings are reduced to (count, exact sum) per movie and year before meeting
    the movie's genres, so the join sees one row per movie and year.
    """
    per_movie_year = (
        clean.where(F.col("rating_year").isNotNull())
        .groupBy("movie_id", "rating_year")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("rating")).alias("s"))
    )
    return (
        per_movie_year.join(movie_genres(movies), "movie_id", "inner")
        .groupBy("genre", "rating_year")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n").cast("bigint").alias("n_ratings"),
            F.sum("s").alias("_sum"),
        )
        .select(
            "genre",
            "rating_year",
            "n_movies",
            "n_ratings",
            mean_half_up(F.col("_sum"), F.col("n_ratings"), places).alias("avg_rating"),
        )
    )


# A title ending in a four-digit year in parentheses, spaces allowed after it.
RELEASE_YEAR_PATTERN = r"\((\d{4})\)\s*$"


def release_years(movies: DataFrame) -> DataFrame:
    """Every catalogue row with ``release_year`` read from the end of its title (null if absent)."""
    year = F.regexp_extract(F.col("title"), RELEASE_YEAR_PATTERN, 1)
    return movies.select("movie_id", "title", F.when(year != "", year.cast("int")).alias("release_year"))


def release_year_profile(clean: DataFrame, movies: DataFrame, places: int = 2) -> DataFrame:
    """Per release year: catalogue movies, rated movies, clean ratings and their mean.

    A movie counts once per release year among its catalogue rows; ratings are
    reduced to (count, exact sum) per movie before meeting the years.
    """
    years = release_years(movies).where(F.col("release_year").isNotNull()).select("movie_id", "release_year").distinct()
    per_movie = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("rating")).alias("s"))
    return (
        years.join(per_movie, "movie_id", "left")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.count("n").alias("n_rated_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
            F.sum("s").alias("_sum"),
        )
        .select(
            "release_year",
            "n_movies",
            "n_rated_movies",
            "n_ratings",
            F.when(F.col("n_ratings") > 0, mean_half_up(F.col("_sum"), F.col("n_ratings"), places)).alias("avg_rating"),
        )
    )
