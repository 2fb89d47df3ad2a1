"""Referential integrity between ratings and the movie catalogue.

The catalogue never promises a unique ``movie_id``.  Semi and anti joins test
membership only, so a movie listed twice never doubles a rating, and both keep
the ratings' own column order.  Only the catalogue keys take part, so the
catalogue side is as narrow as it can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.joins import prepare_side


def catalogue_keys(movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Distinct catalogue keys."""
    return movies.select(key).distinct()


def find_orphans(ratings: DataFrame, movies: DataFrame, key: str = "movie_id", strategy: str = "auto") -> DataFrame:
    """Ratings whose movie is not in the catalogue (anti join), columns in input order."""
    keys = prepare_side(catalogue_keys(movies, key), strategy)
    return ratings.join(keys, key, "left_anti").select(*ratings.columns)


def drop_orphans(ratings: DataFrame, movies: DataFrame, key: str = "movie_id", strategy: str = "auto") -> DataFrame:
    """Ratings whose movie is in the catalogue (semi join); never multiplies rows."""
    keys = prepare_side(catalogue_keys(movies, key), strategy)
    return ratings.join(keys, key, "left_semi").select(*ratings.columns)


def orphan_keys(ratings: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Distinct unknown movie ids with ``n_ratings``, their number of ratings.

    Ratings are counted per movie before the anti join, so only one row per
    movie meets the catalogue.
    """
    per_movie = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"))
    return per_movie.join(catalogue_keys(movies, key), key, "left_anti").select(key, "n_ratings")


def unrated_movies(ratings: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Distinct catalogue ids that no rating names."""
    rated = ratings.select(key).distinct()
    return catalogue_keys(movies, key).join(rated, key, "left_anti")


def duplicate_catalogue_ids(movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Catalogue ids held by several rows: ``n_rows`` and ``n_versions``.

    ``n_versions`` counts distinct (title, genres) pairs with null equal to
    null; rows are first reduced to distinct versions, then counted per id.
    """
    versions = movies.groupBy(key, "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )
