"""Per-movie statistics and the gold rankings.

Ratings are aggregated per movie *before* meeting the catalogue, so every join
here has a few rows per movie on the rating side, however large the feed.  A
movie holding a large share of the feed is absorbed by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.config import NO_GENRES, RankingRules
from reelstat.functions.genres import genre_tokens
from reelstat.functions.stats import exact_sum, mean_half_up
from reelstat.operators.integrity import catalogue_keys
from reelstat.operators.joins import prepare_side

_DEFAULT = RankingRules()


def movie_stats(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Unrounded mean rating and vote count per movie: ``avg_rating``, ``n_votes``."""
    return ratings.groupBy(key).agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_votes")
    )


def rated_movies(ratings: DataFrame, keys: Sequence[str] = ("movie_id",), places: int = 2) -> DataFrame:
    """Half-up rounded mean (``avg_rating``) and count (``n_votes``) per group of ``keys``."""
    return (
        ratings.groupBy(*keys)
        .agg(exact_sum(F.col("rating")).alias("_sum"), F.count(F.lit(1)).alias("n_votes"))
        .select(*keys, mean_half_up(F.col("_sum"), F.col("n_votes"), places).alias("avg_rating"), "n_votes")
    )


def ranking_order(*extra: Column) -> list[Column]:
    """Order of the rankings: rounded mean desc, votes desc, movie id asc, then ``extra``."""
    return [F.col("avg_rating").desc(), F.col("n_votes").desc(), F.col("movie_id").asc(), *extra]


def top_rated(clean: DataFrame, movies: DataFrame, rules: RankingRules = _DEFAULT) -> DataFrame:
    """Catalogue movies with at least ``min_votes`` clean ratings: ``movie_id, avg_rating, n_votes``.

    Orphan ratings are removed by a semi join of the per-movie aggregate with
    the catalogue keys, which gives the same result as removing them from the
    ratings first, at the cost of one row per movie.
    """
    stats = rated_movies(clean, places=rules.places).where(F.col("n_votes") >= rules.min_votes)
    return stats.join(catalogue_keys(movies), "movie_id", "left_semi").select("movie_id", "avg_rating", "n_votes")


def top_k(ranked: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in ``position``.

    Planned as a top-k (each task keeps its best ``k``) rather than a full sort.
    """
    head = ranked.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def enrich(top: DataFrame, movies: DataFrame, strategy: str = "auto") -> DataFrame:
    """Add title and genres from every catalogue row of each movie.

    A movie listed twice gives two rows, as the catalogue key is not checked.
    ``strategy`` picks the join (see :mod:`reelstat.operators.joins`).
    """
    side = prepare_side(movies.select("movie_id", "title", "genres"), strategy)
    return top.join(side, "movie_id", "inner").select("movie_id", "title", "genres", "avg_rating", "n_votes")


def explode_genres(enriched: DataFrame, sentinel: str = NO_GENRES) -> DataFrame:
    """One row per genre token of each row; null genres give none, the sentinel is dropped."""
    return enriched.withColumn("genre", F.explode(genre_tokens(F.col("genres")))).where(
        F.col("genre") != F.lit(sentinel)
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Number rows from 1 within each group in ``order`` and keep the first ``n``.

    ``row_number`` never exceeds ``n`` rows, even on ties.  Spark plans the
    filter as a per-group limit that runs before the shuffle, so a group
    holding a large share of rows sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w).cast("int")).where(F.col(rank_column) <= n)


def top_per_genre(exploded: DataFrame, rules: RankingRules = _DEFAULT) -> DataFrame:
    """The best ``top_n`` movies of each genre: ``genre, genre_rank, title, avg_rating, n_votes``."""
    ranked = top_n_per_group(
        exploded, ["genre"], ranking_order(F.col("title").asc_nulls_last()), rules.top_n, "genre_rank"
    )
    return ranked.select("genre", "genre_rank", "title", "avg_rating", "n_votes")


def gold_tables(clean: DataFrame, movies: DataFrame, rules: RankingRules = _DEFAULT, strategy: str = "auto") -> dict[str, DataFrame]:
    """The three gold tables from clean ratings and the catalogue."""
    top = top_rated(clean, movies, rules)
    enriched = enrich(top, movies, strategy)
    return {
        "top_rated": top,
        "top_rated_enriched": enriched,
        "top_per_genre": top_per_genre(explode_genres(enriched), rules),
    }


def weighted_top_rated(clean: DataFrame, movies: DataFrame, rules: RankingRules = _DEFAULT) -> DataFrame:
    """Best-rated catalogue movies ranked by a vote-weighted mean.

    ``weighted_rating = (S + m * C) / (n + m)`` where ``S`` and ``n`` are the
    movie's rating sum and count, ``m`` is ``min_votes`` and ``C`` the mean of
    all linked ratings: a movie with few votes is pulled towards the overall
    mean.  Computed exactly on integers (ratings in units of 1/10,000) and
    rounded half up to two places.  Keeps movies with ``n >= min_votes``:
    ``movie_id, n_votes, avg_rating, weighted_rating``.

    The per-movie aggregate (one row per movie) is checkpointed when this is
    called, so the overall mean and the ranking read it without cleaning the
    feed twice.
    """
    scaled = F.round(F.col("rating") * 10_000).cast("decimal(38,0)")
    per_movie = (
        clean.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_votes"), F.sum(scaled).alias("s4"), exact_sum(F.col("rating")).alias("_sum"))
        .join(catalogue_keys(movies), "movie_id", "left_semi")
        .checkpoint()
    )
    totals = per_movie.select(
        F.struct(F.sum("s4").alias("t4"), F.sum("n_votes").cast("decimal(38,0)").alias("tn")).alias("t")
    ).scalar()
    t4, tn = totals.getField("t4"), totals.getField("tn")
    m = F.lit(rules.min_votes).cast("decimal(38,0)")
    n = F.col("n_votes").cast("decimal(38,0)")
    whole = "decimal(38,0)"
    # floor(100 * (S + m C) / (n + m) + 1/2) with S = s4 / 10^4 and C = t4 / (10^4 tn).
    numerator = ((F.col("s4") * tn + m * t4) * 200 + (n + m) * tn * 10_000).cast(whole)
    denominator = ((n + m) * tn * 20_000).cast(whole)
    return (
        per_movie.where(F.col("n_votes") >= rules.min_votes)
        .withColumns({"_num": numerator, "_den": denominator})
        .select(
            "movie_id",
            "n_votes",
            mean_half_up(F.col("_sum"), F.col("n_votes"), rules.places).alias("avg_rating"),
            (F.expr("_num div _den") / 100).cast("double").alias("weighted_rating"),
        )
    )
