"""Approximate answers with bounded memory and error: distinct counts, quantiles, heavy hitters.

Distinct counts per movie use Spark's HyperLogLog sketch, which stays small for
the many movies with few raters and counts those exactly; its relative standard
error is below 1%.  Quantiles use Spark's Greenwald-Khanna summaries, whose rank
error is ``1 / accuracy`` of the group size, and heavy hitters its frequent-items
sketch.  All of them merge across tasks, so each group is reduced before the
shuffle and no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.config import NO_GENRES
from reelstat.functions.genres import genre_tokens
from reelstat.operators.integrity import catalogue_keys

#: A distinct-count sketch has two to this power of registers at most.
DISTINCT_BITS = 14
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_per_group(df: DataFrame, group: Sequence[str], column: str, alias: str) -> DataFrame:
    """Estimated number of distinct ``column`` values per group."""
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_BITS)).alias(alias))


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per movie over raw rows with a user and a movie."""
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return approx_distinct_per_group(keyed, ["movie_id"], "user_id", "n_raters_est")


def approx_distinct_users_per_year(clean: DataFrame) -> DataFrame:
    """Estimated distinct raters per rating year (null year kept as its own row)."""
    return approx_distinct_per_group(clean, ["rating_year"], "user_id", "n_users_est")


def approx_median_per_movie(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie: exact ``n_votes`` and an approximate median rating ``median_est``."""
    stats = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_est"),
    )
    return stats.join(catalogue_keys(movies), "movie_id", "left_semi")


def approx_quantiles(clean: DataFrame, probabilities: Sequence[float] = DECILES) -> DataFrame:
    """Approximate quantiles of all rating values: one row per probability ``q``."""
    probs = list(probabilities)
    estimates = clean.agg(F.percentile_approx("rating", probs, QUANTILE_ACCURACY).alias("v"))
    return estimates.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value_est"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value_est").alias("value_est"))


#: Values that the frequent-items sketch counts at once; no count is off by more than 4 / this of all rows.
HEAVY_COUNTERS = 20_000


def heavy_hitters(df: DataFrame, column: str, min_share: float, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Values holding about ``min_share`` of non-null rows or more: ``column``, ``n_est``.

    Memory per task is bounded by the sketch.  Every value that holds ``min_share``
    is reported, and none holding less than ``min_share - 8 / counters``.
    """
    margin = 4 / counters
    at_most = int(1 / (min_share - 2 * margin)) + 1
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {at_most}, {counters})").alias("top"), F.count(F.lit(1)).alias("_total")
    )
    rows = found.select("_total", F.inline("top").alias(column, "n_est"))
    return rows.where(F.col("n_est") >= (min_share - margin) * F.col("_total")).drop("_total")


def heavy_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies with at least ``min_share`` of the rows that name a movie: ``movie_id``, ``n_rows_est``."""
    return heavy_hitters(ratings, "movie_id", min_share).select("movie_id", F.col("n_est").cast("bigint").alias("n_rows_est"))


def genre_year_totals(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and estimated users per genre and year, per genre, per year and overall.

    A total has null in place of what it sums over; a movie without genre counts only where
    ``genre`` is null.  The feed is reduced once, to a count and a sketch of users per movie
    and year.  Every line merges these, so a user counts once in each however many genres,
    movies or years they rated.  Ratings without a year are left out.  Columns: ``genre``,
    ``rating_year``, ``n_ratings``, ``n_users_est``.
    """
    per_movie = clean.where("rating_year IS NOT NULL").groupBy("movie_id", "rating_year").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user_id", DISTINCT_BITS).alias("users")
    )
    tokens = movies.select("movie_id", F.explode(genre_tokens(F.col("genres"))).alias("genre")).where(F.col("genre") != NO_GENRES)
    lines = tokens.unionByName(movies.select("movie_id", F.lit(None).cast("string").alias("genre"))).distinct()
    totals = F.explode(F.array(F.col("rating_year"), F.lit(None))).alias("rating_year")
    return (
        per_movie.join(lines, "movie_id")
        .select("genre", totals, "n", "users")
        .groupBy("genre", "rating_year")
        .agg(F.sum("n").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_est"))
    )
