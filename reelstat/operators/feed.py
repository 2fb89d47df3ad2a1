"""Audits of the raw ratings feed: lateness, re-deliveries, re-ratings and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.config import PAIR_KEY, RATING_COLUMNS
from reelstat.operators.cleaning import is_complete

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86400
WEEK_SECONDS = 7 * SECONDS_PER_DAY


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def lag_seconds(ingested_at: Column, rated_at: Column) -> Column:
    """Whole seconds from ``rated_at`` to ``ingested_at``, rounded down."""
    return F.floor(F.unix_micros(ingested_at) / F.lit(MICROS_PER_SECOND)).cast("bigint") - rated_at


def feed_lag_by_day(ratings: DataFrame, late_after_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Per UTC day of ``ingested_at``: rows, rows more than a week late, rows without ``rated_at``."""
    whole = lag_seconds(F.col("ingested_at"), F.col("rated_at"))
    has_fraction = F.pmod(F.unix_micros("ingested_at"), F.lit(MICROS_PER_SECOND)) > 0
    late = F.col("rated_at").isNotNull() & (
        (whole > late_after_seconds) | ((whole == late_after_seconds) & has_fraction)
    )
    return ratings.groupBy(utc_day(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("rated_at").isNull()).alias("n_no_time"),
    )


def late_ratings(ratings: DataFrame, lag_days: int = 7) -> DataFrame:
    """Rows that reached the feed more than ``lag_days`` after they were made, with ``lag_seconds``."""
    lag = lag_seconds(F.col("ingested_at"), F.col("rated_at"))
    return ratings.withColumn("lag_seconds", lag).where(
        F.col("rated_at").isNotNull() & (F.col("lag_seconds") > lag_days * SECONDS_PER_DAY)
    )


def redelivered_rows(ratings: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, with ``n_copies``.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs with several complete rows: ``n_rows``, ``n_values``, ``min_rating``, ``max_rating``.

    Rows are first counted per (pair, value), so distinct values come from a
    second, already reduced aggregation rather than a distinct-count shuffle.
    """
    per_value = (
        ratings.where(is_complete())
        .groupBy(*PAIR_KEY, "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy(*PAIR_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def skewed_movies(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all clean ratings: ``n_ratings``, ``share``.

    The per-movie counts (one row per movie) are checkpointed when this is
    called, so the total and the shares read them without cleaning the feed
    twice.
    """
    per_movie = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")).checkpoint()
    total = per_movie.select(F.sum("n_ratings")).scalar()
    return per_movie.withColumn("share", F.col("n_ratings") / total).where(F.col("share") >= share)
