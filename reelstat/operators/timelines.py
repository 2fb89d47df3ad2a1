"""Ratings over time: periods in which each rating held, returning raters, mistaken times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.config import PAIR_KEY, CleaningRules
from reelstat.functions.calendar import MICROS_PER_DAY
from reelstat.operators.cleaning import drop_incomplete, in_range

#: Times from this value on are milliseconds given in place of seconds.
LEAST_MILLISECONDS = 100_000_000_000


def in_milliseconds(rated_at: Column) -> Column:
    """True for a time in milliseconds; false for seconds and nulls."""
    return F.coalesce(rated_at >= LEAST_MILLISECONDS, F.lit(False))


def has_true_time() -> Column:
    """True for a row rated between 1970 and its arrival; false or null for others."""
    return (F.col("rated_at") >= 0) & (F.col("rated_at") <= F.unix_seconds("ingested_at"))


def with_true_times(ratings: DataFrame) -> DataFrame:
    """``ratings`` with every ``rated_at`` in seconds, milliseconds rounded down."""
    return ratings.withColumn("rated_at", F.when(in_milliseconds(F.col("rated_at")), F.expr("rated_at div 1000")).otherwise(F.col("rated_at")))


def rating_history(ratings: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Every valid rating of a pair with the period in which it held, in seconds.

    Columns: ``user_id``, ``movie_id``, ``rating``, ``valid_from``, ``valid_to`` (null
    while it holds).  Of several ratings at the same second the highest counts;
    neighbouring periods with the same rating are one.  An invalid rating ends the
    period before it but has none itself.
    """
    rows = drop_incomplete(ratings).where("rated_at IS NOT NULL").groupBy(*PAIR_KEY, "rated_at").agg(F.max("rating").alias("rating"))
    in_time = Window.partitionBy(*PAIR_KEY).orderBy("rated_at")
    changes = rows.withColumn("_before", F.lag("rating").over(in_time)).where("_before IS NULL OR _before <> rating")
    periods = changes.withColumn("valid_to", F.lead("rated_at").over(in_time)).where(in_range(rules))
    return periods.select(*PAIR_KEY, "rating", F.col("rated_at").alias("valid_from"), "valid_to")


def rater_retention(ratings: DataFrame, time_zone: str) -> DataFrame:
    """Users by the month of their first rating, and how many rated again in each later month.

    Columns: ``cohort_month`` (its first day), ``months_since``, ``n_users``,
    ``cohort_users``.  Months are those of the calendar in ``time_zone``, whatever the
    session's own.  Ratings stamped before 1970 or after their arrival don't count.
    """
    events = drop_incomplete(ratings).where((F.col("rated_at") >= 0) & (F.col("rated_at") <= F.unix_seconds("ingested_at")))
    local = F.from_utc_timestamp(F.timestamp_seconds("rated_at"), time_zone)
    day = F.date_from_unix_date(F.floor(F.unix_micros(local) / MICROS_PER_DAY).cast("int"))
    active = events.select("user_id", F.trunc(day, "month").alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    number = lambda month: F.year(month) * 12 + F.month(month)
    counts = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    # every user is active in the first month
    return counts.withColumn("cohort_users", F.max("n_users").over(Window.partitionBy("cohort_month")))
