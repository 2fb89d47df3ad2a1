"""Cleaning rules on hand-written rows, plus the laws the cleaning must keep."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from reelstat.config import RATINGS_SCHEMA
from reelstat.operators import cleaning

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)
T1 = dt.datetime(2020, 1, 2, 12, 0, 0)

# Made-up feed rows covering each rule; ratings are (user, movie, rating, rated_at, ingested_at).
ROWS = [
    (1, 10, 5.0, 946683000, T0),      # 1999-12-31 in UTC
    (2, 10, 4.0, 946684800, T0),      # latest of pair (2, 10): survives
    (2, 10, 1.0, 900000000, T0),
    (3, 10, 9.0, 1000000000, T0),     # latest of (3, 10) is out of range: pair removed
    (3, 10, 3.0, 950000000, T0),
    (1, 20, 4.5, 1000000000, T1),     # same second and value: earlier ingestion wins
    (1, 20, 4.5, 1000000000, T0),
    (1, 30, 5.0, None, T0),           # null time counts as earliest
    (1, 30, 2.0, 1000, T0),
    (1, 40, 3.3, 1000000000, T0),     # off-grid value stays
    (1, 50, 0.5, 1000000000, T0),     # both bounds kept
    (1, 60, 5.0, 1000000000, T0),
    (None, 10, 4.0, 1000000000, T0),  # incomplete
    (4, None, 4.0, 1000000000, T0),
    (4, 10, None, 1000000000, T0),
    (5, 10, float("nan"), 1000000000, T0),
    (6, 10, 0.0, 1000000000, T0),     # out of range
    (7, 70, 4.0, 1735593033000, T0),  # milliseconds by mistake: far-future year
    (8, 80, 4.0, 1000000000, T0),     # exact copies
    (8, 80, 4.0, 1000000000, T0),
]


def feed(spark):
    return spark.createDataFrame(ROWS, RATINGS_SCHEMA)


def test_latest_row_wins(spark):
    clean = {(r.user_id, r.movie_id): r for r in cleaning.clean_ratings(feed(spark)).drop("rating_date").collect()}
    assert clean[(2, 10)].rating == 4.0
    assert (3, 10) not in clean
    assert clean[(1, 20)].ingested_at == T0
    assert clean[(1, 30)].rating == 2.0
    assert clean[(1, 40)].rating == 3.3
    assert clean[(1, 50)].rating == 0.5
    assert (6, 10) not in clean


def test_calendar_is_utc_and_keeps_far_years(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = {(r.user_id, r.movie_id): r for r in cleaning.clean_ratings(feed(spark)).select(
            "user_id", "movie_id", F.unix_date("rating_date").alias("d"), "rating_year").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[(1, 10)].d == (dt.date(1999, 12, 31) - dt.date(1970, 1, 1)).days
    assert rows[(1, 10)].rating_year == 1999
    assert rows[(7, 70)].rating_year > 9999


def test_funnel_counts(spark):
    funnel = {r.step: (r.step_order, r.rows_kept, r.rows_dropped) for r in cleaning.cleaning_funnel(feed(spark)).collect()}
    assert funnel == {
        "raw": (1, 20, 0),
        "complete": (2, 16, 4),
        "deduplicated": (3, 11, 5),
        "in_range": (4, 9, 2),
    }


def test_rejects_and_clean_rows_give_back_the_input(spark):
    df = feed(spark)
    clean = cleaning.clean_ratings(df).select(*df.columns)
    rejects = cleaning.cleaning_rejects(df)
    reasons = Counter(r.reason for r in rejects.collect())
    assert reasons == {"incomplete": 4, "duplicate": 5, "out_of_range": 2}

    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    back = Counter(key(r) for r in clean.collect()) + Counter(key(r) for r in rejects.drop("reason").collect())
    assert back == Counter(key(r) for r in df.collect())


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_ratings(feed(spark))
    twice = cleaning.clean_ratings(once.select(*RATINGS_SCHEMA.fieldNames()))
    assert sorted(map(tuple, once.drop("rating_date").collect())) == sorted(map(tuple, twice.drop("rating_date").collect()))


def test_result_does_not_depend_on_partitioning(spark):
    df = feed(spark)
    a = sorted(map(tuple, cleaning.clean_ratings(df).drop("rating_date").collect()))
    b = sorted(map(tuple, cleaning.clean_ratings(df.repartition(7)).drop("rating_date").collect()))
    assert a == b


def test_expand_counts_splits_hot_rows(spark):
    from reelstat.operators.cleaning import expand_counts

    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 20)], "k string, n bigint")
    assert Counter(r.k for r in expand_counts(df, "n", chunk=3).collect()) == {"a": 7, "b": 1, "c": 20}


def test_dedup_reduces_before_the_shuffle(spark):
    plan = cleaning.clean_ratings(feed(spark))._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_max")
    exchange = plan.rindex("Exchange hashpartitioning(user_id")
    assert exchange < partial, "the partial aggregate must sit below (before) the shuffle"
