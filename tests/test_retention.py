"""Erasing inactive users and emptying years leaves the files of all other years as they are."""

import datetime as dt
import time

from reelstat.config import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelstat.plans.retention import purge_inactive_users
from reelstat.plans.silver import bronze_to_silver
from reelstat.session import new_work_dir

CUTOFF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
BEFORE, AFTER = CUTOFF - dt.timedelta(seconds=1), CUTOFF + dt.timedelta(days=9)


def at(year):
    return int(dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc).timestamp())


def files(spark, path):
    """Names and times of the files that hold rows, by year."""
    rows = spark.read.parquet(path).selectExpr("rating_year", "_metadata.file_name", "_metadata.file_modification_time").distinct().collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_only_users_without_any_later_row_are_erased(spark):
    rows = [
        (1, 1, 4.0, at(2010), BEFORE),
        (1, 2, 4.0, None, BEFORE),
        (2, 1, 3.0, at(2011), BEFORE),
        (2, None, None, None, CUTOFF),  # unusable, but a sign of life
        (3, 1, 2.0, at(2012), BEFORE),
        (4, 1, 5.0, at(2012), AFTER),
        (None, 1, 5.0, at(2012), BEFORE),
    ]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    movies = spark.createDataFrame([(1, "One", "Drama"), (2, "Two", "Drama")], MOVIES_SCHEMA)
    root = new_work_dir(spark, "test-purge")
    bronze_to_silver(spark, ratings, f"{root}/silver")
    before = files(spark, f"{root}/silver")
    purge = purge_inactive_users(spark, ratings, movies, f"{root}/silver", f"{root}/gold", CUTOFF, f"{root}/first")
    after = files(spark, f"{root}/silver")
    assert {(r.user_id, r.movie_id, r.rating_year) for r in purge.silver.collect()} == {(2, 1, 2011), (4, 1, 2012)}
    assert tuple(purge.erased.first()) == (2, 3)
    assert after[2011] == before[2011] and set(after) == {2011, 2012}
    again = purge_inactive_users(spark, ratings, movies, f"{root}/silver", f"{root}/gold", CUTOFF, f"{root}/second")
    assert tuple(again.erased.first()) == (0, 0)
    assert files(spark, f"{root}/silver") == after
