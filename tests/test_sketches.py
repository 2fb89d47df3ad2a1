"""Approximate answers stay within their stated error of the exact ones."""

import os

import pytest
from pyspark.sql import functions as F

from reelstat import jobs
from reelstat.operators.cleaning import clean_ratings
from reelstat.sources.tables import read_movies, read_ratings
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def within(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_distinct_raters(spark, folder):
    raw = read_ratings(spark, folder).where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    exact = {r[0]: r[1] for r in raw.groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_raters_per_movie(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_distinct_users_per_year(spark, folder):
    clean = clean_ratings(read_ratings(spark, folder))
    exact = {r[0]: r[1] for r in clean.groupBy("rating_year").agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_users_per_year(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_median_rank_error(spark, folder):
    clean = clean_ratings(read_ratings(spark, folder)).join(read_movies(spark, folder).select("movie_id").distinct(), "movie_id", "left_semi")
    values = {}
    for r in clean.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in jobs.approx_median_rating_per_movie(spark, folder).collect():
        vs = values[r.movie_id]
        n = len(vs)
        assert r.n_votes == n and r.median_est in vs
        assert sum(v < r.median_est for v in vs) <= n / 2 + 0.01 * n
        assert sum(v > r.median_est for v in vs) <= n / 2 + 0.01 * n


def test_deciles_rank_error(spark, folder):
    vs = sorted(r[0] for r in clean_ratings(read_ratings(spark, folder)).select("rating").collect())
    n = len(vs)
    rows = jobs.approx_rating_quantiles(spark, folder).collect()
    assert [round(r.q, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        assert sum(v < r.value_est for v in vs) <= r.q * n + 0.001 * n
        assert sum(v <= r.value_est for v in vs) >= r.q * n - 0.001 * n


def test_heavy_movies(spark, folder):
    raw = read_ratings(spark, folder).where("movie_id IS NOT NULL")
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("movie_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_heavy_movies(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
