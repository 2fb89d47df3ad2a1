"""The preference model beats a per-movie mean on held-out ratings; recommendations match a brute force."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelstat import jobs
from reelstat.config import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelstat.operators import preferences as P
from tests.conftest import data_root


def test_held_out_rmse_beats_movie_mean(spark):
    folder = os.path.join(data_root(), "sf0.01")
    linked = jobs._linked(spark, folder)
    train, test = P.split_by_time(linked, jobs.HELD_OUT_FROM)
    truth = test.select("user_id", "movie_id", "rating")
    pred = jobs.predict_held_out_ratings(spark, folder)
    scored = pred.join(truth, ["user_id", "movie_id"])
    ours = scored.agg(P.rmse(scored, None)).first()[0]
    assert pred.agg(F.min("prediction"), F.max("prediction")).first()[0] >= 0.5
    movie_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))
    base = pred.select("user_id", "movie_id").join(truth, ["user_id", "movie_id"]).join(movie_mean, "movie_id")
    baseline = base.agg(P.rmse(base, None)).first()[0]
    assert pred.count() == scored.count() == base.count()
    assert ours < baseline


def test_recommendations_equal_brute_force(spark):
    t0 = dt.datetime(2020, 1, 1)
    # Made-up ratings: 30 movies, 6 users with overlapping tastes.
    rows = [(u, m, float(1 + (u * m) % 9) / 2, 1000, t0) for u in range(1, 7) for m in range(1, 31) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    movies = spark.createDataFrame([(m, f"M{m}", "Drama") for m in range(1, 36)], MOVIES_SCHEMA)
    model = P.fit_biases(ratings)
    got = {}
    for r in P.recommend_unseen(ratings, movies, model, 10).collect():
        got.setdefault(r.user_id, []).append((r.rec_rank, r.movie_id))
    bias = {r.movie_id: r.b_i for r in model.movie_bias.collect()}
    order = sorted(range(1, 36), key=lambda m: (-bias.get(m, 0.0), m))
    for u in range(1, 7):
        seen = {m for (uu, m, *_rest) in rows if uu == u}
        want = [m for m in order if m not in seen][:10]
        assert [m for _, m in sorted(got[u])] == want


def test_recommendations_ignore_repeated_rows(spark):
    t0 = dt.datetime(2020, 1, 1)
    # Made-up ratings, those of user 1 delivered three times.
    once = [(u, m, float(1 + (u * m) % 9) / 2, 1000, t0) for u in range(1, 4) for m in range(1, 21) if (u + m) % 3]
    movies = spark.createDataFrame([(m, f"M{m}", "Drama") for m in range(1, 26)], MOVIES_SCHEMA)
    ratings, repeated = [spark.createDataFrame(rows, RATINGS_SCHEMA) for rows in (once, once + [r for r in once if r[0] == 1] * 2)]
    model = P.fit_biases(ratings)
    want, got = [sorted(map(tuple, P.recommend_unseen(rated, movies, model, 5).collect())) for rated in (ratings, repeated)]
    assert len(want) == 15 and got == want


def test_recommending_does_not_clean_the_feed_again(spark):
    found = jobs.recommend_movies_per_user(spark, os.path.join(data_root(), "sf0.001"))
    assert not [name for name in found.inputFiles() if "/ratings.parquet" in name]


def test_factor_step_keeps_predictions_in_range(spark):
    folder = os.path.join(data_root(), "sf0.001")
    linked = jobs._linked(spark, folder)
    train, test = P.split_by_time(linked, jobs.HELD_OUT_FROM)
    model = P.fit_biases(train)
    factors = P.fit_factors(train, model, rank=4, iterations=3)
    with_factors = P.predict(test, model, factors)
    without = P.predict(test, model)
    low, high = with_factors.agg(F.min("prediction"), F.max("prediction")).first()
    assert 0.5 <= low and high <= 5.0
    assert with_factors.count() == without.count()
