"""Learned rating preferences: predict held-out ratings and recommend unseen movies.

The model is the classic baseline-plus-factors decomposition

    rating(u, i) ~ mu + b_u + b_i + p_u . q_i

``mu`` is the mean training rating; the user and movie biases ``b_u`` and
``b_i`` are fitted by a few rounds of regularised alternating averages, each
one a grouped aggregation; the factors ``p_u`` and ``q_i`` come from Spark ML's
alternating least squares fitted to what the biases leave unexplained.  Every
step is a distributed aggregation or join; bias tables are checkpointed to the
shared checkpoint folder after each round, so a lost executor never replays the
whole fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.positions import global_positions
from reelstat.operators.ranking import top_n_per_group


@dataclass
class BiasModel:
    """Fitted biases, and the training rows as stored for the fit, to be read again at no further cost."""

    mean: Column
    user_bias: DataFrame
    movie_bias: DataFrame
    ratings: DataFrame


def fit_biases(train: DataFrame, user_reg: float = 5.0, movie_reg: float = 10.0, rounds: int = 3) -> BiasModel:
    """Regularised user and movie biases of ``train`` (``user_id, movie_id, rating``)."""
    # Every round reads the training rows; materialise their narrow projection once.
    rows = train.select("user_id", "movie_id", "rating").checkpoint()
    mean = rows.select(F.avg("rating")).scalar()
    # Users begin without a bias, so the first round has none to join.
    with_user_bias = rows.where(F.col("user_id").isNotNull()).withColumn("b_u", F.lit(0.0))
    for _ in range(rounds):
        movie_bias = (
            with_user_bias.groupBy("movie_id")
            .agg((F.sum(F.col("rating") - mean - F.col("b_u")) / (F.count(F.lit(1)) + movie_reg)).alias("b_i"))
            .checkpoint()
        )
        user_bias = (
            rows.join(movie_bias, "movie_id")
            .groupBy("user_id")
            .agg((F.sum(F.col("rating") - mean - F.col("b_i")) / (F.count(F.lit(1)) + user_reg)).alias("b_u"))
            .checkpoint()
        )
        with_user_bias = rows.join(user_bias, "user_id")
    return BiasModel(mean=mean, user_bias=user_bias, movie_bias=movie_bias, ratings=rows)


def with_baseline(pairs: DataFrame, model: BiasModel) -> DataFrame:
    """``pairs`` with ``baseline = mu + b_u + b_i``; unknown users or movies get no row."""
    return (
        pairs.join(model.user_bias, "user_id", "inner")
        .join(model.movie_bias, "movie_id", "inner")
        .withColumn("baseline", model.mean + F.col("b_u") + F.col("b_i"))
    )


def fit_factors(train: DataFrame, model: BiasModel, rank: int = 8, reg: float = 0.1, iterations: int = 8, seed: int = 7):
    """ALS factors of the residuals ``rating - baseline``."""
    from pyspark.ml.recommendation import ALS

    residuals = with_baseline(train.select("user_id", "movie_id", "rating"), model).select(
        F.col("user_id").cast("int").alias("user"),
        F.col("movie_id").cast("int").alias("item"),
        (F.col("rating") - F.col("baseline")).alias("residual"),
    )
    als = ALS(
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        userCol="user",
        itemCol="item",
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=4,
    )
    return als.fit(residuals)


def predict(pairs: DataFrame, model: BiasModel, factors=None, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """``prediction`` for each (user, movie) whose user and movie were both seen in training."""
    scored = with_baseline(pairs.select("user_id", "movie_id"), model)
    if factors is not None:
        scored = factors.transform(
            scored.withColumn("user", F.col("user_id").cast("int")).withColumn("item", F.col("movie_id").cast("int"))
        )
        scored = scored.withColumn("baseline", F.col("baseline") + F.coalesce(F.nanvl(F.col("prediction"), F.lit(0.0)), F.lit(0.0)))
    clipped = F.least(F.greatest(F.col("baseline"), F.lit(low)), F.lit(high))
    return scored.select("user_id", "movie_id", clipped.cast("double").alias("prediction"))


def split_by_time(linked: DataFrame, cutoff_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Training rows rated before ``cutoff_seconds``, test rows from it on; no-time rows in neither."""
    train = linked.where(F.col("rated_at") < cutoff_seconds)
    test = linked.where(F.col("rated_at") >= cutoff_seconds)
    return train, test


def predict_held_out(linked: DataFrame, cutoff_seconds: int, use_factors: bool = False) -> DataFrame:
    """Fit on ratings before the cutoff and predict those from it on.

    The factor step is off by default: on the ratings feed the regularised
    biases alone predict better than with residual factors.
    """
    train, test = split_by_time(linked, cutoff_seconds)
    model = fit_biases(train)
    factors = fit_factors(train, model) if use_factors else None
    return predict(test, model, factors)


def rmse(predictions: DataFrame, truth: DataFrame) -> Column:
    """Root mean squared error of ``prediction`` against ``rating`` (an aggregate column)."""
    return F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))


def recommend_unseen(rated: DataFrame, movies: DataFrame, model: BiasModel, k: int = 10) -> DataFrame:
    """For each user, the ``k`` catalogue movies they have not rated with the highest score.

    The score of a movie is ``mu + b_u + b_i``, so every user shares one order
    of movies (best ``b_i`` first, then lowest id) and differs only by what they
    have already rated.  A user's ``j``-th unrated position is at most ``k``
    or within ``k`` places after one of their rated positions, so the candidates
    are positions ``1..k`` plus the ``k`` positions after each rated movie
    that lies within the user's bound ``k + n``; no pair of user and movie is
    enumerated beyond that.
    """
    catalogue = movies.select("movie_id").distinct().join(model.movie_bias, "movie_id", "left")
    scored = catalogue.withColumn("score", F.coalesce(F.col("b_i"), F.lit(0.0)))
    ranked = global_positions(scored, [F.col("score").desc(), F.col("movie_id").asc()])
    n_movies = ranked.select(F.max("position")).scalar()
    seen = rated.select("user_id", "movie_id").join(ranked.select("movie_id", "position"), "movie_id")
    # A user with n rated movies has their k-th unrated position at or before k + n,
    # so rated positions past that bound can never matter and are dropped here.  Rows that
    # repeat a movie only raise the bound; they go after it has left few rows.
    counts = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_user = (
        rated.select("user_id").distinct()
        .join(counts, "user_id", "left")
        .select("user_id", (F.coalesce(F.col("_n"), F.lit(0)) + k).alias("_bound"))
    )
    within = seen.join(per_user, "user_id").where(F.col("position") <= F.col("_bound"))
    seen_positions = within.select("user_id", "position", "_bound").distinct().checkpoint()
    offsets = F.sequence(F.lit(1).cast("long"), F.lit(k).cast("long"))
    after_seen = seen_positions.select(
        "user_id", "_bound", F.explode(F.transform(offsets, lambda d: F.col("position") + d)).alias("position")
    ).where(F.col("position") > k).distinct()
    head = per_user.select("user_id", "_bound", F.explode(offsets).alias("position"))
    candidates = (
        head.unionByName(after_seen)
        .where((F.col("position") <= n_movies) & (F.col("position") <= F.col("_bound")))
        .select("user_id", "position")
        .join(seen_positions.select("user_id", "position"), ["user_id", "position"], "left_anti")
    )
    top = top_n_per_group(candidates, ["user_id"], [F.col("position").asc()], k, "rec_rank")
    return top.join(ranked, "position").select(
        "user_id",
        "rec_rank",
        "movie_id",
        (model.mean + F.col("score")).alias("movie_score"),
    )
