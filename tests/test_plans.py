"""Sinks and jobs: silver layout, reruns, empty input, gold publishing, join strategies, plan shapes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelstat.config import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelstat.operators import ranking
from reelstat.operators.cleaning import clean_ratings
from reelstat.plans.gold import silver_to_gold
from reelstat.plans.silver import bronze_to_silver
from reelstat.session import new_work_dir
from reelstat.sources.parquet_io import read_silver, read_year, write_partitioned
from reelstat.sources.tables import read_movies, read_ratings
from tests.conftest import data_root

T0 = dt.datetime(2020, 1, 1)


def local_path(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_silver_layout_and_rerun_removes_stale_years(spark):
    # Made-up rows: one per year, plus a row without a time.
    rows = [(1, 1, 4.0, 946771200, T0), (2, 1, 3.0, 978307200, T0), (3, 1, 2.0, None, T0)]
    path = f"{new_work_dir(spark, 'test-silver')}/silver"
    run = bronze_to_silver(spark, spark.createDataFrame(rows, RATINGS_SCHEMA), path)
    folders = sorted(d for d in os.listdir(local_path(path)) if d.startswith("rating_year="))
    assert folders == ["rating_year=2000", "rating_year=2001", "rating_year=__HIVE_DEFAULT_PARTITION__"]
    assert {(r[0], r[1]) for r in run.rows_per_year.collect()} == {(None, 1), (2000, 1), (2001, 1)}
    assert {r.step: r.rows_kept for r in run.funnel.collect()} == {"raw": 3, "complete": 3, "deduplicated": 3, "in_range": 3}
    bronze_to_silver(spark, spark.createDataFrame(rows[:1], RATINGS_SCHEMA), path)
    assert sorted(d for d in os.listdir(local_path(path)) if d.startswith("rating_year=")) == ["rating_year=2000"]
    assert read_year(spark, path, 2000).count() == 1


def test_empty_input_gives_empty_readable_tables(spark):
    root = new_work_dir(spark, "test-empty")
    empty = spark.createDataFrame([], RATINGS_SCHEMA)
    run = bronze_to_silver(spark, empty, f"{root}/silver")
    assert run.silver.count() == 0
    gold = silver_to_gold(spark, run.silver, spark.createDataFrame([], MOVIES_SCHEMA), f"{root}/gold")
    assert gold.top_per_genre.count() == 0 and gold.top_rated.count() == 0


def test_join_strategies_give_the_same_rows_and_plans(spark):
    folder = os.path.join(data_root(), "sf0.001")
    movies = read_movies(spark, folder)
    top = ranking.top_rated(clean_ratings(read_ratings(spark, folder)), movies)
    out = {}
    for strategy, op in [("auto", "BroadcastHashJoin"), ("merge", "SortMergeJoin")]:
        df = ranking.enrich(top, movies, strategy)
        assert op in df._jdf.queryExecution().executedPlan().toString()
        out[strategy] = sorted(map(tuple, df.collect()))
    assert out["auto"] == out["merge"]


def test_top_per_genre_plan_limits_before_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    df = ranking.gold_tables(clean_ratings(read_ratings(spark, folder)), read_movies(spark, folder))["top_per_genre"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "rangepartitioning" not in plan, "no global sort feeds the genre ranking"
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)]" in plan


def test_movie_listed_twice(spark):
    # Made-up catalogue: movie 1 listed twice, movie 2 once.
    movies = spark.createDataFrame([(1, "A", "Drama"), (1, "A2", "Comedy"), (2, "B", "Drama|")], MOVIES_SCHEMA)
    ratings = spark.createDataFrame([(u, m, 4.0, 1000, T0) for u in range(1, 4) for m in (1, 2)], RATINGS_SCHEMA)
    clean = clean_ratings(ratings)
    from reelstat.operators.integrity import drop_orphans

    assert drop_orphans(clean, movies).count() == 6
    top = ranking.top_rated(clean, movies, ranking.RankingRules(min_votes=3))
    enriched = ranking.enrich(top, movies)
    assert enriched.count() == 3
    genres = sorted(r.genre for r in ranking.explode_genres(enriched).collect())
    assert genres == ["", "Comedy", "Drama", "Drama"]


def test_half_up_mean(spark):
    # Twenty ratings summing to 20.5: the mean 1.025 rounds half up to 1.03.
    rows = [(u, 1, 1.0, 1000, T0) for u in range(19)] + [(99, 1, 1.5, 1000, T0)]
    df = ranking.rated_movies(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert df.first().avg_rating == 1.03
    assert df.select(F.col("avg_rating")).dtypes == [("avg_rating", "double")]


def test_results_do_not_depend_on_adaptive_execution(spark):
    folder = os.path.join(data_root(), "sf0.001")

    def run():
        gold = ranking.gold_tables(clean_ratings(read_ratings(spark, folder)), read_movies(spark, folder))
        return {name: sorted(map(tuple, df.collect())) for name, df in gold.items()}

    with_aqe = run()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        without_aqe = run()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert with_aqe == without_aqe



def test_silver_write_gathers_each_year(spark):
    from reelstat.functions.calendar import with_calendar

    # Made-up rows spread over eight tasks, two rating years.
    rows = [(u, u, 4.0, 946771200 if u % 2 else 978307200, T0) for u in range(400)]
    df = with_calendar(spark.createDataFrame(rows, RATINGS_SCHEMA).repartition(8))
    path = f"{new_work_dir(spark, 'test-files')}/silver"
    write_partitioned(df, path)
    for year in ("rating_year=2000", "rating_year=2001"):
        files = [f for f in os.listdir(os.path.join(local_path(path), year)) if f.endswith(".parquet")]
        assert len(files) == 1


def test_results_do_not_depend_on_row_order(spark):
    folder = os.path.join(data_root(), "sf0.001")
    ratings = read_ratings(spark, folder)
    shuffled = ratings.orderBy(F.rand(seed=11)).repartition(5)
    movies = read_movies(spark, folder)

    def gold(df):
        tables = ranking.gold_tables(clean_ratings(df), movies)
        return {name: sorted(map(tuple, t.collect())) for name, t in tables.items()}

    assert gold(ratings) == gold(shuffled)


def test_readers_refuse_an_uncommitted_folder(spark):
    import pytest
    from pyspark.errors import AnalysisException

    # Made-up partial output: data files without the marker a committed write leaves.
    path = f"{new_work_dir(spark, 'test-partial')}/silver"
    spark.createDataFrame([(1, 1, 4.0, 1000, T0)], RATINGS_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    assert not os.path.exists(os.path.join(local_path(path), "_SUCCESS"))
    assert any(f.endswith(".parquet") for f in os.listdir(local_path(path)))
    with pytest.raises(AnalysisException):
        read_silver(spark, path)


def test_unknown_join_strategy_is_refused(spark):
    from reelstat.operators.joins import prepare_side

    with pytest.raises(ValueError):
        prepare_side(spark.range(1), "broadcast")


def test_means_take_ratings_as_they_are(spark):
    from reelstat.functions.stats import exact_sum, mean_half_up

    ratings = spark.createDataFrame([(3.33495,)] * 50, "rating double")
    assert ratings.agg(mean_half_up(exact_sum(F.col("rating")), F.count("*"))).first()[0] == 3.33


def test_files_to_gold_rerun_gives_the_same_output(spark):
    from reelstat.plans.files import files_to_gold
    from reelstat.sources.tables import read_rating_lines

    folder = os.path.join(data_root(), "sf0.01")
    root = new_work_dir(spark, "test-rerun")
    lines, movies = read_rating_lines(spark, folder), read_movies(spark, folder)

    def snapshot():
        run = files_to_gold(spark, lines, movies, root)
        years = sorted(d for d in os.listdir(local_path(f"{root}/silver/ratings")) if d.startswith("rating_year="))
        return years, sorted(map(tuple, run.gold.top_per_genre.collect())), run.silver.silver.count()

    first = snapshot()
    assert first == snapshot()
    assert first[1]
