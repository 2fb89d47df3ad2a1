"""Every batch job with a DuckDB statement returns the same rows on the generated and the odd tables."""

import os

import pytest

from reelstat import jobs
from reelstat.operators import expected_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "calendar_columns": sql.CALENDAR_COLUMNS,
    "drop_incomplete": sql.DROP_INCOMPLETE,
    "deduplicate_ratings": sql.DEDUPLICATE_RATINGS,
    "rating_range_filter": sql.RATING_RANGE_FILTER,
    "clean_ratings": sql.CLEAN_RATINGS,
    "cleaning_funnel": sql.CLEANING_FUNNEL,
    "cleaning_rejects": sql.CLEANING_REJECTS,
    "silver_round_trip": sql.CLEAN_RATINGS,
    "bronze_to_silver": sql.CLEAN_RATINGS,
    "ratings_per_year": sql.RATINGS_PER_YEAR,
    "ratings_of_year": sql.RATINGS_OF_YEAR_2016,
    "orphan_ratings": sql.ORPHAN_RATINGS,
    "orphan_keys": sql.ORPHAN_KEYS,
    "drop_orphans": sql.DROP_ORPHANS,
    "unrated_movies": sql.UNRATED_MOVIES,
    "catalogue_duplicate_ids": sql.CATALOGUE_DUPLICATE_IDS,
    "movie_stats": sql.MOVIE_STATS,
    "top_rated": sql.TOP_RATED,
    "top_rated_top10": sql.TOP_RATED_TOP10,
    "enrich_top_rated": sql.ENRICH_TOP_RATED,
    "enrich_sort_merge": sql.ENRICH_TOP_RATED,
    "gold_publish": sql.ENRICH_TOP_RATED,
    "explode_genres": sql.EXPLODE_GENRES,
    "top_per_genre": sql.TOP_PER_GENRE,
    "silver_to_gold": sql.TOP_PER_GENRE,
    "most_rated_top10": sql.MOST_RATED_TOP10,
    "weighted_top_rated": sql.WEIGHTED_TOP_RATED,
    "release_year_profile": sql.RELEASE_YEAR_PROFILE,
    "top_rated_per_year": sql.TOP_RATED_PER_YEAR,
    "user_activity": sql.USER_ACTIVITY,
    "rating_histogram": sql.RATING_HISTOGRAM,
    "movie_rating_histogram": sql.MOVIE_RATING_HISTOGRAM,
    "monthly_ratings": sql.MONTHLY_RATINGS,
    "genre_summary": sql.GENRE_SUMMARY,
    "user_genre_preferences": sql.USER_GENRE_PREFERENCES,
    "movie_rating_trend": sql.MOVIE_RATING_TREND,
    "genre_tokens": sql.GENRE_TOKENS,
    "genre_trend_per_year": sql.GENRE_TREND_PER_YEAR,
    "skewed_movies": sql.SKEWED_MOVIES,
    "rerated_pairs": sql.RERATED_PAIRS,
    "redelivered_rows": sql.REDELIVERED_ROWS,
    "feed_lag_by_day": sql.FEED_LAG_BY_DAY,
    "late_ratings": sql.LATE_RATINGS,
    "divisive_movies": sql.DIVISIVE_MOVIES,
    "movies_liked_together": sql.MOVIES_LIKED_TOGETHER,
    "ranking_changes": sql.RANKING_CHANGES,
    "rating_history": sql.RATING_HISTORY,
    "rater_retention": sql.RATER_RETENTION,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, connections, folder, name):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, path), connections[folder], CASES[name])
