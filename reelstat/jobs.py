"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``ratings.parquet``,
``movies.parquet`` and ``rating_lines.parquet`` and returns the job's result as
a lazy DataFrame.  Jobs that write files put them in a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.config import CleaningRules, RankingRules
from reelstat.operators import asof, audiences, cleaning, feed, integrity, profiles, ranking, sketches, timelines
from reelstat.plans.files import csv_bronze_to_silver as _csv_bronze_to_silver
from reelstat.plans.files import files_to_gold, ingest_files
from reelstat.plans.gold import silver_to_gold as _silver_to_gold
from reelstat.plans.silver import bronze_to_silver as _bronze_to_silver
from reelstat.plans.silver import without_mistaken_times
from reelstat.session import new_work_dir
from reelstat.sources import csv_lines
from reelstat.sources.parquet_io import read_silver, read_year, write_partitioned
from reelstat.sources.tables import read_movies, read_panel, read_rating_lines, read_ratings

RULES = RankingRules()


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ratings(read_ratings(spark, folder))


def _votes(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_votes(read_ratings(spark, folder))


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_movies(spark, folder)


# Cleaning ---------------------------------------------------------------------------------


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its UTC ``rating_date`` and ``rating_year``."""
    from reelstat.functions.calendar import with_calendar

    return with_calendar(read_ratings(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows with a user, a movie and a usable rating."""
    return cleaning.drop_incomplete(read_ratings(spark, folder))


def deduplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete row per (user, movie)."""
    return cleaning.deduplicate(read_ratings(spark, folder))


def rating_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows with a rating in [0.5, 5.0]."""
    return cleaning.keep_in_range(read_ratings(spark, folder))


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows: full cleaning of the ratings feed."""
    return _clean(spark, folder)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped by each cleaning rule."""
    return cleaning.cleaning_funnel(read_ratings(spark, folder))


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row the cleaning removed, with the rule that removed it."""
    return cleaning.cleaning_rejects(read_ratings(spark, folder))


# Silver layer -----------------------------------------------------------------------------


def silver_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings written partitioned by year and read back with their schema."""
    path = new_work_dir(spark, "silver")
    write_partitioned(_clean(spark, folder), path)
    return read_silver(spark, path)


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings per rating year, the null year as its own row."""
    return _votes(spark, folder).groupBy("rating_year").agg(F.count(F.lit(1)).alias("n_ratings"))


def ratings_of_year(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Silver rows of one rating year, read from that year's partition only."""
    path = new_work_dir(spark, "silver")
    write_partitioned(_clean(spark, folder), path)
    return read_year(spark, path, year)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as written by the bronze-to-silver job and read back."""
    root = new_work_dir(spark, "lake")
    run = _bronze_to_silver(spark, read_ratings(spark, folder), f"{root}/silver", audit_path=f"{root}/audit")
    return run.silver


PANEL_RULES = CleaningRules(required=("user_id", "movie_id", "rating", "rated_at"), time_zone="Europe/Paris")


def panel_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The viewing panel's silver by its members' own calendar days; rows without a true time are dropped."""
    root = new_work_dir(spark, "panel")
    bronze = without_mistaken_times(read_panel(spark, folder))
    return _bronze_to_silver(spark, bronze, f"{root}/silver", PANEL_RULES, audit_path=f"{root}/audit").silver


def silver_from_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One silver table from the landing feed and the uploaded CSV files together."""
    feed_rows = read_ratings(spark, folder)
    file_rows = csv_lines.bronze_from_lines(read_rating_lines(spark, folder))
    return cleaning.clean_ratings(feed_rows.unionByName(file_rows))


# Integrity ------------------------------------------------------------------------------


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings whose movie is missing from the catalogue."""
    return integrity.find_orphans(_clean(spark, folder), _movies(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unknown movie ids among clean ratings, with their rating counts."""
    return integrity.orphan_keys(_votes(spark, folder), _movies(spark, folder))


def drop_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings whose movie is in the catalogue."""
    return integrity.drop_orphans(_clean(spark, folder), _movies(spark, folder))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies without any clean rating."""
    return integrity.unrated_movies(_votes(spark, folder), _movies(spark, folder))


def catalogue_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids held by more than one row."""
    return integrity.duplicate_catalogue_ids(_movies(spark, folder))


# Rankings -------------------------------------------------------------------------------


def movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean and vote count per movie, unknown movies included."""
    return ranking.movie_stats(_votes(spark, folder))


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies with at least 50 clean ratings and their rounded mean."""
    return ranking.top_rated(_votes(spark, folder), _movies(spark, folder), RULES)


def top_rated_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated catalogue movies with their position."""
    return profiles.best_rated(ranking.top_rated(_votes(spark, folder), _movies(spark, folder), RULES), 10)


def enrich_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movies with title and genres, the catalogue broadcast after a size check."""
    movies = _movies(spark, folder)
    return ranking.enrich(ranking.top_rated(_votes(spark, folder), movies, RULES), movies)


def enrich_sort_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The same enrichment by sort-merge join, for a catalogue too large to broadcast."""
    movies = _movies(spark, folder)
    return ranking.enrich(ranking.top_rated(_votes(spark, folder), movies, RULES), movies, "merge")


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre of each enriched best-rated movie."""
    movies = _movies(spark, folder)
    return ranking.explode_genres(ranking.enrich(ranking.top_rated(_votes(spark, folder), movies, RULES), movies))


def top_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-rated movies of each genre."""
    return ranking.gold_tables(_votes(spark, folder), _movies(spark, folder), RULES)["top_per_genre"]


def weighted_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies with at least 50 clean ratings and their vote-weighted mean."""
    return ranking.weighted_top_rated(_votes(spark, folder), _movies(spark, folder), RULES)


def release_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year read from titles: catalogue movies, rated movies, ratings and mean."""
    return profiles.release_year_profile(_votes(spark, folder), _movies(spark, folder))


def divisive_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies with both low and high votes, by the smaller of the two shares."""
    return audiences.divisive_movies(_votes(spark, folder), _movies(spark, folder))


def movies_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each well-liked movie, the ten most liked by the same users."""
    return audiences.movies_liked_together(_votes(spark, folder), _movies(spark, folder))


def ranking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The best-rated ranking at the start of 2024 beside that of today."""
    return audiences.ranking_changes(read_ratings(spark, folder), _movies(spark, folder), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def most_rated_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten catalogue movies with the most clean ratings."""
    return profiles.most_rated(_votes(spark, folder), _movies(spark, folder), 10)


def top_rated_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-rated catalogue movies of each rating year."""
    return profiles.top_rated_per_year(_votes(spark, folder), _movies(spark, folder), RULES)


# Gold layer and whole jobs ----------------------------------------------------------------


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold top-per-genre from silver written by the bronze-to-silver job."""
    root = new_work_dir(spark, "lake")
    run = _bronze_to_silver(spark, read_ratings(spark, folder), f"{root}/silver/ratings", audit_path=f"{root}/audit")
    gold = _silver_to_gold(spark, run.silver, _movies(spark, folder), f"{root}/gold", RULES, audit_path=f"{root}/audit")
    return gold.top_per_genre


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched gold table as published and read back from its folder.

    Each gold table is built from the one published before it, so the feed is
    cleaned once.
    """
    root = new_work_dir(spark, "gold")
    run = _silver_to_gold(spark, _clean(spark, folder), _movies(spark, folder), root, RULES)
    return run.top_rated_enriched


def csv_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the uploaded CSV files, read back."""
    root = new_work_dir(spark, "lake")
    return _csv_bronze_to_silver(spark, read_rating_lines(spark, folder), f"{root}/silver", audit_path=f"{root}/audit").silver


def ratings_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files to gold; the gold top-per-genre table read back."""
    run = files_to_gold(spark, read_rating_lines(spark, folder), _movies(spark, folder), new_work_dir(spark, "lake"))
    return run.gold.top_per_genre


# Uploaded CSV lines ---------------------------------------------------------------------


def csv_scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient typed scan of the uploaded rating files."""
    return csv_lines.scan_lines(read_rating_lines(spark, folder))


def csv_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the good lines of the uploaded rating files; the others are stored beside them."""
    return ingest_files(spark, read_rating_lines(spark, folder), new_work_dir(spark, "ingested")).good


def rating_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of the uploaded rating files, with their first failing check."""
    return csv_lines.quarantine_lines(read_rating_lines(spark, folder))


def rating_lines_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: landing time and good, rejected and skipped line counts."""
    return csv_lines.file_summary(read_rating_lines(spark, folder))


def rating_lines_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day of uploaded files: files, lines and their load outcome."""
    return csv_lines.daily_quality(read_rating_lines(spark, folder))


# Profiles and feed audits ---------------------------------------------------------------


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: clean rating count, mean, first and last rating dates."""
    return profiles.user_activity(_votes(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings per distinct value."""
    return profiles.rating_histogram(_votes(spark, folder))


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings per catalogue movie and value."""
    return profiles.movie_rating_histogram(_votes(spark, folder), _movies(spark, folder))


def monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ratings, raters, movies and mean."""
    return profiles.monthly_ratings(_votes(spark, folder))


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: rated movies, ratings and their mean."""
    return profiles.genre_summary(_votes(spark, folder), _movies(spark, folder))


def user_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: ratings of catalogue movies in the genre and their mean."""
    return profiles.user_genre_preferences(_votes(spark, folder), _movies(spark, folder))


def movie_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue movie and rating year: ratings and mean."""
    return profiles.movie_rating_trend(_votes(spark, folder), _movies(spark, folder))


def genre_trend_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and rating year: rated movies, clean ratings and their mean."""
    return profiles.genre_trend_per_year(_votes(spark, folder), _movies(spark, folder))


def genre_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct genre token of the catalogue with its row and occurrence counts."""
    return profiles.genre_token_profile(_movies(spark, folder))


def skewed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least 1% of clean ratings."""
    return feed.skewed_movies(_votes(spark, folder), 0.01)


def rerated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs rated several times and how their values differ."""
    return feed.rerated_pairs(read_ratings(spark, folder))


def redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the feed delivered more than once."""
    return feed.redelivered_rows(read_ratings(spark, folder))


def feed_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received per UTC day, late rows and rows without a rating time."""
    return feed.feed_lag_by_day(read_ratings(spark, folder))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of a pair with the period in which it held."""
    return timelines.rating_history(read_ratings(spark, folder))


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month in which users began to rate: how many rated again in each later month, Paris time."""
    return timelines.rater_retention(read_ratings(spark, folder), "Europe/Paris")


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating event with what was known of its movie and its user just before."""
    return asof.rating_features(read_ratings(spark, folder))


def monthly_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated movies as they stood at the start of each month."""
    return asof.monthly_charts(read_ratings(spark, folder), _movies(spark, folder))


def core_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the feed and the panel in which every user and movie has at least twenty."""
    return audiences.core_ratings(cleaning.clean_votes(read_ratings(spark, folder).unionByName(read_panel(spark, folder))))


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that reached the feed more than a week after they were made."""
    return feed.late_ratings(read_ratings(spark, folder), 7)


# Sketches -------------------------------------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie in the raw feed."""
    return sketches.approx_distinct_raters(read_ratings(spark, folder))


def approx_distinct_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per rating year."""
    return sketches.approx_distinct_users_per_year(_votes(spark, folder))


def genre_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and estimated users per genre and year, with totals over either and both."""
    return sketches.genre_year_totals(_votes(spark, folder), _movies(spark, folder))


def approx_median_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median clean rating per catalogue movie."""
    return sketches.approx_median_per_movie(_votes(spark, folder), _movies(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of clean rating values."""
    return sketches.approx_quantiles(_votes(spark, folder))


def approx_heavy_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with at least 1% of the raw rows that name a movie."""
    return sketches.heavy_movies(read_ratings(spark, folder), 0.01)


# Preferences ----------------------------------------------------------------------------

# Start of the held-out year: 2024-01-01 00:00:00 UTC in epoch seconds.
HELD_OUT_FROM = 1704067200


def _linked(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.drop_orphans(_votes(spark, folder), _movies(spark, folder))


def predict_held_out_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted ratings of the last year from a model fitted on the earlier years."""
    from reelstat.operators.preferences import predict_held_out

    return predict_held_out(_linked(spark, folder), HELD_OUT_FROM)


def recommend_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated catalogue movies per user, by the fitted movie preference score."""
    from reelstat.operators.preferences import fit_biases, recommend_unseen

    model = fit_biases(_linked(spark, folder))
    return recommend_unseen(model.ratings, _movies(spark, folder), model, 10)
