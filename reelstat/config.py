"""Schemas, column names and the default rules of the ratings jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of the ratings feed, in their stored order.
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
# Columns the silver table adds to them.
CALENDAR_COLUMNS = ["rating_date", "rating_year"]
PAIR_KEY = ["user_id", "movie_id"]

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    RATINGS_SCHEMA.fields
    + [
        T.StructField("rating_date", T.DateType()),
        T.StructField("rating_year", T.IntegerType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# Header line of an uploaded ratings CSV file, and of the catalogue CSV.
RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"
MOVIES_CSV_HEADER = "movieId,title,genres"

# Genre list separator and the sentinel for a movie without genres.
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"


@dataclass(frozen=True)
class CleaningRules:
    """Rules of the bronze-to-silver cleaning.

    ``low`` and ``high`` bound valid ratings, both inclusive; off-grid values
    such as 3.3 are valid.  ``partition_column`` names the silver partition.
    ``required`` columns must have a value; a NaN rating is none.  Dates and years
    are those of the calendar in ``time_zone``, whatever the session's own is.
    """

    low: float = 0.5
    high: float = 5.0
    partition_column: str = "rating_year"
    required: tuple[str, ...] = ("user_id", "movie_id", "rating")
    time_zone: str = "UTC"


@dataclass(frozen=True)
class RankingRules:
    """Rules of the gold rankings.

    ``min_votes`` is inclusive; ``top_n`` rows are kept per genre, never more,
    even on ties; ``places`` is the rounding of the mean rating.
    """

    min_votes: int = 50
    top_n: int = 3
    places: int = 2
