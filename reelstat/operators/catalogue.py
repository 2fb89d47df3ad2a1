"""One clean row per movie from a catalogue that may list a movie several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.config import GENRE_SEPARATOR, NO_GENRES


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """``movie_id``, ``title``, ``release_year``, ``genres`` (sorted, lower case), ``n_titles``.

    The least title by code points stands for all; ``release_year`` is the year in
    parentheses that ends it.  Genres come from all rows of the movie.  The result
    depends neither on the order of rows nor on copies.
    """
    title = F.trim("title")
    tokens = F.transform(F.split(F.lower("genres"), F.lit(f"\\{GENRE_SEPARATOR}")), lambda x: F.trim(x))
    rows = movies.select("movie_id", F.when(title != "", title).alias("title"), F.filter(tokens, lambda x: ~x.isin("", NO_GENRES)).alias("genres"))
    year = F.regexp_extract("title", r"\(([0-9]{4})\)\z", 1)
    return (
        rows.groupBy("movie_id")
        .agg(
            F.min("title").alias("title"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("genres")))).alias("genres"),
            F.size(F.collect_set("title")).cast("long").alias("n_titles"),
        )
        .select("movie_id", "title", year.try_cast("int").alias("release_year"), "genres", "n_titles")
    )
