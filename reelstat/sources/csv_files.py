"""The movie catalogue as CSV files: write with a header, read with a fixed schema.

Every value is enclosed in double quotes, so commas, quotes, line breaks and outer
spaces come back as they are; a null is an empty field without quotes.  A quote
within a value is doubled, or follows the ``escape`` character where another one is
given.  Reading binds columns by position and never infers a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.config import MOVIES_CSV_HEADER, MOVIES_SCHEMA, NO_GENRES

# Read-side stand-in for a quoted empty field, so that it stays apart from null.
_EMPTY_MARK = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _quoted(value: Column, escape: str) -> Column:
    text = value.cast("string")
    for character in dict.fromkeys([escape, '"']):
        text = F.replace(text, F.lit(character), F.lit(escape + character))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))


def write_catalogue_csv(movies: DataFrame, path: str, escape: str = '"') -> None:
    """Write the catalogue as CSV files under ``path``, replacing what was there."""
    line = F.concat_ws(",", *[_quoted(F.col(f.name), escape) for f in MOVIES_SCHEMA.fields])
    # the lower 33 bits number the rows of a partition, and a partition becomes a file
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    header = F.when(is_first, F.lit(MOVIES_CSV_HEADER + "\n")).otherwise("")
    movies.select(F.concat(header, line)).write.mode("overwrite").text(path)


def read_catalogue_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE", escape: str = '"') -> DataFrame:
    """Read catalogue CSV files with the fixed schema ``movie_id, title, genres``.

    ``multiLine`` lets quoted fields hold line breaks.  ``mode`` is Spark's
    parse mode: ``PERMISSIVE`` turns unreadable fields into nulls.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in MOVIES_SCHEMA.fields])
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, escape=escape)
        .option("multiLine", "true")
        .option("mode", mode)
        .option("enforceSchema", "true")
        .csv(path)
    )
    # An unquoted empty field reads as null; a quoted one reads as the marker, then as "".
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def catalogue_issues(movies: DataFrame, sentinel: str = NO_GENRES) -> DataFrame:
    """Every catalogue row with ``issue``: ``no_title``, else ``no_genres``, else null."""
    title = F.col("title")
    genres = F.col("genres")
    issue = (
        F.when(title.isNull() | (F.trim(title) == ""), F.lit("no_title"))
        .when(genres.isNull() | (genres == F.lit(sentinel)), F.lit("no_genres"))
    )
    return movies.select("movie_id", "title", "genres", issue.alias("issue"))


RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)


def read_ratings_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read rating CSV files (header ``userId,movieId,rating,timestamp``) with a fixed schema.

    Columns bind by position; spaces around fields are ignored; in the default
    ``PERMISSIVE`` mode an unreadable field becomes null and fields after the
    fourth are ignored.  Use this reader for files on storage; the line-based
    parser in :mod:`reelstat.sources.csv_lines` serves uploads kept as lines.
    """
    return (
        spark.read.schema(RATINGS_CSV_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", mode)
        .csv(path)
    )
