"""Load the input tables from a folder of Parquet files.

Only the columns an operator asks for are read, so Catalyst prunes the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.config import MOVIES_SCHEMA, RATING_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings feed with its five columns, in the stored order."""
    return read_table(spark, folder, "ratings").select(*RATING_COLUMNS)


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The viewing panel's ratings, with the columns of the ratings feed."""
    return read_table(spark, folder, "panel_ratings").select(*RATING_COLUMNS)


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie catalogue: ``movie_id``, ``title``, ``genres``."""
    df = read_table(spark, folder, "movies")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MOVIES_SCHEMA.fields])


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files, one row per physical line."""
    return read_table(spark, folder, "rating_lines").select(
        "file_name", "line_no", "line", "received_at"
    )
