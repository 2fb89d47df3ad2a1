"""Parquet sinks and readers for the silver and gold layers.

Silver is written partitioned by rating year with a static overwrite: the job
replaces the whole folder, so years missing from the new input disappear.  A
null year lands in Spark's default partition folder and reads back as null.
Spark's file committer moves files into place only when the job commits and
then writes a ``_SUCCESS`` marker; :func:`read_silver` refuses a folder without
the marker, so a reader never takes an interrupted write for a complete one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstat.config import SILVER_SCHEMA

SUCCESS_MARKER = "_SUCCESS"


def write_partitioned(df: DataFrame, path: str, partition_column: str = "rating_year", spread: bool = False) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_column``, replacing every partition.

    The rows are rebalanced on the partition column first, so each task
    writes few year folders and adaptive execution splits a year holding a
    large share of rows across several tasks; ``spread`` tells that this was done before.
    """
    (
        (df if spread else df.hint("rebalance", partition_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .parquet(path)
    )


def append_partitioned(df: DataFrame, path: str, partition_column: str = "rating_year") -> None:
    """Add the rows of ``df`` to a partitioned table; no file that it holds is read or changed."""
    df.hint("rebalance", partition_column).write.mode("append").partitionBy(partition_column).parquet(path)


def assert_complete(spark: SparkSession, path: str) -> None:
    """Raise unless the folder at ``path`` carries the commit marker of a finished write."""
    spark.read.text(f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, require_complete: bool = True) -> DataFrame:
    """Read a partitioned Parquet folder with a given schema, partition column recovered from folder names.

    With a schema, an empty table reads back empty instead of failing.
    """
    if require_complete:
        assert_complete(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_silver(spark: SparkSession, path: str, schema: T.StructType = SILVER_SCHEMA, require_complete: bool = True) -> DataFrame:
    """The silver ratings table at ``path``."""
    return read_partitioned(spark, path, schema, require_complete)


def read_year(spark: SparkSession, path: str, year: int, schema: T.StructType = SILVER_SCHEMA, partition_column: str = "rating_year") -> DataFrame:
    """Silver rows of one rating year; partition pruning reads only that year's folder."""
    from pyspark.sql import functions as F

    return read_silver(spark, path, schema).where(F.col(partition_column) == F.lit(year))


def publish(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write each named table to ``<root>/<name>`` as Parquet, replacing earlier versions.

    A sorted table is written in parallel; its files follow one another in the
    order of their names.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published table, read back from ``<root>/<name>``."""
    path = f"{root.rstrip('/')}/{name}"
    assert_complete(spark, path)
    return spark.read.parquet(path)
