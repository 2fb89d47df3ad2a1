"""Bronze to silver: clean a ratings feed and store it partitioned by rating year.

The cleaning funnel is observed while silver is written, so the audit costs no
extra pass over the feed.  Every pair carries its row counts to the tasks that
write it.  Spark counts what such a task observes once, even if it runs again after
an executor was lost; what an earlier stage observes may count twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.config import SILVER_SCHEMA, CleaningRules
from reelstat.functions.calendar import with_calendar
from reelstat.operators.cleaning import STEPS, in_range, is_complete, latest_per_pair
from reelstat.operators.timelines import in_milliseconds, with_true_times
from reelstat.sources.parquet_io import read_silver, write_partitioned

_DEFAULT = CleaningRules()

FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("step_order", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
    ]
)


@dataclass
class SilverRun:
    """What a bronze-to-silver run leaves behind: the silver table and its checks."""

    silver: DataFrame
    funnel: DataFrame
    rows_per_year: DataFrame


def silver_schema_for(columns: list[str]) -> T.StructType:
    """The silver schema restricted to the columns the feed carries."""
    return T.StructType([f for f in SILVER_SCHEMA.fields if f.name in columns or f.name in ("rating_date", "rating_year")])


def observed_cleaning(df: DataFrame, rules: CleaningRules = _DEFAULT) -> tuple[DataFrame, Observation]:
    """The clean rows, spread for writing, and their funnel, filled in when an action runs."""
    complete = F.when(is_complete(rules.required), F.lit(True))
    pairs = latest_per_pair(df, where=complete, totals={"_raw": F.count(F.lit(1)), "_complete": F.count(complete)})
    spread = with_calendar(pairs, time_zone=rules.time_zone).hint("rebalance", rules.partition_column)
    found = Observation("cleaning")
    counts = [F.sum("_raw"), F.sum("_complete"), F.count_if(F.col("_complete") > 0), F.count_if((F.col("_complete") > 0) & in_range(rules))]
    counted = spread.observe(found, *[c.alias(step) for c, step in zip(counts, STEPS, strict=True)])
    return counted.where(F.col("_complete") > 0).where(in_range(rules)).drop("_raw", "_complete"), found


def funnel_table(spark: SparkSession, found: Observation) -> DataFrame:
    """The four-row funnel from the observed counts of a finished run."""
    counts = [int(found.get.get(step) or 0) for step in STEPS]
    rows = [(i + 1, step, kept, counts[max(i - 1, 0)] - kept) for i, (step, kept) in enumerate(zip(STEPS, counts, strict=True))]
    return spark.createDataFrame(rows, FUNNEL_SCHEMA)


def rows_per_year(silver: DataFrame, partition_column: str = "rating_year") -> DataFrame:
    """Rows per partition year, in year order (null year first); reads only partition values."""
    return silver.groupBy(partition_column).agg(F.count(F.lit(1)).alias("n_ratings")).orderBy(partition_column)


def bronze_to_silver(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    rules: CleaningRules = _DEFAULT,
    audit_path: str | None = None,
) -> SilverRun:
    """Clean ``bronze``, overwrite silver at ``silver_path`` and check it.

    Rerunning replaces the whole silver folder; an interrupted run leaves no
    commit marker, so readers refuse it until a later run completes.  With
    ``audit_path``, the funnel and the rows per year read back from silver are
    written there (``funnel`` and ``rows_per_year``) as part of the run.
    """
    clean, found = observed_cleaning(bronze, rules)
    write_partitioned(clean, silver_path, rules.partition_column, spread=True)
    silver = read_silver(spark, silver_path, silver_schema_for(bronze.columns))
    run = SilverRun(silver=silver, funnel=funnel_table(spark, found), rows_per_year=rows_per_year(silver, rules.partition_column))
    if audit_path is not None:
        root = audit_path.rstrip("/")
        run.funnel.coalesce(1).write.mode("overwrite").parquet(f"{root}/funnel")
        run.rows_per_year.coalesce(1).write.mode("overwrite").parquet(f"{root}/rows_per_year")
        run.funnel = spark.read.parquet(f"{root}/funnel")
        run.rows_per_year = spark.read.parquet(f"{root}/rows_per_year")
    return run


def without_mistaken_times(ratings: DataFrame) -> DataFrame:
    """``ratings`` with null in place of each ``rated_at`` that is negative or later than the row's arrival."""
    right = (F.col("rated_at") >= 0) & (F.col("rated_at") <= F.unix_seconds("ingested_at"))
    return ratings.withColumn("rated_at", F.when(right, F.col("rated_at")))


def repair_times(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    rules: CleaningRules = _DEFAULT,
    audit_path: str | None = None,
) -> SilverRun:
    """Replace silver by one built from true times, for feeds that give some in milliseconds.

    A row dated far ahead may have beaten a later rating of its pair, which silver no
    longer holds, so the feed is cleaned anew.  Pairs of all years are affected; every
    year is rewritten and the wrong ones disappear.  With ``audit_path``, the number of
    corrected rows is written to ``<audit_path>/corrected_times`` (``n_rows``).
    """
    run = bronze_to_silver(spark, with_true_times(bronze), silver_path, rules, audit_path)
    if audit_path is not None:
        corrected = bronze.agg(F.count_if(in_milliseconds(F.col("rated_at"))).alias("n_rows"))
        corrected.write.mode("overwrite").parquet(f"{audit_path.rstrip('/')}/corrected_times")
    return run
