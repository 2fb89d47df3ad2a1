"""Erase users who have been inactive for long from silver and gold.

A user is inactive if the feed has received nothing from them since a cut-off,
usable or not.  Only the silver years that hold their ratings are rewritten, and the
rankings are published anew from what remains.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.config import SILVER_SCHEMA, RankingRules
from reelstat.plans.gold import GoldRun, silver_to_gold
from reelstat.plans.upsert import finish_overwrite, replace_partitions, year_filter
from reelstat.sources.parquet_io import read_silver

_DEFAULT = RankingRules()
_YEAR = "rating_year"


@dataclass
class Purge:
    """What remains, and how many users and ratings were erased (``n_users``, ``n_ratings``)."""

    silver: DataFrame
    gold: GoldRun
    erased: DataFrame


def inactive_users(ratings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``user_id`` of everyone whose rows were all received before ``cutoff``; one row at that time keeps a user."""
    last = ratings.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max("ingested_at").alias("last"))
    return last.where(F.col("last") < F.lit(cutoff)).select("user_id")


def purge_inactive_users(
    spark: SparkSession,
    ratings: DataFrame,
    movies: DataFrame,
    silver_path: str,
    gold_root: str,
    cutoff: dt.datetime,
    work: str,
    rules: RankingRules = _DEFAULT,
) -> Purge:
    """Erase the ratings of inactive users from silver and publish gold anew.

    ``ratings`` is the whole feed.  ``work`` is a fresh folder for the list of users,
    the rows to write and the report.  A purge that was interrupted is finished by the
    next one; a second purge finds nothing to erase and rewrites no silver year.
    """
    finish_overwrite(spark, silver_path, SILVER_SCHEMA, _YEAR)
    inactive_users(ratings, cutoff).write.parquet(f"{work}/inactive")
    gone = spark.read.parquet(f"{work}/inactive")
    silver = read_silver(spark, silver_path)
    leaving = silver.join(gone, "user_id", "left_semi").groupBy("user_id", _YEAR).agg(F.count("*").alias("n"))
    leaving.write.parquet(f"{work}/leaving")
    leaving = spark.read.parquet(f"{work}/leaving")
    report = leaving.agg(F.countDistinct("user_id").alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"))
    report.write.parquet(f"{work}/erased")
    years = [r[0] for r in leaving.select(_YEAR).distinct().collect()]
    if years:
        staying = silver.where(year_filter(_YEAR, years)).join(gone, "user_id", "left_anti").select(*SILVER_SCHEMA.fieldNames())
        replace_partitions(spark, silver_path, staying, years, f"{work}/staying")
    silver = read_silver(spark, silver_path)
    return Purge(silver, silver_to_gold(spark, silver, movies, gold_root, rules), spark.read.parquet(f"{work}/erased"))
