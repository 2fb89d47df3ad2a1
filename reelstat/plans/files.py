"""The file-based job: uploaded rating CSV files to silver, then to gold.

Both halves communicate only through the silver folder, so either can be
rerun alone; every write replaces its target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.config import CleaningRules, RankingRules
from reelstat.plans.gold import GoldRun, silver_to_gold
from reelstat.plans.silver import SilverRun, bronze_to_silver
from reelstat.sources.csv_lines import classify_lines, quarantine_lines, scan_lines, typed_fields
from reelstat.sources.parquet_io import read_partitioned


@dataclass
class FilesRun:
    silver: SilverRun
    gold: GoldRun
    quarantine: DataFrame


@dataclass
class IngestRun:
    """Stored lines of uploaded files: typed good rows, rejected lines with their reason, skipped lines."""

    good: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


INGESTED = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, line string, reason string, line_class string"


def ingest_files(spark: SparkSession, lines: DataFrame, path: str) -> IngestRun:
    """Parse uploaded lines once and store all of them under ``path``, a folder for each class of lines."""
    typed = classify_lines(lines).select("file_name", "line_no", *typed_fields(F.col("_fields")), "line", "reason", "line_class")
    typed.write.mode("overwrite").partitionBy("line_class").parquet(path)
    stored = read_partitioned(spark, path, T.StructType.fromDDL(INGESTED))
    of_class = lambda name: stored.where(F.col("line_class") == name)
    return IngestRun(
        good=of_class("good").select("file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"),
        quarantine=of_class("rejected").select("file_name", "line_no", "line", "reason"),
        skipped=of_class("skipped").select("file_name", "line_no", "line"),
    )


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of uploaded files in the feed's shape (no arrival time)."""
    return scan_lines(lines).select("user_id", "movie_id", "rating", "rated_at")


def csv_bronze_to_silver(
    spark: SparkSession,
    lines: DataFrame,
    silver_path: str,
    rules: CleaningRules = CleaningRules(),
    audit_path: str | None = None,
) -> SilverRun:
    """Parse uploaded files with the fixed four-column schema, clean them, write silver by year."""
    return bronze_to_silver(spark, bronze_rows(lines), silver_path, rules, audit_path)


def files_to_gold(
    spark: SparkSession,
    lines: DataFrame,
    movies: DataFrame,
    root: str,
    cleaning: CleaningRules = CleaningRules(),
    ranking: RankingRules = RankingRules(),
) -> FilesRun:
    """The whole job under ``root``: ``silver/ratings``, ``audit/``, then ``gold/<table>``; safe to rerun."""
    base = root.rstrip("/")
    silver_run = bronze_to_silver(spark, bronze_rows(lines), f"{base}/silver/ratings", cleaning, audit_path=f"{base}/audit")
    gold_run = silver_to_gold(spark, silver_run.silver, movies, f"{base}/gold", ranking, audit_path=f"{base}/audit")
    return FilesRun(silver=silver_run, gold=gold_run, quarantine=quarantine_lines(lines))
