"""Silver to gold: integrity check against the catalogue and the three published rankings.

Each gold table is built from the one published before it, read back from its
folder: the per-movie aggregate over silver runs once, and a lost executor
never forces a recomputation from silver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.config import RankingRules
from reelstat.operators.integrity import orphan_keys
from reelstat.operators.ranking import enrich, explode_genres, ranking_order, top_per_genre, top_rated
from reelstat.sources.parquet_io import publish, read_published

_DEFAULT = RankingRules()
GOLD_NAMES = ("top_rated", "top_rated_enriched", "top_per_genre")


@dataclass
class GoldRun:
    """Published gold tables, read back, and the orphan report."""

    top_rated: DataFrame
    top_rated_enriched: DataFrame
    top_per_genre: DataFrame
    orphan_keys: DataFrame


def silver_to_gold(
    spark: SparkSession,
    silver: DataFrame,
    movies: DataFrame,
    gold_root: str,
    rules: RankingRules = _DEFAULT,
    strategy: str = "auto",
    audit_path: str | None = None,
) -> GoldRun:
    """Drop orphan ratings, rank the movies and publish the gold tables under ``gold_root``.

    Stored order: top-rated tables by mean desc, votes desc, id asc; the genre
    table by genre, then rank.  With ``audit_path``, the orphan report (unknown
    movie ids with their rating counts) is written to ``<audit_path>/orphan_keys``.
    """
    publish({"top_rated": top_rated(silver, movies, rules).orderBy(*ranking_order())}, gold_root)
    top = read_published(spark, gold_root, "top_rated")
    publish({"top_rated_enriched": enrich(top, movies, strategy).orderBy(*ranking_order())}, gold_root)
    enriched = read_published(spark, gold_root, "top_rated_enriched")
    publish({"top_per_genre": top_per_genre(explode_genres(enriched), rules).orderBy("genre", "genre_rank")}, gold_root)
    orphans = orphan_keys(silver, movies)
    if audit_path is not None:
        path = f"{audit_path.rstrip('/')}/orphan_keys"
        orphans.orderBy("movie_id").write.mode("overwrite").parquet(path)
        orphans = spark.read.parquet(path)
    return GoldRun(
        top_rated=top,
        top_rated_enriched=enriched,
        top_per_genre=read_published(spark, gold_root, "top_per_genre"),
        orphan_keys=orphans,
    )


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """One row: orphan rating count and distinct unknown movie count."""
    return orphans.agg(
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_orphan_ratings"),
        F.count(F.lit(1)).alias("n_unknown_movies"),
    )
