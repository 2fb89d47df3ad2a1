"""Command-line runner: ``python -m reelstat <job> ...``.

Jobs:

* ``csv-to-gold``: rating CSV files and a catalogue CSV file to silver and gold.
* ``feed-to-gold``: a Parquet ratings feed and a Parquet catalogue to silver and gold.
* ``lines-to-gold``: uploaded rating files kept as Parquet lines to silver and gold.

Each writes ``<root>/silver/ratings`` (partitioned by rating year),
``<root>/audit/`` (funnel, rows per year, orphan report) and ``<root>/gold/<table>``,
replacing earlier output, and prints the audit and the genre leaders.  Reruns are safe.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelstat.config import CleaningRules, RankingRules
from reelstat.plans.files import bronze_rows
from reelstat.plans.gold import orphan_summary, silver_to_gold
from reelstat.plans.silver import bronze_to_silver
from reelstat.sources.csv_files import read_catalogue_csv, read_ratings_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m reelstat", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["csv-to-gold", "feed-to-gold", "lines-to-gold"])
    p.add_argument("--ratings", required=True, help="rating CSV files, Parquet feed, or Parquet lines")
    p.add_argument("--movies", required=True, help="catalogue: CSV for csv-to-gold, Parquet otherwise")
    p.add_argument("--root", required=True, help="output root holding silver/ and gold/")
    p.add_argument("--min-votes", type=int, default=RankingRules.min_votes)
    p.add_argument("--top-n", type=int, default=RankingRules.top_n)
    p.add_argument("--strategy", choices=["auto", "merge"], default="auto")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelstat {args.job}").getOrCreate()
    if args.job == "csv-to-gold":
        bronze = read_ratings_csv(spark, args.ratings)
        movies = read_catalogue_csv(spark, args.movies)
    elif args.job == "feed-to-gold":
        bronze = spark.read.parquet(args.ratings)
        movies = spark.read.parquet(args.movies).select("movie_id", "title", "genres")
    else:
        bronze = bronze_rows(spark.read.parquet(args.ratings))
        movies = spark.read.parquet(args.movies).select("movie_id", "title", "genres")
    root = args.root.rstrip("/")
    silver = bronze_to_silver(spark, bronze, f"{root}/silver/ratings", CleaningRules(), audit_path=f"{root}/audit")
    silver.funnel.show()
    silver.rows_per_year.show(50)
    rules = RankingRules(min_votes=args.min_votes, top_n=args.top_n)
    gold = silver_to_gold(spark, silver.silver, movies, f"{root}/gold", rules, args.strategy, audit_path=f"{root}/audit")
    orphan_summary(gold.orphan_keys).show()
    gold.top_per_genre.show(60, truncate=False)


if __name__ == "__main__":
    main()
