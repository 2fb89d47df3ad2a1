"""reelstat: batch and streaming analytics for movie-rating feeds on Apache Spark.

The package turns a raw ratings feed (typed rows or uploaded CSV lines) into a
cleaned, deduplicated *silver* table partitioned by rating year, checks it
against the movie catalogue and publishes *gold* rankings: best-rated movies,
the same with catalogue details, and the leaders of every genre.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own functions, so Catalyst plans, prunes and pushes down the whole
chain.  Only the sinks and the job runners in :mod:`reelstat.plans` and
:mod:`reelstat.streaming` trigger work.
"""

from reelstat.config import CleaningRules, RankingRules

__all__ = ["CleaningRules", "RankingRules"]
