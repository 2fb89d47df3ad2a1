"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key that holds more than one row in so many is matched where its rows lie.
PARTS = 1000


def look_up(rows: DataFrame, side: DataFrame, key: str, n: str, spread: str) -> DataFrame:
    """``rows`` with the columns of ``side`` beside them, null where it lacks the key.

    ``side`` has one row per ``key`` and in ``n`` how many of ``rows`` hold it.  Fewer
    than ``PARTS`` keys can hold more than one row in ``PARTS``; these are sent to every
    task.  The rows of all others are shuffled by key, those already matched by ``spread``.
    ``side`` is read three times and must give the same rows each time.
    """
    values = [c for c in side.columns if c not in (key, n)]
    total = side.agg(F.sum(n).alias("n")).scalar()
    heavy = side.where(F.col(n) * PARTS > total).select(F.col(key).alias("_key"), F.struct(*values).alias("_heavy"))
    light = side.where(F.col(n) * PARTS <= total).select(F.col(key).alias("_light_key"), F.lit(0).cast("long").alias("_light_turn"), F.struct(*values).alias("_light"))
    met = rows.join(F.broadcast(heavy), F.col(key) == F.col("_key"), "left")
    met = met.withColumn("_turn", F.when(F.col("_heavy").isNull(), F.lit(0)).otherwise(F.xxhash64(spread).bitwiseOR(F.lit(1))))
    met = met.join(light, (F.col(key) == F.col("_light_key")) & (F.col("_turn") == F.col("_light_turn")), "left")
    found = F.coalesce("_heavy", "_light")
    return met.select(*rows.columns, *[found[c].alias(c) for c in values])
