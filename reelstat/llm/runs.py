"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, by: list[str], part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group ``by``.

    ``part`` cuts a group into pieces that follow one another in the order of
    its value; rows are sorted within a piece only, so one group holding most
    of the rows still spreads over many tasks.  ``df`` is read twice and must
    give the same rows each time.
    """
    cut = df.withColumns({"_part": part, "_value": value.cast("long")})
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*[f"_by{i}" for i in range(len(by))]).orderBy("_before_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        cut.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_part").alias("_before_part"))
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    same = F.col("_part").eqNullSafe(F.col("_before_part"))
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    own = cut.withColumn("_own", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return own.join(sums, same).withColumn(name, F.col("_own") + F.col("_before")).select(*df.columns, name)
