"""Positions in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(rows: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` across the whole table without gathering it in one task.

    Rows are range-partitioned on the order; each partition numbers its own rows,
    and a tiny table of per-partition counts gives every partition its offset.  The
    numbered rows are checkpointed when this is called, so that both uses see the
    same partitions.
    """
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    met = local.join(F.broadcast(offsets), "_part")
    return met.withColumn(position, (F.col("_offset") + F.col("_local")).cast("long")).drop("_part", "_local", "_offset")
