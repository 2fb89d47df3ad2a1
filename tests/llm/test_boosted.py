"""Boosted trees learn from every row."""

from pyspark.sql import functions as F

from reelstat.llm.boosted import fit_trees


def test_a_rare_pattern_in_a_large_table_is_learnt(spark):
    # Made-up rows: only the last twenty of 60,000 are of class 1.
    rows = spark.range(60_000).select("id", (F.col("id") >= 59_980).cast("int").alias("x"))
    trees = fit_trees(rows, ["x"], "x", "id")
    weight = rows.count() - rows.where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0).count()
    assert trees.model.trees[0]._call_java("rootNode").impurityStats().count() == weight
    chosen = trees.score(rows, "score").where(F.col("score") >= trees.threshold)
    assert chosen.agg(F.count("*"), F.sum("x")).first() == (20, 20)
