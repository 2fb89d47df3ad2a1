"""Gradient-boosted trees over plain numeric columns, fitted to every labelled row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, DEPTH = 10, 3


@dataclass
class BoostedTrees:
    """``model`` is None where the rows held one class only; ``threshold`` keeps the asked share of positive rows."""

    features: list[str]
    model: GBTClassificationModel | None
    threshold: float

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the probability of class 1; 0 without a model."""
        if self.model is None:
            return df.withColumn(name, F.lit(0.0))
        columns = df.columns
        return self.model.transform(_assembled(df, self.features)).select(*columns, vector_to_array("probability")[1].alias(name))


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    filled = df.withColumns({f"_in_{f}": F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features})
    return VectorAssembler(inputCols=[f"_in_{f}" for f in features], outputCol="features").transform(filled)


def fit_trees(labelled: DataFrame, features: list[str], label: str, order: str, recall: float = 0.95) -> BoostedTrees:
    """Fit to all rows but a fifth, chosen by the hash of ``order``, which sets the threshold.

    Rows that are equal in all features and the label are one row with a weight, so the
    trees see a table that grows with the variety of the rows, not with their number.
    """
    apart = F.pmod(F.xxhash64(order), F.lit(5)) == 0
    rows = labelled.select(*features, F.col(label).cast("double").alias("label"), apart.alias("_apart"))
    rows = rows.groupBy(*features, "label", "_apart").agg(F.count("*").alias("_rows")).checkpoint()
    if rows.where("NOT _apart").select("label").distinct().count() < 2:
        return BoostedTrees(features, None, 1.0)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="_rows").fit(_assembled(rows.where("NOT _apart"), features))
    trees = BoostedTrees(features, model, 0.5)
    found = trees.score(rows.where("_apart AND label = 1"), "score").agg(F.percentile("score", F.lit(1 - recall), F.col("_rows"))).first()[0]
    trees.threshold = 0.5 if found is None else found
    return trees
