"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that links lead to.

    ``links`` has two columns of the same type.  Alternates between hanging the
    larger neighbours and the smaller neighbours of every node under its least
    neighbour until nothing changes, which takes a number of rounds that grows
    with the logarithm of the graph.  Each round is two aggregations and joins;
    no node's neighbours are gathered in one place.  Returns ``node`` and
    ``component``, without the nodes that are their own component.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component").distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        links = _under_least(both, both.where("component > node")).checkpoint()
        links = _under_least(links, links).checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links


def _under_least(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each moved neighbour, and the node itself, to the least of the node and its neighbours."""
    least = neighbours.groupBy(F.col("node").alias("of")).agg(F.min("component").alias("least")).select("of", F.least("of", "least").alias("least"))
    hung = moved.join(least, moved["node"] == least["of"]).select(F.col("component").alias("node"), F.col("least").alias("component"))
    own = least.select(F.col("of").alias("node"), F.col("least").alias("component"))
    return hung.unionByName(own).where("node != component").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
