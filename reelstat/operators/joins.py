"""Join strategy for fact-to-catalogue joins.

``auto`` leaves the choice to Spark: the planner broadcasts a side whose size in
bytes falls under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-plans with the real shuffle sizes.  ``merge`` forces the sort-merge join that a
catalogue too large to copy needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STRATEGIES = ("auto", "merge")


def prepare_side(side: DataFrame, strategy: str = "auto") -> DataFrame:
    """Return ``side`` hinted for the requested join strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    return side.hint("merge") if strategy == "merge" else side
