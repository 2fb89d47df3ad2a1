"""Where jobs keep intermediate files.

Jobs that must cut lineage or stage files before publishing them use the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The library
never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
