"""From raw documents to packed training sequences, one written table per stage.

A stage takes the session, the documents that the stage before kept, and the
folder with the tables they come from (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.decontamination import drop_leaking_documents
from reelstat.llm.near_duplicates import drop_near_duplicates
from reelstat.llm.packing import pack_documents
from reelstat.llm.quality import keep_good_documents
from reelstat.llm.queries import tokenizer_file
from reelstat.llm.repeated_lines import drop_repeated_lines
from reelstat.session import new_work_dir
from reelstat.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return keep_good_documents(docs, read_table(spark, folder, "labels")).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in the shared checkpoint folder."""
    root = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
