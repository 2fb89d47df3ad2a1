"""Corpus jobs over a folder of ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` Parquet tables.

Each takes a session and the folder.  Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.decontamination import benchmark_leaks
from reelstat.llm.filter_audit import filter_interactions
from reelstat.llm.near_duplicates import near_duplicate_classes
from reelstat.llm.packing import pack_documents
from reelstat.llm.personal_data import STRICT, personal_data
from reelstat.llm.quality import keep_good_documents
from reelstat.llm.repeated_lines import drop_repeated_lines
from reelstat.llm.repeated_passages import repeated_passages
from reelstat.llm.simhash import simhash_classes
from reelstat.llm.url_rules import Rule, judge_urls
from reelstat.llm.whitening import whitened_embeddings
from reelstat.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth keeping, with the probability that each is not."""
    kept = keep_good_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return kept.select("doc_id", "source", "lang", "reject_probability")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other values in it."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data(read_table(spark, folder, "documents")).withColumn("strict", F.filter("spans", lambda x: x["strict"]))
    counts = [F.size(F.filter("strict", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("strict")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _of_kind(kind: str):
    return lambda x: x["kind"] == kind


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by how it is written."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many other documents keep in its stead, and a digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the least id among its near duplicates."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that another document holds too."""
    return repeated_passages(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 2048."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the least id among those that near fingerprints lead to."""
    return simhash_classes(read_table(spark, folder, "documents"))


def filters_in_every_order(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes, finds gone or takes alone, by language and order of the filters."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    found = whitened_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
