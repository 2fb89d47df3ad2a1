"""Decide which documents to keep from what they say and where they come from.

A logistic model over words, word beginnings and word shapes gives the evidence of
a document's own text.  The sites say the rest: the mean of that evidence by host,
and by path within the host, each shrunk towards the level above it the more the
fewer documents it has.  How strongly is itself estimated from how much the groups
differ (hierarchical empirical Bayes).  A document's odds are then those of its
text, moved by the odds of its path against those of all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.words import WordHashes, hashed_words, in_slices, normal_word, remembered

#: Labelled documents that the model is fitted to, at most.
TRAINING_DOCUMENTS = 8_000
#: Features in fewer of these documents are left out.
LEAST_DOCUMENTS = 20
#: A word's count is divided by this power of the text's length.
DAMPING = 0.25
#: Documents to reject are the fewer; each counts so many times.
REJECTED_WEIGHT = 4
STEPS = 150
LEARNING_RATE = 0.05

_BITS, _SHAPE_BITS = 18, 10
_REPEATS = 3 * 2**_BITS + 2**_SHAPE_BITS
N_FEATURES = _REPEATS + 1
_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"), (re.compile(r"\d+"), "9"), (re.compile(r"(\W)\1+"), r"\1\1"))


class WordFeatures(WordHashes):
    """Four feature numbers of a word, packed: itself, its first five and seven letters, its shape."""

    def value(self, word: str) -> int:
        normal, shape = normal_word(word) or word, word[:40]
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        number = lambda s, bits: xxhash.xxh3_64_intdigest(s) % 2**bits
        packed = number(shape, _SHAPE_BITS)
        for part in (normal[:7] + ">", normal[:5] + "~", normal):
            packed = packed << _BITS | number(part, _BITS)
        return packed or 1


def _features(words: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64(2**_BITS - 1)
    parts = [((words >> np.uint64(i * _BITS)) & mask).astype(np.int64) + i * 2**_BITS for i in range(3)]
    return [*parts, (words >> np.uint64(3 * _BITS)).astype(np.int64) + 3 * 2**_BITS]


def _repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words that only repeat the word before."""
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    return again


@dataclass
class TextModel:
    """Log odds of a text: the weights of its words, over a small power of their number.

    ``prior`` stands for texts without any word that the model knows.
    """

    weights: np.ndarray
    bias: float
    prior: float = 0.0

    def log_odds(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lengths = np.diff(starts)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        each = sum(self.weights[f] for f in _features(words)) + self.weights[_REPEATS] * _repeats(words, owner)
        total = np.bincount(owner, each, len(lengths))
        return np.where(total == 0, self.prior, self.bias + total / np.maximum(lengths, 1) ** DAMPING)


def _damped_counts(text: str, words: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """The features of one text and their damped counts."""
    found, _ = hashed_words([text], words)
    again = np.full(int(_repeats(found, np.zeros(len(found), np.int64)).sum()), _REPEATS)
    features, counts = np.unique(np.concatenate([*_features(found), again]), return_counts=True)
    return features.astype(np.int32), (counts / max(len(found), 1) ** DAMPING).astype(np.float32)


def fit_text_model(features: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray) -> TextModel:
    """Logistic regression by gradient steps scaled per feature (Adam)."""
    n = len(labels)
    model = TextModel(np.zeros(N_FEATURES), 0.0)
    if not n:
        return model
    rate = (labels.sum() + 0.5) / (n + 1)
    model.prior = float(np.log(rate / (1 - rate)))
    feature, count = np.concatenate(features), np.concatenate(counts)
    owner = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f in features])
    common = np.bincount(feature, minlength=N_FEATURES)[feature] >= min(LEAST_DOCUMENTS, n // 4)
    feature, count, owner = feature[common], count[common], owner[common]
    importance = np.where(labels > 0, REJECTED_WEIGHT, 1) / n
    mean, square = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for step in range(1, STEPS + 1):
        odds = model.bias + np.bincount(owner, model.weights[feature] * count, n)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) * importance
        slope = np.bincount(feature, error[owner] * count, N_FEATURES) + model.weights / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model.weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.bias -= 2 * error.sum()
    return model


def train(docs: DataFrame, rejected: DataFrame, limit: int = TRAINING_DOCUMENTS) -> TextModel:
    """Fit to at most ``limit`` labelled documents, those whose ids hash lowest.

    ``rejected`` has ``doc_id`` and ``rejected`` (0 or 1); rows with a null in
    either are ignored.  Without any label, texts say nothing.
    """
    chosen = rejected.select("doc_id", F.col("rejected").cast("int")).dropna().orderBy(F.xxhash64("doc_id"), "rejected").limit(limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(WordFeatures)
        for batch in batches:
            found = [_damped_counts(text or "", words) for text in (t.as_py() for t in batch.column(1))]
            columns = [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.record_batch([batch.column(0), *columns], ["rejected", "features", "counts"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("rejected", "text")
    found = rows.mapInArrow(count, "rejected int, features binary, counts binary").toArrow()
    unpack = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in found.column(name)]
    return fit_text_model(unpack("features", np.int32), unpack("counts", np.float32), found.column("rejected").to_numpy().astype(float))


def text_log_odds(model: TextModel) -> Column:
    """Column function: log odds that a document is to be rejected, by its text alone.

    It is declared nondeterministic so that Spark reads each text once where the odds are
    both filtered on and returned, instead of repeating the call.
    """

    @F.pandas_udf(T.DoubleType())
    def log_odds(text: pd.Series) -> pd.Series:
        words = remembered(WordFeatures)
        found = [model.log_odds(*hashed_words(run, words)) for _, run in in_slices(text.tolist())]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return log_odds.asNondeterministic()


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, keys: list[str], above: str, name: str) -> DataFrame:
    """Add the posterior mean of each group, given that of the group above it.

    The prior counts as many documents as the spread within groups is larger than
    the spread between them.
    """
    mean = F.col("total") / F.col("n")
    within, between, documents, n_groups = (
        groups.agg(F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - F.col(above)) ** 2), F.sum("n"), F.count("*")).first()
    )
    prior = 1.0
    if documents:
        noise = within / max(documents - n_groups, 1)
        spread = max((between - n_groups * noise) / documents, 0.0)
        prior = noise / max(spread, noise / documents, 1e-12)
    return groups.withColumn(name, (F.col("total") + prior * F.col(above)) / (F.col("n") + prior))


def site_posteriors(scored: DataFrame, host: str, path: str) -> DataFrame:
    """By ``host`` and ``path``: ``site_shift``, by which the site moves a document's log odds."""
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), 1 / (1 + F.exp(-F.col("text_log_odds")))))
    sums = (F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    paths = scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")).checkpoint()
    n, total = paths.agg(F.sum("n"), F.sum("total")).first()
    overall = total / n if n else 0.5
    hosts = _shrunk(paths.groupBy("_host").agg(*sums).withColumn("overall", F.lit(overall)), ["_host"], "overall", "host_mean")
    hosts = hosts.select(F.col("_host").alias("_own_host"), "host_mean")
    both = _shrunk(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_own_host"))), ["_host", "_path"], "host_mean", "path_mean")
    return both.select("_host", "_path", (_log_odds(F.col("path_mean")) - _log_odds(F.lit(overall))).alias("site_shift"))


def score_documents(docs: DataFrame, model: TextModel, host: str = "source", path: str = "lang") -> DataFrame:
    """Add ``reject_probability`` to every row of ``docs``.

    ``docs`` has ``text`` and the columns named by ``host`` and ``path``; a column
    ``reject_probability`` of its own is replaced.  A null text counts as empty and
    is judged by its site and the share of rejected documents; null hosts and paths
    are a site of their own.  Rows are judged one by one, repeated or not.
    """
    docs = docs.drop("reject_probability")
    odds = text_log_odds(model)(F.col("text").cast("string"))
    scored = docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("host"), F.col(path).alias("path"), odds.alias("text_log_odds"))
    sites = site_posteriors(scored, "host", "path")
    met = scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    return met.select("row.*", (1 / (1 + F.exp(-F.col("text_log_odds") - F.col("site_shift")))).alias("reject_probability"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The documents whose ``reject_probability`` is at most ``most``, with that column added.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document of quality 0
    or toxic 1 is one to reject.
    """
    rejected = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))
    return score_documents(docs, train(docs, rejected)).where(F.col("reject_probability") <= most)
