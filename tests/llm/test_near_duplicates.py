"""Classes of near duplicates in groups that are hard to link.  All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, near_links, signatures
from reelstat.llm.words import normal_word
from tests.conftest import data_root


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def edited(rng, text, edits):
    """A copy with so many single words changed, far from one another."""
    copy = list(text)
    for at in rng.sample(range(5, len(copy) - 5, 6), edits):
        copy[at] = words(rng, 1)[0]
    return copy


def shingles(text):
    found = [w for w in map(normal_word, text.split()) if w]
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def test_copies_like_their_original_but_not_one_another_join_it(spark):
    rng = random.Random(1)
    original = words(rng, 600)
    texts = [original, *[edited(rng, original, 9) for _ in range(400)]]
    a, b, c = (shingles(" ".join(t)) for t in texts[:3])
    assert len(a & b) > 0.84 * len(a | b) and len(b & c) < 0.78 * len(b | c)
    found = near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert found.where("class_id = 0").count() >= 0.99 * len(texts)


def test_parts_of_a_crowded_band_lose_no_link(spark):
    rng = random.Random(2)
    original = words(rng, 300)
    rows = [(i, " ".join(edited(rng, original, 1))) for i in range(100)] + [(i, " ".join(words(rng, 50))) for i in range(100, 120)]
    signed = signatures(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()
    classes = [{r.node: r.component for r in components(near_links(signed, most=most)).collect()} for most in (4000, 10)]
    assert classes[0] == classes[1] == {i: 0 for i in range(1, 100)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_at_the_threshold_are_found(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    sets = {r.doc_id: shingles(r.text or "") for r in docs.select("doc_id", "text").collect()}
    holders = {}
    for doc_id, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(doc_id)
    met = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    alike = [(a, b) for a, b in met if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert sum(classes[a] == classes[b] for a, b in alike) >= 0.95 * len(alike)
    assert all(sets[a] & sets[b] or not sets[a] | sets[b] for a, b in classes.items())


def test_texts_without_words_are_copies_only_if_equal(spark):
    rows = [(1, "😀 !!"), (2, "…"), (3, "😀 !!"), (4, ""), (5, None), (6, " \n")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, content string, class_id int")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 4}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 2, 4]
    assert near_duplicate_classes(docs.where(F.lit(False))).count() == 0
