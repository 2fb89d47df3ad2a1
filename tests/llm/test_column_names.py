"""Filters keep columns of any name, those of their own intermediate results among them."""

import random

from reelstat.llm.near_duplicates import drop_near_duplicates
from reelstat.llm.quality import keep_good_documents
from reelstat.llm.repeated_lines import drop_repeated_lines

NAMES = ["_gone", "_id", "row", "host", "path", "site_shift", "text_log_odds", "_host", "_path", "n", "content", "line", "rejected"]


def documents(spark):
    """Made-up texts: even ids hold good words, odd ids bad ones; all end in one line."""
    rng = random.Random(5)
    words = [["fine", "calm", "clear", "river", "stone"], ["spam", "click", "cheap", "prize", "bonus"]]
    text = lambda i: " ".join(f"{w}{rng.randrange(9)}" for w in rng.choices(words[i % 2], k=60)) + "\nthe very same line for every document"
    rows = [(i, text(i), "web", "en", *(f"{name} {i}" for name in NAMES)) for i in range(60)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *NAMES])


def kept_as_given(found):
    return all(row[name] == f"{name} {row.doc_id}" for row in found for name in NAMES)


def test_line_and_copy_filters(spark):
    docs = documents(spark)
    found = drop_repeated_lines(docs).collect()
    assert len(found) == 60 and sum(r.n_dropped for r in found) == 59 and kept_as_given(found)
    assert drop_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_dropped"]
    found = drop_near_duplicates(docs).collect()
    assert len(found) == 60 and kept_as_given(found)


def test_quality_filter(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    found = keep_good_documents(docs, labels)
    assert found.columns == [*docs.columns, "reject_probability"]
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(0, 60, 2)) and kept_as_given(rows)
