"""What the filters remove, against running them one after another."""

import itertools
import re

from pyspark.sql import functions as F

from reelstat.llm.filter_audit import FILTERS, filter_interactions, possible_repeats

DOCS = "doc_id long, text string, lang string, n string, mask string, digest string"
LABELS = "doc_id long, quality int, toxic int"


def fails(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": first,
    }
    return {name for name, failed in tests.items() if failed}


def plain(docs, labels):
    texts = [(i, text or "", lang or "") for i, text, lang in docs]
    rows = [(lang, fails(text, i is not None and any(j is not None and j < i and t == text for j, t, _ in texts)), labels.get(i, (0, 0))) for i, text, lang in texts]
    found = {}
    for part in {lang for lang, *_ in rows}:
        mine = [(f, label) for lang, f, label in rows if lang == part]
        removed_ever = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                removed_ever[name] += len(gone)
                redundant = sum(name in f for f, _ in mine) - len(gone)
                found[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f == {name} for f, _ in mine), sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
        for (lang, order, step), counts in found.items():
            if lang == part:
                counts.append(removed_ever[order[step - 1]])
    return found


def test_counts_match_filters_run_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [
        (1, long, "en"), (2, long, "en"), (3, long, "de"), (4, long + " $", "en"), (5, "TOO SHORT", "de"), (6, None, None), (7, "", ""), (8, " \n", "fr"),
        (9, "one two " * 300, "en"), (10, "one two " * 300, "fr"), (None, long, "en"), (11, "\x1c  é日本 😀" * 5000, "fr"), (12, long, "en"), (12, long, "en"),
    ]
    labels = {1: (1, 0), 2: (1, 0), 4: (0, 1), 9: (1, 1), 99: (1, 1)}
    table = spark.createDataFrame([(*d, "x", "x", "x") for d in docs], DOCS)
    got = filter_interactions(table, spark.createDataFrame([(i, *x) for i, x in labels.items()], LABELS)).collect()
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in got}
    assert len(got) == len(found)
    assert found == plain(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_prepass_keeps_every_repeat_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.sha2(F.when(F.col("id") < 7000, F.lit(0)).otherwise(F.col("id")).cast("string"), 256).cast("binary").alias("digest"))
    kept = possible_repeats(rows.withColumnRenamed("id", "doc_id"))
    assert kept.where("doc_id < 7000").count() == 7000
    assert kept.where("doc_id >= 7000").count() < 1000
