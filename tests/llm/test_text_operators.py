"""Each corpus operator against a plain version of what it computes, on small tables with odd rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import chat_windows, fingerprints, packing, packing_plan, personal_data, quality, url_rules
from reelstat.llm.components import components
from reelstat.llm.decontamination import Benchmark, TemplateWords, benchmark_leaks, drop_leaking_documents
from reelstat.llm.hash_index import HashIndex
from reelstat.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from reelstat.llm.repeated_lines import drop_repeated_lines
from reelstat.llm.repeated_passages import repeated_passages

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (None, "a text without an id"), (903, "one"), (904, "é 日本語 😀 " * 3)]


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Originals, exact copies, copies with edits, and texts that share a passage of sixty words."""
    rng = random.Random(3)
    rows, passage = [], words(rng, 60)
    for i in range(40):
        base = words(rng, 150)
        rows.append((i, " ".join(base)))
        if i % 4 == 0:
            rows.append((100 + i, " ".join(base)))
        if i % 5 == 0:
            rows.append((200 + i, " ".join([*base[:70], "edited", *base[71:]])))
        if i % 8 == 1:
            rows.append((300 + i, " ".join([*words(rng, 30), *passage, *words(rng, 45)])))
    return rows


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text):
        split = text.split()
        return {tuple(split[i : i + 5]) for i in range(len(split) - 4)}

    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[b] = min(root[b], root[a])
    found = dict(map(tuple, near_duplicate_classes(spark.createDataFrame(texts, DOCS)).collect()))
    assert found == root


def test_copies_that_only_their_original_links_share_its_class(spark):
    rng = random.Random(8)
    base = words(rng, 300)
    rows = [(500, " ".join(base))]
    for i in range(120):  # made-up copies: about 0.85 like the original, 0.73 like each other
        copy = list(base)
        for at in range(5):
            copy[at * 60 + rng.randrange(5, 55)] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    found = near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 121 and {r["class_id"] for r in found} == {0}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in [*ODD, (905, "ONE!"), (905, "ONE!")]], f"{DOCS}, class_id int")
    found = collections.Counter(map(tuple, near_duplicate_classes(docs).collect()))
    assert found == {(900, 900): 1, (901, 900): 1, (902, 900): 1, (None, None): 1, (903, 903): 1, (904, 904): 1, (905, 903): 2}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 900, 903, 904}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, j) for j in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(2, 31)}, **{j: 100 for j in range(101, 130)}}


def test_hash_index_finds_its_keys_only():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    prints, values = (keys % np.uint64(65521)).astype(np.uint32), np.arange(len(keys))
    index = HashIndex.from_bytes(HashIndex.build(keys[::2], prints[::2], values[::2]).to_bytes())
    known, found = index.probe(keys, prints)
    assert sorted(index.numbers(keys[::2])) == list(range(len(keys[::2])))
    assert known[::2].all() and known[1::2].sum() == 0 and (found == values[::2]).all()


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    pool = ["A line that many documents hold", " a line that many documents hold\t", "short", "Zeile mit Ümlaut und mehr als zwanzig", "zeile mit Ümlaut und mehr als zwanzig", ""]
    rows = [(i, "\n".join(rng.choices(pool, k=5) + [f"a line of document {i} alone"])) for i in range(30)] + [r for r in ODD if r[0]]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows], f"{DOCS}, shard string, n_lines int")
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()} == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_passages_are_found_where_texts_share_them(spark, texts):
    found = {r["doc_id"] for r in repeated_passages(spark.createDataFrame([*texts, *ODD], DOCS)).collect()}
    runs = collections.defaultdict(set)
    for i, text in texts:
        split = text.split()
        for at in range(len(split) - 50):
            runs[tuple(split[at : at + 51])].add(i)
    assert found == {i for holders in runs.values() if len(holders) > 1 for i in holders}


def holders_of(passages, rng):
    """Two documents for each passage, which is the middle of both."""
    rows = []
    for i, (one, other) in enumerate(passages):
        rows += [(2 * i, " ".join([*words(rng, 40), *one, *words(rng, 40)])), (2 * i + 1, " ".join([*words(rng, 25), *other, *words(rng, 60)]))]
    return rows


def test_passages_around_a_common_phrase_are_all_found(spark):
    rng = random.Random(21)
    phrase = words(rng, 9)
    passages = [[*words(rng, 22), *phrase, *words(rng, 22)] for _ in range(400)]
    found = repeated_passages(spark.createDataFrame(holders_of([(p, p) for p in passages], rng), DOCS)).collect()
    assert {r["doc_id"] for r in found} == set(range(800))
    assert all(r["other_id"] == r["doc_id"] ^ 1 for r in found)


@pytest.mark.parametrize("edit", ["put in", "left out", "changed"])
def test_passages_with_an_edit_are_found(spark, edit):
    rng = random.Random(22)
    passages = []
    for _ in range(100):
        whole = words(rng, 80)
        passages.append((whole, [*whole[:40], *([] if edit == "left out" else ["edited"]), *whole[40 if edit == "put in" else 41 :]]))
    found = repeated_passages(spark.createDataFrame(holders_of(passages, rng), DOCS)).collect()
    assert {r["doc_id"] for r in found} == set(range(200))


def test_a_passage_reaches_from_its_first_word_to_its_last(spark):
    rng = random.Random(23)
    passage = words(rng, 300)
    rows = spark.createDataFrame([*holders_of([(passage, passage)], rng), *ODD], DOCS)
    found = {r["doc_id"]: (r["first_word"], r["end_word"]) for r in repeated_passages(rows).collect()}
    assert set(found) == {0, 1}
    for doc_id, first in ((0, 40), (1, 25)):
        assert abs(found[doc_id][0] - first) <= 4 and abs(found[doc_id][1] - first - 300) <= 4
    assert repeated_passages(rows.limit(0)).count() == 0


QUESTION = "What is the speed if Anna drives 30 miles in 2 hours and then Anna rests for 15 minutes before she drives on?"


def test_benchmark_items_are_found_with_other_values(spark):
    docs = [
        (1, f"Some words before it. {QUESTION} And some after."),
        (2, "Well. " + QUESTION.replace("Anna", "Bob").replace("30", "75")),
        (3, QUESTION.replace("Anna", "Bob", 1)),  # the two names no longer agree
        (4, "Nothing of the kind is asked here, whatever Anna may do in 2 hours."),
    ]
    docs, items = spark.createDataFrame([*docs, *ODD], DOCS), spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in benchmark_leaks(docs, items).collect()} == {(1, 7, True), (2, 7, False)}
    assert drop_leaking_documents(docs, items).count() == docs.count() - 2
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("series", ["2 4 6 8 10 12 14 16", "12 apples 15 apples 18 apples 21 apples 24 apples"])
def test_benchmark_items_with_series_are_found(series):
    item = f"Which number comes next in the row {series} if it goes on like this?"
    found = Benchmark([7], [item]).leaks([f"Some words before it. {item} And some after."], TemplateWords(), 0.8)
    assert list(found) == [(0, 7, 1.0, True)]


def test_benchmark_items_are_found_with_other_names_that_open_sentences():
    item = "Tom has 5 apples. Tom buys 3 more apples at the shop. How many apples does Tom have now?"
    found = Benchmark([7], [item]).leaks(["Well. " + item.replace("Tom", "Mia")], TemplateWords(), 0.8)
    assert [(text, same) for text, _, _, same in found] == [(0, False)]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def strict_spans(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, fits) in checks.items() for m in re.finditer(p, text or "") if fits(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_matches_the_plain_patterns(spark):
    made_up = [
        "a@b.c_x@d.e and a@b.c.d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "4111 1111 1111 1111 x 4111-1111-1111-1112",
        "+1 (017) 555-7713 +1 (2", "é😀 +4912345678. a@b@c.de", "x." * 5000 + "@" + ".c" * 50, "a@b" + ".c" * 20000, "1 " * 3000, "+1" + " " * 3000,
    ]
    rows = [*enumerate(made_up), *ODD]
    found = personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in found} == {i: strict_spans(t) for i, t in rows}
    docs = spark.createDataFrame([(1, "call +1 (017) 555-7713 or a@b.cd now")], DOCS)
    redacted = personal_data.personal_data(docs).join(docs, "doc_id").select(personal_data.redact(F.col("text"), F.col("spans")))
    assert redacted.first()[0] == "call [phone] or [email] now"


def test_urls_follow_the_longest_rule(spark):
    rules = [url_rules.Rule("allow", "org/"), url_rules.Rule("block", "example.org/es/"), url_rules.Rule("block", "com/de/")]
    want = {
        "https://www.Example.ORG/es/1?q=/x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org/#a": ("example.org", "/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "a.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(want.values()))


def test_conversations_read_back_from_their_windows(spark):
    marks = "</s>[INST] ok [/INST] <|end|>\n<|turn|>user \\: \\\\n"
    turns = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], marks if i % 50 == 3 else "word " * (i % 37)) for i in range(300)]
    turns += [(2, None, None, None), (2, 0, "a\nrole", "text"), (2, 0, "assistant", "x"), (None, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    windows = chat_windows.chat_windows(table, tokenizer, 512, 128).orderBy("conv_id", "window").collect()
    read, targets = collections.defaultdict(list), collections.defaultdict(list)
    for w in windows:
        read[w["conv_id"]] += chat_windows.read_turns(w["text"])[w["n_repeated"] :]
        targets[w["conv_id"]] += [chat_windows.unescape(w["text"][s["start"] : s["end"]]) for s in w["loss_spans"]]
    assert read[1] == [(r, t) for _, _, r, t in turns[:300]]
    assert targets[1] == [t for _, _, r, t in turns[:300] if r == "assistant"]
    assert read[2] == [("", ""), ("a\nrole", "text"), ("assistant", "x")] and read[None] == [("assistant", "")]
    own = [w for w in windows if w["conv_id"] == 1]
    assert len(own) > 10 and all(w["text"].startswith("<|turn|>system\n") for w in own)


def test_fingerprints_estimate_likeness(spark, texts):
    pairs = [(a[1], b[1]) for a in texts[:12] for b in texts[:12]] + [("", ""), ("", "a b"), ("a b c", "A, b; c!")]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": fingerprints.fingerprint("a"), "y": fingerprints.fingerprint("b")})
    for r in rows.withColumns({"near": fingerprints.likeness("x", "y"), "part": fingerprints.containment("x", "y")}).collect():
        a, b = ({tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (r["a"], r["b"]))
        if len(a) > 1:
            assert abs(r["near"] - len(a & b) / len(a | b)) < 0.1
            assert abs(r["part"] - len(a & b) / len(a)) < 0.1
    assert [r["near"] for r in rows.where("length(a) < 6").withColumn("near", fingerprints.likeness("x", "y")).collect()] == [1.0, 0.0, 1.0]


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*texts, *ODD, (903, "one")]
    packed = packing.pack_documents(spark.createDataFrame(rows, DOCS), file, capacity=512, with_ids=True)
    found, tokenizer = packed.collect(), Tokenizer.from_file(file)
    joined = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sum(x["length"] for x in joined[r["sequence_id"]]) and r["offset"] + r["length"] <= 512
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
        joined[r["sequence_id"]].append(r)
    ids = collections.Counter((i, hashlib.sha256(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()).digest()) for i, t in rows if i != 903)
    texts_back = collections.defaultdict(bytes)
    for r in sorted(found, key=lambda r: r["piece"]):
        if r["doc_id"] != 903:
            texts_back[r["doc_id"]] += r["ids"]
    assert collections.Counter((i, hashlib.sha256(x).digest()) for i, x in texts_back.items()) == ids
    alone = sum(r["length"] > 256 for r in found)  # no two of these fit together
    assert len(joined) <= max(alone, 1.05 * sum(r["length"] for r in found) / 512) + 1
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == 4 * sum(r["length"] for r in found)


def test_plan_places_every_length():
    rng = np.random.default_rng(2)
    histogram = {int(n): int(k) for n, k in zip(rng.integers(1, 2049, 300), rng.integers(1, 10**7, 300), strict=True)}
    placed, used = collections.Counter(), 0
    for contents, times in packing_plan.plan(histogram, 2048):
        assert sum(n * k for n, k in contents) <= 2048 and times > 0
        placed.update({n: k * times for n, k in contents})
        used += times
    assert placed == histogram
    assert used <= 1.05 * sum(n * k for n, k in histogram.items()) / 2048 + 2


def test_classifier_learns_words_and_sites(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, " ".join([*words(rng, 20), *(["trash", "awful"] if bad else ["lovely", "kind"])]), f"host{i % 3}", "p", int(bad), 0))
    table = spark.createDataFrame(rows, f"{DOCS}, source string, lang string, toxic int, quality int").withColumn("quality", F.lit(1))
    docs, labels = table.select("doc_id", "text", "source", "lang"), table.where("doc_id < 300").select("doc_id", "quality", "toxic")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs, labels).where("doc_id >= 300").collect()}
    assert kept == {i for i in range(300, 400) if i % 4}
    odd = spark.createDataFrame([(*r, None, None) for r in ODD], docs.schema)
    scores = {r["doc_id"]: r["reject_probability"] for r in quality.keep_good_documents(docs.unionByName(odd), labels, most=1.0).collect()}
    assert len(scores) == 400 + len(ODD) and max(scores[i] for i in (900, 901, 902)) < 0.5  # no word speaks against them
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 400 and quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_classifier_reads_each_text_once(spark):
    docs = spark.createDataFrame([(i, "some words", "host", "p") for i in range(8)], f"{DOCS}, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(8)], "doc_id long, quality int, toxic int")
    plan = quality.keep_good_documents(docs, labels)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_remembered_token_ids_stay_few():
    known = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for first in range(0, 600_000, 50_000):
        known.learn(str(n) for n in range(first, first + 50_000))
        assert str(first) in known and len(known) <= 550_001
