"""SimHash groups against comparing all fingerprints with one another."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.llm.simhash import near_fingerprints, simhash, simhash_classes


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """Least position reachable for each of the values, by distances of at most three bits."""
    least = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 3 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"W{rng.randrange(10**6)}" for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        texts.append(" ".join(words))
        texts.append("\t".join([*words[:-1], "other"]))
    texts += [texts[3]] * 30 + [None, "", " \n", "one", "É  x\x1cy Z", "many words " * 60_000]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, texts[0], "x", 0)], "doc_id long, text string, fingerprint string, root int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_classes(docs).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert got.pop(None) == (f"{prints[0]:016x}", None)
    assert got == {i: (f"{p:016x}", least) for i, (p, least) in enumerate(zip(prints, groups(prints), strict=True))}


def test_crowded_variants_are_cut_further(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(50)}
    for centre in (0, rng.getrandbits(64)):
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([2, 5, 6, 7]))) for _ in range(150)}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), together=60)
    found = {r.node: r.component for r in components(links).collect()}
    expected = [values[i] for i in groups([v % 2**64 for v in values])]
    assert [found.get(v, v) for v in values] == expected


def test_empty_table_and_repeated_words(spark):
    assert simhash_classes(spark.createDataFrame([], "doc_id long, text string")).select(F.count("*")).first()[0] == 0
    assert simhash("a a a a a") % 2**64 == plain_fingerprint("a a a a a")
