"""Near-duplicate components against all pairs in plain Python."""

import random
import re

from carelake.llm import near_duplicates as nd


def brute_force(docs, words, percent):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_components_equal_all_pairs(spark, raw_dir, monkeypatch):
    # Made-up families: copies of one text, each with a few words replaced.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    docs = [(r.doc_id, r.text) for r in
            spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text").limit(500).collect()]
    for k in range(120):
        text = [f"x{rng.random()}" if rng.random() < 0.02 else w for w in base]
        docs.append((5000 + k, " ".join(text).upper() if k % 2 else "\n".join(text)))
    docs += [(6000, None), (6001, ""), (6002, " \n"), (6003, "a b"), (6004, "A  b"), (6005, "a b c"), (6006, "a")]
    monkeypatch.setattr(nd, "PART_SHINGLES", 3_000)  # several parts for the large family
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS kept", "'x' AS family")
    got = {r.doc_id: tuple(r)[1:] for r in nd.near_duplicates(table, words=4).collect()}
    assert got == brute_force(docs, 4, 80)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")],
                                 "doc_id long, text string")
    rows = sorted(nd.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in rows] == [
        (1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0
