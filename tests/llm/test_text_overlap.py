"""Benchmark leaks and repeated line chunks against plain Python."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from carelake.llm import line_dedup, tables
from carelake.llm.decontamination import benchmark_leaks, without_leaks
from carelake.llm.line_dedup import drop_repeated_lines, line_chunks, without_repeated_lines
from tests.test_plans import plan


def test_leaks_equal_a_direct_comparison(spark, raw_dir):
    rng = random.Random(2)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{raw_dir}/benchmark.parquet").collect()]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{raw_dir}/documents.parquet").limit(400).collect()]
    for k, (_, text) in enumerate(items):  # made-up leaks with some words changed
        words = [f"q{rng.random()}" if rng.random() < 0.12 else w for w in text.split()]
        docs.append((5000 + k, " ".join(["before"] * (k % 3) + words[k % 5:]).upper()))
    docs += [(6000, None), (6001, ""), (None, items[0][1]), (None, items[0][1])]

    def words_of(text):
        return re.split(r"[^\w]+|_", (text or "").lower())

    want = set()
    grams = defaultdict(set)
    for i, text in items:
        w = words_of(text)
        for p in range(len(w) - 12):
            for q in range(13):
                grams[w[p + q]].add((i, p, q))
    item_words = {i: words_of(t) for i, t in items}
    for d, text in docs:
        w = words_of(text)
        for p in range(len(w) - 12):
            near = defaultdict(int)
            for q in range(13):
                for i, a, b in grams.get(w[p + q], ()):
                    near[i, a] += b == q
            want |= {(d, i) for (i, a), n in near.items() if n >= 11 and item_words[i]}
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS tokens", "1 AS item_id")
    bench = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    rows = benchmark_leaks(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want) > 30
    clean = without_leaks(table, bench)
    assert clean.columns == table.columns
    assert clean.count() == len([d for d, _ in docs if d not in {x for x, _ in want}])
    assert benchmark_leaks(table.limit(0), bench).count() == benchmark_leaks(table, bench.limit(0)).count() == 0


def test_clean_texts_stay_beside_leaks_of_the_same_id(spark):
    item = " ".join(f"word{k}" for k in range(20))
    docs = [(None, item), (None, "clean"), (None, None), (1, item + " more"), (1, "clean too"), (2, item), (2, item)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    clean = without_leaks(table, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {tuple(r) for r in clean} == {(None, "clean"), (None, None), (1, "clean too")} and len(clean) == 3


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(4)
    passage = [f"shared line {k}" for k in range(30)]
    docs = {}
    for d in range(20):  # made-up texts around one shared passage
        own = [f"own {d} {rng.random()}" for _ in range(12)]
        at = rng.randrange(12)
        docs[d] = own[:at] + passage + own[at:]
    odd = [(100, None, 1), (101, "", 1), (102, "one", 1), (103, "a\nb", 1), (104, "a\nb", 1), (104, "a\nb", 1), (105, "\n\n", 1),
           (106, "\n\n", 1), (None, "a\nb", 1)]
    table = spark.createDataFrame([*((d, "\n".join(t), 1) for d, t in docs.items()), *odd],
                                  "doc_id long, text string, start int")
    rows = drop_repeated_lines(table, min_words=1).collect()
    assert len(rows) == table.count()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.doc_id].append(r.text)
    assert by_id[0] == ["\n".join(docs[0])]
    for d in range(1, 20):
        left = by_id[d][0].split("\n")
        assert [x for x in left if x.startswith("own")] == [x for x in docs[d] if x.startswith("own")]
        assert not any(x.startswith("shared") for x in left)
    assert [by_id[k] for k in (100, 101, 102, 105, 106)] == [[None], [""], ["one"], ["\n\n"], ["\n\n"]]
    assert by_id[None] == ["a\nb"] and by_id[103] == [""] and by_id[104] == ["", ""]
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_every_run_that_stands_earlier_goes(spark):
    rng = random.Random(6)
    lines = [f"line {k}" for k in range(200)]
    docs = {}
    for d in range(60):  # made-up texts that share passages of 2 to 9 lines
        docs[d] = []
        for k in range(6):
            at = rng.randrange(190)
            docs[d] += [f"own {d} {k}", *lines[at:at + rng.randrange(2, 10)]]
    docs[60] = ["x"] * 5 + ["", "", ""] + docs[3][1:3] + ["", "", ""]
    docs[61] = ["", "", "", "end"]
    seen, want = {}, {}
    for d, text in docs.items():
        gone = set()
        for i, pair in enumerate(zip(text, text[1:], strict=False)):
            first = seen.setdefault(pair, (d, i))
            if first[0] != d or i >= first[1] + 2:
                gone |= {i, i + 1}
        for start in [i for i in sorted(gone) if i - 1 not in gone]:
            run = [start]
            while run[-1] + 1 in gone:
                run.append(run[-1] + 1)
            if not any(text[i] for i in run):
                gone -= set(run)
        want[d] = ("\n".join(x for i, x in enumerate(text) if i not in gone), len(gone))
    table = spark.createDataFrame([(d, "\n".join(t)) for d, t in docs.items()], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(table, min_words=1).collect()}
    assert got == want and sum(n for _, n in want.values()) > 500


def test_texts_are_shuffled_once(spark, monkeypatch):
    rng = random.Random(9)
    shared = [f"shared line {k}" for k in range(400)]
    docs = []
    for d in range(400):  # made-up texts that share four lines each
        at = rng.randrange(390)
        docs.append((d, "\n".join([f"own {d} {rng.random()}", *shared[at:at + 4], f"own {d} {rng.random()}"])))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    plans = []

    def stored(df, label):
        plans.append(df)
        return tables.stored(df, label)

    monkeypatch.setattr(line_dedup, "stored", stored)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 3000)  # every list of runs is longer
    try:
        plans.append(drop_repeated_lines(table, min_words=1))
        shuffled = [p for p in map(plan, plans) if re.search(r"Exchange hashpartitioning\(.*xxhash64\(text", p)
                    or re.search(r"SortMergeJoin.*xxhash64\(text", p)]
        assert len(shuffled) == 1 and "SortMergeJoin" not in plan(plans[-1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_equal_hashes_of_other_lines_remove_nothing(spark, monkeypatch):
    class Weak:  # as pyspark.sql.functions, but with many equal hashes of lines
        def __getattr__(self, name):
            return getattr(F, name)

        def xxhash64(self, *columns):
            return F.xxhash64(*columns) % 7

    passage = [f"shared line {k}" for k in range(6)]
    docs = [(d, "\n".join([f"own {d} {k}" for k in range(9)] + passage * (d % 2))) for d in range(8)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "F", Weak())
    for r in drop_repeated_lines(table, min_words=1).collect():
        assert r.text.startswith("\n".join(f"own {r.doc_id} {k}" for k in range(9)))


def test_short_runs_stay_and_near_copies_leave_nothing(spark):
    rng = random.Random(8)
    ends = "    return total;\n}\n\nint main(void) {"
    code = [(d, f"int f{d}(int x{d}) {{\n    int total = x{d};\n{ends}\n    g{d}();") for d in range(2)]  # made-up C code
    lines = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(40)]
    copies = []
    for d in range(6):  # a made-up text and five near copies of it
        text = list(lines)
        for k in rng.sample(range(40), 4 if d else 0):
            text[k] = f"{text[k]} changed {d}"
        copies.append((10 + d, "\n".join(text)))
    table = spark.createDataFrame(code + copies + [(20, None), (21, "one")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in without_repeated_lines(table).collect()}
    assert kept == dict(code) | {10: copies[0][1], 20: None, 21: "one"}


def test_chunks_cover_texts_and_have_two_lines(spark, raw_dir):
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = defaultdict(list)
    for r in line_chunks(docs).collect():
        found[r["_doc"]].append((r.start, r.n, r.chunk))
    for d, runs in found.items():
        lines = texts[d].split("\n")
        assert all("\n".join(lines[s:s + n]) == c and n >= 2 for s, n, c in runs)
        assert sum(n for _, n, _ in runs) == len(lines)
