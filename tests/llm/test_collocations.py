"""Collocations against a plain count of every phrase, on texts made up here."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from carelake.llm import collocations as module
from carelake.llm.collocations import collocations
from tests.compare import spark_rows


def counted_plainly(rows, limit, min_count):
    seen = defaultdict(Counter)
    for lang, text in rows:
        counts = seen[lang or "und"]
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[()] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in seen.items():
        candidates = [p for p, a in f.items() if len(p) in (2, 3) and a >= min_count]
        best = []
        for p in candidates:
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * f[p] for q in candidates):
                continue
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:limit])]
    return out


def texts():
    rng = random.Random(5)
    words = ["The", "of", "é", "zu", "Ähre", "x y", "new", "york", "city", "a"] + [f"w{i}" for i in range(20)]
    rows = [(None, None), ("en", ""), ("en", " ... "), ("de", "\t"), ("und", "new york city")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","])
                       for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None]), text + rng.choice(["New York city", "", "of the é of the é"])))
    return rows + rows[-20:]


def test_equals_a_plain_count(spark):
    rows = texts()
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, `n-1` int").repartition(3)
    for limit, min_count in ((2000, 10), (7, 3), (40, 5)):
        assert sorted(spark_rows(collocations(documents, limit, min_count))) \
            == sorted(counted_plainly(rows, limit, min_count))
    # A filter with fewer bits than pairs lets more triples through and changes nothing.
    assert sorted(spark_rows(collocations(documents, 7, 3, filter_bits=64))) == sorted(counted_plainly(rows, 7, 3))


def test_counts_beyond_64_bits_and_empty_tables(spark):
    big = spark.createDataFrame([(3 * 10**12, 4 * 10**12, 5 * 10**12)], "a long, l long, r long")
    assert big.select(module._ratio(["a", "a"], ["l", "r"])).first()[0] == 10**6 * 9 // 20
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counting_needs_little_memory_beside_the_texts():
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(2000)) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})

    class Grown:
        value = np.full(1 << 10, -1, np.int64)

    for count in (module._count_words_and_pairs, module._count_triples(Grown)):
        tracemalloc.start()
        words = sum(sum(b.column("n").to_pylist()) for b in count(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert words >= 600 * 1998 and peak < 64 << 20, (words, peak >> 20)
