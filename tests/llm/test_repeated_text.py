"""Removal of repeated strings against a table of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import repeated_text as rt
from carelake.llm.text_arrays import TextBlock


def brute_force(docs, length):
    raw = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i:i + length] for _, b in raw for i in range(len(b) - length + 1))
    out = []
    for d, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rest = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [2_000, 3])
def test_equals_all_strings(spark, raw_dir, monkeypatch, limit):
    monkeypatch.setattr(rt, "STRETCHES", limit)  # 3: anchors count as crowded early
    rng = random.Random(9)
    table = spark.read.parquet(f"{raw_dir}/documents.parquet")
    docs = [(r.doc_id, r.text) for r in table.select("doc_id", "text").limit(150).collect()]
    passage = docs[3][1][:600]
    for k in range(25):  # made-up texts around parts of one passage
        a, b = sorted(rng.sample(range(len(passage)), 2))
        docs.append((5000 + k, f"{rng.random()} é {passage[a:b]}{rng.random()}" + docs[k][1][:k * 20]))
    docs += [(6000, None), (6001, ""), (6002, "ab" * 400), (6003, "x" * 200), (6004, "x" * 199), (6005, "y" * 201),
             (6006, passage), (6006, passage), (None, "z" * 90 + passage)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS number", "2 AS key")
    rows = rt.drop_repeated_text(frame).drop("kept").collect()
    assert sorted(map(tuple, rows), key=str) == brute_force(docs, 200)


def test_stretches_with_half_equal_hashes_stay(spark):
    # Made-up texts that differ in their last bytes only, so they share an anchor.
    start = "".join(random.Random(1).choices("abcdefgh ", k=190))
    texts = [f"{start}{k:010d}" for k in range(300_000)]
    block = TextBlock.of(pa.array(texts))
    found = rt.anchors(block, 200, 80)
    hashes = block.hashes(found["start"], found["end"] + 200) + (found["at"] - found["start"]).astype(np.uint64)
    order = np.argsort(hashes)
    half = hashes[order] >> np.uint64(32)
    place = (found["at"] - found["start"])[order]
    same = np.flatnonzero((half[1:] == half[:-1]) & (place[1:] == place[:-1]) & (place[1:] <= 110))
    assert len(same)
    docs = [(int(k), texts[k]) for i in same for k in order[i:i + 2]]
    rows = rt.drop_repeated_text(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs) and not any(r.n_removed for r in rows)


def test_empty_table(spark):
    assert rt.drop_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_strings_shared_around_an_anchor_equal_brute_force():
    rng = random.Random(11)
    length, size = 12, 4
    stretches, places, anchor = [], [], []
    for _ in range(300):
        kind = rng.randrange(5)
        left, right = (bytes(rng.choices(b"\0\0\0a", k=rng.randrange(length - size + 1))) for _ in range(2))
        if len(left) + size + len(right) >= length:
            stretches.append(left + bytes([90 + kind]) * size + right)
            places.append(len(left))
            anchor.append(kind)

    def strings(i):
        return [stretches[i][k:k + length] for k in range(len(stretches[i]) - length + 1)]

    # Only strings that hold the whole anchor are at stake.
    times = Counter(s for i in range(len(stretches)) for s in strings(i))
    expected = [[k for k, s in enumerate(strings(i)) if times[s] > 1] for i in range(len(stretches))]
    found = rt.repeated_starts(stretches, np.array(places), np.array(anchor), length, size)
    assert [f.tolist() for f in found] == expected
    assert 0 < sum(map(len, expected)) < sum(times.values())
