"""Packing and sharding: exact round trips and optimal small cases."""

import itertools
import os
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import packing
from carelake.llm.packing import pack_documents, packing_plan
from carelake.llm.sharding import shard_by_bytes, smallest_capacity_cuts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(sizes, capacity):
    """Exact answer by trying every placement."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest[rest.index(room)] -= sizes[i]
                place(i + 1, rest)
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=8))
def test_plan_places_everything_close_to_the_optimum(sizes):
    plan = packing_plan(np.bincount(sizes, minlength=13) if sizes else np.zeros(13), 12)
    assert sorted(x for p, n in plan for _ in range(n) for x in p) == sorted(sizes)
    assert all(sum(p) <= 12 for p, _ in plan)
    used = sum(n for _, n in plan)
    assert used <= fewest_bins(sorted(sizes, reverse=True), 12) + (len(sizes) > 5)


def test_packed_pieces_rebuild_the_token_ids(spark, raw_dir):
    # Made-up odd texts next to the corpus.
    odd = [(10**6, None), (10**6, ""), (10**6 + 1, "  \n a\t\x1cb\xa0c <|endoftext|>it's É é don't "),
           (None, "word " * 5000)]
    docs = (spark.read.parquet(f"{raw_dir}/documents.parquet").limit(300).select("doc_id", "text")
            .union(spark.createDataFrame(odd, "doc_id long, text string")))
    tokenizer, want = Tokenizer.from_file(VOCABULARY), []
    for doc_id, text in docs.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, k, s, len(ids[s:s + 2048]), zlib.crc32(np.array(ids[s:s + 2048], "<u4").tobytes()))
                 for k, s in enumerate(range(0, len(ids), 2048))]
    rows = pack_documents(docs, VOCABULARY).collect()
    def key(r):
        return (r[0] is None, r)

    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(want, key=key)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)),
                                      key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 2048


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = packing._Encoder(Tokenizer.from_file(VOCABULARY))
    packing._text_ids(encoder, pa.array(["tale tale. tale, tale!", "tale? tale: tale;\ntale..."]))
    assert [w for w in encoder.known if "tale" in w] == ["tale"]


TOKENIZER = Tokenizer.from_file(VOCABULARY)
# Made-up words that mix letters, marks, signs that change when normalised, and odd white space.
ODD_TEXTS = st.lists(st.text(st.sampled_from([*"aSst''éßİΣσжñ中ªǅ17٣.,;:!?-|\0\t\n\r\x1c\xa0\u0301\u0307\u0338  "]))
                     | st.sampled_from(["it's.", " <|endoftext|>.", "end.", "\ufb01n.", "</w>"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(ODD_TEXTS, min_size=1, max_size=3), min_size=1, max_size=4), st.sampled_from([3, 1000]))
def test_ids_of_words_are_those_of_the_whole_text(parts, known_words):
    encoder = packing._Encoder(TOKENIZER)
    with mock.patch.object(packing, "KNOWN_WORDS", known_words):
        for texts in parts:
            ids, ends = packing._text_ids(encoder, pa.array(texts))
            want = [[*TOKENIZER.encode(t, add_special_tokens=False).ids, 0] for t in texts]
            assert [x.tolist() for x in np.split(ids, ends[:-1])] == want and ends[-1] == len(ids)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 5))
def test_cuts_give_the_smallest_largest_shard(sizes, shards):
    ends = smallest_capacity_cuts(np.array(sizes), shards)
    got = max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends]))
    best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
               for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
    assert ends[-1] == len(sizes) and len(ends) <= shards and got == best


@pytest.mark.parametrize(("sizes", "largest"), [
    ([5] * 20 + [100] + [5] * 20, [100, 35]), ([5] * 20 + [100] + [5] * 20 + [300], [300, 100, 35]),
    ([10] * 12, [20, 20, 20, 20, 10])])
def test_shards_beside_a_large_group_are_balanced(sizes, largest):
    ends = smallest_capacity_cuts(np.array(sizes), 8)
    got = sorted((sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends])), reverse=True)
    assert len(got) == 8 and min(got) > 0 and got[:len(largest)] == largest


def test_large_group_of_equal_texts(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 3 = 0 THEN repeat('same', 10) ELSE rpad(id, 40, 'own') END AS text")
    total = sorted(r.total for r in shard_by_bytes(docs).groupBy("shard").agg(F.sum("size").alias("total")).collect())
    assert len(total) == 8 and total[-1] == 41_000 and total[-2] < 1.2 * 82_000 / 7


def test_shards_hold_every_row_once(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumnRenamed("source", "shard")
    rows = shard_by_bytes(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
               for r in rows)
    by_text, by_shard = {}, {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r.shard)
        by_shard.setdefault(r.shard, []).append(r)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in by_shard.values())
    total = [sum(r.size for r in g) for g in by_shard.values()]
    assert len(total) == 8 and max(total) < 1.2 * sum(total) / 8
    assert shard_by_bytes(docs.limit(0)).count() == 0
