"""Near-duplicate documents by SuperMinHash signatures.

1. Every document becomes the set of its word shingles and a signature of that
   set. SuperMinHash gives each shingle one random permutation of the signature
   slots; a slot keeps the smallest rank that any shingle gives it. Ranks of one
   shingle are correlated, which estimates similarity with less variance than
   independent hashes, and a text is finished as soon as every slot is filled.
2. Equal sets are joined at once and continue as one document.
3. Signatures are cut into bands; documents with an equal band are candidates.
4. Candidates that hang together are compared on their full sets. A family too
   large for one task is cut into parts, and every two parts meet in a task of
   their own, so nothing is skipped and no pairs are written out.
5. Confirmed links are united into components by a distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.tables import stored
from carelake.llm.text_arrays import TextBlock, blocks, mix, windows

# 42 bands of 6: a pair at similarity 0.8 shares no band with a chance of 3 in a
# million; one at 0.3 shares one with a chance of 3 in a hundred.
BANDS, ROWS = 42, 6
SLOTS = BANDS * ROWS
# Shingles that one part of a family of candidates holds at most, on average.
PART_SHINGLES = 200_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and each text's first one. Texts
    of fewer than ``words`` words have one shingle, those without words none."""
    block = TextBlock(_LOWER[block.data], block.offsets)
    starts, ends, first = block.words()
    hashes, n_words = block.hashes(starts, ends), np.diff(first)
    at, keys = windows(hashes, first, words)
    text = np.repeat(np.arange(len(block)), n_words)[at]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    whole = np.zeros(len(short), np.uint64)
    for k in range(words - 1):
        has = n_words[short] > k
        whole[has] = mix(whole[has] * _STEP + hashes[first[short[has]] + k] + np.uint64(k + 1))
    keys, text = np.concatenate([keys, whole]), np.concatenate([text, short])
    order = np.argsort(keys)
    order = order[np.argsort(text[order].astype(np.uint16 if len(block) < 65536 else np.int64), kind="stable")]
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[new], text[new]
    return keys, np.searchsorted(text, np.arange(len(block) + 1))


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each text, one row per text; slots hold the rank
    in the upper half and random bits in the lower half."""
    n_texts = len(first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(first))
    slots = np.full(n_texts * SLOTS, _NONE)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), len(keys))
    row = np.arange(len(keys)) * SLOTS
    for rank in range(SLOTS):
        if not len(row):
            break
        drawn = mix(keys + np.uint64(rank + 1) * _STEP)
        swap = row + rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(32)).astype(np.int64)
        slot = order[swap]
        order[swap] = order[row + rank]
        np.minimum.at(slots, text * SLOTS + slot, (np.uint64(rank) << np.uint64(32)) | (drawn >> np.uint64(32)))
        # Later ranks are larger, so a text without an empty slot is finished.
        going = (slots == _NONE).reshape(n_texts, SLOTS).any(axis=1)[text]
        if not going.all():
            keys, text, row = keys[going], text[going], row[going]
    return slots.reshape(n_texts, SLOTS)


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            keys, first = shingle_sets(block, words)
            total = np.zeros((2, len(keys) + 1), np.uint64)
            np.cumsum([mix(keys), mix(keys ^ _STEP)], axis=1, out=total[:, 1:])
            sums = (total[:, first[1:]] - total[:, first[:-1]]).view(np.int64)
            bands = np.zeros((len(block), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for part in signatures(keys, first).reshape(-1, BANDS, ROWS).transpose(2, 0, 1):
                bands = mix(bands * _STEP + part)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                          pa.array(bands.view(np.int64).ravel()))],
                names=["doc_id", "n_shingles", "_set1", "_set2", "_bands"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, _set1 long, _set2 long, _bands array<long>")


def linked_roots(keys: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of the first set it is linked with, directly or
    through others. Sets are linked where 100 times their intersection is at
    least ``percent`` times their union. Each set found is compared once with
    all sets not found yet."""
    size = np.diff(first)
    _, local = np.unique(keys, return_inverse=True)
    root, marked = np.arange(len(size)), np.zeros(local.max(initial=0) + 1, np.int64)
    waiting = np.ones(len(size), bool)
    for seed in range(len(size)):
        if not waiting[seed]:
            continue
        waiting[seed], found = False, [seed]
        while found:
            at = found.pop()
            left = np.flatnonzero(waiting & (100 * np.minimum(size, size[at]) >= percent * np.maximum(size, size[at])))
            if not len(left):
                continue
            own = local[first[at]:first[at + 1]]
            marked[own] = 1
            ends = np.cumsum(size[left])
            inside = np.repeat(first[left] - (ends - size[left]), size[left]) + np.arange(ends[-1])
            common = np.add.reduceat(marked[local[inside]], ends - size[left])
            marked[own] = 0
            linked = left[100 * common >= percent * (size[left] + size[at] - common)]
            waiting[linked], root[linked] = False, seed
            found.extend(linked.tolist())
    return root


def _confirmed_links(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a, b between documents whose full sets are similar enough.

    ``candidates`` gives doc_id, family and n_shingles."""
    parts = F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int")
    families = candidates.groupBy("family").agg(parts.alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    # Part i meets part j in task (i, j); a family in one part has task (0, 0).
    meetings = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != part),
                    lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j"))))
    placed = (docs.select("doc_id", "text").join(candidates.select("doc_id", "family"), "doc_id")
              .join(families, "family").select("doc_id", "text", "family", F.explode(meetings).alias("m"))
              .select("doc_id", "text", "family", "m.i", "m.j"))

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        text = rows.column("text").combine_chunks().take(pa.array(order))
        root = linked_roots(*shingle_sets(TextBlock.of(text), words), percent)
        ids = ids[order]
        return pa.table({"a": ids[root != np.arange(len(ids))], "b": ids[root][root != np.arange(len(ids))]})

    return placed.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` for every document.

    Documents are linked where their sets of ``words``-word shingles (A-Z lower
    case, words between white space) are at least ``percent`` per cent alike.
    component_id is the smallest doc_id reachable over links; only that document
    is kept. Null and texts without words are linked with nothing. Rows without
    doc_id are kept outside any component. Rows that repeat a doc_id count as one
    document. Other columns are ignored; an empty table gives an empty result.
    """
    found = stored(_fingerprints(docs, words), "fingerprints")
    whole = found.where("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = stored(whole.groupBy("_set1", "_set2", "n_shingles")
                    .agg(F.min(F.struct("doc_id", "_bands")).alias("f"))
                    .select("_set1", "_set2", "n_shingles", "f.*"), "distinct-sets")
    banded = firsts.select("doc_id", F.explode("_bands").alias("band"))
    heads = (banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("band", "head"))
    near = connected_components(banded.join(heads, "band").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    family = near.union(near.select("root", "root").distinct()).toDF("doc_id", "family")
    candidates = stored(firsts.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
                        .join(family, "doc_id"), "candidates")
    links = _confirmed_links(docs, candidates, words, percent)
    same_id = (firsts.select("_set1", "_set2", F.col("doc_id").alias("first"))
               .join(whole.select("_set1", "_set2", "doc_id"), ["_set1", "_set2"]))
    joined = connected_components(links.union(same_id.select("doc_id", "first")))
    return (found.join(joined, found.doc_id == joined.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of near duplicates, with all its columns."""
    gone = near_duplicates(docs, words, percent).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs.doc_id == F.col("_gone"), "left_anti")
