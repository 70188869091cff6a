"""Removes every byte that a long repeated string covers.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the
same text or another. Comparing all positions of a corpus would move each byte
many times; instead:

1. Inside every string of that length, one anchor is picked by content alone, so
   equal strings have it in the same place. Neighbouring strings share an anchor
   and form one stretch of text around it.
2. Stretches whose anchor occurs once hold nothing repeated. Stretches that occur
   as a whole more than once hold only repeated strings.
3. What is left, the seams of repeated passages, is settled by suffix arrays over
   the stretches that share an anchor, as far as they agree around it: repeated
   strings begin neighbouring suffixes. An anchor shared by very many different
   stretches is settled by counting its strings one by one, which spreads over all
   tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.suffix_array import suffix_array
from carelake.llm.tables import stored
from carelake.llm.text_arrays import BLOCK_BYTES, TextBlock, blocks

# Different stretches around one anchor up to which a suffix array is built.
STRETCHES = 2_000
# Stretches that one suffix array holds on average.
TOGETHER = 1_000

_WHOLE, _SEAM, _CROWDED = 1, 2, 3


def anchors(block: TextBlock, length: int, size: int) -> dict[str, np.ndarray]:
    """The stretches of each text: for every run of strings of ``length`` bytes
    that share an anchor of ``size`` bytes, their text, the first and the last
    start, and the anchor's position."""
    last = block.offsets[1:] - length
    n = len(block.data) - size + 1
    if n < 1 or not (last >= block.offsets[:-1]).any():
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "end", "at")}
    # The anchor is the part with the smallest hash, or the leftmost such part.
    low = block.window_hashes(size) >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    width, done = length - size + 1, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:len(low)]
    inside = np.flatnonzero(np.arange(len(low)) <= last[text])
    pick, text = (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64), text[inside]
    new = np.ones(len(pick), bool)
    new[1:] = (pick[1:] != pick[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return {"text": text[first], "start": inside[first], "end": inside[np.append(first[1:], len(pick)) - 1],
            "at": pick[first]}


def _shared_reach(sides: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """How many bytes each side of an anchor has in common with the most similar
    side of the same anchor, or less than 0 if it is the anchor's only one. Sides
    are compared padded with zero bytes, so this may be too many, never too few."""
    width = max(map(len, sides), default=0) + 4
    keyed = np.array([n.to_bytes(4, "big") + side for n, side in zip(anchor.tolist(), sides, strict=True)], f"S{width}")
    order = np.argsort(keyed)
    flat = keyed[order].view(np.uint8).reshape(-1, width)
    # In sorted order, the most similar side is next to each one.
    differ = np.ones((len(flat) + 1, width + 1), bool)
    differ[1:-1, :-1] = flat[1:] != flat[:-1]
    common = differ.argmax(axis=1)
    reach = np.empty(len(flat), np.int64)
    reach[order] = np.maximum(common[1:], common[:-1]) - 4
    return reach


def repeated_starts(stretches: list[bytes], places: np.ndarray, anchor: np.ndarray, length: int,
                    size: int) -> list[np.ndarray]:
    """Offsets in each stretch where a string of ``length`` bytes starts that
    another stretch has too. ``places`` holds the anchor's offset in each stretch
    and ``anchor`` the number of the anchor, which stands for its bytes.

    Only the part of a stretch that others may share goes into the suffix array."""
    at = places.tolist()
    left = np.minimum(_shared_reach([s[:p][::-1] for s, p in zip(stretches, at, strict=True)], anchor), places)
    right = np.minimum(_shared_reach([s[p + size:] for s, p in zip(stretches, at, strict=True)], anchor),
                       np.array([len(s) for s in stretches], np.int64) - places - size)
    found = [np.zeros(0, np.int64)] * len(stretches)
    shared = np.flatnonzero((left >= 0) & (right >= 0) & (left + size + right >= length))
    if len(shared):
        begin, end = places - left, places + size + right
        parts = [stretches[i][begin[i]:end[i]] for i in shared]
        for i, starts in zip(shared, _sorted_out(parts, left[shared], anchor[shared], length, size), strict=True):
            found[i] = starts + begin[i]
    return found


def _sorted_out(stretches: list[bytes], places: np.ndarray, anchor: np.ndarray, length: int,
                size: int) -> list[np.ndarray]:
    """``repeated_starts`` by one suffix array over all ``stretches``."""
    symbols: list[int] = []
    firsts = []
    for text, at, kind in zip(stretches, places.tolist(), anchor.tolist(), strict=True):
        firsts.append(len(symbols))
        symbols.extend(text[:at])
        symbols.append(256 + kind)
        symbols.extend(text[at + size:])
        symbols.append(-1)
    starts = np.concatenate([f + np.arange(len(t) - length + 1) for f, t in zip(firsts, stretches, strict=True)])
    wanted = np.zeros(len(symbols), bool)
    wanted[starts] = True
    order = np.array(suffix_array(symbols))
    order = order[wanted[order]]
    flat = np.array(symbols, np.int32)
    strings = np.lib.stride_tricks.sliding_window_view(flat, length - size + 1)
    repeated = np.zeros(len(symbols), bool)
    for k in range(0, len(order) - 1, 4096):  # bounds the compared copies
        a, b = order[k:k + 4097][:-1], order[k:k + 4097][1:]
        same = (strings[a] == strings[b]).all(axis=1)
        repeated[a[same]] = repeated[b[same]] = True
    return [np.flatnonzero(repeated[f:f + len(t) - length + 1]) for f, t in zip(firsts, stretches, strict=True)]


def _ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers in sorted ``starts``."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


_KEY = ("_doc", "_text")


def _with_texts(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``found`` (one row per text) joined to the texts, which are moved
    compressed; :func:`_unpacked` restores them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            raw = memoryview(block.data)
            packed = [pa.compress(raw[a:b], "zstd", asbytes=True) for a, b in zip(
                block.offsets.tolist(), block.offsets[1:].tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("crc"), pa.array(np.diff(block.offsets)), pa.array(packed, pa.binary())],
                names=["doc_id", "crc", "size", "packed"])

    texts = docs.select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("crc")).mapInArrow(
        pack, "doc_id long, crc long, size long, packed binary")
    return texts.join(found, texts.doc_id.eqNullSafe(found["_doc"]) & (texts.crc == found["_text"]), how)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Like :func:`blocks`, for rows that hold their text compressed."""
    for batch in batches:
        total = np.cumsum(batch.column("size").to_numpy())
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + BLOCK_BYTES, "right")))
            rows = batch.slice(start, end - start)
            raw = b"".join(pa.decompress(p, n, "zstd", asbytes=True) for p, n in zip(
                rows.column("packed").to_pylist(), rows.column("size").to_pylist(), strict=True))
            yield rows, TextBlock(np.frombuffer(raw, np.uint8), np.append(0, total[start:end] - before))
            start = end


def _stretches(docs: DataFrame, length: int, size: int) -> DataFrame:
    """anchor and whole (hashes), the text's key and the stretch's number in it."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            s = anchors(block, length, size)
            whole = block.hashes(s["start"], s["end"] + length) + (s["at"] - s["start"]).astype(np.uint64)
            number = np.arange(len(s["text"])) - np.searchsorted(s["text"], s["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.hashes(s["at"], s["at"] + size).view(np.int64)),
                 pa.array(whole.view(np.int64)),
                 *(rows.column(c).take(pa.array(s["text"])) for c in _KEY), pa.array(number, pa.int32())],
                names=["anchor", "whole", *_KEY, "number"])

    return docs.select("text", F.col("doc_id").alias("_doc"), F.crc32(F.col("text").cast("binary")).alias("_text")).mapInArrow(
        pick, "anchor long, whole long, _doc long, _text long, number int")


def repeated_ranges(docs: DataFrame, length: int, size: int) -> DataFrame:
    """_doc, _text and the ranges (first, last) of starts of repeated strings."""
    found = _stretches(docs, length, size)
    times = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("times"))
    crowds = (times.groupBy("anchor").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("kinds"))
              .where("n > 1").select("anchor", "kinds"))
    shared = stored(found.join(times.join(crowds, "anchor"), ["anchor", "whole"]), "shared-stretches")
    # Where an anchor has several kinds of stretches, one of each kind goes on.
    goes_on = F.when(F.col("kinds") > STRETCHES, _CROWDED).otherwise(_SEAM)
    every = shared.select(*_KEY, "number", (F.col("times") > 1).alias("is_whole"),
                          F.when((F.col("kinds") > 1) & (F.col("times") == 1), goes_on).alias("next"))
    one_each = (shared.where("kinds > 1 AND times > 1").groupBy("anchor", "whole", "kinds")
                .agg(F.min(F.struct(*_KEY, "number")).alias("first"))
                .select("first.*", F.lit(False).alias("is_whole"), goes_on.alias("next")))
    marks = (every.union(one_each).groupBy(*_KEY)
             .agg(F.collect_list(F.struct("number", "is_whole", "next")).alias("marks")))
    texts = _with_texts(docs, marks, "inner").select(*_KEY, "size", "packed", "marks")

    def open_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of whole stretches, the bytes of seams, and single strings of
        crowded anchors, told apart by ``kind``."""
        for rows, block in _unpacked(batches):
            s = anchors(block, length, size)
            base = np.searchsorted(s["text"], np.arange(len(block)))
            marks = rows.column("marks")
            entries = marks.flatten()
            text = np.repeat(np.arange(len(block)), marks.value_lengths().to_numpy())
            at = base[text] + entries.field("number").to_numpy()
            following = entries.field("next").fill_null(0).to_numpy()
            whole = entries.field("is_whole").to_numpy(zero_copy_only=False)
            begin, end, anchor = s["start"][at], s["end"][at], s["at"][at]
            keys = block.hashes(anchor, anchor + size).view(np.int64)
            one = [np.flatnonzero(whole), np.flatnonzero(following == _SEAM), np.flatnonzero(following == _CROWDED)]
            runs = (end - begin + 1)[one[2]]
            singles = np.repeat(begin[one[2]], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            index = np.concatenate([one[0], one[1], np.repeat(one[2], runs)])
            offset = block.offsets[text[index]]
            first = np.concatenate([begin[one[0]], begin[one[1]], singles]) - offset
            last = np.concatenate([end[one[0]], end[one[1]], singles]) - offset
            key = np.concatenate([keys[one[0]], keys[one[1]], block.hashes(singles, singles + length).view(np.int64)])
            kind = np.repeat([_WHOLE, _SEAM, _CROWDED], [len(one[0]), len(one[1]), len(singles)])
            raw = block.data.tobytes()
            stretch = [None] * len(one[0]) + [
                raw[a:b + length] for a, b in zip(begin[one[1]], end[one[1]], strict=True)] + [None] * len(singles)
            for k in range(0, len(index), 50_000):
                part = slice(k, k + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(text[index[part]])) for c in _KEY),
                     pa.array(kind[part], pa.int32()), pa.array(key[part]), pa.array(first[part]), pa.array(last[part]),
                     pa.array((anchor[index[part]] - offset[part]) - first[part]), pa.array(stretch[part], pa.binary())],
                    names=[*_KEY, "kind", "key", "first", "last", "place", "stretch"])

    opened = stored(texts.mapInArrow(
        open_up, "_doc long, _text long, kind int, key long, first long, last long, place long, stretch binary"), "stretches")
    whole = opened.where(F.col("kind") == _WHOLE).select(*_KEY, "first", "last")
    single = opened.where(F.col("kind") == _CROWDED)
    twice = single.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    crowded = single.join(twice, "key").select(*_KEY, "first", "last")
    seams = opened.where(F.col("kind") == _SEAM)
    arrays = -(-seams.count() // TOGETHER) or 1

    def sort_suffixes(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        _, anchor = np.unique(rows.column("key").to_numpy(), return_inverse=True)
        starts = repeated_starts(rows.column("stretch").to_pylist(), rows.column("place").to_numpy(), anchor, length, size)
        runs = [(i, *_ranges(s)) for i, s in enumerate(starts) if len(s)]
        index = np.repeat([i for i, _, _ in runs], [len(a) for _, a, _ in runs]).astype(np.int64)
        begin = rows.column("first").to_numpy()[index]
        none = [np.zeros(0, np.int64)]
        return pa.table({**{c: rows.column(c).take(pa.array(index)) for c in _KEY},
                         "first": begin + np.concatenate([a for _, a, _ in runs] or none),
                         "last": begin + np.concatenate([b for _, _, b in runs] or none)})

    sorted_out = (seams.withColumn("array", F.pmod(F.xxhash64("key"), F.lit(arrays))).groupBy("array")
                  .applyInArrow(sort_suffixes, "_doc long, _text long, first long, last long"))
    return whole.union(crowded).union(sorted_out).groupBy(*_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))


def drop_repeated_text(docs: DataFrame, length: int = 200, anchor_size: int = 80) -> DataFrame:
    """What is left of every text, as bytes.

    Returns doc_id, n_bytes (UTF-8 bytes of the text), n_removed, n_spans (maximal
    removed runs), ``kept`` (the remaining bytes, joined) and kept_sha256. Null
    texts count as empty; texts under ``length`` bytes stay whole; repeated rows
    are copies of each other, so both lose what they share; other columns are
    ignored.
    """
    ranges = stored(repeated_ranges(docs.select("doc_id", "text"), length, anchor_size), "repeated-ranges")
    joined = _with_texts(docs, ranges, "left").select("doc_id", "size", "packed", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _unpacked(batches):
            raw, out = block.data.tobytes(), []
            for a, b, ranges in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(),
                                    rows.column("ranges").to_pylist(), strict=True):
                kept, at, spans, removed = [], a, 0, 0
                until = a - 1
                for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                    begin, end = a + first, a + last + length
                    if begin > until:
                        spans += 1
                        kept.append(raw[at:begin])
                        removed += end - begin
                    elif end > until:
                        removed += end - until
                    until = at = max(until, end)
                kept.append(raw[at:b])
                rest = b"".join(kept)
                out.append((b - a, removed, spans, rest, hashlib.sha256(rest).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
