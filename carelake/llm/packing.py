"""Packs tokenised documents into as few fixed-length sequences as it can.

Lengths are whole numbers up to the sequence capacity, so the whole problem is
a histogram of bounded size, whatever the number of documents. Planning works
on that histogram:

1. Reduction by dominance. If a document exactly fills what another leaves
   free, no other choice for that sequence can be better, and the pair is fixed
   for good. The same holds for the largest document that fits where no two
   documents would fit together, and for a document that fits with nothing.
2. Best fit for the remainder, longest documents first, each into the sequence
   with the least room that still takes it.

Each planned pattern of lengths is used many times; documents of one length are
numbered and take the planned places in order.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.tables import numbered, stored
from carelake.llm.text_arrays import blocks

END_ID = 0
# Stands as a word behind each text; line feeds inside texts become blanks.
TEXT_END = "\n"
# A mark behind a letter becomes a word of its own, so "end", "end." and "end," are encoded
# once. Only letters that stay single letters when normalised are listed.
LETTER_AND_MARK = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"
# Distinct words encoded in one call, and words whose ids a task remembers.
WORDS_A_CALL = 100
KNOWN_WORDS = 1 << 19


def _groups(words: list[str]) -> list[list[str]]:
    return [words[i:i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]


class _Encoder:
    """Encodes words and remembers their ids, since most recur from block to block.

    A call costs far more than a word, so words are encoded many at a time. Where
    the vocabulary marks the tokens that end a word, these tell words of letters
    apart; other words get a zero character between them, whose id does so."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known = {TEXT_END: END_ID.to_bytes(4, "little")}
        self.separator = tokenizer.encode("\0", add_special_tokens=False).ids[-1]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, groups: list[list[str]], between: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """Each group of words with the ids of all its words in a row."""
        found = self.tokenizer.encode_batch_fast([between.join(g) for g in groups], add_special_tokens=False)
        return zip(groups, (np.array(e.ids, "<u4") for e in found), strict=True)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _learn(self, words: list[str]) -> None:
        others = [w for w in words if not w.isalpha()]
        for group, ids in self._encode(_groups([w for w in words if w.isalpha()]), " "):
            ends = np.flatnonzero(self.is_last[ids]) + 1
            if len(ends) == len(group):  # letters give at least one such token a word, so here just one
                self._remember(group, ids, ends)
            else:
                others += group
        for group, ids in self._encode(_groups(others), " \0 "):
            is_cut = ids == self.separator
            cuts = np.flatnonzero(is_cut)
            if len(cuts) == len(group) - 1:
                self._remember(group, ids[~is_cut], np.append(cuts, len(ids)) - np.arange(len(group)))
            else:  # a word holds the zero character itself
                self.known.update((word, i.tobytes()) for (word,), i in self._encode([[w] for w in group], ""))

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words``, as little-endian 32-bit numbers."""
        found = [*map(self.known.get, words)]
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if len(self.known) + len(new) > KNOWN_WORDS:  # go on with the words in use
            self.known = {w: ids for w, ids in zip(words, found, strict=True) if ids is not None}
        self._learn(new)
        return [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]


def _text_ids(encoder: _Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each ended by ``END_ID``, and the position
    after each text. Every distinct word is looked up once."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    texts = pc.replace_substring_regex(texts, LETTER_AND_MARK, r"\1 \2")
    split = pc.split_pattern(pc.binary_join_element_wise(texts, TEXT_END, " "), " ")
    words = split.flatten().dictionary_encode()
    # Far faster than to_pylist, which makes an Arrow scalar of every word.
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = pa.array(encoder.word_ids(distinct), pa.large_binary()).take(words.indices)
    _, offsets, data = found.buffers()
    after = np.frombuffer(offsets, np.int64, len(found) + 1) // 4
    return np.frombuffer(data, "<u4", after[-1]), after[split.offsets.to_numpy()[1:]]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Tokenises whole texts, ends each with ``END_ID`` and cuts those longer
    than ``capacity``: doc_id, piece, start, length, ids_crc32.

    The tokenizer must treat words between blanks and line feeds on their own,
    and part a letter from the punctuation mark behind it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _Encoder(Tokenizer.from_file(tokenizer_file))
        for rows, _ in blocks(batches):
            ids, ends = _text_ids(encoder, rows.column("text"))
            out, begin = [], 0
            for doc_id, end in zip(rows.column("doc_id").to_pylist(), ends.tolist(), strict=True):
                for piece, at in enumerate(range(begin, end, capacity)):
                    part = ids[at:min(at + capacity, end)]
                    out.append((doc_id, piece, at - begin, len(part), zlib.crc32(part)))
                begin = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kinds = [pa.string() if docs.schema["doc_id"].dataType.simpleString() == "string" else pa.int64(),
             pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    doc_id = "string" if kinds[0] == pa.string() else "long"
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long")


def _dominant(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fixes sets of documents that dominate every alternative and takes them
    out of ``counts`` (documents per length)."""
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1  # what may join it are the other documents
            lengths = np.flatnonzero(counts[:room + 1])
            if not len(lengths):
                n = counts[length] + 1 if 2 * length > capacity else 1
                fixed.append(((length,), int(n)))
                counts[length] -= n - 1
                continue
            partner, least = int(lengths[-1]), int(lengths[0])
            second = least if counts[least] > 1 else int(lengths[1]) if len(lengths) > 1 else capacity
            if partner < room and least + second <= room:
                counts[length] += 1
                break  # several small documents may fill the room better
            # Equal pairs are fixed together: taking some out leaves fewer alternatives.
            n = int((counts[length] + 1) // 2 if partner == length else min(counts[length] + 1, counts[partner]))
            fixed.append(((length, partner), n))
            counts[length] -= n - 1
            counts[partner] -= n
    return fixed


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit decreasing, a run of equal documents at a time."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                pattern, n = open_[room].pop()
                most = room // length
                if n <= left // most:
                    k, times = most, n
                elif left >= most:
                    k, times = most, left // most
                else:
                    k, times = left, 1
                if n > times:
                    open_[room].append((pattern, n - times))
                rooms[room] = bool(open_[room])
            else:
                pattern, room, most = (), capacity, capacity // length
                k, times = (most, left // most) if left >= most else (left, 1)
            left -= k * times
            open_[room - k * length].append((pattern + (length,) * k, times))
            rooms[room - k * length] = True
    return [x for group in open_.values() for x in group]


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of document lengths, each with the number of sequences that use
    it; ``counts[n]`` documents have length ``n``."""
    counts = counts.astype(np.int64).copy()
    return _dominant(counts, capacity) + _best_fit(counts, capacity)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Places every piece of every document in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset
    (gapless from 0 in each sequence). Null and empty texts are one end token;
    repeated rows are packed each; other columns are ignored; an empty table
    gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]
    places, taken, sequence = [], defaultdict(int), 0
    for pattern, times in packing_plan(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    # Bounded by the capacity, not by the number of documents.
    planned = F.broadcast(docs.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _sequence long, offset long"))
    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    here = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (ranked.join(planned.withColumnRenamed("length", "_length"),
                        (F.col("length") == F.col("_length")) & here)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))
