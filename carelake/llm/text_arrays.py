"""Array arithmetic over the texts of an Arrow batch.

A :class:`TextBlock` holds the UTF-8 bytes of several texts back to back, so
that words, lines and counts of all of them come from a few numpy passes
instead of one Python step per word. Texts are always taken whole: a block
holds at least one text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one block aims for; keeps numpy's temporary arrays small.
BLOCK_BYTES = 1 << 20

# White space is 0x09-0x0D and 0x20; every other byte belongs to a word.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` (odd bases can be inverted)."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:  # one huge text must not pin its table for ever
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(chars: str) -> np.ndarray:
    """Lookup table that is true for the given ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


class TextBlock:
    """Texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._prefix: np.ndarray | None = None

    @classmethod
    def of(cls, column: pa.Array) -> TextBlock:
        """A block over a string column; null texts count as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray, starts=None, ends=None) -> np.ndarray:
        """True bytes of ``mask`` per text, or per range where given."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        if starts is None:
            starts, ends = self.offsets[:-1], self.offsets[1:]
        return total[ends] - total[starts]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of true bytes that stay within one text: their starts
        and ends, and for each text the number of the first run in it."""
        n = len(inside)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words are the runs between white space; see :meth:`runs`."""
        return self.runs(~IS_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between line feeds, and for each text
        the number of its first line. Every text has at least one line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(self)),
                               np.searchsorted(self.offsets, breaks, "right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        first = np.searchsorted(text, np.arange(len(self) + 1))
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        ends[first[1:] - 1] = self.offsets[1:]
        return starts, ends, first

    def _sums(self) -> np.ndarray:
        """Running sums of byte values, each weighted by its place."""
        if self._prefix is None:
            n = len(self.data)
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * _power_table(_BASE, n), out=self._prefix[1:])
        return self._prefix

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes wherever
        they stand."""
        total = self._sums()
        plain = (total[ends] - total[starts]) * _power_table(_INVERSE, len(total))[starts]
        return mix(plain + (ends - starts).astype(np.uint64))

    def window_hashes(self, size: int) -> np.ndarray:
        """:meth:`hashes` of every range of ``size`` bytes."""
        total = self._sums()
        return mix((total[size:] - total[:-size]) * _power_table(_INVERSE, len(total))[:-size] + np.uint64(size))


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring values within each text.

    ``first`` gives each text's first value. Returns the index of each run's
    first value and the run's hash."""
    if len(values) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(len(values) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + values[k:len(values) - size + 1 + k]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(values))
    at = np.flatnonzero(left[:len(total)] >= size)
    return at, mix(total[at])


def repeated_per_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values and the text each stands in: whether the value occurs twice
    or more in its text, and whether it is the first such value there."""
    joined = mix(keys + text.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    _, first, inverse, n = np.unique(joined, return_index=True, return_inverse=True,
                                     return_counts=True)
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return n[inverse] >= 2, leads


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cuts Arrow batches into runs of rows with about ``max_bytes`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            part = batch.slice(start, end - start)
            yield part, TextBlock.of(part.column(column))
            start = end
