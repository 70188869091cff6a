"""Shards of near-equal bytes that keep equal texts together.

Texts are ordered by a hash, so equal texts are neighbours and form one group.
The ordered groups are cut into contiguous shards such that the largest shard
is as small as possible: a binary search finds the smallest capacity for which
filling shard after shard greedily needs no more shards than there are. Where one
group alone sets that capacity, it gets its own shard, and the same search over
what lies before and after it balances the other shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import numbered, stored

# Groups are summed into this many ranges of the hash at most, which bounds what
# reaches the driver; no range is ever split, so groups stay whole.
RANGE_BITS = 16


def _filled(total: np.ndarray, parts: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """The runs that cover each of ``parts``, filled one after the other up to
    ``capacity``. ``total`` holds running sums from 0."""
    runs = []
    for at, stop in parts:
        while at < stop:
            end = min(stop, int(np.searchsorted(total, total[at] + capacity, "right")) - 1)
            runs.append((at, end))
            at = end
    return runs


def smallest_capacity_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Ends of at most ``shards`` contiguous runs of ``sizes`` whose largest sum
    is the smallest possible. If that is a single size, or runs are left over,
    the others are cut again so that their largest sum is the smallest, too."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    parts, ends = [(0, len(sizes))] if len(sizes) else [], []
    while parts:
        left = shards - len(ends)
        sums = [int(total[b] - total[a]) for a, b in parts]
        low, high = max(max(int(max(sizes[a:b])) for a, b in parts), -(-sum(sums) // left)), max(sums)
        while low < high:
            middle = (low + high) // 2
            if len(_filled(total, parts, middle)) <= left:
                high = middle
            else:
                low = middle + 1
        runs = _filled(total, parts, high)
        first, last = max(runs, key=lambda r: (total[r[1]] - total[r[0]], r[0] - r[1]))
        if last - first > 1 and len(runs) == left:
            return sorted(ends + [end for _, end in runs])
        ends.append(last)
        parts = [(a, b) for p, q in parts for a, b in (
            ((p, first), (last, q)) if p <= first < q else ((p, q),)) if a < b]
    return sorted(ends) or [0]


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assigns every row to a shard from 0 to ``shards - 1`` and a slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot (gapless from 0 in each shard). Null texts count as empty and share
    their group; repeated rows get a slot each; other columns are ignored. One
    group may be larger than an even share: it then fills a shard of its own
    and the rest is balanced around it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).alias("_range")), "shard-sizes")
    found = rows.groupBy("_range").agg(F.sum("size").alias("size")).toPandas().sort_values("_range")
    ends = smallest_capacity_cuts(found["size"].to_numpy(np.int64), shards)
    last = found["_range"].to_numpy(np.int64)
    shard = F.lit(0)
    for end in ends[:-1]:
        shard = shard + (F.col("_range") > int(last[end - 1])).cast("int")
    placed = numbered(rows.withColumn("shard", shard.cast("int")), "shard",
                      ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
