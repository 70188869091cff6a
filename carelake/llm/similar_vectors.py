"""Exact search for the vectors with the largest inner products.

Queries and data are both kept in cover trees. Every node of such a tree is a
vector and a radius that holds all vectors below it, which bounds the score of
any query below one node with any vector below another. Pairs of nodes that
cannot beat the worst score their queries still accept are left out whole.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.tables import stored

# Most vectors in a leaf; the scores of two leaves come from one product.
LEAF = 512
# Each level of a tree halves the radius.
_SHRINK = 0.5
# Vectors that decide, on the driver, which vectors are stored together.
_SAMPLE = 4096


class Tree(NamedTuple):
    """A cover tree over the rows of ``vectors``. The rows below a node are
    neighbours, and the first of them is the node's own vector."""

    vectors: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: list[np.ndarray]


def _net(vectors: np.ndarray, reach: float, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Deals rows to centres that are more than ``reach`` apart, the first row
    being one; each row goes to its nearest centre. None if over ``most`` are needed."""
    nearest = np.full(len(vectors), np.inf)
    owner = np.zeros(len(vectors), np.int64)
    centres: list[int] = []
    while True:
        far = 0 if not centres else int(nearest.argmax())
        if centres and nearest[far] <= reach:
            return np.array(centres), owner
        if len(centres) == most:
            return None
        distance = np.linalg.norm(vectors - vectors[far], axis=1)
        closer = distance < nearest
        owner[closer], nearest[closer] = len(centres), distance[closer]
        centres.append(far)


def cover_tree(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, Tree]:
    """The order that the tree puts the rows in, and the tree over them. Where
    vectors lie so far apart that the next level would give nearly each its own
    node, they are cut into leaves as they stand."""
    order = np.arange(len(vectors))
    start, stop, radius, children = [], [], [], []

    def grow(lo: int, hi: int) -> int:
        node, rows = len(start), vectors[order[lo:hi]]
        reach = float(np.linalg.norm(rows - rows[0], axis=1).max()) if hi > lo else 0.0
        start.append(lo)
        stop.append(hi)
        radius.append(reach)
        children.append([])
        if hi - lo > leaf:
            found = _net(rows, reach * _SHRINK, 2 * math.ceil((hi - lo) / leaf)) if reach else None
            if found:
                centres, owner = found
                is_centre = np.zeros(hi - lo, bool)
                is_centre[centres] = True  # each centre goes before the other rows of its node
                order[lo:hi] = order[lo:hi][np.lexsort((~is_centre, owner))]
                edges = lo + np.concatenate([[0], np.cumsum(np.bincount(owner))])
            else:
                edges = np.append(np.arange(lo, hi, leaf), hi)
            children[node] = [grow(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return node

    grow(0, len(vectors))
    return order, Tree(vectors[order], np.array(start), np.array(stop), np.array(radius),
                       [np.array(c, np.int64) for c in children])


class Best:
    """The best ``k`` vectors found so far for each of ``n`` queries: by score,
    then by id. ``worst`` is the score that a vector must reach to be of use."""

    def __init__(self, worst: np.ndarray, k: int):
        self.worst = worst.copy()
        self.score = np.full((len(worst), k), -np.inf)
        self.id = np.full((len(worst), k), np.iinfo(np.int64).max)

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores of the queries in ``rows`` with the vectors ``ids``."""
        n, k = self.score[rows].shape
        reach = self.worst[rows]
        if scores.shape[1] > k:  # a vector below the k best of this leaf is no use either
            reach = np.maximum(reach, np.partition(scores, -k, axis=1)[:, -k])
        row, col = np.nonzero(scores >= reach[:, None])
        row = np.concatenate([np.repeat(np.arange(n), k), row])
        score = np.concatenate([self.score[rows].ravel(), scores[row[n * k:], col]])
        vec_id = np.concatenate([self.id[rows].ravel(), ids[col]])
        order = np.lexsort((vec_id, -score, row))
        first = order[np.searchsorted(row[order], np.arange(n))[:, None] + np.arange(k)]
        self.score[rows], self.id[rows] = score[first], vec_id[first]
        self.worst[rows] = np.maximum(self.worst[rows], self.score[rows][:, -1])


def search(queries: Tree, data: Tree, ids: np.ndarray, best: Best) -> None:
    """Adds to ``best`` every row of ``data`` that may be among the best of a query."""
    length = np.linalg.norm(data.vectors[data.start], axis=1)

    def promising(node: int, others: np.ndarray) -> np.ndarray:
        """Those of the ``others`` that may hold a vector of use, most promising first."""
        centre, r = queries.vectors[queries.start[node]], queries.radius[node]
        bound = highest_score(data.vectors[data.start[others]] @ centre, r, np.linalg.norm(centre),
                              data.radius[others], length[others])
        worst = best.worst[queries.start[node]:queries.stop[node]].min()
        return others[np.argsort(-bound)][:np.count_nonzero(bound >= worst)]

    def visit(node: int, others: np.ndarray) -> None:
        others = promising(node, others)
        if len(queries.children[node]):
            inner = [data.children[o] if len(data.children[o]) else np.array([o]) for o in others]
            for child in queries.children[node] if inner else []:
                visit(child, np.concatenate(inner))
            return
        rows = slice(queries.start[node], queries.stop[node])
        for other in others:
            if len(data.children[other]):
                visit(node, data.children[other])
            elif len(promising(node, np.array([other]))):  # the bar may have risen since
                at = slice(data.start[other], data.stop[other])
                best.add(rows, queries.vectors[rows] @ data.vectors[at].T, ids[at])

    if len(queries.vectors) and len(data.vectors):
        visit(0, np.array([0]))


def highest_score(product, radius, length, other_radius, other_length):
    """No vector within ``radius`` of one centre has a higher inner product with
    any within ``other_radius`` of the other; ``product`` is that of the centres.
    Works on numbers, arrays and columns; a millionth covers rounding."""
    slack = radius * other_length + other_radius * length + radius * other_radius
    return product + slack * (1 + 1e-6) + length * other_length * 1e-6


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    components = F.col(vector).cast("array<double>") if isinstance(vector, str) else vector
    odd = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.when(~odd, F.transform(components, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _packed(tree: Tree, *columns: np.ndarray) -> bytes:
    small = tree.vectors.astype(np.float32)
    same = np.array_equal(small, tree.vectors)
    return pickle.dumps((tree._replace(vectors=small) if same else tree, *columns))


def _unpacked(data: bytes) -> tuple:
    tree, *columns = pickle.loads(data)
    return tree._replace(vectors=tree.vectors.astype(float)), *columns


_SUMMARY = "centre array<double>, length double, radius double"


def _summary(tree: Tree) -> tuple:
    return tree.vectors[0].tolist(), float(np.linalg.norm(tree.vectors[0])), float(tree.radius[0])


def _built_block(k: int, width: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Builds the tree over one block, and finds for the queries in it the score
    that they reach within the block."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        order, tree = cover_tree(_matrix(rows["vector"], width))
        ids = rows["vec_id"].to_numpy(np.int64)[order]
        asked = rows["leads"].to_numpy(bool)[order]
        found = ()
        if asked.any():
            at, queries = cover_tree(tree.vectors[asked])
            best = Best(np.full(len(at), -np.inf), k)
            search(queries, tree, ids, best)
            found = (queries.vectors, ids[asked][at], best.worst)
        return pd.DataFrame([(key[0], *_summary(tree), _packed(tree, ids), pickle.dumps(found))],
                            columns=["block", "centre", "length", "radius", "data", "queries"])
    return build


def _query_group(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """One tree over the queries of several blocks."""
    parts = [part for part in map(pickle.loads, blocks["queries"]) if part]
    columns = ["group", "centre", "length", "radius", "worst", "queries"]
    if not parts:
        return pd.DataFrame([], columns=columns)
    vectors, ids, worst = (np.concatenate(column) for column in zip(*parts))
    order, tree = cover_tree(vectors)
    return pd.DataFrame([(key[0], *_summary(tree), float(worst.min()), _packed(tree, ids[order], worst[order]))],
                        columns=columns)


def _searched_pair(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        queries, query_ids, worst = _unpacked(pair["queries"].dropna().iloc[0])
        data, ids = _unpacked(pair["data"].dropna().iloc[0])
        best = Best(worst, k)
        search(queries, data, ids, best)
        row, col = np.nonzero(best.score > -np.inf)
        return pd.DataFrame({"lead": query_ids[row], "vec_id": best.id[row, col],
                             "score": best.score[row, col].astype(np.int64)})
    return run


def _with_block(vectors: DataFrame, rows: int, width: int, n_blocks: int) -> DataFrame:
    """Numbers the blocks that vectors are stored in, near ones together: by the
    nearest node of a tree over a sample, and by chance within large nodes."""
    spark = vectors.sparkSession
    share = F.pmod(F.xxhash64("vector"), F.lit(rows))
    sample = vectors.where(share < _SAMPLE).select("vector").distinct().toPandas()["vector"]
    _, tree = cover_tree(_matrix(sample, width), leaf=_SAMPLE // 64)
    centres = tree.vectors[tree.start[[not len(c) for c in tree.children]]] if len(sample) else np.zeros((1, width))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = (centres ** 2).sum(axis=1) / 2
        for batch in batches:
            yield batch.assign(cell=(_matrix(batch["vector"], width) @ centres.T - half).argmax(axis=1))

    celled = stored(vectors.mapInPandas(dealt, "vec_id long, vector array<long>, leads boolean, cell int"), "celled")
    cells = celled.groupBy("cell").count().orderBy("cell").toPandas()  # at most one row per centre
    cells["before"] = cells["count"].cumsum() - cells["count"]
    by_chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    block = F.floor((F.col("before") + by_chance * F.col("count")) * n_blocks / rows)
    return (celled.join(F.broadcast(spark.createDataFrame(cells, "cell int, count long, before long")), "cell")
            .select("vec_id", "vector", "leads", F.least(block, F.lit(n_blocks - 1)).alias("block")))


def most_similar(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, exactly.

    Takes vec_id (long) and vector (array of long); other columns are ignored.
    ``is_query`` says which rows are queries; each is compared with all rows but
    those of its own vec_id. Rows where either column is null, or the vector holds
    a null, take no part. Repeated rows count once, and shorter vectors are taken
    as ending in zeros. Returns query_id, rank (from 1), vec_id and score; equal
    scores go by vec_id, and with fewer than ``k`` other rows all are returned.
    Scores are exact as long as the squared lengths stay below 2^53.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the
    best, so no group of copies gets large. Rows are stored in blocks of about
    ``block_rows``; blocks are compared pair by pair, and only if they can hold
    a score that the queries don't have in their own blocks already.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    copies = Window.partitionBy("vector", "asks").orderBy("vec_id")
    kept = stored(rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).distinct()
                  .select("vec_id", "vector", (F.col("asks") & (F.col("copy") == 1)).alias("leads")), "vectors")
    n, n_queries, width = kept.agg(F.count("*"), F.count_if("leads"), F.max(F.size("vector"))).first()
    n_blocks, n_groups = (max(1, math.ceil(m / block_rows)) for m in (n, n_queries))

    blocks = stored(
        _with_block(kept, max(n, 1), width or 1, n_blocks).groupBy("block")
        .applyInPandas(_built_block(k + 1, width or 1), f"block long, {_SUMMARY}, data binary, queries binary"), "blocks")
    groups = stored(
        blocks.select("queries", F.floor(F.col("block") * n_groups / n_blocks).alias("group")).groupBy("group")
        .applyInPandas(_query_group, f"group long, {_SUMMARY}, worst double, queries binary"), "query-groups")

    g = groups.select("group", "worst", *[F.col(c).alias(f"q_{c}") for c in ("centre", "length", "radius")],
                      F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    product = F.aggregate(F.zip_with("centre", "q_centre", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    bound = highest_score(product, *map(F.col, ("radius", "length", "q_radius", "q_length")))
    pairs = (g.join(blocks.drop("data", "queries"), "block").where(bound >= F.col("worst"))
             .select("block", "group"))
    work = (pairs.join(blocks.select("block", "data"), "block")
            .unionByName(pairs.join(groups.select("group", "queries"), "group"), allowMissingColumns=True))
    found = work.groupBy("block", "group").applyInPandas(_searched_pair(k + 1), "lead long, vec_id long, score long")

    order = Window.partitionBy("lead").orderBy(F.desc("score"), "vec_id")
    hit = F.struct((-F.col("score")).alias("minus"), "vec_id")
    best = (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
            .groupBy("lead").agg(F.array_sort(F.collect_list(hit)).alias("hits")))
    leads = kept.where("leads").select("vector", F.col("vec_id").alias("lead")).join(best, "lead")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
            .join(leads, "vector").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")))
