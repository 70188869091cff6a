"""Exact vector search against all inner products, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.similar_vectors import Best, cover_tree, most_similar, search, whole_numbers


def clustered(n, seed=1, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-300, 300, (12, width))
    return centres[rng.integers(0, 12, n)] + rng.integers(-9, 10, (n, width))


def best_matches(rows, asked, k):
    out = []
    for q, vector in sorted({r for r in rows if asked(r[0])}):
        scores = {(-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != q}
        out += [(q, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_tree_covers_its_rows_and_prunes():
    vectors = clustered(4000).astype(float)
    order, tree = cover_tree(vectors, leaf=20)
    assert sorted(order) == list(range(4000))
    for node, inner in enumerate(tree.children):
        rows = tree.vectors[tree.start[node]:tree.stop[node]]
        assert np.linalg.norm(rows - rows[0], axis=1).max() <= tree.radius[node]
        if len(inner):
            assert tree.start[inner[0]] == tree.start[node] and tree.stop[inner[-1]] == tree.stop[node]
    _, queries = cover_tree(vectors[:200], leaf=20)
    best = Best(np.full(200, -np.inf), 3)
    looked_at, add = [], best.add
    best.add = lambda rows, scores, ids: (looked_at.append(scores.size), add(rows, scores, ids))
    search(queries, tree, order, best)
    assert np.array_equal(best.score, -np.sort(-(queries.vectors @ vectors.T))[:, :3])
    assert sum(looked_at) < 200 * 4000 / 3


@pytest.mark.parametrize("block_rows", [60, 8192])
def test_equals_all_products(spark, block_rows):
    vectors = clustered(900).tolist()
    vectors[:300] = [vectors[0]] * 300  # a third of all rows are copies of one vector
    rows = [(i * 7 % 900, tuple(v)) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:50]] + [
        (None, (1,) * 6, "x"), (901, None, "x"), (910, (1, None), "x")], "vec_id long, vector array<long>, block string")
    found = most_similar(table, F.col("vec_id") % 10 == 0, 4, block_rows)
    assert sorted(map(tuple, found.collect())) == best_matches(rows, lambda i: i % 10 == 0, 4)


def test_few_rows_and_odd_components(spark):
    schema = "vec_id long, embedding array<float>"
    odd = spark.createDataFrame([(0, [0.5, -0.001]), (1, [1.0, math.nan]), (2, [math.inf, 0.0]), (3, [None, 1.0]),
                                 (4, None), (50, [0.25])], schema)
    vectors = odd.select("vec_id", whole_numbers("embedding", 256).alias("vector"))
    assert [r.vector for r in vectors.orderBy("vec_id").collect()] == [[128, -1], None, None, None, None, [64]]
    found = most_similar(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 50, 128 * 64), (50, 1, 0, 128 * 64)]
    assert most_similar(vectors.where("vec_id = 0"), F.lit(True)).count() == 0
    assert most_similar(vectors.limit(0), F.lit(True)).count() == 0
