"""Nearest vectors against a comparison with every vector."""

import math
import random

import pytest

from eventmart.llm import metric_tree


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_a_comparison_with_all(spark, spread):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], "x") for i in range(700)]
    rows += [(i, [0.5] * 6, "x") for i in range(700, 1000)]  # copies
    rows += [(1000, None, "x"), (1001, [None, 1.0, 1.0, 1.0, 1.0, 1.0], "x"), (1002, [math.nan] * 6, "x"), (1003, [math.inf] * 6, "x"), (1004, [0.0] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    vectors = table.withColumn("vector", metric_tree.whole_numbers(table.embedding))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert {i for i, v in whole.items() if v is None} == {1000, 1001, 1002, 1003}
    found = {}
    for r in metric_tree.nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 995"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    for q, v in whole.items():
        if v and (q % 20 == 0 or q > 995):
            scores = sorted((-sum(a * b for a, b in zip(v, o, strict=True)), i) for i, o in whole.items() if o and i != q)
            assert [found[q][n] for n in range(1, 6)] == scores[:5]
        else:
            assert q not in found


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in metric_tree.nearest(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert metric_tree.nearest(two, two.where("false")).count() == 0
    assert metric_tree.nearest(two.where("false"), two).count() == 0


def test_most_distances_are_never_computed():
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.rint(rng.normal(0, 40, (100, 16))[rng.integers(0, 100, 6000)] + rng.normal(0, 2, (6000, 16))).astype(np.int64)
    squares = (vectors**2).sum(1)
    tree = metric_tree._tree(np.arange(6000), vectors, np.sqrt(squares.max() - squares))

    class Counted(np.ndarray):
        seen = 0

        def __matmul__(self, other):
            Counted.seen += len(self)
            return np.asarray(self) @ np.asarray(other)

    pages = [tree]
    for page in pages:
        page.vectors = page.vectors.view(Counted)
        pages += page.children or []
    for q in range(0, 6000, 300):
        metric_tree.search(tree, float(squares.max()), q, vectors[q], 5)
    assert Counted.seen < 0.5 * 20 * 6000
