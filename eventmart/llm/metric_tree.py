"""Exact nearest vectors by inner product, with M-trees over shards of the vectors.

Vectors get one more coordinate, so that all have the same length; the largest inner products
are then the smallest distances. A tree's pages hold a few entries each: leaves hold vectors,
inner pages a routing vector, its covering radius and its child. Every entry also keeps its
distance to the page's own routing vector, so the triangle inequality rules out most entries
before their distance is computed. Each search takes the page with the nearest possible
vector first and ends when no page can hold a better one.

Equal vectors have equal scores, so only as many of them as can be in one answer are kept,
those with the smallest ids. Groups of copies thus cost nothing.
"""

from __future__ import annotations

import functools
import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.tables import save
from eventmart.session import new_work_dir

_SHARD = 8_192
_BLOCK = 2_000
_PAGE = 512
_BRANCHES = 24
_EXACT = 2.0**52  # up to here, sums of whole numbers are exact as doubles
_ERROR = 1e-9  # of a distance, from rounding


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector, or a component, is null or not finite."""
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, parts)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product with each of ``queries``.

    Both have columns vec_id and vector (array of long, all of one length); rows with a
    null vector take no part. A row is no neighbour of a query with its own id. Columns
    of the result: query_id, rank, vec_id, score; ties go to the smaller vec_id.
    """
    folder = new_work_dir(vectors.sparkSession, "nearest-vectors")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.where("vector is not null").select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    kept = save(kept.drop("copy"), folder, "vectors")
    size = lambda v: F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    queries = queries.where("vector is not null").select("vec_id", "vector")
    (count, longest), (asked, other) = (x.select(F.count("*"), F.coalesce(F.max(size("vector")), F.lit(0.0))).first() for x in (kept, queries))
    longest, shards, blocks = max(longest, other), math.ceil(count / _SHARD) or 1, math.ceil(asked / _BLOCK) or 1
    pages = kept.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    trees = save(pages.groupBy("shard").applyInPandas(functools.partial(_build, longest=longest), "shard int, tree binary"), folder, "trees")
    found = asked.groupBy("shard", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked")).join(trees, "shard").select("asked", "tree")
    found = found.mapInPandas(functools.partial(_search, k=k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Page:
    """Entries of one node: vectors with ids (a leaf), or with covering radii and child pages."""

    def __init__(self, vectors: np.ndarray, heights: np.ndarray, ids=None, children=None, radii=0.0):
        self.vectors, self.ids, self.children = vectors, ids, children
        self.radii = np.broadcast_to(radii, len(vectors))
        self.to_parent = _distances(vectors, heights, 0)  # the first entry is the parent's routing vector


def _distances(vectors: np.ndarray, heights: np.ndarray, to: int) -> np.ndarray:
    """From every vector to the one at ``to``; ``heights`` are the added coordinates."""
    apart = (vectors - vectors[to]).astype(np.float64)
    return np.sqrt(np.einsum("ij,ij->i", apart, apart) + (heights - heights[to]) ** 2)


def _tree(ids: np.ndarray, vectors: np.ndarray, heights: np.ndarray) -> _Page:
    """Pages over the given vectors, of which the first is the parent's routing vector."""
    if len(ids) <= _PAGE:
        return _Page(vectors, heights, ids=ids)
    heads = np.r_[0, np.random.default_rng(len(ids)).choice(np.arange(1, len(ids)), _BRANCHES - 1, replace=False)]
    distances = np.stack([_distances(vectors, heights, head) for head in heads])
    distances[np.arange(len(heads)), heads] = -1  # each head stays with itself, so every group is smaller than the whole
    nearest_to = distances.argmin(0)
    groups = [np.r_[head, np.setdiff1d(np.flatnonzero(nearest_to == i), head)] for i, head in enumerate(heads)]
    children = [_tree(ids[g], vectors[g], heights[g]) for g in groups]
    return _Page(vectors[heads], heights[heads], children=children, radii=np.array([max(distances[i][g].max(), 0) for i, g in enumerate(groups)]))


def _build(rows: pd.DataFrame, longest: float) -> pd.DataFrame:
    vectors = np.array(rows.vector.tolist(), np.int64)
    heights = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors).astype(np.float64), 0))
    tree = _tree(rows.vec_id.to_numpy(), vectors.astype(np.float64) if longest < _EXACT else vectors, heights)
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "tree": [pickle.dumps((tree, longest))]})


def search(tree: _Page, longest: float, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, negated id) of the tree, without the id ``own``."""
    query = query.astype(tree.vectors.dtype)
    length = float(query @ query) + longest
    error = _ERROR * (1 + math.sqrt(length))
    best: dict[int, int] = {}
    least, limit = None, math.inf
    open_pages = [(0.0, 0, tree, 0.0)]
    while open_pages:
        bound, _, page, from_parent = heapq.heappop(open_pages)
        if bound > limit + error:
            break
        use = np.flatnonzero(np.abs(from_parent - page.to_parent) - page.radii <= limit + error)
        if page is tree:
            use = np.arange(len(page.vectors))
        scores = page.vectors[use] @ query
        if page.children is None:
            good = slice(None) if least is None else scores >= least
            best.update((i, s) for i, s in zip(page.ids[use][good].tolist(), scores[good].tolist(), strict=True) if i != own)
            if len(best) >= k:
                best = dict(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k])
                least = min(best.values())
                limit = math.sqrt(max(length - 2 * least, 0))
            continue
        distances = np.sqrt(np.maximum(length - 2.0 * scores, 0))
        lower = np.maximum(distances - page.radii[use], bound)
        for i in np.flatnonzero(lower <= limit + error).tolist():
            heapq.heappush(open_pages, (float(lower[i]), id(page.children[use[i]]), page.children[use[i]], float(distances[i])))
    return [(int(s), i) for i, s in best.items()]


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for asked, stored in zip(rows.asked, rows.tree, strict=True):
            tree, longest = pickle.loads(stored)
            found = [(q["vec_id"], i, s) for q in asked for s, i in search(tree, longest, q["vec_id"], np.array(q["vector"], np.int64), k)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
