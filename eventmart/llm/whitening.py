"""Vectors turned so that their main components don't correlate and vary alike.

Copies of a vector would pull the components towards it, so sums and covariance are taken
over the distinct vectors. Tasks add up their parts of both; the driver gets a number per
pair of dimensions, never vectors.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.eigen import greatest
from eventmart.llm.tables import save
from eventmart.session import new_work_dir

COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(mean), len(mean)))
    for batch in batches:
        if batch.num_rows:
            centred = _matrix(batch["vector"]) - mean
            total += centred.T @ centred
    yield pa.record_batch([np.repeat(np.arange(len(mean)), len(mean)), np.tile(np.arange(len(mean)), len(mean)), total.ravel()], names=["i", "j", "product"])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the column ``vector`` around its ``mean``, with divisor ``n``."""
    parts = vectors.select("vector").mapInArrow(lambda rows: _products(rows, mean), "i long, j long, product double")
    out = np.zeros((len(mean), len(mean)))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("product")).toLocalIterator():
        out[i, j] = total / n
    return out


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: number and sums of the distinct vectors, and their components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def fit(distinct: DataFrame, k: int) -> Whitening | None:
    """The ``k`` main components of the table's vectors; None without vectors."""
    # One row per dimension.
    sums = distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.count("*"), F.sum(F.col("x").cast("decimal(20,0)"))).orderBy("i").collect()
    if not sums:
        return None
    n, total = sums[0][1], np.array([int(s[2]) for s in sums])
    spread = covariance(distinct, total / n, n)
    return Whitening(n, total, *greatest(spread, k), float(np.trace(spread)))


def _whiten(batches: Iterator[pa.RecordBatch], found: Whitening, error: float) -> Iterator[pa.RecordBatch]:
    k = len(found.values)
    for batch in batches:
        if batch.num_rows and k:
            x = _matrix(batch["vector"])
            with np.errstate(over="ignore"):
                far = found.n * x - found.sums
                deviation = (far * far).sum(axis=1)  # right whenever the sum fits, as wrapped numbers cancel out
            size = ((found.n * x.astype(float) - found.sums) ** 2).sum(axis=1)
            deviation = pa.array(deviation, mask=size > 2.0**63 * (1 - 1e-9))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch([batch["vec_id"].take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(each), found.n), deviation.take(pa.array(each)),
                                   found.project(x).ravel(), np.tile(found.values / found.trace, len(x)), np.full(len(each), error)],
                                  names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, k: int) -> DataFrame:
    """A row for each of ``vectors`` (vec_id, vector array<long>) and each of its ``k`` main components.

    Vectors that are null, empty or shorter than the longest take no part. ``n`` is the
    number of distinct vectors and ``deviation`` the squared distance from their mean, times
    n squared (null if too large for a long). ``whitened`` is the vector's place along the
    component, whose variance over the distinct vectors is 1; ``explained`` is the
    component's share of the whole variance. ``identity_error`` says how far the covariance of
    the whitened distinct vectors is from the identity matrix. Directions in which the vectors
    don't differ are no components, so equal vectors alone give no rows.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    vectors = vectors.where(F.size("vector") > 0).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(longest))
    distinct = save(vectors.select("vector").distinct(), folder, "distinct")
    found = fit(distinct, k)
    if found is None or not len(found.values):
        return spark.createDataFrame([], COLUMNS)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = found.project(_matrix(batch["vector"])) if batch.num_rows else np.empty((0, len(found.values)))
            yield pa.record_batch([pa.FixedSizeListArray.from_arrays(places.ravel(), places.shape[1]).cast(pa.list_(pa.float64()))], names=["vector"])

    whitened = distinct.mapInArrow(projected, "vector array<double>")
    means = whitened.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.avg("x")).orderBy("i").collect()
    error = float(np.abs(covariance(whitened, np.array([m[1] for m in means]), found.n) - np.eye(len(means))).max())
    return vectors.mapInArrow(lambda rows: _whiten(rows, found, error), COLUMNS)
