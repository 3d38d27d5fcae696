"""Quality of texts by a Bradley-Terry ranking of preference pairs.

A document's score is a weighted sum of features of its text: shares of kinds of characters
and how much its words and lines repeat. The weights are learnt from pairs of a good and a
bad document by the logistic loss on the difference of their features. Every labelled
document is in at least one pair. The cut between the two lies at the quantile of the
scores that equals the share of bad documents among the labels.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.tables import save
from eventmart.llm.words import hash_texts, small_batches
from eventmart.session import new_work_dir

CUT = 0.3  # the score at the quantile that parts good from bad
_PAIRS = 100_000  # at least so many pairs, however few the labels
_PART = 10_000
_TEXT_HELD = 1_000_000
_lower, _upper = bytes(range(97, 123)), bytes(range(65, 91))
_usual, _pause = b".,", b";:'\"-()?"
_other = bytes(set(range(33, 127)) - {*_lower, *_upper, *_usual, *_pause, *b"0123456789!|"})
_KINDS = [_lower, _upper, b"0123456789", _usual, _pause, b"!", b"|", _other, b"\n", b" "]


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, and the sum at which the score is ``CUT``."""

    weights: tuple[float, ...]
    cut: float

    def score(self) -> Column:
        """Score from 0 (bad) to 1 (good) of a row's ``features``."""
        total = sum((F.col("features")[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(F.lit(self.cut - math.log(CUT / (1 - CUT))) - total))


def rank(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns doc_id, score and predicted (1 good, 0 bad) of every text, learnt from all ``labels`` (doc_id, quality) of ``docs``."""
    found = save(features(docs), new_work_dir(docs.sparkSession, "quality"), "features")
    scored = found.select("doc_id", train(found.join(labels.select("doc_id", "quality"), "doc_id")).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def features(docs: DataFrame) -> DataFrame:
    """Columns doc_id and features of each whole text; a null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(_features, "doc_id long, features array<double>")


def train(known: DataFrame) -> QualityModel:
    """Learn from all rows of ``features`` and ``quality`` (1 good, 0 bad, others are passed over).

    With one kind of label only, every document scores 0.5.
    """
    folder = new_work_dir(known.sparkSession, "quality-model")
    known = save(known.where("quality in (0, 1)").select("doc_id", "features", F.col("quality").cast("int").alias("quality")), folder, "labelled")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return QualityModel((), math.log(CUT / (1 - CUT)))
    feature = [F.col("features")[i] for i in range(len(known.first().features))]
    spread = np.array(known.agg(F.array(*[F.stddev_pop(x) for x in feature])).first()[0])
    gaps = save(_pairs(known, sizes), folder, "pairs")
    weights = preference_weights(gaps, np.where(spread > 0, spread, np.inf))
    total = sum((x * w for x, w in zip(feature, weights.tolist(), strict=True)), F.lit(0.0))
    totals = known.select(total.alias("total"))
    last_bad = _in_order(totals, sizes[0], sum(sizes.values()))
    first_good = totals.where(F.col("total") > last_bad).agg(F.min("total")).first()[0]
    return QualityModel(tuple(weights.tolist()), last_bad if first_good is None else (last_bad + first_good) / 2)


def _in_order(totals: DataFrame, place: int, n: int) -> float:
    """The total at a place, from 1 on, of all ``n`` in ascending order. A sketch gives bounds around it; only those between them are sorted."""
    share = place / n
    low, high = totals.agg(F.percentile_approx("total", [max(share - 2e-5, 0.0), min(share + 2e-5, 1.0)], 100_000)).first()[0]
    below = totals.where(F.col("total") < low).count()
    return totals.where(F.col("total").between(low, high)).orderBy("total").offset(place - below - 1).first()[0]


def _pairs(known: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Column gap: features of a good document less those of a bad one.

    Each document of the commoner kind meets one of the other kind, or several while there are
    few; those of the rarer kind take turns.
    """
    common, rare = sorted(sizes, key=lambda kind: (-sizes[kind], kind))
    times = -(-_PAIRS // sizes[common])
    many = _numbered(known.where(F.col("quality") == common), sizes[common])
    many = many.select(F.col("features").alias("many"), F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("turn"), "number")
    many = many.withColumn("number", (F.col("number") + F.col("turn") * F.lit(sizes[rare] // times + 1)) % sizes[rare])
    few = _numbered(known.where(F.col("quality") == rare), sizes[rare]).select(F.col("features").alias("few"), "number")
    good, bad = ("many", "few") if common == 1 else ("few", "many")
    return many.join(few, "number").select(F.zip_with(good, bad, lambda x, y: x - y).alias("gap"))


def _numbered(rows: DataFrame, n: int) -> DataFrame:
    """The rows with a ``number`` from 0 to n - 1, in an order without meaning."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n // _PART + 1)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")) - 1
    return rows.withColumn("place", place).join(F.broadcast(starts), "part").withColumn("number", F.col("start") + F.col("place"))


def preference_weights(gaps: DataFrame, spread: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights with the least logistic loss on feature differences (preferred less other), by Newton's method.

    ``decay`` holds for features divided by their ``spread``. Each step adds up the slope and
    curvature of all rows of ``gap`` where they lie.
    """
    n = len(spread)
    weights = np.zeros(n)
    for _ in range(50):
        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            count, slope, curve = 0, np.zeros(n), np.zeros((n, n))
            for batch in batches:
                better = batch["gap"].flatten().to_numpy().reshape(-1, n) / spread
                chance = 1 / (1 + np.exp(-np.clip(better @ weights, -30, 30)))
                count += len(better)
                slope += better.T @ (chance - 1)
                curve += (better * (chance * (1 - chance))[:, None]).T @ better
            yield pa.RecordBatch.from_arrays([pa.array([[count, *slope, *curve.ravel()]], pa.list_(pa.float64()))], ["sums"])

        count, *sums = np.sum([r.sums for r in gaps.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        slope = np.array(sums[:n]) / count + decay * weights
        curve = np.array(sums[n:]).reshape(n, n) / count + decay * np.eye(n)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights / spread


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        held = np.cumsum([len(t) for t in texts]) // _TEXT_HELD
        starts = np.flatnonzero(np.diff(held, prepend=-1))
        for at, stop in zip(starts, [*starts[1:], len(texts)], strict=True):
            found = np.c_[_characters(texts[at:stop]), _repeats(texts[at:stop])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][at:stop].cast(pa.int64()), pa.array(found.tolist(), pa.list_(pa.float64()))], ["doc_id", "features"])


def _characters(texts: list[bytes]) -> np.ndarray:
    """Share of each kind of character, and its root, which parts few from none."""
    shares = np.array([[(len(t) - len(t.translate(None, kind))) / (len(t) or 1) for kind in _KINDS] for t in texts])
    return np.c_[shares, np.sqrt(shares)]


def _repeats(texts: list[bytes]) -> np.ndarray:
    """How the words and lines of each text repeat: zero where it has none."""
    hashes, sizes = hash_texts(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    count = np.maximum(sizes, 1)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    ordered = hashes[order]
    new = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])]) if len(hashes) else np.empty(0, np.int64)
    times = np.diff(np.r_[new, len(hashes)])
    distinct = np.bincount(owner[new], minlength=len(texts))
    again = np.bincount(owner[new], times.astype(np.float64) ** 2, len(texts)) / count**2
    twice = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts)) / count
    lines = [t.split(b"\n") for t in texts]
    same = np.array([1 - len(set(x)) / len(x) for x in lines])
    length = np.array([len(t) for t in texts]) / count
    return np.c_[distinct / count, distinct / np.sqrt(count), again, np.sqrt(again), np.sqrt(twice), same, np.sqrt(same), np.log1p(length), np.log1p(sizes)]
