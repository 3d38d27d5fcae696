"""Find passages that repeat an earlier one, with a sparse suffix array.

Only the suffixes that begin at minimisers are kept: the words where the hash of the next few
is the least in a window. Equal passages have the same minimisers, so every passage of
``passage`` words has a kept suffix that agrees for its first ``_PREFIX`` words. Suffixes are
sorted by those words and compared with the earliest of their equals. Matches that touch are
joined, and those at the edge of a repeated stretch are then extended word by word to the
left and right, as far as the next minimiser can be.

Nothing shorter than ``_PREFIX`` words is reported. White space and case do not count. Null
and empty texts have no suffixes and stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.repeats import cut_out, later_copies, text_groups
from eventmart.llm.tables import save
from eventmart.llm.words import span_hashes
from eventmart.session import new_work_dir

_PREFIX = 26  # words of a suffix that are sorted by
_GRAM = 8  # words whose hash chooses minimisers
_WINDOW = 24  # one in so many neighbouring places is kept at least; 26 + 24 words make a passage


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches that repeat an earlier one: columns doc_id, first, last, kept_doc_id.

    Every passage of 50 words or more that occurs again is covered; stretches may overlap.
    """
    folder = new_work_dir(docs.sparkSession, "suffixes")
    suffixes = docs.select("doc_id", "text").mapInArrow(_suffixes, "key long, doc_id long, first int")
    pairs = later_copies(suffixes).select("doc_id", "first", F.col("kept.doc_id").alias("kept_doc_id"), (F.col("kept.first") - F.col("first")).alias("shift"))
    runs = pairs.groupBy("doc_id", "kept_doc_id", "shift").agg(F.sort_array(F.collect_list("first")).alias("places"))
    runs = runs.mapInArrow(_chain, "doc_id long, kept_doc_id long, shift int, first int, last int")
    runs = save(_with_edges(runs), folder, "runs")
    inner, runs = runs.where("not at_edge"), runs.where("at_edge")
    moved = runs.select(F.col("kept_doc_id").alias("doc_id"), (F.col("first") + F.col("shift")).alias("first"), (F.col("last") + F.col("shift")).alias("last"))
    wanted = runs.select("doc_id", "first", "last").unionByName(moved)
    wanted = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("places"))
    sides = save(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(_sides, "doc_id long, first int, last int, before binary, after binary"), folder, "sides")
    kept = sides.select(F.col("doc_id").alias("kept_doc_id"), F.col("first").alias("kept_first"), F.col("last").alias("kept_last"),
                        F.col("before").alias("kept_before"), F.col("after").alias("kept_after"))
    pairs = runs.withColumns({"kept_first": F.col("first") + F.col("shift"), "kept_last": F.col("last") + F.col("shift")})
    return (pairs.join(sides, ["doc_id", "first", "last"]).join(kept, ["kept_doc_id", "kept_first", "kept_last"])
            .select("doc_id", "first", "last", "kept_doc_id", "before", "after", "kept_before", "kept_after")
            .mapInArrow(_extend, "doc_id long, first int, last int, kept_doc_id long")
            .unionByName(inner.select("doc_id", "first", "last", "kept_doc_id")))


def _with_edges(runs: DataFrame) -> DataFrame:
    """Adds ``at_edge``: whether extending a match can lengthen the unbroken stretch of words
    that it is part of. Further inside, neighbours cover the words."""
    in_order = Window.partitionBy("doc_id").orderBy("first", "last", "kept_doc_id", "shift")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("begins", F.coalesce(F.col("first") > reached, F.lit(True)))
    runs = runs.withColumn("stretch", F.count_if("begins").over(in_order))
    stretch = Window.partitionBy("doc_id", "stretch")
    edge = (F.col("first") < F.min("first").over(stretch) + _WINDOW) | (F.col("last") > F.max("last").over(stretch) - _WINDOW)
    return runs.withColumn("at_edge", edge).drop("begins", "stretch")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; a text with nothing else left goes."""
    return cut_out(docs, repeated_passages(docs))


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places with the least value of some window of ``_WINDOW`` (of equal ones, the last)."""
    if len(hashes) < _WINDOW:
        return np.empty(0, np.int64)
    low, size = hashes, 1
    while 2 * size <= _WINDOW:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    low = np.minimum(low[: len(hashes) - _WINDOW + 1], low[_WINDOW - size :])
    near = np.zeros(len(hashes), np.uint64)
    # A place is kept if a window that covers it has its value as the least, that is, if the greatest of those is.
    padded = np.r_[np.zeros(_WINDOW - 1, np.uint64), low, np.zeros(_WINDOW - 1, np.uint64)]
    high, size = padded, 1
    while 2 * size <= _WINDOW:
        high, size = np.maximum(high[:-size], high[size:]), 2 * size
    near = np.maximum(high[: len(hashes)], high[_WINDOW - size :][: len(hashes)])
    return np.flatnonzero(near == hashes)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, _, hashes, _, _, cuts in text_groups(batches):
        places = np.arange(max(0, len(hashes) - _GRAM + 1))
        grams = span_hashes(hashes, places, places + _GRAM)
        at = minimisers(grams)
        doc = np.searchsorted(cuts, at, "right") - 1
        whole = at + _PREFIX <= cuts[doc + 1]
        at, doc = at[whole], doc[whole]
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(hashes, at, at + _PREFIX).view(np.int64)), pa.array(docs[doc], pa.int64()), pa.array((at - cuts[doc]).astype(np.int32))],
            ["key", "doc_id", "first"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that match the same document at the same distance, joined where their prefixes touch."""
    for batch in batches:
        owner, places = _flat(batch["places"])
        if not len(places):
            continue
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (places[1:] > places[:-1] + _PREFIX)])
        own = batch.select(["doc_id", "kept_doc_id", "shift"]).take(pa.array(owner[new]))
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(places[new]), pa.array(places[np.r_[new[1:], len(places)] - 1] + np.int32(_PREFIX))],
            ["doc_id", "kept_doc_id", "shift", "first", "last"])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The list that each value is in, and the values."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before each stretch, nearest first, and of those after it; 0 where there are none."""
    steps = np.arange(_WINDOW)
    for batch in batches:
        done = 0
        owner, places = pc.list_parent_indices(batch["places"]).to_numpy(), pc.list_flatten(batch["places"])
        first, last = (places.field(n).to_numpy() for n in ("first", "last"))
        for docs, _, hashes, _, _, cuts in text_groups(iter([batch])):
            own = slice(*np.searchsorted(owner, [done, done + len(docs)]))
            doc = owner[own] - done
            padded = np.r_[(hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0)]
            begin, end = cuts[doc][:, None], cuts[doc + 1][:, None]
            before, after = begin + first[own][:, None] - 1 - steps, begin + last[own][:, None] + steps
            words = (padded[np.where(inside, at, len(hashes))] for at, inside in ((before, before >= begin), (after, after < end)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[doc], pa.int64()), pa.array(first[own]), pa.array(last[own]), *(pa.array([r.tobytes() for r in side], pa.binary()) for side in words)],
                ["doc_id", "first", "last", "before", "after"])
            done += len(docs)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = lambda name: np.frombuffer(b"".join(batch[name].to_pylist()), np.uint32).reshape(-1, _WINDOW)
        same = lambda a, b: np.logical_and.accumulate((a == b) & (a > 0), axis=1).sum(1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(batch["first"].to_numpy() - same(words("before"), words("kept_before"))),
             pa.array(batch["last"].to_numpy() + same(words("after"), words("kept_after"))), batch["kept_doc_id"]],
            ["doc_id", "first", "last", "kept_doc_id"])
