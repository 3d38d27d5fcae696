"""Texts reordered for training a model to fill a gap: prefix, suffix, then the middle.

Texts are cut after whole characters, but stored as UTF-8 bytes. A rank index leads from a
character's number to its byte: line segments are fitted to the offsets of all characters,
and what a line gets wrong, a few bytes at most, is kept beside it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import small_batches

_SLICE = 1 << 20
_ERROR = 127  # bytes that a segment may be off, so that a correction takes one byte
_MARKS = "<[PSM]>"


class RankIndex:
    """Byte offset of every character of a UTF-8 text, and of its end."""

    def __init__(self, data: bytes):
        firsts, corrections, count = [], [], 0
        for a in range(0, len(data) + 1, _SLICE):
            part = np.frombuffer(data, np.uint8, min(_SLICE, len(data) - a), a)
            offsets = np.flatnonzero((part & 0xC0) != 0x80) + a
            if a + _SLICE > len(data):
                offsets = np.r_[offsets, len(data)]
            if len(offsets):
                segments, left = self._fit(offsets)
                firsts.append(segments + [[count], [0], [0]])
                corrections.append(left)
                count += len(offsets)
        self.count = count - 1
        self.ranks, self.offsets, self.slopes = np.concatenate(firsts, axis=1)
        self.corrections = np.concatenate(corrections)

    @staticmethod
    def _fit(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank, offset and slope of each segment, and the corrections; segments that are too far off are halved."""
        numbers, starts = np.arange(len(offsets)), np.zeros(1, np.int64)
        while True:
            sizes = np.diff(np.r_[starts, len(offsets)])
            slopes = (offsets[starts + sizes - 1] - offsets[starts]) / np.maximum(sizes - 1, 1)
            own = np.repeat(np.arange(len(starts)), sizes)
            left = offsets - np.rint(offsets[starts][own] + slopes[own] * (numbers - starts[own]))
            far = np.maximum.reduceat(np.abs(left), starts) > _ERROR
            if not far.any():
                return np.array([starts, offsets[starts], slopes]), left.astype(np.int8)
            starts = np.sort(np.r_[starts, (starts + sizes // 2)[far]])

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """Offsets of the characters with the given numbers, from 0 to ``count`` (the end)."""
        own = np.searchsorted(self.ranks, ranks, "right") - 1
        return (np.rint(self.offsets[own] + self.slopes[own] * (ranks - self.ranks[own])) + self.corrections[ranks]).astype(np.int64)


def _reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text in the order of its form, cut where the batch's index finds its characters."""
    for batch in small_batches(batches):
        texts = [text.encode() for text in batch["text"].to_pylist()]
        data = b"".join(texts)
        begins = np.cumsum(batch["n"]) - batch["n"]
        first = begins + batch["prefix_chars"].fill_null(0)
        cuts = RankIndex(data).find(np.stack([begins, first, first + batch["middle_chars"].fill_null(0), begins + batch["n"]]))
        outputs = []
        for form, (a, b, c, d) in zip(batch["form"].to_pylist(), cuts.T.tolist(), strict=True):
            prefix, middle, suffix = data[a:b], data[b:c], data[c:d]
            orders = {"psm": (b"<P>", prefix, b"<S>", suffix, b"<M>", middle), "spm": (b"<S>", suffix, b"<P>", prefix, b"<M>", middle)}
            outputs.append(b"".join(orders.get(form, (data[a:d],))))
        ends = np.fromiter(itertools.accumulate(map(len, outputs), initial=0), np.int64, len(outputs) + 1)
        output = pa.LargeStringArray.from_buffers(len(outputs), pa.py_buffer(ends), pa.py_buffer(b"".join(outputs))).cast(pa.string())
        yield pa.record_batch([*(batch[c] for c in ("doc_id", "n", "form", "prefix_chars", "middle_chars")), output],
                              names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def reorder(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Every text of ``docs`` (doc_id, text; other columns are not read) with its middle moved to the end.

    ``plain`` percent of the texts stay as they are, and so do empty ones, null ones (as
    empty) and those that hold one of the marks <P>, <S> and <M>. Of the others,
    ``suffix_first`` percent get the form spm (suffix, prefix, middle), the rest psm. Where
    a text is cut depends on its doc_id, its length and the seed only. Columns: doc_id, n
    (characters), form, prefix_chars and middle_chars (null if plain), output.
    """
    text = F.coalesce("text", F.lit(""))
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long")
    n = F.length(text).cast("long")
    drawn = docs.select("doc_id", text.alias("text"), n.alias("n"), *((draw(i) % (n + 1)).alias(f"cut_{i}") for i in (0, 1)),
                        F.when((n == 0) | text.rlike(_MARKS) | (draw(2) % 100 >= 100 - plain), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    moved = lambda length: F.when(F.col("form") != "plain", length)
    cut = drawn.select("doc_id", "text", "n", "form", moved(F.least("cut_0", "cut_1")).alias("prefix_chars"),
                       moved(F.abs(F.col("cut_0") - F.col("cut_1"))).alias("middle_chars"))
    return cut.mapInArrow(_reorder, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that ``reorder`` gave this output and form."""
    part = F.split(output, _MARKS, -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
