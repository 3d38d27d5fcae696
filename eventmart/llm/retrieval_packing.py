"""Pack documents into training sequences beside documents of similar wording.

How rare each token is gets counted over all documents. Documents are then sorted by their
most telling tokens, those with the greatest BM25 weight, so that similar ones come together
from anywhere in the table, and a group too large for one task is split by its next tokens.

In that order they are taken in shards of bounded size, each with its own BM25 index over the
parts that still need a sequence. A part that starts a sequence asks the index for its
nearest unused neighbours, which fill the sequence in that order; the last is cut where the
sequence is full and its rest stays in the index. So only a shard's last sequence has room
left. A document longer than a sequence first fills sequences of its own.

Neighbours are searched in the shard only: documents that are similar but differ in their most
telling tokens can miss each other.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tables import save
from eventmart.llm.tokens import word_ids
from eventmart.llm.words import small_batches
from eventmart.session import new_work_dir

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_K1, _B = 1.2, 0.75
_WIDE = 8  # a token in more than one of so many parts has a row of its own
_ROWS = 512
_TELLING = 4  # tokens that documents are sorted by
_IDS_HELD = 200_000
_CODED = "doc_id long, size long, ids binary"


@dataclasses.dataclass(frozen=True)
class Figures:
    """What BM25 needs to know of all parts: the weight of each token for its rarity, and their mean length."""

    rarity: np.ndarray
    mean: float


def rarity(held: np.ndarray, parts: int) -> np.ndarray:
    """BM25 weight of tokens that ``held`` of all ``parts`` have."""
    return np.log1p((parts - held + 0.5) / (held + 0.5))


def weights(times: np.ndarray, sizes: np.ndarray, mean: float) -> np.ndarray:
    """BM25 weight of a token that occurs ``times`` in a part of so many tokens, apart from its rarity."""
    return times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * sizes / mean))


def pack(docs: DataFrame, ranks: str, window: int = 1024, end: int = 0, shard_tokens: int = 2_000_000) -> DataFrame:
    """Pieces of ``docs``, each with its place in a sequence of at most ``window`` tokens.

    ``ranks`` is the vocabulary's rank file. Every document is its ids and then ``end``; a
    null or empty text is ``end`` alone. Each id lies in exactly one piece: ``start`` counts
    the ids of the document before it, ``offset`` those of the sequence. ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    coded = docs.select("doc_id", "text").mapInArrow(functools.partial(_encode, ranks=ranks, end=end), _CODED)
    coded = save(coded, new_work_dir(docs.sparkSession, "packing"), "ids")
    figures = _figures(coded, window)
    telling = [f"telling_{n}" for n in range(_TELLING)]
    order = [*telling, "doc_id"]
    keyed = coded.mapInArrow(functools.partial(_with_telling, window=window, figures=figures), ", ".join([_CODED, *(f"{t} int" for t in telling)]))
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(
        functools.partial(_pack, window=window, shard_tokens=shard_tokens, figures=figures), PIECES)


def encoded(batches: Iterator[pa.RecordBatch], ranks: str, end: int, most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids of the documents, ``end`` included, in groups of about ``most`` ids."""
    docs, ids, held = [], [], 0
    for batch in small_batches(batches):
        found = [np.append(x, np.uint32(end)) for x in word_ids(ranks).encode(batch["text"].to_pylist())]
        docs += batch["doc_id"].to_pylist()
        ids += found
        held += sum(map(len, found))
        if held >= most:
            yield docs, ids
            docs, ids, held = [], [], 0
    if docs:
        yield docs, ids


def _encode(batches: Iterator[pa.RecordBatch], ranks: str, end: int) -> Iterator[pa.RecordBatch]:
    for docs, ids in encoded(batches, ranks, end, _IDS_HELD):
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
            ["doc_id", "size", "ids"])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4") for x in batch["ids"].to_pylist()]


def _figures(coded: DataFrame, window: int) -> Figures:
    """Counts over the last parts of all documents; the driver gets one row for each token of the vocabulary."""
    rest = F.col("size") % window
    parts, mean = coded.where(rest > 0).agg(F.count("*"), F.avg(rest)).first()
    rows = coded.select("ids").mapInArrow(functools.partial(_held, window=window), "token int, held long").groupBy("token").agg(F.sum("held").alias("held")).collect()
    held = np.zeros(max((r.token for r in rows), default=0) + 1)
    held[[r.token for r in rows]] = [r.held for r in rows]
    return Figures(rarity(held, parts).astype(np.float32), mean or 1.0)


def _held(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How many parts hold each token."""
    held = np.zeros(0, np.int64)
    for batch in small_batches(batches):
        _, tokens, _ = _tokens([x[len(x) - len(x) % window :] for x in _ids(batch)])
        found = np.bincount(tokens, minlength=len(held))
        found[: len(held)] += held
        held = found
    tokens = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(tokens.astype(np.int32)), pa.array(held[tokens])], ["token", "held"])


def _tokens(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens of each part: part, token and how often it occurs there."""
    keys = np.sort((np.repeat(np.arange(len(parts)), [len(p) for p in parts]) << 32) + np.concatenate(parts))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.r_[first, len(keys)])


def telling_tokens(parts: list[np.ndarray], figures: Figures) -> np.ndarray:
    """The tokens of each part with the greatest weight, first the greatest; -1 where there are no more."""
    part, token, times = _tokens(parts)
    sizes = np.array([len(p) for p in parts])
    order = np.lexsort((token, -figures.rarity[token] * weights(times, sizes[part], figures.mean), part))
    part, token = part[order], token[order]
    place = np.arange(len(part)) - np.searchsorted(part, part)
    out = np.full((len(parts), _TELLING), -1, np.int32)
    out[part[place < _TELLING], place[place < _TELLING]] = token[place < _TELLING]
    return out


def _with_telling(batches: Iterator[pa.RecordBatch], window: int, figures: Figures) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = telling_tokens([x[len(x) - len(x) % window :] for x in _ids(batch)], figures)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T.copy())], [*batch.schema.names, *(f"telling_{n}" for n in range(_TELLING))])


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents and their ids in groups of about ``most`` ids."""
    docs, ids, held = [], [], 0
    for batch in small_batches(batches, 64):
        found = _ids(batch)
        docs += batch["doc_id"].to_pylist()
        ids += found
        held += sum(map(len, found))
        if held >= most:
            yield docs, ids
            docs, ids, held = [], [], 0
    if docs:
        yield docs, ids


def _pack(batches: Iterator[pa.RecordBatch], window: int, shard_tokens: int, figures: Figures) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 32
    for docs, ids in _shards(batches, shard_tokens):
        rows = []
        for doc, start, length, number, offset in _places([len(x) for x in ids], ids, window, figures):
            rows.append((docs[doc], start, length, len(ids[doc]), sequence + number, offset, ids[doc][start : start + length].astype("<u4").tobytes()))
            if len(rows) == _ROWS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)
        sequence += 1 + sum(map(len, ids)) // window


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [column.split()[0] for column in PIECES.split(", ")])


class _Index:
    """BM25 weights of the tokens of each part, by token and by part."""

    def __init__(self, parts: list[np.ndarray], figures: Figures | None = None):
        n = len(parts)
        sizes = np.array([len(p) for p in parts])
        keys = np.sort(np.concatenate(parts).astype(np.int64) * n + np.repeat(np.arange(n), sizes))
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        times = np.diff(np.r_[first, len(keys)])
        tokens, self.parts = np.divmod(keys[first], n)
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        held = np.diff(np.r_[starts, len(tokens)])
        rare = figures.rarity[tokens[starts]] if figures else rarity(held, n)
        self.weights = np.repeat(rare, held) * weights(times, sizes[self.parts], figures.mean if figures else sizes.mean())
        # Tokens of many parts have a row of weights for all parts, which is faster to add than a list.
        wide = np.flatnonzero(held * _WIDE > n)
        self.rows = np.zeros((len(wide), n), np.float32)
        row = np.full(len(starts), -1)
        row[wide] = np.arange(len(wide))
        token = np.repeat(np.arange(len(starts)), held)
        inside = row[token] >= 0
        self.rows[row[token[inside]], self.parts[inside]] = self.weights[inside]
        own = np.argsort(self.parts, kind="stable")
        token = token[own]
        self.begins, self.ends, self.row = starts[token], (starts + held)[token], row[token]
        self.cuts = np.searchsorted(self.parts[own], np.arange(n + 1))
        self.size = n

    def scores(self, part: int) -> np.ndarray:
        """How well every part answers the tokens of ``part``."""
        own = slice(self.cuts[part], self.cuts[part + 1])
        row = self.row[own]
        begins, sizes = self.begins[own][row < 0], (self.ends[own] - self.begins[own])[row < 0]
        at = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        found = np.bincount(self.parts[at], self.weights[at], self.size).astype(np.float64)  # without rows, counts are whole
        for wide in row[row >= 0].tolist():
            found += self.rows[wide]
        return found


def _places(sizes: list[int], ids: list[np.ndarray], window: int, figures: Figures | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Document, start, length, sequence and offset of every piece, sequence by sequence.

    Without ``figures``, those of the given documents count.
    """
    number, parts = 0, []
    for doc, size in enumerate(sizes):
        for start in range(0, size - size % window, window):
            yield doc, start, window, number, 0
            number += 1
        if size % window:
            parts.append((doc, size - size % window))
    if not parts:
        return
    # Equal parts have equal scores, so the index holds one of them; the copies wait in its line.
    lines: dict[bytes, list[list[int]]] = {}
    for doc, start in parts:
        lines.setdefault(ids[doc][start:].tobytes(), []).append([doc, start])
    waiting = [line[::-1] for line in lines.values()]
    index = _Index([ids[line[-1][0]][line[-1][1] :] for line in waiting], figures)
    left = np.ones(len(waiting), bool)
    for seed in range(len(waiting)):
        while left[seed]:
            scores, part, room = None, seed, window
            while part is not None and room:
                doc, start = waiting[part][-1]
                length = min(room, sizes[doc] - start)
                yield doc, start, length, number, window - room
                room -= length
                waiting[part][-1][1] += length
                if start + length == sizes[doc]:
                    waiting[part].pop()
                    left[part] = bool(waiting[part])
                if room:
                    scores = index.scores(seed) if scores is None else scores
                    best = int(np.argmax(np.where(left, scores, -1)))
                    part = best if left[best] else None
            number += 1
