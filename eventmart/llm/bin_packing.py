"""Pack documents into training sequences of one length with little padding.

Best fit decreasing: the longest part goes first, into the open sequence with the least room
that still holds it. A segment tree over the amounts of room finds that sequence. A document
longer than a sequence is split without loss: its full lengths get sequences of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventmart.llm.retrieval_packing import encoded

SEQUENCES = "sequence_id long, ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<long>, starts array<long>"
_ROWS = 1024


def pack(docs: DataFrame, ranks: str, window: int = 1024, end: int = 0, shard_tokens: int = 2_000_000) -> DataFrame:
    """One row per sequence: a row of the id matrix, and where its segments lie.

    ``ids`` and ``positions`` hold ``window`` little-endian unsigned 32-bit integers;
    unused places at the end are 0. ``positions`` starts again at 0 with each segment.
    ``cumulative_lengths`` runs from 0 to the number of places used; segment i is the part
    of document ``doc_ids[i]`` from its id ``starts[i]`` on. A document is its ids and then
    ``end``; a null or empty text is ``end`` alone.
    """
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_pack, ranks=ranks, window=window, end=end, shard_tokens=shard_tokens), SEQUENCES)


class _Rooms:
    """Open bins by the room that they have left; a segment tree over the possible amounts."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = True
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """The least room of at least ``size``, and a bin that has it."""
        node = size + self.leaves
        while not self.some[node]:
            while node % 2:
                node //= 2  # a right child: what follows it begins further up
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.some[2 * node])
        room = node - self.leaves
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.some[node] = False
            while node := node // 2:
                self.some[node] = self.some[2 * node] or self.some[2 * node + 1]
        return room, number


def best_fit(sizes: list[int], window: int) -> list[list[int]]:
    """Which of the ``sizes`` (each at most ``window``) go into each bin."""
    rooms, bins = _Rooms(window), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = rooms.take(sizes[item]) or (window, len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(item)
        if room > sizes[item]:
            rooms.add(room - sizes[item], number)
    return bins


def _pack(batches: Iterator[pa.RecordBatch], ranks: str, window: int, end: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 32
    for docs, ids in encoded(batches, ranks, end, shard_tokens):
        parts = [(doc, start) for doc, x in enumerate(ids) for start in range(0, len(x), window)]
        bins = best_fit([min(window, len(ids[doc]) - start) for doc, start in parts], window)
        for at in range(0, len(bins), _ROWS):
            yield _matrix(bins[at : at + _ROWS], parts, docs, ids, window, sequence + at)
        sequence += len(bins)


def _matrix(bins: list[list[int]], parts: list[tuple[int, int]], docs: list, ids: list[np.ndarray], window: int, sequence: int) -> pa.RecordBatch:
    matrix, positions = np.zeros((2, len(bins), window), "<u4")
    ends, owners, starts = [], [], []
    for row, items in enumerate(bins):
        at = [0]
        for doc, start in (parts[i] for i in items):
            piece = ids[doc][start : start + window]
            matrix[row, at[-1] : at[-1] + len(piece)] = piece
            positions[row, at[-1] : at[-1] + len(piece)] = np.arange(len(piece))
            at.append(at[-1] + len(piece))
        ends.append(at)
        owners.append([docs[parts[i][0]] for i in items])
        starts.append([parts[i][1] for i in items])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(bins)) + sequence), pa.array([r.tobytes() for r in matrix]), pa.array([r.tobytes() for r in positions]),
         pa.array(ends, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int64()))],
        ["sequence_id", "ids", "positions", "cumulative_lengths", "doc_ids", "starts"])
