"""Find and drop documents that hold benchmark texts, also with a few changed characters.

A text within k edits of an item of m characters keeps at least m - q + 1 - kq of the item's
q-grams, all within k diagonals of each other. So shared q-grams are counted in bands of
diagonals that overlap by k, and only regions that reach this bound are aligned, within the
same band. Items for which that bound is below one are looked for by shorter q-grams, as k edits
leave one of k + 1 equal pieces intact. So nothing within the edit budget is missed.

Case and the kind and amount of white space do not count. Null and empty texts, and those
of white space alone, match nothing. Items too short for the bound are found if the document
holds them as they are, as whole words. They are often everyday words, so they are reported,
but make a document contaminated only if it holds nothing else.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import characters, gram_hashes, small_batches

_BLOCK_CHARS = 20_000_000
_TEXT_CHARS = 200_000
_BITS = 20


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, q: int = 12) -> DataFrame:
    """Columns doc_id, item_id, start, end, edits: each item that a document holds, once.

    ``edits`` is the budget as a share of the item's characters. ``start`` and ``end``
    bound the region in the document, in characters of its normalised text.
    """
    return _matches(docs, benchmark, edits, q).drop("telling")


def _matches(docs: DataFrame, benchmark: DataFrame, edits: float, q: int) -> DataFrame:
    """The found items, and whether each tells that its document is contaminated."""
    items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / _BLOCK_CHARS) or 1  # the benchmark goes to the tasks in blocks of bounded size
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = docs.sparkSession.sparkContext.broadcast([(r.item_id, text) for r in part if (text := normalised(r.text))])
        found = docs.select("doc_id", "text").mapInArrow(
            functools.partial(_find, items=held, edits=edits, q=q), "doc_id long, item_id long, start long, end long, edits int, telling boolean")
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, q: int = 12) -> DataFrame:
    """``docs`` without those that hold a benchmark text of at least ``q`` characters, or are a shorter one."""
    found = _matches(docs, benchmark, edits, q).where("telling").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class _Items:
    """The q-grams of all items, sorted, with a table of bits that most other q-grams miss."""

    def __init__(self, items: list[tuple[int, str]], edits: float, q: int):
        self.ids, self.texts, self.q = [i for i, _ in items], [t for _, t in items], q
        self.codes = [characters(t) for t in self.texts]
        self.sizes = np.array([len(c) for c in self.codes], np.int64)
        self.budget = (self.sizes * edits).astype(np.int64)
        self.least = self.sizes - q + 1 - self.budget * q
        grams = [gram_hashes(c, q) if len(c) >= q else np.empty(0, np.uint64) for c in self.codes]
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, np.int64)
        every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams, self.owner, self.place = every[order], owner[order], place[order]
        self.some = np.zeros(1 << _BITS, bool)
        self.some[every >> np.uint64(64 - _BITS)] = True
        self.short = {i: re.compile(rf"(?<!\w){re.escape(t)}(?!\w)") for i, t in enumerate(self.texts) if len(t) < q}


@functools.lru_cache(maxsize=2)
def _indexes(held, edits: float, q: int) -> list[_Items]:
    """The items by q-grams of ``q`` characters, and by shorter ones those that may keep none of these."""
    piece = lambda text: len(text) // (int(len(text) * edits) + 1)
    tight = [item for item in held.value if len(item[1]) >= q > piece(item[1])]
    usual = [item for item in held.value if not len(item[1]) >= q > piece(item[1])]
    shorter = [_Items(tight, edits, max(min(piece(text) for _, text in tight), 1))] if tight else []
    return [_Items(usual, edits, q), *shorter]


def _find(batches: Iterator[pa.RecordBatch], items, edits: float, q: int) -> Iterator[pa.RecordBatch]:
    indexes = _indexes(items, edits, q)
    for batch in small_batches(batches):
        docs, texts = batch["doc_id"].to_pylist(), [normalised(t) for t in batch["text"].to_pylist()]
        group = np.cumsum([len(t) for t in texts]) // _TEXT_CHARS
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        rows = []
        for at, stop in zip(starts, [*starts[1:], len(texts)], strict=True):
            for index in indexes:
                rows += [(docs[at + d], index.ids[i], a, b, n, bool(index.sizes[i] >= q or b - a == len(texts[at + d]))) for d, i, a, b, n in _regions(texts[at:stop], index)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.int32(), pa.bool_()], strict=True)],
                ["doc_id", "item_id", "start", "end", "edits", "telling"])


def _regions(texts: list[str], index: _Items) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, start, end and edits of the best region of each item that a text holds."""
    for i, words in index.short.items():
        for d, text in enumerate(texts):
            if index.texts[i] in text and (at := words.search(text)):
                yield d, i, *at.span(), 0
    joined = characters("\n".join(texts))  # normalised texts have no line ends of their own
    if len(joined) < index.q or not len(index.grams):
        return
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    grams = gram_hashes(joined, index.q)
    at = np.flatnonzero(index.some[grams >> np.uint64(64 - _BITS)])
    low, high = (np.searchsorted(index.grams, grams[at], side) for side in ("left", "right"))
    at, low, times = at[high > low], low[high > low], (high - low)[high > low]
    if not len(at):
        return
    entry = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    item, diagonal = index.owner[entry], np.repeat(at, times) - index.place[entry] + int(index.sizes.max())
    width = 2 * (index.budget[item] + 1)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    # Bands are twice as wide as the budget and shifted by half: any run of diagonals within the budget lies in one.
    for shift in (0, 1):
        band = (diagonal + shift * width // 2) // width
        key = np.sort(item * (1 << 40) + band)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        counts = np.diff(np.r_[starts, len(key)])
        kinds, bands = np.divmod(key[starts], 1 << 40)
        for i, b in zip(kinds[counts >= index.least[kinds]].tolist(), bands[counts >= index.least[kinds]].tolist(), strict=True):
            wide = 2 * (int(index.budget[i]) + 1)
            from_ = b * wide - shift * wide // 2 - int(index.sizes.max())
            middle = from_ + wide // 2 + int(index.sizes[i]) // 2
            d = int(np.searchsorted(firsts, min(max(middle, 0), len(joined) - 1), "right")) - 1
            begin, end = max(from_, int(firsts[d])), min(from_ + wide + int(index.sizes[i]) + int(index.budget[i]), int(firsts[d + 1]) - 1)
            at = texts[d].find(index.texts[i], begin - int(firsts[d]), end - int(firsts[d]))
            if at >= 0 or best.get((d, i), (0, 0, 1))[2] == 0:
                best[d, i] = best[d, i] if at < 0 else (at, at + int(index.sizes[i]), 0)
                continue
            found = align(index.codes[i], joined[begin:end], int(index.budget[i]), from_ - begin, wide)
            if found and found[2] < best.get((d, i), (0, 0, 1 << 30))[2]:
                first = begin - int(firsts[d])
                best[d, i] = first + found[0], first + found[1], found[2]
    for (d, i), region in best.items():
        yield d, i, *region


def align(item: np.ndarray, region: np.ndarray, budget: int, first: int, width: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best match of a whole item in ``region``, if within the budget.

    Only diagonals (place in the region less place in the item) within ``budget`` of the
    band ``first`` to ``first + width`` are computed.
    """
    low, n = first - budget, width + 2 * budget + 1
    diagonal = np.arange(low, low + n)
    far = budget + 1
    inside = (diagonal >= 0) & (diagonal <= len(region))
    cost, begin = np.where(inside, 0, far), diagonal.copy()
    steps = np.arange(n)
    for row, code in enumerate(item.tolist(), 1):
        at = diagonal + row - 1
        legal = (at >= 0) & (at < len(region))
        same = np.zeros(n, bool)
        same[legal] = region[at[legal]] == code
        across = np.where(legal, cost + ~same, far)
        down, down_begin = np.r_[cost[1:] + 1, far], np.r_[begin[1:], 0]  # the item's character is missing
        down = np.where((at + 1 >= 0) & (at + 1 <= len(region)), down, far)
        begin = np.where(down < across, down_begin, begin)
        cost = np.minimum(across, down)
        # A character that only the region has: the least cost so far, one more for each step.
        lead = cost - steps
        source = np.maximum.accumulate(np.where(lead == np.minimum.accumulate(lead), steps, 0))
        cost, begin = np.minimum(cost[source] + steps - source, far), begin[source]
        cost = np.where((at + 1 >= 0) & (at + 1 <= len(region)), cost, far)
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return int(begin[end]), int(diagonal[end]) + len(item), int(cost[end])
