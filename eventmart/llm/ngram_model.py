"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts the pairs of a corpus. The model is a folder of sorted hash arrays, split
by hash range, that every scoring worker maps into its memory. So neither the driver nor
a task holds the model, and its size follows the corpus.

A text's tokens are its words, A-Z in lower case, and one end mark. A null text is
empty, and holds just the end mark. An untrained model gives every token probability 1.
"""

from __future__ import annotations

import dataclasses
import functools
import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.words import hash_texts, mix
from eventmart.session import new_work_dir

START, END = np.uint64(0), np.uint64(1)
_WORD_BITS = np.uint64(24)  # dropped of 64: words keep 40 bits, five bytes each
_PAIRS_HELD = 4_000_000
_TEXT_HELD = 4_000_000
_BLOCK = "shard int, contexts binary, words binary, counts binary"
_WORD_BLOCK = "shard int, words binary, stats binary, pair_counts array<long>"
_SUMMARY = "tokens long, words long, pairs long, pair_counts array<long>, continuation_counts array<long>"


@dataclasses.dataclass(frozen=True)
class NgramModel:
    """A stored model: its folder and the corpus figures that scoring needs."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_counts: tuple[int, ...]  # how many pairs occur once, twice, three and four times
    continuation_counts: tuple[int, ...]  # words after 1, 2, 3, 4 and at least 3 different words


def train(docs: DataFrame) -> NgramModel:
    """Count the pairs of ``docs.text`` and store the model in the shared work folder.

    The folder must be a mounted file system, as workers map its files into memory.
    """
    spark = docs.sparkSession
    place = urlparse(new_work_dir(spark, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the n-gram model needs spark.checkpoint.dir on a mounted file system")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summary = (
        docs.select("text")
        .mapInArrow(functools.partial(_count_pairs, shards=shards), _BLOCK)
        .repartition(shards, "shard")
        .mapInArrow(functools.partial(_store_pairs, folder=place.path, shards=shards), _WORD_BLOCK)
        .repartition(shards, "shard")
        .mapInArrow(functools.partial(_store_words, folder=place.path), _SUMMARY)
        .collect()  # one row of counts for each shard
    )
    total = lambda name, n: tuple(sum(row[name][i] for row in summary) for i in range(n))
    return NgramModel(place.path, shards, sum(r.tokens for r in summary), sum(r.words for r in summary),
                      sum(r.pairs for r in summary), total("pair_counts", 4), total("continuation_counts", 5))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of each text: columns doc_id, n_tokens, n_known, base_score, score.

    ``base_score`` is that of single words with one added to every count.
    """
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_score, model=model), "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token before each token, the tokens, and how many each text has."""
    hashes, sizes = hash_texts(texts)
    hashes >>= _WORD_BITS
    ends = np.cumsum(sizes)
    return np.insert(hashes, ends - sizes, START), np.insert(hashes, ends, END), sizes + 1


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


def _word_keys(words: np.ndarray) -> np.ndarray:
    return mix(words + np.uint64(0x632BE59BD9B4E019))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(blocks: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(blocks), np.uint8).reshape(-1, 5)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, :5] = short
    return out.view("<u8").ravel()


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each first stood, and the summed values (by row)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], np.add.reduceat(values[order], first, axis=0) if len(keys) else values


def _slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Runs of rows that hold about ``_TEXT_HELD`` bytes of text, with those texts."""
    for batch in batches:
        texts = batch[column].cast(pa.binary()).to_pylist()
        held = np.cumsum([len(t or b"") for t in texts]) // _TEXT_HELD
        for at, stop in zip(starts := np.flatnonzero(np.diff(held, prepend=-1)), [*starts[1:], len(texts)], strict=True):
            yield batch.slice(at, stop - at), texts[at:stop]


def _count_pairs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        contexts, words = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        keys, first, counts = _sum_by(_pair_keys(contexts, words), np.ones(len(words), np.uint32))
        contexts, words = contexts[first], words[first]
        cuts = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
        for k in range(shards):
            part = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                yield pa.RecordBatch.from_pydict({"shard": pa.array([k], pa.int32()), "contexts": [_pack(contexts[part])],
                                                  "words": [_pack(words[part])], "counts": [counts[part].astype(np.uint32).tobytes()]})

    for _, texts in _slices(batches):
        held.append(_tokens(texts)[:2])
        if sum(len(x[0]) for x in held) >= _PAIRS_HELD:
            yield from counted()
    if held:
        yield from counted()


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, list]]]:
    """The blocks of each shard in this partition."""
    found: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["shard"], []).append(row)
    while found:
        shard, rows = found.popitem()
        yield shard, {name: [r[name] for r in rows] for name in rows[0]}


def _save(path: str, values: np.ndarray) -> None:
    """Write whole or not at all, so that a repeated task does no harm."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as out:
        np.save(out, values.astype(np.min_scalar_type(values.max(initial=0))))
    os.replace(part, path)


def _store_pairs(batches: Iterator[pa.RecordBatch], folder: str, shards: int) -> Iterator[pa.RecordBatch]:
    """Store each pair's count; pass on what the pairs say about their words."""
    for shard, blocks in _by_shard(batches):
        contexts, words = _unpack(blocks["contexts"]), _unpack(blocks["words"])
        counts = np.frombuffer(b"".join(blocks["counts"]), np.uint32).astype(np.uint64)
        del blocks
        keys, first, counts = _sum_by(_pair_keys(contexts, words), counts)
        contexts, words = contexts[first], words[first]
        _save(f"{folder}/pairs-{shard}.npy", keys)
        _save(f"{folder}/pair-counts-{shard}.npy", counts)
        once = np.ones_like(counts)
        as_word = np.stack([counts, once, *[0 * once] * 4], 1)
        as_context = np.stack([0 * once, 0 * once, counts, counts == 1, counts == 2, counts > 2], 1).astype(np.uint64)
        names, _, stats = _sum_by(np.r_[words, contexts], np.r_[as_word, as_context])
        to = _shard(_word_keys(names), shards)
        order = np.argsort(to, kind="stable")
        cuts = np.searchsorted(to[order], np.arange(shards + 1))
        seen = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        for k in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[k] : cuts[k + 1]]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([k], pa.int32()), "words": [_pack(names[part])],
                "stats": [stats[part].astype(np.uint64).tobytes()], "pair_counts": pa.array([seen], pa.list_(pa.int64()))})
            seen = [0, 0, 0, 0]


def _store_words(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Store, by word: its count, the words before it, and the count and kinds of what follows it."""
    for shard, blocks in _by_shard(batches):
        words = _unpack(blocks["words"])
        stats = np.frombuffer(b"".join(blocks["stats"]), np.uint64).reshape(-1, 6)
        keys, _, stats = _sum_by(_word_keys(words), stats)
        _save(f"{folder}/words-{shard}.npy", keys)
        _save(f"{folder}/word-stats-{shard}.npy", stats)
        before = stats[:, 1]
        yield pa.RecordBatch.from_pydict({
            "tokens": [int(stats[:, 0].sum())], "words": [int((stats[:, 0] > 0).sum())], "pairs": [int(before.sum())],
            "pair_counts": pa.array([np.sum(blocks["pair_counts"], axis=0).tolist()], pa.list_(pa.int64())),
            "continuation_counts": pa.array([[*(int((before == n).sum()) for n in (1, 2, 3, 4)), int((before > 2).sum())]], pa.list_(pa.int64()))})


@functools.lru_cache(maxsize=None)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _find(keys: np.ndarray, model: NgramModel, names: str, values: str, width: int) -> np.ndarray:
    """The stored values of each key, zero where there are none."""
    order = np.argsort(keys)
    ordered = keys[order]
    found = np.zeros((len(keys), width), np.float64)
    cuts = np.searchsorted(_shard(ordered, model.shards), np.arange(model.shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)):
        stored = _mapped(f"{model.folder}/{names}-{shard}.npy")
        if stored is not None:
            wanted, to = ordered[cuts[shard] : cuts[shard + 1]], order[cuts[shard] : cuts[shard + 1]]
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            hit = stored[at] == wanted
            found[to[hit]] = _mapped(f"{model.folder}/{values}-{shard}.npy")[at[hit]].reshape(-1, width)
    return found


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and at least 3.

    Where a small corpus lacks one of these counts, half of the count is taken.
    """
    y = n1 / (n1 + 2 * n2) if n1 else 0
    own = [i - (i + 1) * y * more / n if n and more else i / 2 for i, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0, *(min(max(d, 0), i) for i, d in enumerate(own, 1))])


def _score(batches: Iterator[pa.RecordBatch], model: NgramModel) -> Iterator[pa.RecordBatch]:
    less, less_before = discounts(*model.pair_counts), discounts(*model.continuation_counts[:4])
    kinds = np.array([*model.continuation_counts[:2], model.continuation_counts[4]])
    unseen = (less_before[1:] @ kinds / model.pairs if model.pairs else 1) / (model.vocabulary + 1)
    for rows, texts in _slices(batches):
        contexts, words, sizes = _tokens(texts)
        names, place = _distinct(np.r_[contexts, words])
        stats = _find(_word_keys(names), model, "words", "word-stats", 6)
        context, word = stats[place[: len(words)]], stats[place[len(words) :]]
        count = _find(_pair_keys(contexts, words), model, "pairs", "pair-counts", 1)[:, 0]
        kept = lambda n, d: n - d[np.minimum(n, 3).astype(np.int64)]
        alone = kept(word[:, 1], less_before) / max(model.pairs, 1) + unseen
        follows = context[:, 2]
        chance = np.where(follows > 0, (kept(count, less) + context[:, 3:] @ less[1:] * alone) / np.maximum(follows, 1), alone)
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        base = np.log10((word[:, 0] + 1) / (model.tokens + model.vocabulary + 1))
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].cast(pa.int64()), *map(pa.array, (sizes, total((word[:, 0] > 0).astype(np.int64)), total(base), total(np.log10(chance))))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and where each given value stands among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(values) else np.empty(0, bool)
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place
