"""Words of UTF-8 texts as numpy arrays of hashes.

Tasks that look at every word of a corpus use these arrays instead of Python strings: a
word's hash comes from running sums over the bytes, so a text costs a few array
operations, however many words it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\v\f\r"
_SLICE = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_values = np.arange(1, 257, dtype=np.uint64)
_folded = _values[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_tables: list[np.ndarray] = []


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: a worker keeps the memory that its largest batch took as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash's factor and of its inverse, from 0 to at least ``n``."""
    if not _tables or len(_tables[0]) <= n:
        size = max(n, _SLICE) * 5 // 4 + 1
        _tables[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base)]) for base in (_FACTOR, _INVERSE)]
    return _tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(data: bytes, between: bytes = SPACE, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of each word (a run without the bytes ``between``).

    With ``fold``, A-Z count as a-z.  The text is taken in slices that end between words, so memory
    follows the number of words, not eight times the number of bytes.
    """
    is_space, values = np.isin(np.arange(256), list(between)), _folded if fold else _values
    breaks = re.compile(b"[" + re.escape(between) + b"]")
    parts, at = [], 0
    while at < len(data):
        found = breaks.search(data, at + _SLICE)
        stop = found.start() if found else len(data)
        piece = np.frombuffer(data, np.uint8, stop - at, at)
        power, inverse = _powers(len(piece))
        space = np.ones(len(piece) + 2, bool)
        space[1:-1] = is_space[piece]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
        parts.append((mix((sums[ends] - sums[starts]) * inverse[starts]), starts + at, ends + at))
        at = stop
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def hash_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all ``texts`` in a row, and the number of words of each (null: none)."""
    texts = [t or b"" for t in texts]
    hashes, starts, _ = hash_words(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def span_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each of ``begins`` up to, not including, the one at ``ends``."""
    power, inverse = _powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def characters(text: str) -> np.ndarray:
    """The text's code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash of the ``q`` characters from each place on."""
    hashes, size = codes.astype(np.uint64), 1
    out, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if q & size:
                shift = np.uint64(pow(int(_FACTOR), size, 1 << 64))
                out = hashes if out is None else out[: len(hashes) - done] * shift + hashes[done:][: len(out)]
                done += size
            if 2 * size > q:
                break
            hashes = hashes[:-size] * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + hashes[size:]
            size *= 2
    out = out[: max(0, len(codes) - q + 1)]
    return out ^ (out >> np.uint64(29))
