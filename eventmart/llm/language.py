"""Language of a text by error-correcting output codes over character n-grams.

Every language has a codeword. For each bit, a binary classifier tells the languages with a 1
from those with a 0 by the n-grams of one to three characters. The codeword nearest to the
classifiers' answers wins, each bit's loss weighted by how well its classifier parts the
languages. The classifiers come from one sum of n-gram shares per language over all
training texts, in which every text counts the same, however long.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.words import characters, gram_hashes

UNKNOWN = "und"
_BUCKETS = 1 << 13
_PARTS = 16
_EVIDENCE = 100  # n-grams in a row depend on each other; more than so many don't make an answer surer
_SLICE = 1 << 20
_maybe_letter = re.compile(r"[^\W\d_]")


class LanguageCodes:
    """Codewords (+1 and -1), the classifiers' weights and the weight of each bit."""

    def __init__(self, languages: list[str], shares: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages))
        shares = shares / np.maximum(shares.sum(1, keepdims=True), 1e-300) + 0.01 / _BUCKETS
        mean = lambda rows: np.log(shares[rows].mean(0))
        self.classifiers = np.array([mean(bit > 0) - mean(bit < 0) for bit in self.codes.T]).reshape(-1, _BUCKETS)
        margins = (shares @ self.classifiers.T * self.codes).min(0, initial=math.inf)
        self.trust = margins / margins.mean() if len(margins) else margins

    def predict(self, shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of each language for texts with these n-gram shares and numbers of n-grams."""
        answers = shares @ self.classifiers.T * np.minimum(counts, _EVIDENCE)[:, None]
        loss = np.logaddexp(0, -answers[:, None, :] * self.codes) @ self.trust
        near = np.exp(loss.min(1, keepdims=True) - loss)
        return near / near.sum(1, keepdims=True)


def codewords(n: int) -> np.ndarray:
    """One row per language: all ways to part up to six languages, a fixed random choice beyond."""
    if n <= 6:
        bits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(bits, np.int64).reshape(len(bits), n).T
    rng = np.random.default_rng(n)
    while True:
        codes = rng.choice([-1, 1], (n, 15 * math.ceil(math.log2(n))))
        codes = codes[:, np.abs(codes.sum(0)) < n]
        if (codes @ codes.T - 2 * codes.shape[1] * np.eye(n)).max() < codes.shape[1] * 0.7:
            return codes


def has_letter(text: str | None) -> bool:
    """Whether the text has a letter; signs for numbers, such as ² and Ⅷ, are none."""
    return any(found.group().isalpha() for found in _maybe_letter.finditer(text or ""))


def train(docs: DataFrame) -> LanguageCodes:
    """Learn from ``text`` and ``lang``; rows in which either is null, or without a letter, are passed over."""
    sums = (
        docs.where("lang is not null and text is not null").select("lang", "text")
        .mapInArrow(_sum_shares, "lang string, part int, shares binary")
        .groupBy("lang", "part").applyInPandas(_add, "lang string, part int, shares binary").collect()
    )
    languages = sorted({r.lang for r in sums})
    shares = np.zeros((len(languages), _PARTS, _BUCKETS // _PARTS))
    for r in sums:
        shares[languages.index(r.lang), r.part] = np.frombuffer(r.shares)
    return LanguageCodes(languages, shares.reshape(len(languages), _BUCKETS))


def predict(docs: DataFrame, model: LanguageCodes, margin: float = 0.2) -> DataFrame:
    """Columns doc_id, lang_pred, score (chance of it) and ambiguous (the next is within ``margin``).

    A text that is null or has no letter is ``und`` with score 0, as is every text where
    the model knows no language.
    """
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_predict, model=model, margin=margin), "doc_id long, lang_pred string, score double, ambiguous boolean")


def _shares(text: str) -> tuple[np.ndarray, int]:
    """The share of each bucket among the text's n-grams, and their number."""
    counts = np.zeros(_BUCKETS)
    for at in range(0, len(text), _SLICE):
        codes = characters(text[at : at + _SLICE + 2].lower())
        for n in (1, 2, 3):
            own = gram_hashes(codes, n)[:_SLICE] if len(codes) >= n else np.empty(0, np.uint64)
            counts += np.bincount((own * np.uint64(0xD6E8FEB86659FD93 + 2 * n) >> np.uint64(51)).astype(np.int64), minlength=_BUCKETS)
    total = int(counts.sum())
    return counts / max(total, 1), total


def _sum_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if has_letter(text):
                sums[lang] = sums.get(lang, 0) + _shares(text)[0]
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * _PARTS, "part": pa.array(range(_PARTS), pa.int32()),
                                          "shares": [x.tobytes() for x in total.reshape(_PARTS, -1)]})


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x) for x in rows.shares)
    return rows.iloc[:1].assign(shares=[total.tobytes()])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageCodes, margin: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = part["text"].to_pylist()
            shares, counts = zip(*map(_shares, (t or "" for t in texts)), strict=True)
            known = np.array([bool(model.languages) and has_letter(t) for t in texts])
            chance = model.predict(np.array(shares), np.array(counts)) if model.languages else np.zeros((len(texts), 1))
            top = np.sort(np.c_[np.zeros(len(texts)), chance], 1)[:, -2:]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(chance.argmax(1), known, strict=True)]),
                 pa.array(np.where(known, top[:, 1], 0.0)), pa.array(~known | (top[:, 1] - top[:, 0] < margin))],
                ["doc_id", "lang_pred", "score", "ambiguous"])
