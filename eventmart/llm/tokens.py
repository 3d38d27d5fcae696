"""Token ids of texts by a byte-level byte-pair vocabulary.

Most words of a corpus repeat, so each worker keeps the ids of words that it has seen, by
the words' hashes, and puts texts together from them. A text is cut before its single
spaces, across which this kind of vocabulary never joins characters.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import tiktoken

from eventmart.llm.words import SPACE, hash_words

# How the vocabulary's texts are cut before characters are joined.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # the vocabulary's one special token, whose id comes after all others
_HELD = 500_000
# First bytes of white space: ASCII, and those that begin longer white-space characters.
_maybe_space = np.isin(np.arange(256), [*SPACE, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])


class WordIds:
    """Ids of texts by a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.words, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words, each with a space before it. Their ids are told apart by the bytes they stand for."""
        ids = self._whole((b" " + b" ".join(words)).decode())
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(w) + 1 for w in words])) + 1
        starts = np.r_[0, ends[:-1]]
        hashes, starts, sizes = np.r_[self.words, hashes], np.r_[self.starts, starts + len(self.ids)], np.r_[self.sizes, ends - starts]
        order = np.argsort(hashes)
        self.words, self.starts, self.sizes, self.ids = hashes[order], starts[order], sizes[order], np.r_[self.ids, ids]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; a null text has none. The name of the special token gives its id."""
        coded = [(t or "").encode() for t in texts]
        data = b" ".join(coded)
        hashes, starts, ends = hash_words(data, b" ", fold=False)
        cuts = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in coded)]))
        # Where white space is on both sides of a space, the text can't be cut; it is taken whole.
        odd = _maybe_space[np.frombuffer(data, np.uint8)[starts]]
        odd = np.diff(np.r_[0, np.cumsum(odd)][cuts]) > 0
        odd |= [END_OF_TEXT.encode() in c for c in coded]
        whole = odd | (np.diff(cuts) != [c.count(b" ") + 1 for c in coded])
        use = np.repeat(~whole, np.diff(cuts))
        use[cuts[:-1][~whole]] = False  # no space before the first word
        order = np.flatnonzero(use)
        order = order[np.argsort(hashes[order])]
        new = np.r_[True, np.diff(hashes[order]) != 0] if len(order) else np.empty(0, bool)
        first = order[new]
        if len(self.words) > _HELD:
            self._forget()
        at = np.searchsorted(self.words, hashes[first])
        missing = first[self.words[np.minimum(at, len(self.words) - 1)] != hashes[first]] if len(self.words) else first
        if len(missing):
            self._learn(hashes[missing], [data[a:b] for a, b in zip(starts[missing].tolist(), ends[missing].tolist(), strict=True)])
            at = np.searchsorted(self.words, hashes[first])
        known = np.zeros(len(hashes), np.int64)
        known[order] = at[np.cumsum(new) - 1]
        sizes = np.where(use, self.sizes[known], 0) if len(self.words) else np.zeros(len(hashes), np.int64)
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[known] - before, sizes) + np.arange(sizes.sum())] if len(self.words) else self.ids
        bounds = np.r_[before, len(ids)][cuts]
        return [self._whole(text or "") if taken else np.concatenate([self._whole(text[: text.find(" ")] if " " in text else text), ids[a:b]])
                for text, taken, a, b in zip(texts, whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The ids by the rank file ``path``, shared by a worker's tasks."""
    return WordIds(path)
