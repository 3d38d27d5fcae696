"""Packed sequences give back the documents, and fill their windows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventmart.llm import bin_packing, retrieval_packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    topic = lambda k: " ".join(rng.choice(["red", "Blue.", "grün", "tea\nand", "x1"][k : k + 3]) + str(k) for _ in range(rng.randrange(1, 60)))
    texts = [None, "", " ", "a  b \n \n c ", "  b", "<|endoftext|>", "end <|endoftext|> of  tea<|endoftext|>", *(topic(k % 3) for k in range(60)), "long words " * 200]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected(docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}


def test_retrieval_packing_keeps_every_id_once(docs, expected):
    rows = retrieval_packing.pack(docs, RANKS, window=64, shard_tokens=1500).collect()
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    for doc, want in expected.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert sum((ids(r) for r in own), []) == want
        assert all(r.doc_tokens == len(want) and r.length == len(ids(r)) for r in own)
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) == 64 and sum(n < 64 for n in used.values()) <= 6
    assert retrieval_packing.pack(docs.where("false"), RANKS).count() == 0


def test_neighbours_share_words():
    rng = np.random.default_rng(1)
    ids = [rng.integers(100 * (i % 4), 100 * (i % 4) + 100, 30).astype(np.uint32) for i in range(80)]
    groups = {}
    for doc, _, _, number, _ in retrieval_packing._places([30] * 80, ids, 90):
        groups.setdefault(number, set()).add(doc % 4)
    assert np.mean([len(g) for g in groups.values()]) < 1.3


def test_neighbours_share_words_that_many_parts_hold():
    rng = np.random.default_rng(2)
    kinds = rng.permutation(np.repeat(np.arange(4), 50))
    ids = [np.r_[rng.permutation(20) + 20 * kind, 1000 + i].astype(np.uint32) for i, kind in enumerate(kinds)]
    groups = {}
    for doc, _, _, number, _ in retrieval_packing._places([21] * 200, ids, 84):
        groups.setdefault(number, set()).add(kinds[doc])
    assert np.mean([len(g) for g in groups.values()]) < 1.2


def test_neighbours_come_from_the_whole_table(spark):
    rng = random.Random(5)
    topics = ["zebra", "violin", "harbour", "pepper"]
    text = lambda i: " ".join([topics[i % 4]] * 5 + rng.choices(["the", "sea", "is", "near", "old", "and", "of"], k=10))
    docs = spark.createDataFrame([(i, text(i)) for i in range(64)], "doc_id long, text string").repartitionByRange(16, "doc_id")
    groups = {}
    for r in retrieval_packing.pack(docs, RANKS, window=64, shard_tokens=300).collect():
        groups.setdefault(r.sequence_id, set()).add(r.doc_id % 4)
    assert np.mean([len(g) for g in groups.values()]) < 1.8


def test_copies_fill_sequences_together():
    ids = [np.arange(10, dtype=np.uint32) + (0 if i % 2 else 100 * i + 100) for i in range(40)]
    places = list(retrieval_packing._places([10] * 40, ids, 50))
    assert sorted(doc for doc, *_ in places) == list(range(40))
    copies = {number for doc, _, _, number, _ in places if doc % 2}
    assert len(copies) <= 5


def test_bin_packing_is_lossless(docs, expected):
    rows = bin_packing.pack(docs, RANKS, window=64).collect()
    found = {}
    for r in rows:
        ids, positions = (np.frombuffer(x, "<u4").tolist() for x in (r.ids, r.positions))
        ends = r.cumulative_lengths
        assert len(ids) == 64 and ends[0] == 0 and ends[-1] <= 64 and not any(ids[ends[-1] :])
        for doc, start, a, b in zip(r.doc_ids, r.starts, ends, ends[1:], strict=False):
            found.setdefault(doc, {})[start] = ids[a:b]
            assert positions[a:b] == list(range(b - a))
    assert {doc: sum((p[s] for s in sorted(p)), []) for doc, p in found.items()} == expected
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randrange(1, 33) for _ in range(rng.randrange(60))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fit = min((r for r in rooms if r >= size), default=None)
            rooms.remove(fit) if fit is not None else None
            rooms.append((32 if fit is None else fit) - size)
        bins = bin_packing.best_fit(sizes, 32)
        assert sorted(32 - sum(sizes[i] for i in b) for b in bins) == sorted(rooms)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
