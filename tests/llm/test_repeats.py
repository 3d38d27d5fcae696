"""Repeated sentences and passages, with passages planted in texts made for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import repeats, sentence_spans, suffix_matches

rng = random.Random(6)


def prose(n):
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 7))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "", ".", ".\n"]) for w in words).rstrip(".\n") + "."


@pytest.fixture(scope="module")
def shared():
    return [prose(55), prose(120), prose(300)]


@pytest.fixture(scope="module")
def docs(spark, shared):
    rows = [(i, f"{prose(40)} {shared[i % 3]} {prose(30)}", "x") for i in range(30)]
    rows += [(100, None, "x"), (101, "", "x"), (102, shared[1].upper().replace(" ", "\t"), "x"), (103, "All rights reserved.", "x"), (104, "All rights reserved.", "x")]
    rows += [(200 + i, prose(400), "x") for i in range(5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept_doc_id string").repartition(4)


@pytest.mark.parametrize("spans, drop", [
    (sentence_spans.repeated_sentences, sentence_spans.drop_repeated_sentences),
    (suffix_matches.repeated_passages, suffix_matches.drop_repeated_passages),
])
def test_one_copy_of_each_passage_stays(docs, shared, spans, drop):
    found = spans(docs).collect()
    assert {r.doc_id for r in found} == {*range(3, 30), 102}
    assert all(r.kept_doc_id % 3 == (r.doc_id if r.doc_id < 100 else 1) % 3 and r.kept_doc_id < r.doc_id for r in found)
    before = {r.doc_id: r.text for r in docs.collect()}
    kept = drop(docs)
    assert kept.columns == docs.columns
    after = {r.doc_id: r.text for r in kept.collect()}
    assert set(before) - set(after) == {102}
    for doc, text in after.items():
        if doc not in range(3, 30):
            assert text == before[doc]
            continue
        own = before[doc].replace(shared[doc % 3], "").split()
        left = text.split()
        assert len(own) - 2 <= len(left) <= len(own) + 40
        if spans is suffix_matches.repeated_passages:
            assert len(left) <= len(own)
    assert drop(docs.where("false")).count() == 0 and spans(docs.where("doc_id > 102")).count() == 0


def test_whole_sentences_of_a_repeated_passage_go(spark):
    sentence = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(n)) + "."
    passages = [[31, 29], [31, 4], [40, 3, 3], [5, 5, 5, 2], [8, 9, 31, 1], [2, 2, 2, 12, 2]]
    texts = [" ".join(map(sentence, sizes)) for sizes in passages]
    own = [(sentence(9), sentence(7)) for _ in range(2 * len(texts))]
    rows = [(i, f"{a} {texts[i % len(texts)]} {b}") for i, (a, b) in enumerate(own)]
    kept = sentence_spans.drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t if i < len(texts) else " ".join(own[i]) for i, t in rows}


def test_minimisers_are_the_least_of_their_windows():
    hashes = np.random.default_rng(3).integers(1, 50, 300).astype(np.uint64)
    n = suffix_matches._WINDOW
    want = {i for at in range(len(hashes) - n + 1) for i in range(at, at + n) if hashes[i] == hashes[at : at + n].min()}
    assert set(suffix_matches.minimisers(hashes).tolist()) == want


def test_cutting_words():
    assert repeats.without_words(" a b\n c dé  e ", [(0, 1), (2, 4), (3, 4)]) == "b\n e"


def test_matches_inside_a_stretch_need_no_extension(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base, texts = [f"w{i}" for i in range(400)], []
    for _ in range(40):  # near copies: a few words of one text changed
        words = list(base)
        for at in rng.integers(0, 400, 6):
            words[at] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def covered():
        return {(r.doc_id, word) for r in suffix_matches.repeated_passages(docs).collect() for word in range(r.first, r.last)}

    found = covered()
    monkeypatch.setattr(suffix_matches, "_with_edges", lambda runs: runs.withColumn("at_edge", F.lit(True)))
    assert found == covered() and len(found) > 10_000


def test_each_text_is_cut_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, ""), (4, None)], "doc_id long, text string")
    spans = spark.createDataFrame([(1, 0, 1), (2, 0, 2)], "doc_id long, first int, last int")
    cut = repeats.cut_out(docs, spans)
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {tuple(r) for r in cut.collect()} == {(1, "b c"), (3, ""), (4, None)}
