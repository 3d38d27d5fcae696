"""Texts are cut at the right characters and come back whole."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import fill_middle


@pytest.mark.parametrize("letters", ["a", "aé", "é北🙂", "aaaaaaaaaaaaaaaa🙂"])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_rank_index_finds_every_character(monkeypatch, letters, size):
    monkeypatch.setattr(fill_middle, "_SLICE", 700)
    text = "".join(np.random.default_rng(size).choice(list(letters), size)) + "b" * size + "北" * size
    index = fill_middle.RankIndex(text.encode())
    assert index.count == len(text)
    assert index.find(np.arange(len(text) + 1)).tolist() == [0, *np.cumsum([len(c.encode()) for c in text]).tolist()]


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_cut(spark):
    # Made up for the test: short, empty, long and marked texts in several scripts, and a repeated row.
    texts = ["plain words", None, "", "x", "naïve 北京 🙂🙂", "a <S> mark", "<P", "<S<M>", "ends with <", "M>", "\n\r\n ", "long 🙂" * 20_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(300)] + [(7, "x", "clash")]
    out = fill_middle.reorder(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = out.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(str(_expected(i, text)) for i, text, _ in rows)
    assert sorted((r.doc_id, r.restored) for r in got) == sorted((i, text or "") for i, text, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    assert fill_middle.reorder(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    [row] = fill_middle.reorder(spark.createDataFrame([(None, "no id")], "doc_id long, text string")).collect()
    assert row.n == 5
