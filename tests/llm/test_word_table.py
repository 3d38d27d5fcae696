"""Ids and texts through the word table equal those of the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from eventmart.llm import word_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test: odd spaces, letters of several scripts and the name of a special token.
TEXTS = ["the cat's mat", None, "", " ", "  two  spaces ", "a\n\n b \tc\r\n d", "tab\t then\x1c x \x1c y\x85 z  w᠎ v", "end <|endoftext|> of<|endoftext|>",
         "naïve façade – Straße 北京 市 🙂 🙂🙂", "<|endoftext|>", "it's  'tis 12 345 6,7 ... !", " wide  space   x", "word " * 3000, "x" * 50_000, "\x00 \x00a"]


def test_equals_the_library(spark, monkeypatch):
    monkeypatch.setattr(word_table, "_BLOCK", 40)
    rows = [(i, text, "clash") for i, text in enumerate([*TEXTS, *TEXTS])] + [(0, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    coded = word_table.encode(docs, PATH)
    tokenizer = Tokenizer.from_file(PATH)
    got = sorted((r.doc_id, r.ids, r.text) for r in word_table.decode(coded, PATH).collect())
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)
    assert all(text == (rows[i][1] or "") for i, _, text in got if i > 0)
    both = word_table.encode(docs, PATH, decoded=True)
    # One step for the words and one for the blocks: no worker feeds another.
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 2
    assert sorted(map(tuple, both.collect())) == got


def test_decodes_ids_from_elsewhere(spark):
    tokenizer = Tokenizer.from_file(PATH)
    half = tokenizer.encode("🙂", add_special_tokens=False).ids[:1]
    rows = [(1, half), (2, None), (3, []), (4, [50256, 464, 60_000]), (5, [*half, 464, *half])]
    got = {r.doc_id: r.text for r in word_table.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), PATH).collect()}
    assert got == {i: None if ids is None else tokenizer.decode(ids, skip_special_tokens=False) for i, ids in rows}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_table.decode(word_table.encode(docs, PATH), PATH).collect() == []
    docs = spark.createDataFrame([(1, ""), (2, None)], docs.schema)
    assert sorted(map(tuple, word_table.encode(docs, PATH).collect())) == [(1, []), (2, [])]


def test_blocks_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    plan = word_table.encode(docs, PATH)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(block") == 1


def test_refuses_tokenizers_that_join_words():
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        word_table._tokenizer(other)
