"""Benchmark texts in documents, against a plain search for each item in each text."""

import random

import numpy as np
import pytest

from eventmart.llm import decontaminate, words


def least_edits(item, text):
    """Edits between the item and the nearest part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        kind = rng.randrange(3)
        if kind == 0:
            del text[at]
        else:
            text[at : at + (kind == 1)] = rng.choice("xyzé")
    return "".join(text)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["the", "sea", "Über", "of", "is", "near", "old"]) + rng.choice("aeiou") for _ in range(n))
    items = [prose(n) for n in (30, 12, 20, 45)] + ["a b", "", None]
    texts = [None, "", " \n", prose(200), items[0], items[0].upper().replace(" ", "\n "), "a  b", items[1][:30]]
    for _ in range(60):
        item = rng.choice(items[:4])
        held = changed(rng, item, rng.randrange(0, 9))
        texts.append(prose(rng.randrange(30)) + " " + held + " " + prose(rng.randrange(30)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(3)
    return docs, spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string"), texts, items


def test_finds_what_a_plain_search_finds(tables):
    docs, benchmark, texts, items = tables
    want = {}
    for i, item in enumerate(map(decontaminate.normalised, items)):
        budget = int(len(item) * 0.05) if len(item) >= 8 else 0
        for d, text in enumerate(map(decontaminate.normalised, texts)):
            if item and (edits := least_edits(item, text)) <= budget:
                want[d, i] = edits
    rows = decontaminate.find_benchmark_texts(docs, benchmark, q=8).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in rows} == want and len(rows) == len(want)
    for r in rows:
        part = decontaminate.normalised(texts[r.doc_id])[r.start : r.end]
        assert least_edits(part, decontaminate.normalised(items[r.item_id])) <= r.edits + 1
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {r.doc_id for r in decontaminate.find_benchmark_texts(docs, benchmark).collect()}
    assert decontaminate.find_benchmark_texts(docs, benchmark.where("false")).count() == 0


def test_blank_and_short_items_do_not_empty_the_corpus(spark):
    texts = ["I know nothing of it", "The answer is NO.", "He asked: where does the old river meet the sea?", "c++ and c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = ["\n\t\n", "\u00a0", "no", "where does the old river meet", "c++"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_texts(docs, benchmark).collect()} == {(1, 2), (2, 3), (3, 4)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 1, 3}


def test_grams_are_equal_where_characters_are():
    codes = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 6], np.uint32)
    for q in (1, 3, 5, 6):
        grams = words.gram_hashes(codes, q)
        assert len(grams) == len(codes) - q + 1
        assert {(i, j) for i in range(len(grams)) for j in range(len(grams)) if grams[i] == grams[j]} == {
            (i, j) for i in range(len(grams)) for j in range(len(grams)) if (codes[i : i + q] == codes[j : j + q]).all()}


@pytest.mark.parametrize("size", range(20, 26))
def test_short_items_keep_their_edit_budget(spark, size):
    item = "which sea is deepest here"[:size].replace(" ", "-")
    texts = [f"so {item[:at]}#{item[at + 1:]} then" for at in range(1, size - 1)] + [f"so {item[:5]}##{item[7:]} then"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_benchmark_texts(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.edits for r in found} == dict.fromkeys(range(size - 2), 1)
