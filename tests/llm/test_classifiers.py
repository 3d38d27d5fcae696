"""Language and quality on held-out texts made for the test, and their rules for odd rows."""

import random

import numpy as np
import pytest

from eventmart.llm import language, quality

SYLLABLES = {"aa": "the tion ing and er of", "bb": "der ung ein sch ich für", "cc": "que les eau ment é de"}


def prose(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n)) + "."


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, lang, prose(rng, lang, rng.randrange(1, 40)), "x") for i in range(300) for lang in [rng.choice(["aa", "aa", "bb", "cc"])]]
    rows += [(1000, "aa", None, "x"), (1001, None, prose(rng, "bb", 30), "x"), (1002, "cc", "", "x"), (1003, "zz", "12 !? _", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string").repartition(4)
    model = language.train(docs.where("doc_id % 3 > 0 or doc_id >= 1000"))
    assert model.languages == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    held_out = [(i, lang) for i, lang, _, _ in rows if i % 3 == 0 and i < 1000]
    assert np.mean([found[i].lang_pred == lang for i, lang in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [(found[i].lang_pred, found[i].score, found[i].ambiguous) for i in (1000, 1002, 1003)] == [("und", 0, True)] * 3
    assert found[1001].lang_pred == "bb"
    for only, name in ((docs.where("false"), "und"), (docs.where("lang = 'bb'"), "bb")):
        assert {r.lang_pred for r in language.predict(docs.where("doc_id < 9"), language.train(only)).collect()} == {name}
    assert language.predict(docs.where("false"), model).count() == 0


@pytest.mark.parametrize("n", [2, 4, 6, 7, 40])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert codes.shape[0] == n and len({tuple(c) for c in codes}) == n
    assert all(abs(bit.sum()) < n for bit in codes.T)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: "\n".join(prose(rng, rng.choice(["aa", "bb", "cc"]), 25) for _ in range(rng.randrange(1, 6)))
    bad = [lambda: good().upper().replace(" ", "!! "), lambda: "same thing " * rng.randrange(30, 90), lambda: good().replace(" ", " | ")]
    rows = [(i, rng.choice(bad)() if i % 5 == 0 else good(), int(i % 5 > 0), "x") for i in range(600)]
    rows += [(1000, None, 1, "x"), (1001, "", None, "x"), (1002, "word " * 200_000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, features string").repartition(4)
    known = quality.features(docs).join(docs.select("doc_id", "quality"), "doc_id")
    model = quality.train(known.where("doc_id % 3 > 0"))
    found = {r.doc_id: r.score for r in known.select("doc_id", model.score().alias("score")).collect()}
    assert np.mean([(found[i] >= quality.CUT) == bool(q) for i, _, q, _ in rows[:600] if i % 3 == 0]) > 0.95
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    alone = quality.train(known.where("quality = 1"))
    assert {r.score for r in known.select(alone.score().alias("score")).collect()} == {0.5}


def test_quality_is_learnt_from_every_label(spark):
    # Made-up features: the first parts 30,000 good and 9 bad documents, the second only one more bad document.
    rows = spark.range(30_000).selectExpr("id as doc_id", "array(1D + id % 7 / 100, 0D) as features", "1 as quality")
    few = [(-i, [i % 3 / 100, 0.0], 0) for i in range(1, 10)]
    one = [(-10, [1.0, 5.0], 0)]
    known = rows.unionByName(spark.createDataFrame(few + one, "doc_id long, features array<double>, quality int"))
    gaps = quality._pairs(known, {1: 30_000, 0: 10}).selectExpr("gap[1] as other").groupBy("other").count().collect()
    assert {r.other: r["count"] for r in gaps} == {0.0: 108_000, -5.0: 12_000}
    model = quality.train(known)
    scored = known.select("doc_id", model.score().alias("score")).where(f"score < {quality.CUT}").collect()
    assert {r.doc_id for r in scored} == {-i for i in range(1, 11)}


def test_number_signs_are_no_letters():
    assert [language.has_letter(t) for t in (None, "", "12 _ ² ½ Ⅷ", "² é", "ß", "中")] == [False, False, False, True, True, True]
