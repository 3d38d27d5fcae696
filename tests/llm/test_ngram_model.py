"""The stored n-gram model against one built from plain dictionaries."""

import collections
import math

import pytest

from eventmart.llm import ngram_model

# invented texts for the test
TRAIN = ["a b a c", "A b\tb", "", None, "a b a c", "b c d e f g h", "c c c a", "d\ne a b"]
OTHER = ["a b x", "x y z", None, "é a b"]


def tokens(text):
    return [*(text or "").lower().split(), None]


def plain_model(texts):
    pairs = collections.Counter()
    for t in texts:
        pairs.update(zip(["<start>", *tokens(t)[:-1]], tokens(t), strict=True))
    seen = collections.Counter(w for _, w in pairs)
    own = lambda counts: ngram_model.discounts(*(sum(c == n for c in counts) for n in (1, 2, 3, 4)))
    d2, d1 = own(pairs.values()), own(seen.values())

    def chance(v, w):
        alone = (seen[w] - d1[min(seen[w], 3)]) / len(pairs)
        alone += sum(d1[min(c, 3)] for c in seen.values()) / len(pairs) / (len(seen) + 1)
        after = [c for (a, _), c in pairs.items() if a == v]
        if not after:
            return alone
        c = pairs[v, w]
        return (c - d2[min(c, 3)] + sum(d2[min(x, 3)] for x in after) * alone) / sum(after)

    return chance, seen


def test_scores_equal_a_plain_model(spark):
    rows = [(i, t, "x") for i, t in enumerate(TRAIN + OTHER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    model = ngram_model.train(docs.where(f"doc_id < {len(TRAIN)}"))
    found = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    chance, seen = plain_model(TRAIN)
    counts = collections.Counter(w for t in TRAIN for w in tokens(t))
    assert model.tokens == sum(counts.values()) and model.vocabulary == len(counts)
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ts = tokens(text)
        want = sum(math.log10(chance(v, w)) for v, w in zip(["<start>", *ts[:-1]], ts, strict=True))
        assert found[i].score == pytest.approx(want)
        assert (found[i].n_tokens, found[i].n_known) == (len(ts), sum(w in counts for w in ts))
        base = sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in ts)
        assert found[i].base_score == pytest.approx(base)
    assert sum(chance("a", w) for w in [*seen, "new"]) == pytest.approx(1)


def test_an_untrained_model_knows_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = ngram_model.train(docs.where("false"))
    (row,) = ngram_model.score(docs, model).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
    assert ngram_model.score(docs.where("false"), model).count() == 0
