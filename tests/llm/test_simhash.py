"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from eventmart.llm import simhash
from eventmart.llm.tables import connected_components


def plain_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {k: k for k in prints}
    while True:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance) for a in prints}
        if new == group:
            return group
        group = new


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice("ÄxyzW")
    base = [[word() for _ in range(n)] for n in (400, 300, 500, 3, 2, 1, 40)]
    texts = [None, "", " \n", "A b", "a  B", *(" ".join(b) for b in base)]
    for b in base[:3] * 12:  # copies with a few words changed
        copy = list(b)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_print(t, 3) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    groups = plain_groups(prints, 3)
    assert {i: r.component_id for i, r in found.items()} == groups
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_connect_all_within_the_distance(spark, distance):
    rng = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(8):
            prints.add(p)
            for _ in range(rng.randrange(1, 6)):
                p ^= 1 << rng.randrange(64)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    ties = simhash.links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"), distance)
    parts = {r.node: r.component for r in connected_components(ties).collect()}
    want = plain_groups({p: p for p in prints}, distance)
    groups = lambda of: {frozenset(b for b in prints if of(b) == of(a)) for a in prints}
    assert groups(lambda p: parts.get(signed(p), signed(p))) == groups(want.get)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).selectExpr("id as a", "id + 1 as b")
    parts = connected_components(chain).collect()
    assert len(parts) == 501 and len({r.component for r in parts}) == 1
    assert connected_components(chain.where("false")).count() == 0
