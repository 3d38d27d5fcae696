"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Links are found by meeting in the middle: every fingerprint gives all variants within half
the allowed distance, and two fingerprints that share a variant are linked. For an odd
distance, one of the two has to go one bit further. As such a pair differs in an odd number
of bits, only fingerprints with an odd number of ones do so.

A fingerprint is sent to the partitions of its variants, by their leading bits, and spelled
out there. Equal fingerprints count once. All that share a variant are tied to one of them
rather than to each other, so groups of copies cost no pairs.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tables import connected_components, save
from eventmart.llm.words import small_batches
from eventmart.session import new_work_dir

_VARIANTS = 1 << 22
_WORDS = 1 << 16


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: columns doc_id, fingerprint (hex), component_id.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer, and
    ``component_id`` is the smallest doc_id that links reach. A text without words (empty
    or null) has fingerprint zero and is linked like any other.
    """
    folder = new_work_dir(docs.sparkSession, "near-duplicates")
    prints = save(fingerprints(docs, shingle), folder, "fingerprints")
    firsts = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), folder, "distinct")
    parts = connected_components(links(firsts.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    linked = parts.join(firsts, "fingerprint")
    groups = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    known = save(firsts.join(parts.join(groups, "component"), "fingerprint", "left")
                 .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")), folder, "groups")
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without those that are in a group with a smaller doc_id."""
    rest = near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a signed long)."""
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = [fingerprint(t or b"", shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it."""
    words = text.lower().split()
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _WORDS):
        part = words[at : at + min(_WORDS, total - at) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Ties (a, b) between distinct fingerprints, connecting all that differ in ``distance`` bits or fewer."""
    variants = prints.count() * sum(math.comb(64, n) for n in range((distance + 1) // 2 + 1))
    lead = min(max(math.ceil(math.log2(max(variants / _VARIANTS, 1))), 5), 24)
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.mapInArrow(functools.partial(_send, lead=lead, reach=(distance + 1) // 2), "bucket int, fingerprint long")
        .repartition(max(tasks, min(1 << lead, 4 * tasks)), "bucket")
        .mapInArrow(functools.partial(_meet, lead=lead, distance=distance), "a long, b long")
    )


def _masks(bits: int, most: int, least: int = 0) -> np.ndarray:
    """All numbers of ``bits`` bits with ``least`` to ``most`` ones."""
    return np.array([sum(1 << i for i in ones) for n in range(least, most + 1) for ones in itertools.combinations(range(bits), n)], np.uint64)


def _send(batches: Iterator[pa.RecordBatch], lead: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with the leading bits of all its variants."""
    changes = _masks(lead, reach)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        for change in changes:
            yield pa.RecordBatch.from_arrays([pa.array(((prints >> np.uint64(64 - lead)) ^ change).astype(np.int32)), batch["fingerprint"]], ["bucket", "fingerprint"])


def _meet(batches: Iterator[pa.RecordBatch], lead: int, distance: int) -> Iterator[pa.RecordBatch]:
    held = [(b["bucket"].to_numpy(), b["fingerprint"].to_numpy().view(np.uint64)) for b in batches if b.num_rows]
    if not held:
        return
    buckets, prints = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(buckets, kind="stable")
    buckets, prints = buckets[order], prints[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    near, far = _masks(64, distance // 2), _masks(64, (distance + 1) // 2, distance // 2 + 1)
    for at, stop in zip(starts, [*starts[1:], len(buckets)], strict=True):
        a, b = _ties(prints[at:stop], np.uint64(buckets[at]), near, far, lead, distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _variants(prints: np.ndarray, bucket: np.uint64, masks: np.ndarray, lead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The variants that lie in ``bucket``, and the fingerprint of each, in blocks."""
    back = np.uint64(64 - lead)
    needed, lying = (prints >> back) ^ bucket, masks >> back
    for change in np.unique(needed):
        own, changes = prints[needed == change], masks[lying == change]
        step = max(1, _VARIANTS // 4 // max(1, len(changes)))
        for at in range(0, len(own) if len(changes) else 0, step):
            part = own[at : at + step]
            yield (part[:, None] ^ changes).ravel(), np.repeat(part, len(changes))


def _ties(prints: np.ndarray, bucket: np.uint64, near: np.ndarray, far: np.ndarray, lead: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    found = list(_variants(prints, bucket, near, lead))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    variants, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
    heads, points = owners[first], variants[first]
    pairs = [(owners, np.repeat(heads, np.diff(np.r_[first, len(owners)])))]
    if len(far):
        odd = prints[np.bitwise_count(prints) % 2 == 1]
        for reached, own in _variants(odd, bucket, far, lead):
            at = np.minimum(np.searchsorted(points, reached), len(points) - 1)
            hit = points[at] == reached
            pairs.append((own[hit], heads[at[hit]]))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    true = (a != b) & (np.bitwise_count(a ^ b) <= distance)
    return tuple(np.unique(np.stack([a[true], b[true]]), axis=1))
