"""Token ids of whole texts through a table of their distinct words, and texts from ids.

A byte-level vocabulary never joins characters across the single space before a word, so a
text's ids are those of its words in a row. Most words of a corpus repeat: texts are cut in
blocks, a block keeps each of its words once, and all blocks share one table that encodes
every distinct word once. The words' ids come back to the blocks by a join, and to their
places in the texts by number.

Decoding joins ids with the vocabulary's table of pieces. That table has a row per id of the
tokenizer file, whatever the corpus, so every task holds it and the texts are not shuffled.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm.words import small_batches
from eventmart.session import new_work_dir

_DECODED = "doc_id long, ids array<int>, text string"
_BLOCK = 32_000_000  # characters; one longer text makes a block of its own
# A word may end where every byte-level pattern ends one: before the space of the next word,
# and between a letter of the Latin blocks and an ASCII sign other than the apostrophe.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(rf" ?[{_LETTERS}]++(?=[!-&(-/:-@\[-`{{-~]| [^\s\u180e]|\Z)|.+?(?:(?<=[^\s\u180e])(?= [^\s\u180e])|\Z)", re.DOTALL)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding, shared by a worker's tasks."""
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    spaced = [t.content for t in found.get_added_tokens_decoder().values() if re.search(r"\s", t.content) or t.lstrip or t.rstrip or t.single_word]
    if found.normalizer is not None or spaced or found.pre_tokenizer is None or found.pre_tokenizer.pre_tokenize_str("a")[0][0] != "a":
        raise ValueError(f"{path}: words can only be encoded apart by a byte-level tokenizer that leaves texts and their spaces as they are")
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks: the distinct words, and for each document the numbers of its words."""
    # Up to 1,024 blocks, or 32 GB of text, in one partition.
    numbers, held = itertools.count(TaskContext.get().partitionId() << 10), 0
    ids, sizes, places, words = [], [], [], {}

    def block() -> pa.RecordBatch:
        # Frequent words get small numbers. Of all numbers first bytes go first, then second ones and so on: the last ones are mostly zero.
        used = np.concatenate(places)
        order = np.argsort(-np.bincount(used, minlength=len(words)), kind="stable")
        number = np.empty(len(words), "<u4")
        number[order] = np.arange(len(words))
        packed = zstandard.compress(number[used].view(np.uint8).reshape(-1, 4).T.tobytes(), 9)
        return pa.record_batch([pa.array([next(numbers)]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())), pa.array([packed], pa.binary()),
                                pa.ListArray.from_arrays([0, len(words)], pa.array(words, pa.string()).take(pa.array(order)))], names=["block", "docs", "sizes", "places", "words"])

    for batch in small_batches(batches):
        texts = [_WORD.findall(text or "") for text in batch["text"].to_pylist()]
        coded = pa.array(itertools.chain.from_iterable(texts), pa.string()).dictionary_encode()
        known = np.array([words.setdefault(word, len(words)) for word in coded.dictionary.to_pylist()], "<u4")
        places.append(known[coded.indices.to_numpy()])
        ids += batch["doc_id"].to_pylist()
        sizes += map(len, texts)
        held += batch["text"].nbytes
        if held >= _BLOCK:
            yield block()
            ids, sizes, places, words, held = [], [], [], {}, 0
    if ids:
        yield block()


def _encode_words(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The ids of sorted words; equal ones follow each other and are encoded once.

    What goes to one block is a single row: the words' numbers there, how many ids each
    has, and these in a row, as numbers of two bytes if the vocabulary allows it.
    """
    last = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        coded = batch["word"].dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in last]
        known = last | {word: found.ids for word, found in zip(new, _tokenizer(path).encode_batch(new, add_special_tokens=False), strict=True)}
        last = {word: known[word] for word in (batch["word"][-1].as_py(),)}
        at = batch["at"].to_numpy()
        order = np.argsort(at)
        at, ids = at[order], pa.array([known[word] for word in words], pa.list_(pa.int32())).take(coded.indices.take(pa.array(order)))
        sizes = ids.value_lengths().to_numpy()
        first = np.flatnonzero(np.diff(at >> 32, prepend=-1))
        words_at, ids_at = np.r_[first, len(at)], np.r_[0, np.cumsum(sizes)][np.r_[first, len(at)]]
        yield pa.record_batch([pa.array(at[first] >> 32), _cut(at.astype("<u4"), words_at), _cut(sizes.astype("<u4"), words_at), _cut(ids.flatten().to_numpy().astype(_unit(path)), ids_at)],
                              names=["block", "places", "sizes", "ids"])


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two of ``ends``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64) * values.itemsize), pa.py_buffer(values)]).cast(pa.binary())


def _unit(path: str) -> np.dtype:
    return np.dtype("<u2" if _tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4")


def _put_together(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Documents' ids from their blocks' words: each word's ids go to all its places."""
    for batch in small_batches(batches, 1):
        docs = batch["docs"][0].values
        places = np.frombuffer(zstandard.decompress(batch["places"][0].as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        found = batch["found"][0].values
        numbers, sizes, ids = (np.frombuffer(b"".join(found.field(name).to_pylist()), unit) for name, unit in (("places", "<u4"), ("sizes", "<u4"), ("ids", _unit(path))))
        starts, lengths = np.empty((2, len(numbers)), np.int64)
        starts[numbers], lengths[numbers] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
        texts = np.r_[0, np.cumsum(batch["sizes"][0].values.to_numpy())]
        for a in range(0, len(docs), 512):  # a few texts at a time bound the memory
            b = min(a + 512, len(docs))
            at = places[texts[a] : texts[b]]
            size = lengths[at]
            ends = np.r_[0, np.cumsum(size)]
            taken = ids[np.repeat(starts[at] - ends[:-1], size) + np.arange(ends[-1])]
            offsets = pa.array(ends[texts[a : b + 1] - texts[a]], pa.int32())
            yield pa.record_batch([docs[a:b], pa.ListArray.from_arrays(offsets, pa.array(taken.astype(np.int32)))], names=["doc_id", "ids"])


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Columns doc_id and ids of every row of ``docs`` (doc_id, text; other columns are not read).

    ``ids`` equals the tokenizers library's encoding of the whole text by the file
    ``tokenizer`` without added special tokens; where a special token's name is in the text,
    it gets that token's id. Null and empty texts have no ids. Rows with the same doc_id stay apart.
    With ``decoded`` there is also the text that ``decode`` gives for the ids, made where these
    are put together, so that they go through one Python worker and not from one to another.
    """
    spark, name = docs.sparkSession, f"word_blocks_{uuid.uuid4().hex}"
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, "block long, docs array<long>, sizes array<int>, places binary, words array<string>")
    # In buckets, the blocks stay where they are when their words' ids come back.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", new_work_dir(spark, "word-table")).saveAsTable(name)
    blocks = spark.table(name)
    word = blocks.select("block", F.posexplode("words").alias("place", "word")).select((F.shiftleft("block", 32) + F.col("place")).alias("at"), "word")
    coded = word.repartition("word").sortWithinPartitions("word").mapInArrow(lambda rows: _encode_words(rows, tokenizer), "block long, places binary, sizes binary, ids binary")
    found = coded.groupBy("block").agg(F.collect_list(F.struct("places", "sizes", "ids")).alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    joined = blocks.drop("words").join(found, "block", "left").withColumn("found", F.coalesce("found", none))
    if decoded:
        texts = joined.mapInArrow(lambda rows: _join_pieces(_put_together(rows, tokenizer), tokenizer), _DECODED)
    else:
        texts = joined.mapInArrow(lambda rows: _put_together(rows, tokenizer), "doc_id long, ids array<int>")
    spark.sql(f"DROP TABLE {name}")  # only its name; the files stay for the result
    return texts


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters for themselves, the others in order from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


@functools.lru_cache(maxsize=1)
def _pieces(path: str) -> pa.Array:
    """Bytes of every id of a tokenizer file, in the order of the ids; null where an id is free."""
    values, tokens = _byte_values(), Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    by_id = {i: bytes(values[c] for c in token) if all(c in values for c in token) else token.encode() for token, i in tokens.items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def _join_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        pieces, ids = _pieces(path), batch["ids"]
        known = np.nan_to_num(ids.flatten().to_numpy(zero_copy_only=False), nan=-1).astype(np.int64)
        known = pa.array(known, pa.int64(), mask=(known < 0) | (known >= len(pieces)))
        found = pieces.take(known)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, found.offset * 8)
        data, sizes = found.buffers()[2], ids.value_lengths().fill_null(0).to_numpy()
        cuts = ends[np.r_[0, np.cumsum(sizes)]].tolist()
        texts = [bytes(data[a:b]).decode(errors="replace") if data else "" for a, b in itertools.pairwise(cuts)]
        yield pa.record_batch([batch["doc_id"], ids, pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))],
                              names=["doc_id", "ids", "text"])


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """Columns doc_id, ids and text of every row of ``coded`` (doc_id, ids array<int>).

    The text is what the tokenizers library decodes with special tokens kept: bytes that
    are no whole character become U+FFFD, and ids that the file doesn't have stand for
    nothing. Null ids give a null text.
    """
    coded = coded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return coded.mapInArrow(lambda rows: _join_pieces(rows, tokenizer), _DECODED)
