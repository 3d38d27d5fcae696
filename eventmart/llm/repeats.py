"""Find which stretches of text repeat an earlier one, and cut them out.

Stretches are given by their first word and the word after their last, counted from 0 in
the document's words. Of equal ones, that of the smallest doc_id, and there the first, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.llm.tables import save
from eventmart.llm.words import hash_words
from eventmart.session import new_work_dir

_TEXT_HELD = 2_000_000


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in groups of about ``_TEXT_HELD`` bytes.

    Gives the doc_ids, the joined text, hash, start and end byte of its words, and where
    each document's words begin (with one more for the end).
    """
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        docs = batch["doc_id"].to_numpy(zero_copy_only=False)
        held = np.cumsum([len(t) for t in texts]) // _TEXT_HELD
        starts = np.flatnonzero(np.diff(held, prepend=-1))
        for at, stop in zip(starts, [*starts[1:], len(texts)], strict=True):
            data = b"\n".join(texts[at:stop])
            hashes, begins, ends = hash_words(data)
            yield docs[at:stop], data, hashes, begins, ends, np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts[at:stop])]))


def later_copies(stretches: DataFrame) -> DataFrame:
    """Rows of ``stretches`` (key, doc_id, first, last) whose key an earlier row has, with that row's place.

    The key's first row is found by an aggregate that each task begins on its own rows. It
    is stored before it is joined back: the join then has its own shuffle, of which Spark
    splits the part that holds a passage shared by very many documents.
    """
    place = F.struct("doc_id", "first")
    repeated = stretches.groupBy("key").agg(F.min(place).alias("kept"), F.count("*").alias("times")).where("times > 1")
    repeated = save(repeated.drop("times"), new_work_dir(stretches.sparkSession, "repeated"), "keys")
    return stretches.join(repeated, "key").where(place > F.col("kept"))


def cut_out(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` without the words of ``spans`` (doc_id, first, last); a text with nothing else left goes."""
    own = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_spans"))
    # Called nondeterministic, the function isn't repeated for the filter below: each text is cut once, by one Python worker.
    without = _without.asNondeterministic()
    cut = docs.join(own, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without("text", "_spans")))
    return cut.where("_spans is null or text <> ''").select(docs.columns)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else without_words(t, [(x["first"], x["last"]) for x in s]) for t, s in zip(texts, spans, strict=True)])


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without some stretches of words (sorted by their first) and the white space after them."""
    data = text.encode()
    starts = np.append(hash_words(data)[1], len(data))
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at : max(at, starts[first])])
        at = max(at, int(starts[last]))
    return b"".join([*kept, data[at:]]).decode().strip()
