"""Remove passages that several documents share, by hashes of runs of sentences.

From every sentence on, the shortest run of at least three sentences and 15 words is hashed; long
sentences make a run as soon as it has 30 words. So is the shortest such run that ends with each
sentence, so that a repeated passage is covered up to its last sentence. Where a run occurs again,
in another document or further on, all its sentences go there. A sentence ends with ``.``, ``!`` or ``?``, or with its line.
White space and case do not count. Null and empty texts have no runs and stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.repeats import cut_out, later_copies, text_groups
from eventmart.llm.words import span_hashes

_SENTENCES, _WORDS, _LONG = 3, 15, 30


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """Runs of sentences that repeat an earlier run: columns doc_id, first, last, kept_doc_id."""
    runs = docs.select("doc_id", "text").mapInArrow(_runs, "key long, doc_id long, first int, last int")
    return later_copies(runs).select("doc_id", "first", "last", F.col("kept.doc_id").alias("kept_doc_id"))


def drop_repeated_sentences(docs: DataFrame) -> DataFrame:
    """``docs`` without the sentences of repeated runs; a text with nothing else left goes."""
    return cut_out(docs, repeated_sentences(docs))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, hashes, starts, ends, cuts in text_groups(batches):
        if not len(hashes):
            continue
        text = np.frombuffer(data + b"\n", np.uint8)
        closing = np.isin(text[ends - 1], list(b".!?")) | (text[ends] == 10) | (text[np.r_[starts[1:], len(text)] - 1] == 10)
        # The first word of each sentence, and the end of the last.
        first = np.r_[0, np.flatnonzero(closing) + 1]
        number = np.arange(len(first) - 1)
        after = np.minimum(np.maximum(number + _SENTENCES, np.searchsorted(first, first[:-1] + _WORDS)), np.searchsorted(first, first[:-1] + _LONG))
        # The same backwards: the last sentence from which on there are enough words up to each end.
        back = lambda words: np.searchsorted(first, first[1:] - words, "right") - 1
        before = np.maximum(np.minimum(number + 1 - _SENTENCES, back(_WORDS)), back(_LONG))
        runs = np.r_[np.stack([number, after], 1), np.stack([before, number + 1], 1)]
        runs = np.unique(runs[(runs[:, 0] >= 0) & (runs[:, 1] < len(first))], axis=0)
        begin, end = first[runs[:, 0]], first[runs[:, 1]]
        doc = np.searchsorted(cuts, begin, "right") - 1
        whole = end <= cuts[doc + 1]
        begin, end, doc = begin[whole], end[whole], doc[whole]
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(hashes, begin, end).view(np.int64)), pa.array(docs[doc], pa.int64()),
             pa.array((begin - cuts[doc]).astype(np.int32)), pa.array((end - cuts[doc]).astype(np.int32))], ["key", "doc_id", "first", "last"])
