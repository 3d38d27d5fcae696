"""Prepare a corpus for training: from raw documents to packed sequences.

``run`` applies the stages in order to the ``documents`` table of a folder. Each stage
takes the documents that the one before kept, and its result is written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import decontaminate, quality, queries, retrieval_packing, simhash, suffix_matches
from eventmart.llm.tables import save
from eventmart.session import new_work_dir
from eventmart.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learnt from all of the folder's labels, does not reject."""
    rejected = quality.rank(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.keep_one(docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; ``n_chars`` follows the text."""
    cut = suffix_matches.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, beside similar documents."""
    return retrieval_packing.pack(docs, queries.ranks(), window=1024)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the whole ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), folder, name.replace(" ", "-"))
    return docs
