"""The corpus operators applied to the whole tables of a data folder.

Each function takes the session and the folder, and returns the operator's results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bin_packing, decontaminate, fill_middle, language, metric_tree, ngram_model, quality, retrieval_packing, sentence_spans, simhash, suffix_matches, whitening, word_table
from eventmart.sources.tables import read_table


def ranks() -> str:
    """Rank file of the byte-level vocabulary with 50,257 ids."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _remainder(n: int) -> Column:
    """A fixed split of the documents into ``n`` parts by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one seventh of them is held out of the counts."""
    docs = read_table(spark, data_dir, "documents")
    model = ngram_model.train(docs.where(_remainder(7) != 2))
    return ngram_model.score(docs, model).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 1,024, packed by best fit."""
    return bin_packing.pack(read_table(spark, data_dir, "documents"), ranks(), window=1024)


def retrieval_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of similar documents, with a checksum of its ids."""
    pieces = retrieval_packing.pack(read_table(spark, data_dir, "documents"), ranks(), window=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark text that a document holds, with up to 5 % of its characters changed."""
    return decontaminate.find_benchmark_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fifth of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(_remainder(5) != 0))
    return language.predict(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fifth of the labels is held out."""
    scored = quality.rank(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(_remainder(5) != 0))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner product with every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", metric_tree.whole_numbers(F.col("embedding")).alias("vector"))
    return metric_tree.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_sentence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sentences that repeat those of an earlier document."""
    return sentence_spans.repeated_sentences(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat those of an earlier document, whatever sentences they cut through."""
    return suffix_matches.repeated_passages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main components of all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", metric_tree.whole_numbers(F.col("embedding")).alias("vector"))
    return whitening.whiten(vectors, k=4)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = word_table.encode(read_table(spark, data_dir, "documents"), tokenizer, decoded=True)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def fill_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document with its middle moved to the end, with checksums of it and of the text restored from it."""
    texts = fill_middle.reorder(read_table(spark, data_dir, "documents"), plain=10, suffix_first=20)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
