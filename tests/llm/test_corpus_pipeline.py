"""The stages on real tables and on odd rows."""

import os
import tempfile
import zlib

import corpus_pipeline


def test_each_stage_works_on_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        left.append(kept.count())
        docs = kept
    assert left == sorted(left, reverse=True) and left[-1] > 0.5 * left[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_quality_is_learnt_from_all_labels(spark):
    """Texts made up for the test; all bad ones that have a label are among those that a measurement would hold out."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "!!|| win 777 win 777 !!" if i % 3 == 0 else f"the {i} quiet rivers of a land run slowly down", i % 3 > 0) for i in range(600)]
    labels = [(i, int(good)) for i, _, good in rows if good or zlib.crc32(str(i).encode()) % 5 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_poor_quality(spark, spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string"), folder)
    assert {r.doc_id for r in kept.collect()} == {i for i, _, good in rows if good}
