"""Streams split into several batches and restarted give the one-shot results."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from eventmart.operators.history import dim_users
from eventmart.plans.inputs import Inputs
from eventmart.sources.sinks import once_each
from eventmart.sources.streams import message_stream
from eventmart.streaming import ingest
from eventmart.streaming.jobs import maintain_history, mark_repeats
from eventmart.streaming.rebuild import KeyedRebuild
from tests.helpers import rows_of

ARRIVED = datetime.datetime(2024, 3, 1)


def _split_feed(spark, data_dir, parts):
    """Copy the feed into ``parts`` files split by arrival, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    m = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    bounds = m.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + bounds + [float("inf")]
    for i in range(parts):
        chunk = m.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1]))
        chunk.coalesce(1).write.parquet(f"{folder}/stage/part{i}")
    return folder


def _publish(spark, folder, i):
    src = f"{folder}/stage/part{i}"
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/feed", exist_ok=True)
    os.link(f"{src}/{name}", f"{folder}/feed/part{i}.parquet")


def test_history_stream_with_restart_equals_one_shot(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    folder = _split_feed(spark, data_dir, 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _publish(spark, folder, 0)
    _publish(spark, folder, 1)
    maintain_history(spark, message_stream(spark, f"{folder}/feed", max_files_per_trigger=1), root)
    _publish(spark, folder, 2)
    got = maintain_history(spark, message_stream(spark, f"{folder}/feed", max_files_per_trigger=1), root)
    again = maintain_history(spark, message_stream(spark, f"{folder}/feed", max_files_per_trigger=1), root)
    want = dim_users(Inputs(spark, data_dir).listens)
    assert rows_of(got) == rows_of(want, got.columns)
    assert rows_of(again) == rows_of(got)


def test_replayed_batch_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    listens = Inputs(spark, data_dir).listens.where(F.col("userId").isNotNull())
    cols = ["userId", "timestamp", "ts", "kafka_partition", "kafka_offset", "level", "firstName", "lastName",
            "gender", "registration_time"]
    first = listens.where(F.col("kafka_offset") % 2 == 0).select(*cols)
    second = listens.where(F.col("kafka_offset") % 2 == 1).select(*cols)
    h = KeyedRebuild(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["userId"], dim_users)
    h.apply(first, 0)
    h.apply(second, 1)
    current = h.current()  # a reader that goes on while a batch is replayed
    once, files = rows_of(current), sorted(current.inputFiles())
    h.apply(second, 1)
    assert sorted(h.current().inputFiles()) == files and rows_of(current) == once
    h.apply(first.limit(0), 2)
    assert rows_of(h.current()) == once
    assert once == rows_of(dim_users(listens), h.current().columns)


def test_ingest_rerun_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{data_dir}/topic_messages.parquet"
    first = {r.topic: (r.raw_rows, r.bronze_rows) for r in ingest.multi_topic_ingest(spark, message_stream(spark, feed), root).collect()}
    second = {r.topic: (r.raw_rows, r.bronze_rows) for r in ingest.multi_topic_ingest(spark, message_stream(spark, feed), root).collect()}
    inp = Inputs(spark, data_dir)
    assert first == second
    assert first["listen_events"][0] == inp.raw("listen_events").count() == first["listen_events"][1]


def test_message_dedup_across_batches_equals_one_shot(spark, data_root):
    from eventmart.streaming.jobs import STREAM_MESSAGE_DEDUP_SQL
    from tests.helpers import duck_rows

    data_dir = f"{data_root}/sf0.01"
    m = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    bounds = m.select(F.unix_seconds("timestamp").alias("s")).approxQuantile("s", [0.3, 0.6], 0.0)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edges = [float("-inf")] + bounds + [float("inf")]
    for i in range(3):
        part = m.where((F.unix_seconds("timestamp") > edges[i]) & (F.unix_seconds("timestamp") <= edges[i + 1]))
        mark_repeats(part, spark.read.parquet(folder) if i else None).write.mode("append").parquet(folder)
    got = spark.read.parquet(folder).where("kept").drop("kept")
    assert rows_of(got) == duck_rows(data_dir, STREAM_MESSAGE_DEDUP_SQL, got.columns)


def test_copies_are_dropped_without_shuffling_the_rest(spark):
    rows = spark.createDataFrame([(k, i, f"text {k}") for i, k in enumerate([None, None, *range(50), 7, 7, 9])], "k long, i long, value string")
    assert sorted(r.value for r in once_each(rows, ["k"]).collect()) == sorted(f"text {k}" for k in [None, *range(50)])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.write.parquet(f"{folder}/rows")
    plan = once_each(spark.read.parquet(f"{folder}/rows"), ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the copies
    first = mark_repeats(spark.createDataFrame([("t", 0, i, ARRIVED, b"same") for i in range(3)], "topic string, partition int, offset long, timestamp timestamp, value binary"), None)
    assert sorted((r.offset, r.kept) for r in first.collect()) == [(0, True), (1, False), (2, False)]


def test_a_batch_reads_its_source_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id % 10 as userId", "id as n").coalesce(1).mapInArrow(counted, "userId long, n long")
    totals = KeyedRebuild(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["userId"], lambda log: log.groupBy("userId").agg(F.sum("n").alias("n")))
    totals.apply(rows, 0)
    assert reads.value <= 200  # to see whether there are any, and to write them
    assert totals.current().agg(F.sum("n")).first()[0] == 4950
