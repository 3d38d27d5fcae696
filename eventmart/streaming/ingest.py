"""Feed to raw to bronze, one incremental query per topic and layer.

Raw queries append each micro-batch through ``once_each`` and ``append_new_rows``, keyed on
the message position, so a message delivered twice, or a batch replayed after a
failure, is written once.  Bronze queries read the raw folders as streams and
append with Spark's exactly-once file sink.  Every table has its own
checkpoint; a rerun with no new messages adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.ingest import bronze_enrich, raw_envelope, topic_messages
from eventmart.schemas import TOPICS
from eventmart.sources.erasure import without_erased
from eventmart.sources.sinks import COMPRESSION, append_new_rows, once_each, read_if_exists
from eventmart.sources.streams import table_stream
from eventmart.streaming.runner import await_all, incremental_run

RAW_KEY = ["kafka_partition", "kafka_offset"]


def raw_query(stream: DataFrame, topic: str, raw_path: str, checkpoint: str, erased_users: str | None = None):
    """Start the query that moves one topic from the feed to its raw table, without the events
    of users on the list ``erased_users``."""
    one = topic_messages(stream, topic).select("topic", "partition", "offset", "timestamp", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = raw_envelope(once_each(batch, ["partition", "offset"]), topic)
        append_new_rows(rows if erased_users is None else without_erased(rows, erased_users), raw_path, RAW_KEY, range_col="kafka_offset")

    return incremental_run(one.writeStream.foreachBatch(write), checkpoint, f"raw_{topic}")


def bronze_query(spark: SparkSession, raw_path: str, bronze_path: str, checkpoint: str, topic: str):
    """Start the query that enriches new raw rows of one topic into its bronze table."""
    enriched = bronze_enrich(table_stream(spark, raw_path))
    writer = enriched.writeStream.format("parquet").options(**COMPRESSION).outputMode("append").option("path", bronze_path)
    return incremental_run(writer, checkpoint, f"bronze_{topic}")


def multi_topic_ingest(spark: SparkSession, stream: DataFrame, root: str, source: str = "") -> DataFrame:
    """Run raw then bronze ingestion for all four topics and report rows per table.

    Feeds kept in several folders go to the same tables; each needs a ``source`` name, under
    which its progress is kept."""
    raw_q = [raw_query(stream, t, f"{root}/raw/{t}", f"{root}/_checkpoints/{source}raw_{t}", f"{root}/erased_users") for t in TOPICS]
    await_all(raw_q)
    bronze_q = []
    for t in TOPICS:
        if read_if_exists(spark, f"{root}/raw/{t}") is not None:
            bronze_q.append(bronze_query(spark, f"{root}/raw/{t}", f"{root}/bronze/{t}", f"{root}/_checkpoints/bronze_{t}", t))
    await_all(bronze_q)
    return ingest_report(spark, root)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows held by each topic's raw and bronze table."""
    rows = []
    for t in TOPICS:
        raw = read_if_exists(spark, f"{root}/raw/{t}")
        bronze = read_if_exists(spark, f"{root}/bronze/{t}")
        raw_n = raw.agg(F.count(F.lit(1))) if raw is not None else None
        bronze_n = bronze.agg(F.count(F.lit(1))) if bronze is not None else None
        rows.append(spark.range(1).select(
            F.lit(t).alias("topic"),
            (raw_n.scalar() if raw_n is not None else F.lit(0)).cast("long").alias("raw_rows"),
            (bronze_n.scalar() if bronze_n is not None else F.lit(0)).cast("long").alias("bronze_rows"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
