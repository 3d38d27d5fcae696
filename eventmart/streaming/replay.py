"""Corrected messages sent back to their topics, each once.

A message that is sent carries the position of the faulty one as its key. The feed is thus
its own log: what it holds already is not sent again, even if a run ended between sending
and clearing the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.ingest import malformed_quarantine
from eventmart.operators.ordered import running_aggregate
from eventmart.operators.replay import POSITION, corrected_messages
from eventmart.schemas import MESSAGE_SCHEMA
from eventmart.session import checkpoint_root
from eventmart.sources.sinks import append_table, read_if_exists
from eventmart.sources.versioned import VersionedTable

_KEY = r"^replay of (\d+):(\d+)$"


def quarantine_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored quarantine, split by topic."""
    return VersionedTable(spark, f"{root}/quarantine", "topic", "string")


def sent_messages(feed: DataFrame) -> DataFrame:
    """The messages of a feed that were sent by ``send_corrected``, under the position of the faulty one."""
    key = F.col("key").cast("string")
    position = [F.regexp_extract(key, _KEY, i).cast(t).alias(name) for i, name, t in ((1, "partition", "int"), (2, "offset", "long"))]
    return feed.where(F.col("key").isNotNull() & key.rlike(_KEY)).select("topic", *position, "value")


def append_messages(messages: DataFrame, feed: DataFrame, path: str) -> None:
    """Append messages (topic, partition, order, key, value) to a feed kept as files, at the
    offsets after the last ones of ``feed``. ``order`` is a whole number that orders a
    partition's messages."""
    last = feed.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    bucket = F.floor(F.col("order") / F.lit(1 << 20))
    numbered = running_aggregate(messages, ["topic", "partition"], "order", F.lit(1), "number", bucket, how="sum")
    rows = numbered.join(last, ["topic", "partition"], "left").withColumns({
        "offset": F.coalesce("last", F.lit(-1)) + F.col("number"), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    append_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA]), path)


def send_corrected(spark: SparkSession, messages: DataFrame, outbox: str, quarantine: VersionedTable) -> None:
    """Correct what can be corrected in the quarantine, send it, and keep the rest there.

    ``messages`` is the feed so far; ``outbox`` is the folder where the feed takes new files.
    The first run fills the quarantine from the feed.
    """
    if quarantine.read() is None:
        quarantine.replace(malformed_quarantine(messages))
    held, earlier = quarantine.read(), read_if_exists(spark, outbox)
    if held is None:
        return
    feed = messages if earlier is None else messages.unionByName(earlier)
    corrected = corrected_messages(held).join(sent_messages(feed).select(*POSITION), POSITION, "left_anti")
    key = F.format_string("replay of %d:%d", "partition", "offset").cast("binary")
    new = corrected.select("topic", "partition", F.col("offset").alias("order"), key.alias("key"), F.col("value").cast("binary").alias("value"))
    checkpoint_root(spark)
    new = new.checkpoint()  # read several times
    if new.isEmpty():
        return
    append_messages(new, feed, outbox)
    sent = sent_messages(spark.read.parquet(outbox)).select(*POSITION)
    topics = [r[0] for r in sent.join(held, POSITION, "left_semi").select("topic").distinct().collect()]
    quarantine.replace(held.where(F.col("topic").isin(topics)).join(sent, POSITION, "left_anti"), topics)
