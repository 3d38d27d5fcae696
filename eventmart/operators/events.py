"""Cross-topic events: one table of app events from all four topics.

The feed is scanned once and each payload parsed with the union of the topic
schemas; a field that does not belong to the message's topic is nulled, so
every row equals what its own topic's raw table holds.  Field types agree
across topics, so this is the same as four separate parses, for a quarter of
the scans.  Events need a user, a session and an item number; a producer
retry repeats all three, so rows equal in (topic, userId, sessionId,
itemInSession) are one event.  The copies carry the same payload, so any one
is kept; ``dropDuplicates`` lets Catalyst prune every field a job does not
read, from the shuffle and from the JSON parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import epoch_ms_to_timestamp
from eventmart.operators.ingest import parsed_fields
from eventmart.schemas import TOPICS, all_event_fields, event_fields

EVENT_KEY = ["topic", "userId", "sessionId", "itemInSession"]
SESSION = ["userId", "sessionId"]


def parse_all_topics(messages: DataFrame) -> DataFrame:
    """Raw rows of every topic in one frame: topic, kafka_* columns and all event fields."""
    fields = all_event_fields()
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    owners = {n: [t for t in TOPICS if n in {f for f, _ in event_fields(t)}] for n, _ in fields}
    m = messages.where(F.col("topic").isin(*TOPICS))
    parsed = m.select(
        F.col("topic"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        parsed_fields(F.col("value").cast("string"), schema),
    )
    cols = []
    for name, _ in fields:
        v = F.col(name)
        if len(owners[name]) < len(TOPICS):
            v = F.when(F.col("topic").isin(*owners[name]), v)
        cols.append(v.alias(name))
    return parsed.select("topic", "kafka_timestamp", "kafka_partition", "kafka_offset", *cols)


def keyed_events(messages: DataFrame) -> DataFrame:
    """Events with a user, session and item, with all their copies."""
    return parse_all_topics(messages).where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    )


def app_events(messages: DataFrame) -> DataFrame:
    """One row per event with a user, session and item; ``t`` is ts cut to seconds."""
    return keyed_events(messages).dropDuplicates(EVENT_KEY).withColumn("t", epoch_ms_to_timestamp("ts"))
