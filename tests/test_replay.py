"""Quarantined messages are corrected field by field and sent once."""

import datetime as dt
import json
import tempfile

from eventmart.operators.ingest import malformed_quarantine
from eventmart.operators.replay import corrected_messages
from eventmart.sources.streams import message_stream
from eventmart.streaming import ingest
from eventmart.streaming.replay import quarantine_table, send_corrected, sent_messages

MSG_DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
T0 = dt.datetime(2024, 3, 1)
MS = 1709287200000  # 2024-03-01T10:00:00Z

# Payloads made up for the test: what producers send, and ts and duration after correction.
LISTENS = [
    ('{"ts": "2024-03-01T10:00:00Z", "userId": "1", "new": {"a": [1, null]}, "state": null, "song": "q\\"\\u00e9"}', (MS, None)),
    ('{"ts": "2024-03-01T12:00:00.98765+02:00", "userId": 7, "duration": 167.417}', (MS + 987, 167417)),
    ('{"ts": 5, "duration": 0.0019}', (5, 1)),
    ('{"ts": 5, "duration": -1.9999}', (5, -1999)),
    ('{"ts": null, "duration": 5.0}', (None, 5000)),
    ('{"ts": "2024-03-01T10:00:00", "duration": 5}', None),  # no zone
    ('{"ts": "2024-02-30T10:00:00Z"}', None),
    ('{"ts": "2024-03-01T10:00:00Z", "duration": "5"}', None),
    ('{"ts": "2024-03-01T10:00:00Z", "userId": {"id": 1}}', None),
    ('{"ts": 5', None),
    ('{"ts": 5, "userId": "1"}', None),  # no fault
]


def _messages(spark):
    rows = [(None, p.encode(), "listen_events", 0, i, T0, 0) for i, (p, _) in enumerate(LISTENS)]
    rows += [(None, b'{"ts": "2024-03-01T10:00:00Z", "duration": 1.5}', "auth_events", 2, 7, T0, 0), (None, None, "auth_events", 2, 8, T0, 0)]
    return spark.createDataFrame(rows, MSG_DDL)


def test_corrections(spark):
    got = {(r.topic, r.offset): r for r in corrected_messages(malformed_quarantine(_messages(spark))).collect()}
    assert {i: (r.ts, r.duration) for (topic, i), r in got.items() if topic == "listen_events"} == {i: w for i, (_, w) in enumerate(LISTENS) if w}
    assert (got["auth_events", 7].ts, got["auth_events", 7].duration) == (MS, None)
    for (topic, i), row in got.items():
        sent = json.loads(LISTENS[i][0] if topic == "listen_events" else '{"duration": 1.5}')
        sent["ts"] = row.ts
        if "duration" in sent and topic == "listen_events":
            sent["duration"] = row.duration
        assert json.loads(row.value) == sent


def test_messages_are_sent_once_and_ingested(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages, quarantine = _messages(spark), quarantine_table(spark, folder)
    messages.write.parquet(f"{folder}/first")
    ingest.multi_topic_ingest(spark, message_stream(spark, f"{folder}/first"), folder)
    send_corrected(spark, messages, f"{folder}/feed", quarantine)
    kept = {(r.topic, r.offset) for r in quarantine.read().collect()}
    assert kept == {("listen_events", i) for i in (5, 6, 7, 8, 9)} | {("auth_events", 8)}
    send_corrected(spark, messages, f"{folder}/feed", quarantine)
    quarantine.replace(malformed_quarantine(messages))  # as if the first run had ended before clearing the quarantine
    send_corrected(spark, messages, f"{folder}/feed", quarantine)
    feed = spark.read.parquet(f"{folder}/feed")
    assert sent_messages(feed).count() == 6
    assert sorted((r.topic, r.partition, r.offset) for r in feed.collect()) == [("auth_events", 2, 9)] + [("listen_events", 0, 11 + i) for i in range(5)]
    ingest.multi_topic_ingest(spark, message_stream(spark, f"{folder}/feed"), folder, source="replayed_")
    bronze = spark.read.parquet(f"{folder}/bronze/listen_events").where("kafka_offset >= 11").orderBy("kafka_offset").collect()
    assert [(r.ts, r.duration) for r in bronze] == [w for _, w in LISTENS if w]
