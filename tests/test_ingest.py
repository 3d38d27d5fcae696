"""Parsing rules and quarantine reasons on payloads made up for the tests."""

import datetime as dt
import tempfile

from eventmart.operators.ingest import malformed_quarantine, raw_table

MSG_DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
T0 = dt.datetime(2024, 3, 1)


def _msgs(spark, payloads, topic="listen_events"):
    rows = [(None, None if p is None else p.encode(), topic, 0, i, T0, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MSG_DDL)


def test_field_rules(spark):
    payloads = ['{"ts": 5, "userId": 4521, "duration": 1.5, "song": "S", "Artist": "x"}',
                '{"ts": "2024-03-01T00:00:00", "userId": "7", "duration": 3}',
                '{"ts": 5, "userId": "7"', "", None]
    raw = raw_table(_msgs(spark, payloads), "listen_events").orderBy("kafka_offset").collect()
    assert (raw[0].ts, raw[0].userId, raw[0].duration, raw[0].song, raw[0].artist) == (5, "4521", None, "S", None)
    assert (raw[1].ts, raw[1].userId, raw[1].duration) == (None, "7", 3)
    assert all(r.ts is None and r.userId is None for r in raw[2:])
    assert len(raw) == 5


def test_copies_count_once(spark):
    m = _msgs(spark, ['{"ts": 1}'])
    assert raw_table(m.unionByName(m), "listen_events").count() == 1


def test_quarantine_reasons(spark):
    payloads = ['{"ts": 5, "userId": "1"}', '{"ts": 1.5}', '{"success": "yes"}', '{"userId": {"a": 1}}',
                '{"ts": 5, "userId": 12, "appVersion": "2"}', '{bad', "[1, 2]", "", None]
    m = _msgs(spark, payloads, "auth_events")
    got = {r.offset: r.reason for r in malformed_quarantine(m).collect()}
    assert got == {1: "type_mismatch", 2: "type_mismatch", 3: "type_mismatch", 5: "not_json", 6: "not_json",
                   7: "empty", 8: "empty"}


def test_quarantine_keeps_invalid_bytes_readable(spark):
    cut = '{"city": "Köln"}'.encode()[:12]  # ends within a letter
    rows = spark.createDataFrame([(None, cut, "auth_events", 0, 1, T0, 0)], MSG_DDL)
    assert [(r.reason, r.payload) for r in malformed_quarantine(rows).collect()] == [("not_json", cut.decode(errors="replace"))]


def test_text_after_the_object_makes_a_payload_malformed(spark):
    payloads = ['{"ts": 5, "userId": "1"} junk', '{"ts": 5}, {"ts": 6}', '{"ts": 5} {"ts": 6}', ' {"ts": 5, "duration": 1.5} \n', '{"ts": 5}',
                '{"ts": 5}] junk', '{"ts": 5}]', '', '{"ts": 5},', ', {"ts": 5}']
    raw = raw_table(_msgs(spark, payloads), "listen_events").orderBy("kafka_offset").collect()
    assert [r.ts for r in raw] == [None, None, None, 5, 5, None, None, None, None, None]
    got = {r.offset: r.reason for r in malformed_quarantine(_msgs(spark, payloads)).collect()}
    assert got == {0: "not_json", 1: "not_json", 2: "not_json", 3: "type_mismatch", 5: "not_json", 6: "not_json",
                   7: "empty", 8: "not_json", 9: "not_json"}


def test_duplicate_report_moves_no_payloads(spark):
    from eventmart.operators.ingest import duplicate_messages

    # Made-up payloads: one delivered twice, one sent again at a new offset, two empty ones.
    at = dt.datetime(2024, 3, 1)
    rows = [("a", 0, 0, at, b"x"), ("a", 0, 0, at, b"x"), ("a", 0, 1, at, b"x"), ("a", 0, 2, at, b""), ("a", 0, 3, at, b""), ("a", 1, 0, at, None)]
    report = duplicate_messages(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary"))
    assert [tuple(r) for r in report.collect()] == [("a", 5, 1, 1)]
    assert "first(value" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_reads_the_feed_once(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    _msgs(spark, ['{"ts": 5}', '{"ts": "x"}']).write.parquet(path)
    plan = malformed_quarantine(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_text_after_an_object_is_found(spark):
    payloads = ['{"ts": 5, "new": {"a": 1}}', '{"song": "}"}', '{"ts": 5} ', '{"ts": 5} x', '{"ts": 5}{"ts": 6}', '{"ts": 5}]', '{"new": {"a": 1}} }']
    assert {r.offset: r.reason for r in malformed_quarantine(_msgs(spark, payloads)).collect()} == dict.fromkeys((3, 4, 5, 6), "not_json")


def test_fields_of_other_topics_may_hold_anything(spark):
    payload = ['{"ts": 5, "duration": "x", "song": {"a": 1}}']
    assert malformed_quarantine(_msgs(spark, payload, "auth_events")).isEmpty()
    assert malformed_quarantine(_msgs(spark, payload)).first().reason == "type_mismatch"
