"""Streaming jobs over the message feed.

Each job reads the feed as a stream, runs to the end of the available input
with a checkpoint (so a later run resumes where it stopped), and returns the
resulting table read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions import epoch_ms_to_timestamp
from eventmart.operators.dimensions import LOCATION_COLUMNS, location_candidates
from eventmart.operators.dimensions import dim_location as build_dim_location
from eventmart.operators.events import parse_all_topics
from eventmart.operators.history import dim_users as build_dim_users
from eventmart.operators.ingest import bronze_enrich, malformed_quarantine, raw_envelope, topic_messages
from eventmart.operators.ordered import hour_bucket, previous_values, running_aggregate
from eventmart.schemas import AUTH, LISTEN, MESSAGE_SCHEMA, PAGE_VIEW, TOPICS
from eventmart.session import new_work_dir
from eventmart.sources.sinks import once_each, overwrite_table, read_if_exists, stored
from eventmart.sources.streams import message_stream
from eventmart.sources.tables import read_table, table_path
from eventmart.streaming import ingest
from eventmart.streaming.rebuild import KeyedRebuild
from eventmart.streaming.runner import await_all, incremental_run
from eventmart.streaming.stateful import run_update_aggregate

OBSERVATION_COLUMNS = ["userId", "timestamp", "ts", "kafka_partition", "kafka_offset", "level",
                       "firstName", "lastName", "gender", "registration_time"]
SESSION_GAP_SECONDS = 30 * 60


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_stream(spark, table_path(data_dir, "topic_messages"))


def bronze_listen_stream(feed: DataFrame) -> DataFrame:
    """Listen messages of a feed stream parsed and enriched as bronze rows."""
    one = topic_messages(feed, LISTEN).select("topic", "partition", "offset", "timestamp", "value")
    return bronze_enrich(raw_envelope(one, LISTEN))


def _bronze_listen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_listen_stream(_feed(spark, data_dir))


def _play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with a user and a time, one per message position."""
    listens = _bronze_listen_stream(spark, data_dir)
    return listens.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()).dropDuplicates(
        ["kafka_partition", "kafka_offset"]
    )


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of all topics with a user id and ts, one per (topic, partition, offset)."""
    events = parse_all_topics(_feed(spark, data_dir)).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return events.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).withColumn("t", epoch_ms_to_timestamp("ts"))


def multi_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed to raw and bronze for all four topics; rows per table."""
    root = new_work_dir(spark, "multi_topic_ingest")
    return ingest.multi_topic_ingest(spark, _feed(spark, data_dir), root)


def scd2_rebuilder(spark: SparkSession, root: str) -> KeyedRebuild:
    """The user history kept current from batches of bronze listen rows."""
    return KeyedRebuild(spark, root, ["userId"], build_dim_users)


def maintain_history(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame | None:
    """Fold the listens of a feed stream into the user history under ``root``; resumable."""
    history = scd2_rebuilder(spark, f"{root}/dim_users")
    rows = bronze_listen_stream(feed).where(F.col("userId").isNotNull()).select(*OBSERVATION_COLUMNS)
    q = incremental_run(rows.writeStream.foreachBatch(history.apply), f"{root}/_checkpoint", "stream_scd2")
    await_all([q])
    return history.current()


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user history maintained from the listen stream, one rebuild per micro-batch."""
    return maintain_history(spark, _feed(spark, data_dir), new_work_dir(spark, "stream_scd2"))


def dim_users_incremental(spark: SparkSession, data_dir: str, batch_days: int = 7) -> DataFrame:
    """The user history applied batch by batch, the listens split by arrival into
    windows of ``batch_days`` days; equals the one-shot build over the same rows."""
    from eventmart.plans.inputs import Inputs

    root = new_work_dir(spark, "dim_users_incremental")
    history = scd2_rebuilder(spark, f"{root}/dim_users")
    listens = Inputs(spark, data_dir).listens.where(F.col("userId").isNotNull())
    period = F.floor(F.unix_date(F.to_date("kafka_timestamp")) / F.lit(batch_days))
    tagged = listens.withColumn("_batch", period)
    bounds = tagged.agg(F.min("_batch"), F.max("_batch")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], build_dim_users(listens).schema)
    # Split by arrival, so that each batch reads its own rows only.
    overwrite_table(tagged.select(*OBSERVATION_COLUMNS, "_batch"), f"{root}/arrived", ["_batch"])
    arrived = spark.read.parquet(f"{root}/arrived")
    for i, b in enumerate(range(int(bounds[0]), int(bounds[1]) + 1)):
        history.apply(arrived.where(F.col("_batch") == b).select(*OBSERVATION_COLUMNS), i)
    return history.current()


def stream_location_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place emitted the first time its five location columns appear."""
    root = new_work_dir(spark, "stream_location_dedup")
    places = _bronze_listen_stream(spark, data_dir).where(F.col("city").isNotNull() & F.col("state").isNotNull())
    distinct = places.select(*LOCATION_COLUMNS).dropDuplicates(LOCATION_COLUMNS).withColumnRenamed("state", "stateCode")
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", f"{root}/places")
    await_all([incremental_run(writer, f"{root}/_checkpoint", "stream_location_dedup")])
    return spark.read.parquet(f"{root}/places")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place dimension, to which the listen stream appends each new place once."""
    root = new_work_dir(spark, "dim_location")
    places = build_dim_location(location_candidates(_bronze_listen_stream(spark, data_dir)), read_table(spark, data_dir, "state_codes"))
    writer = places.writeStream.format("parquet").outputMode("append").option("path", f"{root}/dim_location")
    await_all([incremental_run(writer, f"{root}/_checkpoint", "dim_location")])
    return spark.read.schema(places.schema).parquet(f"{root}/dim_location")


def wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view over the pipeline's tables, with the default calendar, stored in the catalogue."""
    from eventmart.streaming.pipeline import publish_wide_view, run_facts

    root = new_work_dir(spark, "wide_fact")
    run_facts(spark, data_dir, root, covering=False)
    return publish_wide_view(spark, root)


def fact_stream_repair(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """The fact table written period by period while its dimensions grew, then repaired."""
    from eventmart.operators.star import FACT_COLUMNS
    from eventmart.streaming import pipeline

    root = new_work_dir(spark, "fact_stream_repair")
    ingest.multi_topic_ingest(spark, _feed(spark, data_dir), root)
    pipeline.facts_by_arrival(spark, data_dir, root, days, covering=False)
    pipeline.repair_facts(spark, root)
    return pipeline.fact_table(spark, root).read().select(*FACT_COLUMNS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages corrected and sent to their topics again, and from there ingested."""
    from eventmart.streaming.replay import quarantine_table, send_corrected, sent_messages

    root = new_work_dir(spark, "quarantine_replay")
    ingest.multi_topic_ingest(spark, _feed(spark, data_dir), root)
    send_corrected(spark, read_table(spark, data_dir, "topic_messages"), f"{root}/feed", quarantine_table(spark, root))
    feed = read_if_exists(spark, f"{root}/feed")
    if feed is None:
        feed = spark.createDataFrame([], MESSAGE_SCHEMA)
    else:
        ingest.multi_topic_ingest(spark, message_stream(spark, f"{root}/feed"), root, source="replayed_")
    sent, field = sent_messages(feed).withColumn("value", F.col("value").cast("string")), lambda name: F.get_json_object("value", f"$.{name}").cast("long")
    return sent.select("topic", "partition", "offset", field("ts").alias("ts"), F.when(F.col("topic") == LISTEN, field("duration")).alias("duration"), "value")


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline run to its fact table, and the daily summary of it."""
    from eventmart.streaming import pipeline, summary

    root = new_work_dir(spark, "gold_daily_summary")
    pipeline.run_facts(spark, data_dir, root, covering=False)
    summary.refresh_daily_summary(spark, root)
    return summary.summary_table(spark, root).read().select(*summary.COLUMNS)


def user_erasure(spark: SparkSession, data_dir: str, user: str = "1") -> DataFrame:
    """The stored tables of the pipeline without one user's data; rows before, erased and left."""
    from eventmart.plans.inputs import Inputs
    from eventmart.sources.erasure import BUCKET, erase_user, in_buckets
    from eventmart.sources.versioned import VersionedTable
    from eventmart.streaming.replay import quarantine_table

    root, inputs = new_work_dir(spark, "user_erasure"), Inputs(spark, data_dir)
    events = {f"{layer}_{topic}": VersionedTable(spark, f"{root}/{layer}/{topic}", BUCKET, "int") for layer in ("raw", "bronze") for topic in TOPICS}
    history, facts = VersionedTable(spark, f"{root}/silver/dim_users", BUCKET, "int"), VersionedTable(spark, f"{root}/gold/fact_stream", "date_part")
    for topic in TOPICS:
        events[f"raw_{topic}"].replace(in_buckets(inputs.raw(topic)))
        events[f"bronze_{topic}"].replace(bronze_enrich(events[f"raw_{topic}"].read()))
    history.replace(in_buckets(inputs.dim_users))
    facts.replace(inputs.fact_stream)
    quarantine = quarantine_table(spark, root)
    quarantine.replace(malformed_quarantine(inputs.messages))
    counts = erase_user(spark, user, events, history, facts, quarantine, f"{root}/erased_users")
    return spark.createDataFrame([(name, *found.values()) for name, found in counts.items()], "table_name string, rows_before long, rows_erased long, rows_left long")


def windowed_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per one-hour event-time window."""
    root = new_work_dir(spark, "windowed_play_counts")
    per_user = _play_stream(spark, data_dir).groupBy(F.window("timestamp", "1 hour").alias("w"), "userId").agg(
        F.count(F.lit(1)).alias("plays")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "userId", "plays")
    state = run_update_aggregate(per_user, root, "windowed_play_counts", ["window_start", "window_end", "userId"])
    return state.groupBy("window_start", "window_end").agg(
        F.sum("plays").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def sliding_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users in one-hour windows sliding every fifteen minutes, over all topics."""
    root = new_work_dir(spark, "sliding_active_users")
    per_user = _event_stream(spark, data_dir).groupBy(
        F.window("t", "1 hour", "15 minutes").alias("w"), "userId"
    ).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "userId", "events"
    )
    state = run_update_aggregate(per_user, root, "sliding_active_users", ["window_start", "window_end", "userId"])
    return state.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("users"))


def running_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running plays, listeners and last play per song and artist."""
    root = new_work_dir(spark, "running_song_counts")
    per_user = _play_stream(spark, data_dir).groupBy("song", "artist", "userId").agg(
        F.count(F.lit(1)).alias("plays"), F.max("timestamp").alias("last_play")
    )
    state = run_update_aggregate(per_user, root, "running_song_counts", ["song", "artist", "userId"])
    return state.groupBy("song", "artist").agg(
        F.sum("plays").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.max("last_play").alias("last_play")
    )


def live_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running listening time per app session, and whether it ended by logout or idling."""
    root = new_work_dir(spark, "live_session_totals")
    events = parse_all_topics(_feed(spark, data_dir)).where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    ).dropDuplicates(["topic", "userId", "sessionId", "itemInSession"])
    per_session = events.groupBy("userId", "sessionId").agg(
        F.count_if(F.col("topic") == LISTEN).alias("plays"),
        F.sum(F.when(F.col("topic") == LISTEN, F.col("duration"))).alias("listened_ms"),
        F.bool_or((F.col("topic") == AUTH) & F.col("success") & (F.col("auth") == "Logged Out")).alias("_logout"),
    )
    state = run_update_aggregate(per_session, root, "live_session_totals", ["userId", "sessionId"])
    return state.select(
        "userId", "sessionId", F.col("plays").cast("long"), F.coalesce("listened_ms", F.lit(0)).cast("long").alias("listened_ms"),
        F.when(F.coalesce("_logout", F.lit(False)), "logout").otherwise("idle").alias("ended_by"),
    )


def request_outcomes(views: DataFrame, listens: DataFrame) -> DataFrame:
    """Requests for a next song and the plays that follow them, brought together by their place in the session.

    Both sides go into one state per place. It keeps only the least times, so repeated messages change
    nothing and either side may come first, in any batch.
    """
    def side(rows: DataFrame, requested: bool, place: str) -> DataFrame:
        own, other = F.col("ts"), F.lit(None).cast("long")
        return rows.dropna(subset=["userId", "sessionId", "itemInSession"]).select(
            "userId", "sessionId", F.expr(place).alias("itemInSession"), F.lit(requested).alias("requested"), F.lit(not requested).alias("played"),
            (own if requested else other).alias("requested_ts"), (other if requested else own).alias("played_ts"))

    both = side(views.where("page = 'NextSong'"), True, "itemInSession").union(side(listens, False, "itemInSession - 1"))
    return both.groupBy("userId", "sessionId", "itemInSession").agg(
        F.max("requested").alias("requested"), F.max("played").alias("played"), F.min("requested_ts").alias("requested_ts"), F.min("played_ts").alias("played_ts"))


def song_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each song request was followed by its play and after how long, and plays without a request."""
    root = new_work_dir(spark, "song_request_outcomes")
    topic = lambda name: parse_all_topics(_feed(spark, data_dir).where(F.col("topic") == name))
    found = run_update_aggregate(request_outcomes(topic(PAGE_VIEW), topic(LISTEN)), root, "song_request_outcomes", ["userId", "sessionId", "itemInSession"])
    outcome = F.when(F.col("requested") & F.col("played"), "played").when(F.col("requested"), "not_played").otherwise("not_requested")
    return found.select("userId", "sessionId", "itemInSession", outcome.alias("outcome"), (F.col("played_ts") - F.col("requested_ts")).alias("wait_ms"))


RETRY_WINDOW_SECONDS = 10 * 60


def mark_repeats(batch: DataFrame, seen: DataFrame | None, window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """The new messages of a batch, each with ``kept``: false for a producer retry.

    A repeated delivery shares (topic, partition, offset) with an earlier row and
    is not returned at all.  A retry has a byte-equal non-empty value in the
    same topic as the message just before it in (timestamp, partition, offset)
    order, less than ``window_seconds`` earlier.  Copies of one payload are
    few, so the window per (topic, value) is small; values are compared by their
    SHA-256, so no payload is shuffled.  ``seen`` holds the messages of earlier
    batches (kept or not); only its rows from the last ``window_seconds`` before
    this batch, and at or above its lowest offset, are compared.
    """
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    position = ["topic", "partition", "offset"]
    once = once_each(batch.select(*cols), position)
    payloads = lambda rows, old: rows.where(F.length("value") > 0).select(*position, "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"), F.lit(old).alias("old"))
    if seen is None:
        compared = payloads(once, False)
    else:
        low = batch.agg(F.min("timestamp"), F.min("offset")).first()
        if low[0] is None:
            return once.withColumn("kept", F.lit(True))
        known = seen.where(F.col("offset") >= F.lit(low[1])).select(*position)
        once = once.join(known, position, "left_anti")
        recent = seen.where(F.col("timestamp") >= F.lit(low[0]) - F.expr(f"INTERVAL {window_seconds} SECONDS"))
        compared = payloads(once, False).unionByName(payloads(recent, True))
    w = Window.partitionBy("topic", "digest").orderBy("timestamp", "partition", "offset")
    prev = F.lag("timestamp").over(w)
    gap = F.unix_micros("timestamp") - F.unix_micros(prev)
    repeats = compared.withColumn("gap", gap).where((F.col("gap") < F.lit(window_seconds * 1_000_000)) & ~F.col("old"))
    retries = stored(repeats.select(*position, F.lit(True).alias("retry")), "retries")  # few: the planner sees their size
    return once.join(retries, position, "left").select(*cols, F.col("retry").isNull().alias("kept"))


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without repeated deliveries and producer retries, as a checkpointed stream.

    Each micro-batch is compared with itself and with the last ten minutes of
    arrivals from earlier batches, so the comparison is bounded by that window
    on arrival time, and the copy kept is always the first by (timestamp,
    partition, offset).  Every distinct message is logged with its verdict;
    the output is the kept ones.
    """
    root = new_work_dir(spark, "stream_message_dedup")
    path = f"{root}/messages"

    def write(batch: DataFrame, batch_id: int) -> None:
        mark_repeats(batch, read_if_exists(spark, path)).write.mode("append").parquet(path)

    q = incremental_run(_feed(spark, data_dir).writeStream.foreachBatch(write), f"{root}/_checkpoint", "stream_message_dedup")
    await_all([q])
    return spark.read.parquet(path).where("kept").drop("kept")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user split by ``gap_seconds`` of silence: start, end (last event plus
    the gap) and event count.  Events are (userId, t, topic, kafka_partition, kafka_offset)."""
    one = events.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select("userId", "t")
    prev = previous_values(one, ["userId"], "t", ["t"], hour_bucket("t"))
    gap = F.unix_timestamp("t") - F.unix_timestamp("prev_t")
    starts = prev.withColumn("_new", (~F.col("has_prev") | (gap >= gap_seconds)).cast("int"))
    numbered = running_aggregate(starts, ["userId"], "t", F.col("_new"), "_session", hour_bucket("t"), how="sum")
    return numbered.groupBy("userId", "_session").agg(
        F.min("t").alias("session_start"),
        (F.max("t") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_session")


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions split by 30 minutes of silence, kept current from the stream;
    a late event merges or splits the sessions of its user."""
    root = new_work_dir(spark, "inactivity_sessions")
    sessions = KeyedRebuild(spark, f"{root}/sessions", ["userId"], sessionize)
    events = _event_stream(spark, data_dir).select("userId", "t", "topic", "kafka_partition", "kafka_offset")
    q = incremental_run(events.writeStream.foreachBatch(sessions.apply), f"{root}/_checkpoint", "inactivity_sessions")
    await_all([q])
    return sessions.current()


def end_to_end_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed to wide view through every layer, with the calendar covering all plays."""
    from eventmart.streaming.pipeline import run_pipeline

    return run_pipeline(spark, data_dir, new_work_dir(spark, "end_to_end_star"))


def schema_evolving_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listen table, then the same rows again carrying the payload's appVersion
    field as a new column; files of the first append are not rewritten."""
    from eventmart.plans.inputs import Inputs
    from eventmart.sources.sinks import append_table, schema_evolving_append as evolve

    root = new_work_dir(spark, "schema_evolving_append")
    inp = Inputs(spark, data_dir)
    raw = inp.raw(LISTEN)
    append_table(raw.withColumn("batch", F.lit(1)), f"{root}/raw_listen_events")
    positions = topic_messages(inp.messages, LISTEN).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.from_json(F.col("value").cast("string"), "appVersion string").getField("appVersion").alias("appVersion"),
    ).dropDuplicates(["kafka_partition", "kafka_offset"])
    evolve(raw.join(positions, ["kafka_partition", "kafka_offset"], "left").withColumn("batch", F.lit(2)),
           f"{root}/raw_listen_events")
    table = spark.read.option("mergeSchema", True).parquet(f"{root}/raw_listen_events")
    return table.select("kafka_partition", "kafka_offset", F.col("batch").cast("int"), "appVersion")


# DuckDB reference SQL, over the input tables registered as views under their names.
from eventmart.plans import sql_fragments as _sql

_PLAYS = f"""(SELECT * FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ({_sql.bronze_listens_sql()}))
              WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL)"""
_TIMED = f"""(SELECT *, make_timestamp((ts // 1000) * 1000000) AS t FROM ({_sql.raw_all_sql()})
              WHERE userId IS NOT NULL AND ts IS NOT NULL)"""

MULTI_TOPIC_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, count(*) AS raw_rows, count(*) AS bronze_rows FROM ({_sql.raw_sql(t)})"
    for t in ("listen_events", "page_view_events", "auth_events", "status_change_events")
)

_SPLITS = [(s, l) for s in (False, True) for l in (False, True)]
GOLD_DAILY_SUMMARY_SQL = f"WITH w AS ({_sql.wide_sql(_sql.fact_sql())}) " + " UNION ALL ".join(f"""
SELECT "timestamp"::DATE AS day, {by_state} AS by_state, {by_level} AS by_level, {"state" if by_state else "NULL"} AS state, {"level" if by_level else "NULL"} AS level,
  count(*) AS plays, count(DISTINCT userId) AS listeners, count(DISTINCT songKey) AS songs, count(DISTINCT artistKey) AS artists
FROM w GROUP BY ALL""" for by_state, by_level in _SPLITS)

_ERASED_FROM = {f"{layer}_{t}": (_sql.raw_sql(t), "userId = '1'") for layer in ("raw", "bronze") for t in TOPICS}
_ERASED_FROM |= {
                 "fact_stream": (_sql.fact_sql(), f"userKey IN (SELECT userKey FROM ({_sql.dim_users_sql()}) WHERE userId = '1')")}
USER_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE theirs) AS rows_erased, count(*) FILTER (WHERE theirs IS NOT TRUE) AS rows_left "
    f"FROM (SELECT {theirs} AS theirs FROM ({rows}))" for name, (rows, theirs) in _ERASED_FROM.items())

STREAM_SCD2_SQL = _sql.dim_users_sql()

DIM_USERS_INCREMENTAL_SQL = _sql.dim_users_sql()

STREAM_LOCATION_DEDUP_SQL = f"""
SELECT DISTINCT city, state AS stateCode, zip, latitude, longitude FROM ({_sql.bronze_listens_sql()})
WHERE city IS NOT NULL AND state IS NOT NULL"""

WINDOWED_PLAY_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
  count(*) AS plays, count(DISTINCT userId) AS listeners FROM {_PLAYS} GROUP BY 1, 2"""

SLIDING_ACTIVE_USERS_SQL = f"""
SELECT s AS window_start, s + INTERVAL 60 MINUTE AS window_end, count(DISTINCT userId) AS users FROM (
  SELECT userId, time_bucket(INTERVAL 15 MINUTE, t) - k * INTERVAL 15 MINUTE AS s
  FROM {_TIMED}, range(4) r(k)) GROUP BY s"""

RUNNING_SONG_COUNTS_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners, max("timestamp") AS last_play
FROM {_PLAYS} GROUP BY song, artist"""

SONG_REQUEST_OUTCOMES_SQL = f"""
WITH r AS (SELECT userId, sessionId, itemInSession, min(ts) AS ts FROM ({_sql.raw_sql('page_view_events')})
           WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL GROUP BY ALL),
p AS (SELECT userId, sessionId, itemInSession - 1 AS itemInSession, min(ts) AS ts FROM ({_sql.raw_sql('listen_events')})
      WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL GROUP BY ALL)
SELECT userId, sessionId, itemInSession, p.ts - r.ts AS wait_ms,
  CASE WHEN p.userId IS NULL THEN 'not_played' WHEN r.userId IS NULL THEN 'not_requested' ELSE 'played' END AS outcome
FROM r FULL JOIN p USING (userId, sessionId, itemInSession)"""

LIVE_SESSION_TOTALS_SQL = f"""
SELECT userId, sessionId, count(*) FILTER (WHERE topic = 'listen_events') AS plays,
  coalesce(sum(duration) FILTER (WHERE topic = 'listen_events'), 0)::BIGINT AS listened_ms,
  CASE WHEN coalesce(bool_or(topic = 'auth_events' AND success AND auth = 'Logged Out'), false) THEN 'logout' ELSE 'idle' END AS ended_by
FROM ({_sql.events_sql()}) GROUP BY userId, sessionId"""

INACTIVITY_SESSIONS_SQL = f"""
WITH e AS (SELECT userId, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) >= 1800 THEN 1 ELSE 0 END AS new
           FROM {_TIMED} WINDOW w AS (PARTITION BY userId ORDER BY t)),
g AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT userId, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
FROM g GROUP BY userId, sid"""

END_TO_END_STAR_SQL = _sql.wide_sql(_sql.fact_sql(covering_calendar=True))

SCHEMA_EVOLVING_APPEND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition AS kafka_partition, "offset" AS kafka_offset,
                  CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
           FROM topic_messages WHERE topic = 'listen_events')
SELECT kafka_partition, kafka_offset, 1 AS batch, NULL::VARCHAR AS appVersion FROM r
UNION ALL
SELECT kafka_partition, kafka_offset, 2,
  CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' AND json_type(txt::JSON, '$.appVersion') NOT IN ('NULL', 'OBJECT', 'ARRAY')
       THEN json_extract_string(txt::JSON, '$.appVersion') END FROM r"""

STREAM_MESSAGE_DEDUP_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value FROM topic_messages),
v AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, value ORDER BY timestamp, partition, "offset") AS prev_ts
      FROM m WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, partition, "offset", timestamp, value FROM v
WHERE prev_ts IS NULL OR epoch_us(timestamp) - epoch_us(prev_ts) >= 600000000
UNION ALL
SELECT topic, partition, "offset", timestamp, value FROM m WHERE value IS NULL OR octet_length(value) = 0"""


def ingest_topic(spark: SparkSession, data_dir: str, topic: str, bronze: bool) -> DataFrame:
    """One topic moved from the feed to its raw table by a checkpointed stream (and on to its
    bronze table by a second one when ``bronze``); returns the table read back."""
    root = new_work_dir(spark, f"ingest_{topic}")
    raw_path = f"{root}/raw/{topic}"
    await_all([ingest.raw_query(_feed(spark, data_dir), topic, raw_path, f"{root}/_checkpoints/raw_{topic}")])
    if not bronze:
        return spark.read.parquet(raw_path)
    bronze_path = f"{root}/bronze/{topic}"
    await_all([ingest.bronze_query(spark, raw_path, bronze_path, f"{root}/_checkpoints/bronze_{topic}", topic)])
    return spark.read.parquet(bronze_path)


def raw_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table of the listen topic, appended by a checkpointed stream."""
    return ingest_topic(spark, data_dir, LISTEN, bronze=False)


def raw_page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table of the page view topic, appended by a checkpointed stream."""
    return ingest_topic(spark, data_dir, "page_view_events", bronze=False)


def raw_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table of the auth topic, appended by a checkpointed stream."""
    return ingest_topic(spark, data_dir, AUTH, bronze=False)


def raw_status_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table of the status change topic, appended by a checkpointed stream."""
    return ingest_topic(spark, data_dir, "status_change_events", bronze=False)


def bronze_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table of the listen topic, enriched from the raw table as a stream."""
    return ingest_topic(spark, data_dir, LISTEN, bronze=True)


def bronze_page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table of the page view topic, enriched from the raw table as a stream."""
    return ingest_topic(spark, data_dir, "page_view_events", bronze=True)


def bronze_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table of the auth topic, enriched from the raw table as a stream."""
    return ingest_topic(spark, data_dir, AUTH, bronze=True)


def bronze_status_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table of the status change topic, enriched from the raw table as a stream."""
    return ingest_topic(spark, data_dir, "status_change_events", bronze=True)


def fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as the pipeline writes it: dimensions built first, then the bronze listen
    stream resolved against them and appended by date with a checkpoint."""
    from eventmart.operators.star import FACT_COLUMNS
    from eventmart.streaming.pipeline import run_facts

    facts = run_facts(spark, data_dir, new_work_dir(spark, "fact_stream"), covering=False)
    if facts is None:
        from eventmart.plans.inputs import Inputs

        return Inputs(spark, data_dir).fact_stream.limit(0)
    return facts.select(*FACT_COLUMNS)
