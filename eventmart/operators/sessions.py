"""How long app sessions last, and how many are open at the same time.

Both reports leave out times that lie more than a minute after the message's arrival: they come from
devices whose clock is ahead, and would stretch a session into the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.events import EVENT_KEY, SESSION, parse_all_topics

CLOCK_AHEAD_MS = 60_000
MINUTES = [0, 5, 15, 30, 60, 120, 240, 480]
EVENTS = [1, 2, 5, 10, 20, 50, 100, 200, 500]
_HOUR = 3600


def timed_events(messages: DataFrame) -> DataFrame:
    """Events with a user, session and item, as first received: their key, level and credible ``ts`` (else null)."""
    rows = parse_all_topics(messages).where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    )
    ts = F.when(F.col("ts") <= F.unix_millis("kafka_timestamp") + CLOCK_AHEAD_MS, F.col("ts"))
    first = F.min_by(F.struct("level", ts.alias("ts")), F.struct("kafka_timestamp", "kafka_partition", "kafka_offset"))
    return rows.groupBy(*EVENT_KEY).agg(first.alias("_first")).select(*EVENT_KEY, "_first.*")


def _greatest_below(value: Column, bounds: list[int], unit: int = 1) -> Column:
    """The greatest of ascending ``bounds`` (in ``unit``) not above ``value``; null for null."""
    out = F.when(value.isNotNull(), F.lit(bounds[0]))
    for bound in bounds[1:]:
        out = F.when(value >= bound * unit, F.lit(bound)).otherwise(out)
    return out


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Sessions by level, length in minutes and number of events, over ``timed_events``."""
    sessions = events.groupBy(*SESSION).agg(
        (F.max("ts") - F.min("ts")).alias("ms"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("level").isNotNull(), F.struct("itemInSession", "topic", "level"))).alias("_first"),
    )
    return sessions.groupBy(
        F.col("_first.level").alias("level"),
        _greatest_below(F.col("ms"), MINUTES, 60_000).alias("minutes_from"),
        _greatest_below(F.col("n"), EVENTS).alias("events_from"),
    ).agg(F.count(F.lit(1)).alias("sessions"))


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """The most sessions open in one second of each hour, over ``timed_events``.

    Each hour is swept on its own, over at most 3,600 seconds in which the number changes. It starts from the
    number of sessions carried over from earlier hours. That number comes from sessions counted by the hours
    of their start and end, so long sessions are not repeated one by one.
    """
    second, hour = F.floor(F.col("ts") / 1000), lambda c: F.col(c) - F.pmod(c, F.lit(_HOUR))
    spans = (events.where("ts is not null").groupBy(*SESSION).agg(F.min(second).alias("first"), F.max(second).alias("last"))
             .groupBy("first", "last").agg(F.count(F.lit(1)).alias("n")))
    step = lambda at, change, started: F.struct(at.alias("second"), change.alias("change"), started.alias("started"))
    zero = F.lit(0).cast("long")
    edges = spans.select(hour("first").alias("from"), hour("last").alias("to"), F.explode(F.array(
        step(F.col("first"), F.col("n"), F.col("n")), step(F.col("last") + 1, -F.col("n"), zero))).alias("e"))
    # A session that ends with the hour's last second is not carried into the next, so it need not leave there.
    changes = edges.select(F.when(F.col("e.change") > 0, F.col("from")).otherwise(F.col("to")).alias("hour"), "e.*").where(
        F.col("second") < F.col("hour") + _HOUR)
    carried = (spans.groupBy(hour("first").alias("from"), hour("last").alias("to")).agg(F.sum("n").alias("change"))
               .where("`from` < `to`")
               .select(F.explode(F.sequence(F.col("from") + _HOUR, F.col("to"), F.lit(_HOUR).cast("long"))).alias("hour"), "change")
               .select("hour", F.col("hour").alias("second"), "change", zero.alias("started")))
    seconds = changes.unionByName(carried).groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    open_ = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    best = F.min(F.struct((-F.col("open")).alias("less"), "second"))
    found = seconds.withColumn("open", open_).groupBy("hour").agg(best.alias("best"), F.sum("started").alias("started"))
    return found.select(F.timestamp_seconds("hour").alias("hour"), (-F.col("best.less")).alias("peak"),
                        F.timestamp_seconds("best.second").alias("peak_at"), "started")
