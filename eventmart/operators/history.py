"""Type-2 history of users and point-in-time lookups against it.

A user's observations (plays with a user id) are ordered by event time.  A new
version starts at the first observation and wherever the tracked attributes
differ from the previous observation; each version is valid over whole UTC
days, from the date it starts to the date the next one starts.  A version
replaced on its own first day has an empty interval and matches no play.

The build is three ordered steps per user (change flags, run membership,
next start), each done with the bucketed helpers in ``ordered`` so that a
user holding a large share of all events is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import surrogate_key, utc_date
from eventmart.operators.ordered import hour_bucket, next_values, previous_values, running_aggregate

OPEN_END = "9999-12-31"
TRACKED = ("level", "firstName", "lastName", "gender")
HISTORY_COLUMNS = [
    "userId", "firstName", "lastName", "gender", "level", "registration_time",
    "row_activation_date", "row_expiration_date", "current_row", "userKey",
]


def user_observations(listens: DataFrame) -> DataFrame:
    """One observation per user and second, from bronze listen rows.

    Null names and gender become 'Unknown'.  Where several plays share a user
    and second, the one with the greatest (ts, partition, offset) wins, so the
    order of observations never depends on chance.  Rows without an event time
    cannot be placed in a history and are left out.  The observations are dealt out
    by user and ``_hour``, the bucket in which the ordered steps work.
    """
    rows = listens.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()).select(
        "userId",
        F.col("timestamp").alias("t"),
        hour_bucket("timestamp").alias("_hour"),
        F.struct(
            F.col("ts"), F.col("kafka_partition"), F.col("kafka_offset")
        ).alias("_rank"),
        F.struct(
            F.col("level"),
            F.coalesce("firstName", F.lit("Unknown")).alias("firstName"),
            F.coalesce("lastName", F.lit("Unknown")).alias("lastName"),
            F.coalesce("gender", F.lit("Unknown")).alias("gender"),
            F.col("registration_time"),
        ).alias("_obs"),
    )
    best = rows.repartition("userId", "_hour").groupBy("userId", "_hour", "t").agg(F.max_by("_obs", "_rank").alias("_obs"))
    return best.select("userId", "t", "_hour", "_obs.*")


def change_flags(obs: DataFrame, key: str = "userId", time: str = "t",
                 tracked: Sequence[str] = TRACKED, bucket: str | None = None) -> DataFrame:
    """Adds ``prev_<col>`` for each tracked column, ``is_first`` and ``changed``: the first
    row, or any tracked value differs from the previous row (null equals null only).
    ``bucket`` names an existing hour-bucket column to order within; by default one is derived."""
    flagged = previous_values(obs, [key], time, list(tracked), bucket or hour_bucket(time))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return (
        flagged.withColumn("is_first", ~F.col("has_prev"))
        .withColumn("changed", F.col("is_first") | ~same)
        .drop("has_prev")
    )


def build_history(obs: DataFrame, key: str = "userId", time: str = "t",
                  tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Full type-2 history from observations (userId, t, _hour, tracked values, registration_time).

    The hour bucket is carried through the ordered steps, so the observations are
    shuffled by (user, hour) once and every later step reuses that partitioning.
    """
    hb = "_hour"
    flagged = change_flags(obs, key, time, tracked, hb).select(key, time, hb, *tracked, "registration_time", "changed")
    # Each observation belongs to the run that began at the latest change at or before it.
    runs = running_aggregate(flagged, [key], time, F.when(F.col("changed"), F.col(time)), "_start", hb, how="max")
    registration = runs.groupBy(key, "_start").agg(F.min("registration_time").alias("_reg"))
    starts = flagged.where("changed").select(key, time, *tracked)
    versions = starts.join(
        registration.withColumnRenamed("_start", time), [key, time], "left"
    )
    versions = next_values(versions, [key], time, [time], hour_bucket(time))
    return versions.select(
        F.col(key).alias("userId"),
        *[F.col(c) for c in ("firstName", "lastName", "gender", "level")],
        F.col("_reg").alias("registration_time"),
        utc_date(time).alias("row_activation_date"),
        F.coalesce(utc_date(f"next_{time}"), F.lit(OPEN_END).cast("date")).alias("row_expiration_date"),
        F.when(F.col("has_next"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("current_row"),
        surrogate_key(key, "level", F.date_format(time, "yyyy-MM-dd HH:mm:ss")).alias("userKey"),
    )


def dim_users(listens: DataFrame) -> DataFrame:
    """The user dimension built from bronze listen rows."""
    return build_history(user_observations(listens))


def in_order(history: DataFrame) -> DataFrame:
    """The history sorted by user and start, over all partitions: written as a table, each file
    holds a range of users, and readers who look for some of them skip the others."""
    order = ["userId", "row_activation_date", "row_expiration_date"]
    return history.repartitionByRange(*order).sortWithinPartitions(*order)


def current_versions(history: DataFrame) -> DataFrame:
    """Each user's open version."""
    return history.where(F.col("current_row") == 1)


def versions_as_of(history: DataFrame, day: str | Column) -> DataFrame:
    """Versions valid on a day: activation <= day < expiration."""
    d = F.lit(day).cast("date") if isinstance(day, str) else day
    return history.where((F.col("row_activation_date") <= d) & (d < F.col("row_expiration_date")))


def resolve_versions(keys: DataFrame, history: DataFrame, key: str = "userId", day: str = "d",
                     take: Sequence[str] = ("userKey",)) -> DataFrame:
    """Point-in-time lookup: for each distinct (key, day) the version valid that day.

    The lookup is an as-of merge rather than a range join: days and version
    starts are put in one ordered list per key, and each day carries forward
    the latest version begun on or before it.  Work per key is bounded by its
    number of active days plus versions, so a busy user costs no more than a
    quiet one with the same calendar.  The returned table has one row per
    distinct (key, day), with nulls where no version is valid.
    """
    days = keys.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    # Versions with an empty interval never match; without them each key has at
    # most one version per activation day.
    starts = history.where(F.col("row_activation_date") < F.col("row_expiration_date")).select(
        F.col("userId").alias(key),
        F.col("row_activation_date").alias(day),
        F.struct(
            F.col("row_activation_date").alias("a"),
            F.col("row_expiration_date").alias("e"),
            *[F.col(c).alias(c) for c in take],
        ).alias("_ver"),
        F.lit(0).alias("_kind"),
    )
    merged = days.select(key, day, F.lit(None).cast(starts.schema["_ver"].dataType).alias("_ver"),
                         F.lit(1).alias("_kind")).unionByName(starts)
    carried = running_aggregate(
        merged, [key], [day, "_kind"], F.col("_ver"), "_valid",
        F.floor(F.unix_date(F.col(day)) / F.lit(32)), how="max",
    ).where(F.col("_kind") == 1)
    valid = F.col("_valid").isNotNull() & (F.col(day) < F.col("_valid.e"))
    return carried.select(
        key, day, *[F.when(valid, F.col(f"_valid.{c}")).alias(c) for c in take]
    )


def with_versions(events: DataFrame, history: DataFrame, time: str = "timestamp",
                  take: Sequence[str] = ("userKey",)) -> DataFrame:
    """Events with the attributes of the user version valid on the date of ``time``.

    Events keep their rows: a miss gives nulls and nothing is repeated, because
    the day table holds one row per (user, day).
    """
    keyed = events.withColumn("_d", utc_date(time))
    lookup = resolve_versions(keyed.select("userId", "_d"), history, "userId", "_d", take)
    return keyed.join(lookup, ["userId", "_d"], "left").drop("_d")
