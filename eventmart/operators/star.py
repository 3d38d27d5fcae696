"""Gold layer: the play fact table, the wide view and star-schema checks.

Each play is resolved to five dimension keys with left joins, so a miss
leaves a null key and never drops or repeats the play.  Lookups that can match
several dimension rows are first reduced to one row per join key.  The user
lookup is a point-in-time merge (see ``history.resolve_versions``).  No
dimension carries a broadcast hint: the catalogue, places and users grow with
the data, and even the calendar grows with the span of event times it must
cover, so the planner and adaptive execution choose between broadcast and
shuffle joins from their real sizes (a generated calendar has an exact row
count), and split skewed join keys such as hit songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clean_name, utc_date, utc_hour
from eventmart.operators.history import with_versions

FACT_COLUMNS = ["userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp", "date_part"]
FACT_TYPES = ["string", "string", "string", "bigint", "string", "timestamp", "date"]


def plays(listens: DataFrame) -> DataFrame:
    """Plays: bronze listen rows with a user id, one per message position."""
    return listens.where(F.col("userId").isNotNull())


def song_lookup(songs: DataFrame) -> DataFrame:
    """The least song key per (title, cleaned artist name)."""
    return songs.groupBy(F.col("title").alias("_song"), clean_name("artistName").alias("_artist")).agg(
        F.min("songKey").alias("songKey")
    )


def location_lookup(locations: DataFrame) -> DataFrame:
    """The least location key per (city, state code, latitude, longitude)."""
    return locations.groupBy(
        F.col("city").alias("_city"), F.col("stateCode").alias("_state"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    ).agg(F.min("locationKey").alias("locationKey"))


def resolve_keys(play_rows: DataFrame, users: DataFrame, artists: DataFrame, songs: DataFrame,
                 locations: DataFrame, hours: DataFrame, keep: tuple[str, ...] = (),
                 user_days: DataFrame | None = None) -> DataFrame:
    """Plays with their five dimension keys; ``keep`` names extra play columns to carry.

    ``hours`` is an hourly calendar without gaps, as ``dimensions.dim_datetime``
    builds, keyed by epoch seconds.

    ``user_days`` is an optional precomputed (userId, _d, userKey) table, one row
    per user and day; with it every lookup is a plain equi-join, so the same
    function runs on a stream joined to static dimension snapshots.
    """
    p = play_rows.select(
        "userId", "timestamp", "song", "city", "state", "lat", "lon",
        clean_name("artist").alias("_a"), *[c for c in keep if c not in ("userId", "timestamp", "song")],
    )
    if user_days is None:
        p = with_versions(p, users, "timestamp", ("userKey",))
    else:
        p = p.withColumn("_d", utc_date("timestamp")).join(user_days, ["userId", "_d"], "left").drop("_d")
    p = p.join(artists.select(F.col("name").alias("_a"), "artistKey"), "_a", "left")
    p = p.join(song_lookup(songs), (p["song"] == F.col("_song")) & (p["_a"] == F.col("_artist")), "left")
    p = p.join(
        location_lookup(locations),
        (p["city"] == F.col("_city")) & (p["state"] == F.col("_state"))
        & (p["lat"] == F.col("_lat")) & (p["lon"] == F.col("_lon")),
        "left",
    )
    # The calendar holds every hour between its bounds and keys each by its epoch
    # seconds, so the lookup is a range check against two scalars, not a join.
    first_hour = hours.agg(F.min("datetime")).scalar()
    last_hour = hours.agg(F.max("datetime")).scalar()
    h = utc_hour("timestamp")
    p = p.withColumn("dateKey", F.when((h >= first_hour) & (h <= last_hour), F.unix_timestamp(h)))
    return p.select(
        "userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp",
        utc_date("timestamp").alias("date_part"), *keep,
    )


def fact_stream(listens: DataFrame, users: DataFrame, artists: DataFrame, songs: DataFrame,
                locations: DataFrame, hours: DataFrame) -> DataFrame:
    """One fact row per play with a user id; misses give null keys."""
    return resolve_keys(plays(listens), users, artists, songs, locations, hours)


def user_day_keys(plays_: DataFrame, users: DataFrame) -> DataFrame:
    """The valid user version for every (user, day) with a play: the static side of a
    stream-static fact join."""
    from eventmart.operators.history import resolve_versions

    days = plays_.select("userId", utc_date("timestamp").alias("_d"))
    return resolve_versions(days, users, "userId", "_d", ("userKey",))


def least_rows(users: DataFrame, artists: DataFrame, songs: DataFrame, locations: DataFrame,
               hours: DataFrame) -> dict[str, DataFrame]:
    """Each dimension reduced to its least row per key, with the wide view's attribute names."""
    u = users.groupBy("userKey").agg(
        F.min(F.struct("userId", "row_activation_date", "firstName", "lastName", "gender", "level")).alias("r")
    ).select("userKey", "r.firstName", "r.lastName", "r.gender", "r.level", "r.userId")
    s = songs.groupBy("songKey").agg(F.min(F.struct("title", "duration")).alias("r")).select(
        "songKey", F.col("r.duration").alias("songDuration"), F.col("r.title").alias("songName")
    )
    loc = locations.groupBy("locationKey").agg(
        F.min(F.struct("latitude", "longitude", "city", "stateCode")).alias("r")
    ).select("locationKey", "r.city", F.col("r.stateCode").alias("state"), "r.latitude", "r.longitude")
    h = hours.select("dateKey", F.col("datetime").alias("dateHour"), "dayOfMonth", "dayOfWeek")
    a = artists.groupBy("artistKey").agg(F.min("name").alias("artistName"))
    return {"users": u, "songs": s, "locations": loc, "hours": h, "artists": a}


WIDE_COLUMNS = [
    "userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp",
    "firstName", "lastName", "gender", "level", "userId", "songDuration", "songName",
    "city", "state", "latitude", "longitude", "dateHour", "dayOfMonth", "dayOfWeek", "artistName",
]


def wide_fact(fact: DataFrame, users: DataFrame, artists: DataFrame, songs: DataFrame,
              locations: DataFrame, hours: DataFrame) -> DataFrame:
    """Plays whose five keys all resolve, with user, song, place, hour and artist attributes."""
    d = least_rows(users, artists, songs, locations, hours)
    w = fact.drop("date_part")
    w = w.join(d["users"], "userKey", "inner")
    w = w.join(d["songs"], "songKey", "inner")
    w = w.join(d["locations"], "locationKey", "inner")
    w = w.join(d["hours"], "dateKey", "inner")
    w = w.join(d["artists"], "artistKey", "inner")
    return w.select(*WIDE_COLUMNS)


def wide_view_sql(fact: str, folder: str) -> str:
    """Spark SQL for ``wide_fact`` over a query of facts and the dimension tables of a folder."""
    return f"""
WITH u AS (SELECT userKey, min(struct(userId, row_activation_date, firstName, lastName, gender, level)) AS r
           FROM parquet.`{folder}/dim_users` GROUP BY userKey),
s AS (SELECT songKey, min(struct(title, duration)) AS r FROM parquet.`{folder}/dim_songs` GROUP BY songKey),
l AS (SELECT locationKey, min(struct(latitude, longitude, city, stateCode)) AS r FROM parquet.`{folder}/dim_location` GROUP BY locationKey),
a AS (SELECT artistKey, min(name) AS artistName FROM parquet.`{folder}/dim_artists` GROUP BY artistKey)
SELECT userKey, artistKey, songKey, dateKey, locationKey, f.timestamp,
  u.r.firstName, u.r.lastName, u.r.gender, u.r.level, u.r.userId, s.r.duration AS songDuration, s.r.title AS songName,
  l.r.city, l.r.stateCode AS state, l.r.latitude, l.r.longitude, h.datetime AS dateHour, h.dayOfMonth, h.dayOfWeek, a.artistName
FROM ({fact}) f JOIN u USING (userKey) JOIN s USING (songKey) JOIN l USING (locationKey)
JOIN parquet.`{folder}/dim_datetime` h USING (dateKey) JOIN a USING (artistKey)"""


def star_integrity(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: fact rows with a null key, fact rows whose key is missing from the
    dimension, and key values that occur in more than one dimension row.

    Each count is its own aggregate, read back as a scalar subquery.
    """
    spark = fact.sparkSession
    parts = []
    for name, (dim, key) in dims.items():
        counts = dim.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        duplicates = counts.where("n > 1").agg(F.count(F.lit(1)))
        nulls = fact.agg(F.count_if(F.col(key).isNull()))
        orphans = (
            fact.select(key).where(F.col(key).isNotNull())
            .join(counts.select(key), key, "left_anti")
            .agg(F.count(F.lit(1)))
        )
        parts.append(spark.range(1).select(
            F.lit(name).alias("dimension"),
            nulls.scalar().cast("long").alias("null_keys"),
            orphans.scalar().cast("long").alias("orphan_keys"),
            duplicates.scalar().cast("long").alias("duplicate_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
