"""Silver dimensions other than users: locations, songs, artists and the calendar,
plus the track catalogue join and catalogue quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import calendar_parts, clean_name, surrogate_key, time_series, to_double, to_int

LOCATION_COLUMNS = ["city", "state", "zip", "latitude", "longitude"]

# Calendar bounds of the hourly dimension, in UTC.
CALENDAR_START = "2018-10-01 00:00:00"
CALENDAR_END = "2025-03-31 23:00:00"


def location_candidates(listens: DataFrame) -> DataFrame:
    """Five location columns of plays where both city and state are present."""
    return listens.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select(*LOCATION_COLUMNS)


def state_names(states: DataFrame) -> DataFrame:
    """One name per state code, the least if a code is listed twice.  The table is a
    fixed list of a few dozen codes, so it is broadcast."""
    return F.broadcast(states.groupBy("stateCode").agg(F.min("stateName").alias("stateName")))


def dim_location(places: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct places with state name ('NA' when the code is unknown) and a key.

    ``places`` holds the five location columns; they are deduplicated here, so
    the same function serves a batch and each micro-batch of a stream.
    """
    distinct = places.select(*LOCATION_COLUMNS).distinct().withColumnRenamed("state", "stateCode")
    named = distinct.join(state_names(states), "stateCode", "left")
    return named.select(
        "stateCode", "city", "zip", "latitude", "longitude",
        F.coalesce("stateName", F.lit("NA")).alias("stateName"),
        surrogate_key("city", "stateCode", F.coalesce("zip", F.lit("Unknown"))).alias("locationKey"),
    )


def city_key(city: str = "city", state: str = "state") -> list[Column]:
    """What rows of one city have in common: state and city without outer spaces, in upper case."""
    return [F.upper(F.trim(F.col(state))).alias("_state"), F.upper(F.trim(F.col(city))).alias("_city")]


def cities(listens: DataFrame, places: DataFrame) -> DataFrame:
    """One row per city: its most played spelling and coordinates, its rows in ``places`` and its plays.

    Plays are counted per city, spelling and coordinates before anything is chosen, so a
    city with very many plays is a few rows by then.
    """
    plays = location_candidates(listens).groupBy(*city_key(), F.trim("city").alias("city"), "latitude", "longitude").agg(F.count("*").alias("n"))
    spelling = plays.groupBy("_state", "_city", "city").agg(F.sum("n").alias("n")).groupBy("_state", "_city").agg(
        F.min_by("city", F.struct(-F.col("n"), "city")).alias("city"), F.sum("n").alias("plays"))
    place = F.struct("latitude", "longitude")
    spots = plays.where("latitude is not null and longitude is not null").groupBy("_state", "_city", "latitude", "longitude").agg(F.sum("n").alias("n"))
    spots = spots.groupBy("_state", "_city").agg(F.min_by(place, F.struct(-F.col("n"), place)).alias("spot"))
    variants = places.groupBy(*city_key(state="stateCode")).agg(F.count("*").alias("variants"))
    return spelling.join(variants, ["_state", "_city"]).join(spots, ["_state", "_city"], "left").select(
        F.col("_state").alias("stateCode"), "city", "spot.latitude", "spot.longitude", "variants", "plays")


def city_of_places(places: DataFrame, clean: DataFrame) -> DataFrame:
    """Every row of ``places`` with the city and state of ``cities`` that it belongs to."""
    own = clean.select(*city_key(state="stateCode"), F.col("city").alias("cleanCity"), F.col("stateCode").alias("cleanStateCode"))
    return places.withColumns({"_state": city_key(state="stateCode")[0], "_city": city_key()[1]}).join(own, ["_state", "_city"], "left").drop("_state", "_city")


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Typed catalogue rows that have a title and an artist, with a key from the song id."""
    rows = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    return rows.select(
        F.col("song_id").alias("songId"),
        "title",
        F.col("artist_name").alias("artistName"),
        to_double("duration").alias("duration"),
        to_int("key").alias("key"),
        to_double("key_confidence").alias("keyConfidence"),
        to_double("loudness").alias("loudness"),
        to_double("song_hotttnesss").alias("songHotness"),
        to_double("tempo").alias("tempo"),
        to_int("year").alias("year"),
        surrogate_key("song_id").alias("songKey"),
    )


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per cleaned artist name; each attribute is its own maximum."""
    named = catalog.select(
        clean_name("artist_name").alias("name"), "artist_id", "artist_location",
        to_double("artist_latitude").alias("lat"), to_double("artist_longitude").alias("lon"),
    ).where(F.col("name").isNotNull())
    grouped = named.groupBy("name").agg(
        F.max("artist_id").alias("artistId"),
        F.max("lat").alias("latitude"),
        F.max("lon").alias("longitude"),
        F.max("artist_location").alias("location"),
    )
    return grouped.select("name", "artistId", "latitude", "longitude", "location",
                          F.md5(F.col("artistId")).alias("artistKey"))


def dim_datetime(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                 weekend_days: tuple[int, ...] = (6, 7)) -> DataFrame:
    """Every hour from start to end inclusive with its calendar parts."""
    hours = time_series(spark, start, end, 3600, "datetime")
    parts = calendar_parts("datetime", weekend_days)
    return hours.select(*[parts[c].alias(c) for c in
                          ("dateKey", "datetime", "dayOfWeek", "dayOfMonth", "dayOfYear", "month", "year", "weekendFlag")])


def covering_calendar(spark: SparkSession, plays: DataFrame, time: str = "timestamp") -> DataFrame:
    """The calendar widened to cover every play: from the earlier of the default start and
    the first play's hour to the later of the default end and the last play's hour."""
    bounds = plays.agg(F.min(F.date_trunc("hour", time)).alias("lo"), F.max(F.date_trunc("hour", time)).alias("hi")).first()
    start, end = CALENDAR_START, CALENDAR_END
    if bounds["lo"] is not None:
        start = min(start, bounds["lo"].strftime("%Y-%m-%d %H:%M:%S"))
        end = max(end, bounds["hi"].strftime("%Y-%m-%d %H:%M:%S"))
    return dim_datetime(spark, start, end)


def track_catalog(features: DataFrame, plays: DataFrame) -> DataFrame:
    """Audio analysis joined to published artist and title by track id; duration in ms."""
    f = features.select("track_id", "song_id", "duration", "tempo", "loudness")
    p = plays.select("track_id", "artist_name", "title")
    return f.join(p, "track_id", "inner").select(
        "track_id", "song_id", "artist_name", "title",
        (F.col("duration") * 1000).cast("long").alias("duration_ms"),
        "tempo", "loudness",
    )


NUMERIC_CATALOG_FIELDS = ["duration", "key", "key_confidence", "loudness", "song_hotttnesss", "tempo", "year",
                          "artist_latitude", "artist_longitude"]


def catalog_line_rules(catalog: DataFrame) -> DataFrame:
    """Distinct catalogue lines with ``rule``: the first quality rule each breaks, or null.

    Rules in order: no song id, no title, no artist, a numeric field holding
    text that is not a number ('nan' is a number), and a song id shared by
    lines that differ.  Exact repeated lines count once.
    """
    lines = catalog.distinct()
    ids = lines.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("_lines"))
    bad_number = F.lit(False)
    for c in NUMERIC_CATALOG_FIELDS:
        v = F.col(c)
        is_number = v.try_cast("double").isNotNull() | (F.lower(F.trim(v)) == "nan")
        bad_number = bad_number | (v.isNotNull() & (F.length(v) > 0) & ~is_number)
    checked = lines.join(ids, "song_id", "left")
    rule = (
        F.when(F.col("song_id").isNull(), "no_id")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("artist_name").isNull(), "no_artist")
        .when(bad_number, "bad_number")
        .when(F.col("_lines") > 1, "repeated_id")
    )
    return checked.withColumn("rule", rule).drop("_lines")


def song_catalog_quality(catalog: DataFrame) -> DataFrame:
    """Catalogue lines that break a rule, with the first rule broken."""
    return catalog_line_rules(catalog).where(F.col("rule").isNotNull()).select("song_id", "title", "artist_name", "rule")


def clean_song_lines(catalog: DataFrame) -> DataFrame:
    """Catalogue lines that pass every quality rule, ready for the song dimension."""
    return catalog_line_rules(catalog).where(F.col("rule").isNull()).drop("rule")
