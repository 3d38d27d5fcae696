"""Gold jobs: the fact table, the wide view and checks over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import star
from eventmart.operators.history import with_versions
from eventmart.operators.ingest import malformed_quarantine, message_outcomes
from eventmart.plans.inputs import Inputs
from eventmart.schemas import LISTEN, TOPICS


def fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play with a user id, resolved to five dimension keys."""
    return Inputs(spark, data_dir).fact_stream


def wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose five keys all resolve, with their dimension attributes."""
    return Inputs(spark, data_dir).wide_fact


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by the level the user held on the day of each play (null: no version)."""
    inp = Inputs(spark, data_dir)
    p = star.plays(inp.listens).select("userId", "timestamp")
    leveled = with_versions(p, inp.dim_users, "timestamp", ("level",))
    return leveled.groupBy("level").agg(F.count(F.lit(1)).alias("plays"))


def monthly_active_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and plays per month by the level held on the day of each play."""
    inp = Inputs(spark, data_dir)
    p = star.plays(inp.listens).select("userId", "timestamp")
    leveled = with_versions(p, inp.dim_users, "timestamp", ("level",))
    per_user = leveled.groupBy(F.trunc("timestamp", "month").alias("month"), "level", "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("month", "level").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("long").alias("plays")
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, orphan and repeated keys per dimension of the fact table."""
    inp = Inputs(spark, data_dir)
    users, artists, songs, locations, hours = inp.dims()
    return star.star_integrity(inp.stored(inp.fact_stream, "fact_stream"), {  # each count reads one column of it
        "users": (users, "userKey"),
        "artists": (artists, "artistKey"),
        "songs": (songs, "songKey"),
        "locations": (locations, "locationKey"),
        "datetime": (hours, "dateKey"),
    })


def catalogue_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, the share of plays whose song the catalogue knows."""
    facts = Inputs(spark, data_dir).fact_stream
    return facts.groupBy(F.col("date_part").alias("day")).agg(F.count("*").alias("plays"), F.count("songKey").alias("resolved")).withColumn(
        "coverage", F.col("resolved") / F.col("plays"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw table and of the wide view."""
    inp = Inputs(spark, data_dir)
    named = {f"raw_{t}": inp.raw(t).select("kafka_partition") for t in TOPICS}
    named["wide_fact"] = inp.wide_fact
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per state name through the location dimension."""
    inp = Inputs(spark, data_dir)
    f = inp.resolved_plays(keep=("userId",)).select("locationKey", "userId")
    names = inp.dim_location.groupBy("locationKey").agg(
        F.min(F.struct("latitude", "longitude", "stateName")).alias("r")
    ).select("locationKey", F.col("r.stateName").alias("stateName"))
    named = f.join(names, "locationKey", "left")
    per_user = named.groupBy("stateName", "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("stateName").agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose song or artist does not resolve, per song and artist text."""
    inp = Inputs(spark, data_dir)
    f = inp.resolved_plays(keep=("song", "artist")).where(F.col("songKey").isNull() | F.col("artistKey").isNull())
    return f.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.bool_or(F.col("songKey").isNull()).alias("missing_song"),
        F.bool_or(F.col("artistKey").isNull()).alias("missing_artist"),
    )


def message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every received message got on its way to the wide view, per arrival day and topic."""
    inputs = Inputs(spark, data_dir)
    missing = F.greatest(*[F.col(key).isNull() for key in ("userKey", "artistKey", "songKey", "dateKey", "locationKey")])
    facts = inputs.resolved_plays(("kafka_partition", "kafka_offset")).select(
        F.lit(LISTEN).alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.when(missing, "unresolved").otherwise("wide").alias("fate"))
    unreadable = malformed_quarantine(inputs.messages).where("reason in ('empty', 'not_json')").select("topic", "partition", "offset", F.lit("unreadable").alias("fate"))
    return message_outcomes(inputs.messages, facts.union(unreadable))


# DuckDB reference SQL, over the input tables registered as views under their names.
from eventmart.plans import sql_fragments as _sql
from eventmart.plans.feed import MALFORMED_QUARANTINE_SQL

PLAYS_BY_LEVEL_SQL = f"""
WITH h AS ({_sql.dim_users_sql()}),
p AS (SELECT userId, "timestamp"::DATE AS d FROM ({_sql.bronze_listens_sql()}) WHERE userId IS NOT NULL)
SELECT h.level, count(*) AS plays FROM p
LEFT JOIN h ON h.userId = p.userId AND h.row_activation_date <= p.d AND p.d < h.row_expiration_date
GROUP BY h.level"""

FACT_STREAM_SQL = _sql.fact_sql()

WIDE_FACT_SQL = _sql.wide_sql(FACT_STREAM_SQL)

STAR_INTEGRITY_SQL = f"""
WITH f AS ({FACT_STREAM_SQL}),
du AS (SELECT userKey AS k FROM ({_sql.dim_users_sql()})),
da AS (SELECT md5(max(artist_id)) AS k FROM (SELECT {_sql.clean_sql('artist_name')} AS name, artist_id FROM song_catalog)
       WHERE name IS NOT NULL GROUP BY name),
ds AS (SELECT md5(coalesce(song_id, '')) AS k FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL),
dl AS (SELECT md5(concat_ws('|', city, state, coalesce(zip, 'Unknown'))) AS k FROM (
         SELECT DISTINCT city, state, zip, lat, lon FROM ({_sql.bronze_listens_sql()}) WHERE city IS NOT NULL AND state IS NOT NULL)),
dd AS (SELECT epoch(range)::BIGINT AS k FROM range(TIMESTAMP '2018-10-01 00:00:00', TIMESTAMP '2025-04-01 00:00:00', INTERVAL 1 HOUR))
SELECT 'users' AS dimension, count(*) FILTER (WHERE userKey IS NULL) AS null_keys,
  count(*) FILTER (WHERE userKey IS NOT NULL AND userKey NOT IN (SELECT k FROM du WHERE k IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT k FROM du WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_keys FROM f
UNION ALL SELECT 'artists', count(*) FILTER (WHERE artistKey IS NULL),
  count(*) FILTER (WHERE artistKey IS NOT NULL AND artistKey NOT IN (SELECT k FROM da WHERE k IS NOT NULL)),
  (SELECT count(*) FROM (SELECT k FROM da WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) FROM f
UNION ALL SELECT 'songs', count(*) FILTER (WHERE songKey IS NULL),
  count(*) FILTER (WHERE songKey IS NOT NULL AND songKey NOT IN (SELECT k FROM ds WHERE k IS NOT NULL)),
  (SELECT count(*) FROM (SELECT k FROM ds WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) FROM f
UNION ALL SELECT 'locations', count(*) FILTER (WHERE locationKey IS NULL),
  count(*) FILTER (WHERE locationKey IS NOT NULL AND locationKey NOT IN (SELECT k FROM dl WHERE k IS NOT NULL)),
  (SELECT count(*) FROM (SELECT k FROM dl WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) FROM f
UNION ALL SELECT 'datetime', count(*) FILTER (WHERE dateKey IS NULL),
  count(*) FILTER (WHERE dateKey IS NOT NULL AND dateKey NOT IN (SELECT k FROM dd)),
  (SELECT count(*) FROM (SELECT k FROM dd GROUP BY k HAVING count(*) > 1)) FROM f"""

CATALOGUE_COVERAGE_DAILY_SQL = f"""
SELECT date_part AS day, count(*) AS plays, count(songKey) AS resolved, count(songKey) / count(*) AS coverage FROM ({FACT_STREAM_SQL}) GROUP BY date_part"""

ROW_COUNTS_SQL = (
    " UNION ALL ".join(
        f"SELECT 'raw_{t}' AS table_name, count(*) AS n FROM ({_sql.raw_sql(t)})" for t in TOPICS
    )
    + f" UNION ALL SELECT 'wide_fact', count(*) FROM ({WIDE_FACT_SQL})"
)

UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, count(*) AS plays, bool_or(songKey IS NULL) AS missing_song, bool_or(artistKey IS NULL) AS missing_artist
FROM ({_sql.fact_sql(', p.song, p.artist')}) WHERE songKey IS NULL OR artistKey IS NULL GROUP BY song, artist"""

PLAYS_BY_STATE_SQL = f"""
WITH f AS ({_sql.fact_sql(', p.userId')}),
n AS (SELECT locationKey, arg_min(stateName, (lat, lon)) AS stateName FROM (
        SELECT DISTINCT d.city, d.state, d.zip, d.lat, d.lon, coalesce(s.stateName, 'NA') AS stateName,
               md5(concat_ws('|', d.city, d.state, coalesce(d.zip, 'Unknown'))) AS locationKey
        FROM ({_sql.bronze_listens_sql()}) d
        LEFT JOIN (SELECT stateCode, min(stateName) AS stateName FROM state_codes GROUP BY ALL) s ON s.stateCode = d.state
        WHERE d.city IS NOT NULL AND d.state IS NOT NULL) GROUP BY locationKey)
SELECT n.stateName, count(*) AS plays, count(DISTINCT f.userId) AS listeners
FROM f LEFT JOIN n ON n.locationKey = f.locationKey GROUP BY n.stateName"""

MONTHLY_ACTIVE_BY_LEVEL_SQL = f"""
WITH h AS ({_sql.dim_users_sql()}),
p AS (SELECT userId, "timestamp"::DATE AS d FROM ({_sql.bronze_listens_sql()}) WHERE userId IS NOT NULL)
SELECT date_trunc('month', p.d)::DATE AS month, h.level, count(DISTINCT p.userId) AS users, count(*) AS plays FROM p
LEFT JOIN h ON h.userId = p.userId AND h.row_activation_date <= p.d AND p.d < h.row_expiration_date
GROUP BY 1, 2"""

MESSAGE_RECONCILIATION_SQL = f"""
WITH bad AS MATERIALIZED (SELECT topic, partition, "offset" FROM ({MALFORMED_QUARANTINE_SQL}) WHERE reason IN ('empty', 'not_json')),
facts AS MATERIALIZED ({_sql.fact_sql(extra=', p.kafka_partition, p.kafka_offset')}),
m AS (SELECT topic, partition, "offset", "timestamp", row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") AS copy FROM topic_messages)
SELECT m."timestamp"::DATE AS day, m.topic, count(*) AS messages,
  CASE WHEN m.topic IS NULL OR m.topic NOT IN ('listen_events', 'page_view_events', 'auth_events', 'status_change_events') THEN 'no_table'
    WHEN copy > 1 THEN 'repeat' WHEN bad.topic IS NOT NULL THEN 'unreadable' WHEN m.topic <> 'listen_events' THEN 'bronze'
    WHEN f.kafka_offset IS NULL THEN 'no_user'
    WHEN f.userKey IS NULL OR artistKey IS NULL OR songKey IS NULL OR dateKey IS NULL OR locationKey IS NULL THEN 'unresolved' ELSE 'wide' END AS outcome
FROM m LEFT JOIN bad ON bad.topic = m.topic AND bad.partition = m.partition AND bad."offset" = m."offset"
LEFT JOIN facts f ON m.topic = 'listen_events' AND f.kafka_partition = m.partition AND f.kafka_offset = m."offset"
GROUP BY ALL"""
