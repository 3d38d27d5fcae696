"""DuckDB SQL building blocks for the reference queries that test the jobs.

DuckDB reads the same Parquet tables as views named after them.  These
fragments restate the parsing and event rules in SQL so that each job can be
compared with an independent formulation.
"""

from __future__ import annotations

from eventmart.schemas import TOPICS, event_fields
from pyspark.sql import types as T


def _field_sql(name: str, dtype: T.DataType) -> str:
    kind = f"json_type(j, '$.\"{name}\"')"
    text = f"json_extract_string(j, '$.\"{name}\"')"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END AS \"{name}\""
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END AS \"{name}\""
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN TRY_CAST({text} AS BOOLEAN) END AS \"{name}\""
    return f"CASE WHEN {kind} NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN {text} END AS \"{name}\""


def raw_sql(topic: str) -> str:
    """A SELECT giving the raw table of one topic, without the ingestion time."""
    fields = ",\n  ".join(_field_sql(n, t) for n, t in event_fields(topic))
    return f"""
SELECT kafka_timestamp, kafka_topic, kafka_partition, kafka_offset,
  {fields}
FROM (
  SELECT timestamp AS kafka_timestamp, topic AS kafka_topic, partition AS kafka_partition,
         "offset" AS kafka_offset,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM (
    SELECT DISTINCT ON (partition, "offset") timestamp, topic, partition, "offset",
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
    FROM topic_messages WHERE topic = '{topic}'
  )
)"""


def bronze_listens_sql() -> str:
    """Raw listen rows with event time and registration time in whole seconds."""
    return f"""
SELECT *,
  CASE WHEN ts IS NOT NULL THEN make_timestamp(((ts // 1000) * 1000000)::BIGINT) END AS "timestamp",
  CASE WHEN registration IS NOT NULL THEN make_timestamp(((registration // 1000) * 1000000)::BIGINT) END AS registration_time,
  lat AS latitude, lon AS longitude
FROM ({raw_sql('listen_events')})"""


def events_sql() -> str:
    """Events of all four topics with a user, session and item, one per
    (topic, userId, sessionId, itemInSession), and t = ts cut to seconds."""
    all_fields: dict[str, T.DataType] = {}
    for topic in TOPICS:
        for n, t in event_fields(topic):
            all_fields.setdefault(n, t)
    parts = []
    for topic in TOPICS:
        own = {n for n, _ in event_fields(topic)}
        cols = ", ".join(
            (f'"{n}"' if n in own else f'NULL::{_duck_type(t)} AS "{n}"') for n, t in all_fields.items()
        )
        parts.append(f"SELECT kafka_timestamp, kafka_topic AS topic, kafka_partition, kafka_offset, {cols} FROM ({raw_sql(topic)})")
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT *, CASE WHEN ts IS NOT NULL THEN make_timestamp(((ts // 1000) * 1000000)::BIGINT) END AS t
FROM (
  SELECT DISTINCT ON (topic, userId, sessionId, itemInSession) *
  FROM ({union})
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL
  ORDER BY topic, userId, sessionId, itemInSession, kafka_timestamp, kafka_partition, kafka_offset
)"""


def _duck_type(t: T.DataType) -> str:
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.DoubleType):
        return "DOUBLE"
    if isinstance(t, T.BooleanType):
        return "BOOLEAN"
    return "VARCHAR"


def observations_sql() -> str:
    """One observation per user and second, keeping the greatest (ts, partition, offset)."""
    return f"""
SELECT userId, "timestamp" AS t, level,
       coalesce(firstName, 'Unknown') AS firstName, coalesce(lastName, 'Unknown') AS lastName,
       coalesce(gender, 'Unknown') AS gender, registration_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, "timestamp"
                               ORDER BY ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM ({bronze_listens_sql()})
  WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE rn = 1"""


def dim_users_sql() -> str:
    """The type-2 user history."""
    return f"""
WITH obs AS ({observations_sql()}),
flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL
                   OR (level IS DISTINCT FROM lag(level) OVER w)
                   OR (firstName IS DISTINCT FROM lag(firstName) OVER w)
                   OR (lastName IS DISTINCT FROM lag(lastName) OVER w)
                   OR (gender IS DISTINCT FROM lag(gender) OVER w) THEN 1 ELSE 0 END AS changed
  FROM obs WINDOW w AS (PARTITION BY userId ORDER BY t)
),
grouped AS (
  SELECT *, sum(changed) OVER (PARTITION BY userId ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM flagged
),
versions AS (
  SELECT userId, grp, min(t) AS start_t, min(registration_time) AS registration_time,
         first(level ORDER BY t) AS level, first(firstName ORDER BY t) AS firstName,
         first(lastName ORDER BY t) AS lastName, first(gender ORDER BY t) AS gender
  FROM grouped GROUP BY userId, grp
)
SELECT userId, firstName, lastName, gender, level, registration_time,
       start_t::DATE AS row_activation_date,
       coalesce(lead(start_t::DATE) OVER (PARTITION BY userId ORDER BY start_t), DATE '9999-12-31') AS row_expiration_date,
       CASE WHEN lead(start_t) OVER (PARTITION BY userId ORDER BY start_t) IS NULL THEN 1 ELSE 0 END::INTEGER AS current_row,
       md5(concat_ws('|', userId, level, strftime(start_t, '%Y-%m-%d %H:%M:%S'))) AS userKey
FROM versions"""


def clean_sql(col: str) -> str:
    """Double quotes removed, then every pair of backslashes."""
    return f"""regexp_replace(regexp_replace({col}, '"', '', 'g'), '\\\\\\\\', '', 'g')"""


def num_sql(col: str) -> str:
    """Catalogue text to double: 'nan' in any case is NaN, other non-numbers null."""
    return f"CASE WHEN lower(trim({col})) = 'nan' THEN 'nan'::DOUBLE ELSE TRY_CAST({col} AS DOUBLE) END"


def dims_sql() -> str:
    """CTEs h (user history), a (artists), s (song lookup), l (location lookup) and p (plays)."""
    return f"""
h AS ({dim_users_sql()}),
a AS (SELECT name, md5(max(artist_id)) AS artistKey
      FROM (SELECT {clean_sql('artist_name')} AS name, artist_id FROM song_catalog) WHERE name IS NOT NULL GROUP BY name),
s AS (SELECT title, {clean_sql('artist_name')} AS ca, min(md5(coalesce(song_id, ''))) AS songKey
      FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL),
l AS (SELECT city, state, lat, lon, min(md5(concat_ws('|', city, state, coalesce(zip, 'Unknown')))) AS locationKey
      FROM ({bronze_listens_sql()}) WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
p AS (SELECT * FROM ({bronze_listens_sql()}) WHERE userId IS NOT NULL)"""


def fact_sql(extra: str = "", covering_calendar: bool = False) -> str:
    """Fact rows, one per play with a user; ``extra`` adds play columns after date_part.
    With ``covering_calendar`` every play's hour is in the calendar."""
    in_calendar = ('p."timestamp" IS NOT NULL' if covering_calendar else
                   """date_trunc('hour', p."timestamp") BETWEEN TIMESTAMP '2018-10-01 00:00:00' AND TIMESTAMP '2025-03-31 23:00:00'""")
    return f"""
WITH {dims_sql()}
SELECT h.userKey, a.artistKey, s.songKey,
  CASE WHEN {in_calendar} THEN epoch(date_trunc('hour', p."timestamp"))::BIGINT END AS dateKey,
  l.locationKey, p."timestamp", p."timestamp"::DATE AS date_part {extra}
FROM p
LEFT JOIN h ON h.userId = p.userId AND h.row_activation_date <= p."timestamp"::DATE AND p."timestamp"::DATE < h.row_expiration_date
LEFT JOIN a ON a.name = {clean_sql('p.artist')}
LEFT JOIN s ON s.title = p.song AND s.ca = {clean_sql('p.artist')}
LEFT JOIN l ON l.city = p.city AND l.state = p.state AND l.lat = p.lat AND l.lon = p.lon"""


def wide_sql(fact: str) -> str:
    """The wide view over a fact query: least dimension row per key, inner joins."""
    return f"""
WITH f AS ({fact}),
u AS ({dim_users_sql()}),
sg AS (SELECT songKey, arg_min(duration, (title, duration)) AS songDuration, min(title) AS songName FROM (
         SELECT md5(coalesce(song_id, '')) AS songKey, title, {num_sql('duration')} AS duration
         FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL) GROUP BY songKey),
lc AS (SELECT locationKey, arg_min(city, (lat, lon)) AS city, arg_min(state, (lat, lon)) AS state,
              arg_min(lat, (lat, lon)) AS latitude, arg_min(lon, (lat, lon)) AS longitude FROM (
         SELECT DISTINCT city, state, zip, lat, lon, md5(concat_ws('|', city, state, coalesce(zip, 'Unknown'))) AS locationKey
         FROM ({bronze_listens_sql()}) WHERE city IS NOT NULL AND state IS NOT NULL) GROUP BY locationKey),
ar AS (SELECT md5(artistId) AS artistKey, min(name) AS artistName FROM (
         SELECT name, max(artist_id) AS artistId FROM (SELECT {clean_sql('artist_name')} AS name, artist_id FROM song_catalog)
         WHERE name IS NOT NULL GROUP BY name) WHERE artistId IS NOT NULL GROUP BY 1)
SELECT f.userKey, f.artistKey, f.songKey, f.dateKey, f.locationKey, f."timestamp",
  u.firstName, u.lastName, u.gender, u.level, u.userId, sg.songDuration, sg.songName,
  lc.city, lc.state, lc.latitude, lc.longitude, make_timestamp(f.dateKey * 1000000) AS dateHour,
  dayofmonth(make_timestamp(f.dateKey * 1000000))::INTEGER AS dayOfMonth,
  (dayofweek(make_timestamp(f.dateKey * 1000000)) + 1)::INTEGER AS dayOfWeek, ar.artistName
FROM f JOIN u ON u.userKey = f.userKey JOIN sg ON sg.songKey = f.songKey JOIN lc ON lc.locationKey = f.locationKey
JOIN ar ON ar.artistKey = f.artistKey WHERE f.dateKey IS NOT NULL"""


def raw_all_sql() -> str:
    """Raw rows of all four topics, one per position, with the topic and all fields."""
    all_fields: dict[str, T.DataType] = {}
    for topic in TOPICS:
        for n, t in event_fields(topic):
            all_fields.setdefault(n, t)
    parts = []
    for topic in TOPICS:
        own = {n for n, _ in event_fields(topic)}
        cols = ", ".join((f'"{n}"' if n in own else f'NULL::{_duck_type(t)} AS "{n}"') for n, t in all_fields.items())
        parts.append(f"SELECT kafka_timestamp, kafka_topic AS topic, kafka_partition, kafka_offset, {cols} FROM ({raw_sql(topic)})")
    return "\nUNION ALL\n".join(parts)
