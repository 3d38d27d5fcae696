"""Behaviour analytics jobs over the app events of all four topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import behaviour as B
from eventmart.operators.dimensions import dim_datetime
from eventmart.operators.events import app_events, keyed_events
from eventmart.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_events(tables.messages(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user session: start, end, events per topic and total time listened."""
    return B.session_summary(_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each page-to-next-page step within sessions."""
    return B.page_transitions(_events(spark, data_dir))


def auth_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of auth events by auth state, success and status."""
    return B.auth_outcomes(_events(spark, data_dir))


def status_change_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each status-change type."""
    return B.status_change_mix(_events(spark, data_dir))


def subscription_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription change labelled an upgrade or a downgrade."""
    return B.subscription_moves(_events(spark, data_dir))


def http_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and auth events whose HTTP method or status breaks the app's rule."""
    return B.http_outcome_check(_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching login, play, settings and upgrade."""
    return B.conversion_funnel(_events(spark, data_dir))


def skip_rate_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays of each song cut short by the next event of the session."""
    return B.skip_rate_by_song(_events(spark, data_dir))


def failed_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive failed logins."""
    return B.failed_login_streaks(_events(spark, data_dir))


def item_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose item counter skips numbers."""
    return B.item_sequence_gaps(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day, with listeners and paid users."""
    return B.daily_active_users(_events(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users split into first-seen and returning."""
    return B.new_vs_returning_daily(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by first-seen week."""
    return B.retention_cohorts(_events(spark, data_dir))


def upgrade_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from registration and first seen to the first upgrade."""
    return B.upgrade_latency(_events(spark, data_dir))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, time listened, distinct songs and active days per user."""
    return B.listening_time_per_user(_events(spark, data_dir))


def top_songs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of each UTC day."""
    return B.top_songs_daily(_events(spark, data_dir))


def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played artists in each state."""
    return B.top_artists_by_state(_events(spark, data_dir))


def hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per calendar hour."""
    return B.hourly_plays(_events(spark, data_dir), dim_datetime(spark))


def weekend_weekday_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and time listened on weekend versus other hours, by level."""
    return B.weekend_weekday_plays(_events(spark, data_dir), dim_datetime(spark))


def browser_os_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users by browser and operating system."""
    return B.browser_os_mix(keyed_events(tables.messages(spark, data_dir)), tables.user_agents(spark, data_dir))


def error_rate_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of page views that hit the error page, per browser."""
    return B.error_rate_by_browser(_events(spark, data_dir), tables.user_agents(spark, data_dir))


def level_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose level disagrees with the user's last subscription change."""
    return B.level_consistency_check(_events(spark, data_dir))


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose names, gender or registration vary."""
    return B.user_profile_changes(_events(spark, data_dir))


def plays_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per weekday and hour, for capacity planning."""
    return B.plays_by_hour_of_week(_events(spark, data_dir))


def catalog_popularity_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published play counts against observed plays per track."""
    return B.catalog_popularity_compare(_events(spark, data_dir), tables.track_plays(spark, data_dir))


# DuckDB reference SQL, over the input tables registered as views under their names.
from eventmart.plans import sql_fragments as _sql

_EVENTS = _sql.events_sql()

SESSION_SUMMARY_SQL = f"""
SELECT userId, sessionId, min(t) AS session_start, max(t) AS session_end,
  count(*) FILTER (WHERE topic = 'listen_events') AS listens,
  count(*) FILTER (WHERE topic = 'page_view_events') AS page_views,
  count(*) FILTER (WHERE topic = 'auth_events') AS auth_events,
  count(*) FILTER (WHERE topic = 'status_change_events') AS status_changes,
  coalesce(sum(duration) FILTER (WHERE topic = 'listen_events'), 0)::BIGINT AS listened_ms
FROM ({_EVENTS}) GROUP BY userId, sessionId"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT userId, sessionId, page, lead(page) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession) AS next_page,
                  lead(itemInSession) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession) AS nxt
           FROM ({_EVENTS}) WHERE topic = 'page_view_events' AND page IS NOT NULL),
c AS (SELECT page, next_page, count(*) AS n FROM v WHERE nxt IS NOT NULL GROUP BY page, next_page)
SELECT page, next_page, n, n / sum(n) OVER (PARTITION BY page) AS share FROM c"""

AUTH_OUTCOMES_SQL = f"""
SELECT auth, success, status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_EVENTS}) WHERE topic = 'auth_events' GROUP BY auth, success, status"""

STATUS_CHANGE_MIX_SQL = f"""
SELECT statusChangeType, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_EVENTS}) WHERE topic = 'status_change_events' GROUP BY statusChangeType"""

SUBSCRIPTION_MOVES_SQL = f"""
SELECT userId, sessionId, itemInSession, t AS "timestamp", prevLevel,
  CASE prevLevel WHEN 'free' THEN 'paid' WHEN 'paid' THEN 'free' END AS new_level,
  CASE prevLevel WHEN 'free' THEN 'upgrade' WHEN 'paid' THEN 'downgrade' END AS move
FROM ({_EVENTS}) WHERE topic = 'status_change_events' AND statusChangeType = 'subscription_change'"""

ITEM_SEQUENCE_GAPS_SQL = f"""
SELECT * FROM (
  SELECT userId, sessionId, max(itemInSession) AS max_item, count(DISTINCT itemInSession) AS distinct_items,
         max(itemInSession) + 1 - count(DISTINCT itemInSession) AS missing
  FROM ({_EVENTS}) GROUP BY userId, sessionId) WHERE missing > 0"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT t::DATE AS day, count(DISTINCT userId) AS active_users,
  count(DISTINCT userId) FILTER (WHERE topic = 'listen_events') AS listeners,
  count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM ({_EVENTS}) WHERE t IS NOT NULL GROUP BY 1"""

TOP_SONGS_DAILY_SQL = f"""
SELECT day, rank::INTEGER AS rank, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song COLLATE "binary", artist) AS rank FROM (
    SELECT t::DATE AS day, song, artist, count(*) AS plays FROM ({_EVENTS})
    WHERE topic = 'listen_events' AND t IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT userId, count(*) AS plays, coalesce(sum(duration), 0)::BIGINT AS listened_ms,
  count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
  count(DISTINCT t::DATE) AS active_days, min(t) AS first_play, max(t) AS last_play
FROM ({_EVENTS}) WHERE topic = 'listen_events' AND t IS NOT NULL GROUP BY userId"""

HTTP_OUTCOME_CHECK_SQL = f"""
SELECT * FROM (
  SELECT topic, userId, sessionId, itemInSession, page, method, status,
    CASE WHEN page IN ('NextSong', 'Login', 'Logout') THEN 'PUT' ELSE 'GET' END AS expected_method,
    (CASE WHEN page = 'NextSong' THEN 200 WHEN page IN ('Login', 'Logout') THEN 307 WHEN page = 'Error' THEN 404 ELSE 200 END)::BIGINT AS expected_status
  FROM ({_EVENTS}) WHERE topic = 'page_view_events'
  UNION ALL
  SELECT topic, userId, sessionId, itemInSession, NULL, method, status, 'PUT',
    (CASE WHEN success THEN 307 ELSE 401 END)::BIGINT
  FROM ({_EVENTS}) WHERE topic = 'auth_events')
WHERE method IS DISTINCT FROM expected_method OR status IS DISTINCT FROM expected_status"""

CONVERSION_FUNNEL_SQL = f"""
WITH s AS (
  SELECT userId, sessionId,
    coalesce(bool_or(topic = 'auth_events' AND success), false) AS login,
    coalesce(bool_or(topic = 'listen_events'), false) AS played,
    coalesce(bool_or(topic = 'page_view_events' AND page = 'Settings'), false) AS settings,
    coalesce(bool_or(topic = 'status_change_events' AND statusChangeType = 'subscription_change' AND prevLevel = 'free'), false) AS upgraded
  FROM ({_EVENTS}) GROUP BY userId, sessionId)
SELECT 'login' AS step, 1 AS step_order, count(*) FILTER (WHERE login) AS sessions FROM s
UNION ALL SELECT 'played', 2, count(*) FILTER (WHERE login AND played) FROM s
UNION ALL SELECT 'settings', 3, count(*) FILTER (WHERE login AND played AND settings) FROM s
UNION ALL SELECT 'upgraded', 4, count(*) FILTER (WHERE login AND played AND settings AND upgraded) FROM s"""

_CAL = "(SELECT range AS datetime FROM range(TIMESTAMP '2018-10-01 00:00:00', TIMESTAMP '2025-04-01 00:00:00', INTERVAL 1 HOUR))"

HOURLY_PLAYS_SQL = f"""
SELECT epoch(c.datetime)::BIGINT AS dateKey, c.datetime, (dayofweek(c.datetime) + 1)::INTEGER AS dayOfWeek,
  (dayofweek(c.datetime) + 1) IN (6, 7) AS weekendFlag, count(*) AS plays, count(DISTINCT e.userId) AS listeners
FROM ({_EVENTS}) e JOIN {_CAL} c ON c.datetime = date_trunc('hour', e.t)
WHERE e.topic = 'listen_events' GROUP BY c.datetime"""

WEEKEND_WEEKDAY_PLAYS_SQL = f"""
SELECT (dayofweek(c.datetime) + 1) IN (6, 7) AS weekendFlag, e.level, count(*) AS plays, count(DISTINCT e.userId) AS listeners,
  coalesce(sum(e.duration), 0)::BIGINT AS listened_ms
FROM ({_EVENTS}) e JOIN {_CAL} c ON c.datetime = date_trunc('hour', e.t)
WHERE e.topic = 'listen_events' GROUP BY 1, 2"""

TOP_ARTISTS_BY_STATE_SQL = f"""
SELECT state, rank::INTEGER AS rank, artist, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist) AS rank FROM (
    SELECT state, artist, count(*) AS plays, count(DISTINCT userId) AS listeners FROM ({_EVENTS})
    WHERE topic = 'listen_events' AND t IS NOT NULL AND state IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH e AS (SELECT userId, t::DATE AS day FROM ({_EVENTS}) WHERE t IS NOT NULL),
f AS (SELECT userId, min(day) AS first_day FROM e GROUP BY userId)
SELECT day, count(DISTINCT e.userId) FILTER (WHERE day = first_day) AS new_users,
  count(DISTINCT e.userId) FILTER (WHERE day <> first_day) AS returning_users
FROM e JOIN f USING (userId) GROUP BY day"""

RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT userId, date_trunc('week', t)::DATE AS week FROM ({_EVENTS}) WHERE t IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
sz AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INTEGER AS week_offset, any_value(sz.cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / any_value(sz.cohort_users) AS retention
FROM w JOIN c USING (userId) JOIN sz USING (cohort_week) GROUP BY 1, 2"""

UPGRADE_LATENCY_SQL = f"""
SELECT userId, first_upgrade, first_seen, registration_time,
  (first_upgrade::DATE - registration_time::DATE)::INTEGER AS days_since_registration,
  (first_upgrade::DATE - first_seen::DATE)::INTEGER AS days_since_first_seen
FROM (
  SELECT userId,
    min(t) FILTER (WHERE topic = 'status_change_events' AND statusChangeType = 'subscription_change' AND prevLevel = 'free') AS first_upgrade,
    min(t) AS first_seen,
    make_timestamp((min(registration) // 1000) * 1000000) AS registration_time
  FROM ({_EVENTS}) WHERE t IS NOT NULL GROUP BY userId)
WHERE first_upgrade IS NOT NULL"""

AGENTS_SQL = "(SELECT useragent, min(Browser) AS Browser, min(OS) AS OS FROM user_agents GROUP BY useragent)"

BROWSER_OS_MIX_SQL = f"""
WITH s AS (SELECT userId, sessionId, arg_min_null(userAgent, (itemInSession, topic)) AS ua FROM ({_EVENTS}) WHERE t IS NOT NULL GROUP BY ALL),
k AS (SELECT s.userId, CASE WHEN s.ua IS NULL THEN 'Unknown' ELSE coalesce(a.Browser, 'Other') END AS Browser,
             CASE WHEN s.ua IS NULL THEN 'Unknown' ELSE coalesce(a.OS, 'Other') END AS OS
      FROM s LEFT JOIN {AGENTS_SQL} a ON a.useragent = s.ua)
SELECT Browser, OS, count(*) AS sessions, count(DISTINCT userId) AS users FROM k GROUP BY ALL"""

ERROR_RATE_BY_BROWSER_SQL = f"""
SELECT CASE WHEN e.userAgent IS NULL THEN 'Unknown' ELSE coalesce(a.Browser, 'Other') END AS Browser,
  count(*) AS views, count(*) FILTER (WHERE page = 'Error') AS errors, count(*) FILTER (WHERE page = 'Error') / count(*) AS error_rate
FROM ({_EVENTS}) e LEFT JOIN {AGENTS_SQL} a ON a.useragent = e.userAgent
WHERE e.topic = 'page_view_events' AND e.t IS NOT NULL GROUP BY 1"""

USER_PROFILE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT userId, count(DISTINCT firstName) AS first_names, count(DISTINCT lastName) AS last_names,
         count(DISTINCT gender) AS genders, count(DISTINCT registration) AS registrations
  FROM ({_EVENTS}) GROUP BY userId)
WHERE first_names > 1 OR last_names > 1 OR genders > 1 OR registrations > 1"""

CATALOG_POPULARITY_COMPARE_SQL = f"""
WITH o AS (SELECT song, artist, count(*) AS observed FROM ({_EVENTS}) WHERE topic = 'listen_events' GROUP BY ALL),
b AS (SELECT p.track_id, p.listen_count, coalesce(o.observed, 0) AS observed
      FROM track_plays p LEFT JOIN o ON o.song = p.title AND o.artist = p.artist_name)
SELECT track_id, listen_count, observed,
  dense_rank() OVER (ORDER BY listen_count DESC)::INTEGER AS published_rank,
  dense_rank() OVER (ORDER BY observed DESC)::INTEGER AS observed_rank
FROM b"""

SKIP_RATE_BY_SONG_SQL = f"""
WITH e AS ({_EVENTS}),
i AS (SELECT userId, sessionId, itemInSession, min(ts) AS item_ts FROM e GROUP BY ALL),
n AS (SELECT *, lead(item_ts) OVER w AS next_ts, lead(itemInSession) OVER w AS next_item FROM i
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession)),
j AS (SELECT l.song, l.artist, coalesce(n.next_ts < l.ts + l.duration, false) AS skipped
      FROM e l JOIN n USING (userId, sessionId, itemInSession)
      WHERE l.topic = 'listen_events' AND n.next_item IS NOT NULL AND l.ts IS NOT NULL AND l.duration IS NOT NULL)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE skipped) AS skips,
  count(*) FILTER (WHERE skipped) / count(*) AS skip_rate FROM j GROUP BY ALL"""

FAILED_LOGIN_STREAKS_SQL = f"""
WITH a AS (SELECT userId, t, ts, kafka_partition, kafka_offset, success FROM ({_EVENTS})
           WHERE topic = 'auth_events' AND success IS NOT NULL AND NOT (success AND coalesce(auth = 'Logged Out', false))),
g AS (SELECT *, sum(success::INTEGER) OVER (PARTITION BY userId ORDER BY ts, kafka_partition, kafka_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wins FROM a)
SELECT userId, arg_min(t, (ts, kafka_partition, kafka_offset)) AS first_t, arg_max(t, (ts, kafka_partition, kafka_offset)) AS last_t,
  count(*) AS failures
FROM g WHERE NOT success GROUP BY userId, wins HAVING count(*) >= 3"""

LEVEL_CONSISTENCY_CHECK_SQL = f"""
WITH e AS (SELECT *, CASE WHEN topic = 'status_change_events' AND statusChangeType = 'subscription_change' THEN 1 ELSE 0 END AS is_change,
                  CASE prevLevel WHEN 'free' THEN 'paid' WHEN 'paid' THEN 'free' END AS implies FROM ({_EVENTS})),
o AS (SELECT *, sum(is_change) OVER w - is_change AS changes_before FROM e
      WINDOW w AS (PARTITION BY userId ORDER BY ts, kafka_partition, kafka_offset, topic ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT userId, changes_before + 1 AS k, implies FROM o WHERE is_change = 1 AND changes_before >= 0)
SELECT o.topic, o.userId, o.sessionId, o.itemInSession, o.level, m.implies AS implied_level
FROM o JOIN (SELECT o2.userId, (sum(o2.is_change) OVER w2) AS k, o2.implies FROM o o2 WHERE o2.is_change = 1
             WINDOW w2 AS (PARTITION BY o2.userId ORDER BY o2.ts, o2.kafka_partition, o2.kafka_offset, o2.topic
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) m
  ON m.userId = o.userId AND m.k = o.changes_before
WHERE o.level IS NOT NULL AND m.implies IS NOT NULL AND o.level <> m.implies"""

PLAYS_BY_HOUR_OF_WEEK_SQL = f"""
SELECT (dayofweek(t) + 1)::INTEGER AS dayOfWeek, hour(t)::INTEGER AS hour, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM ({_EVENTS}) WHERE topic = 'listen_events' AND t IS NOT NULL GROUP BY 1, 2"""
