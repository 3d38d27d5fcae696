"""Behaviour analytics over app events: sessions, pages, logins, plays and users.

Most reports are grouped aggregates with partial aggregation, so a busy user
or a hit song is combined on the map side before any shuffle.  Ordered work
inside a session or a user goes through the bucketed helpers in ``ordered``.
Shares divide by totals computed as scalar subqueries rather than by a
window over the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import epoch_ms_to_timestamp, http_outcome, utc_date
from eventmart.operators.events import SESSION
from eventmart.operators.ordered import next_values, running_aggregate
from eventmart.schemas import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE, TOPICS


def _topic(events: DataFrame, topic: str) -> DataFrame:
    return events.where(F.col("topic") == topic)


def _share(total: DataFrame) -> Column:
    return (F.col("n") / total.agg(F.count(F.lit(1))).scalar()).cast("double")


def _ts_last() -> Column:
    """Event time in ms for ordering, with events of unknown time placed after all others."""
    return F.coalesce(F.col("ts"), F.lit(9_223_372_036_854_775_807))


def _ts_bucket() -> Column:
    """Hour bucket of the ordering time above."""
    return F.floor(F.col("_ts") / F.lit(3_600_000))


def _item_bucket() -> Column:
    return F.floor(F.col("itemInSession") / F.lit(4096))


def session_summary(events: DataFrame) -> DataFrame:
    """Per (userId, sessionId): first and last event time, events per topic, time listened."""
    return events.groupBy(*SESSION).agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
        F.count_if(F.col("topic") == LISTEN).alias("listens"),
        F.count_if(F.col("topic") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("topic") == AUTH).alias("auth_events"),
        F.count_if(F.col("topic") == STATUS_CHANGE).alias("status_changes"),
        F.coalesce(F.sum(F.when(F.col("topic") == LISTEN, F.col("duration"))), F.lit(0)).cast("long").alias("listened_ms"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count and share of each step from one page view to the next within a session."""
    views = _topic(events, PAGE_VIEW).where(F.col("page").isNotNull()).select(*SESSION, "itemInSession", "page")
    steps = next_values(views, SESSION, "itemInSession", ["page"], _item_bucket()).where("has_next")
    counts = steps.groupBy("page", F.col("next_page")).agg(F.count(F.lit(1)).alias("n"))
    leaving = counts.groupBy("page").agg(F.sum("n").alias("_out"))
    return counts.join(leaving, "page").select(
        "page", "next_page", "n", (F.col("n") / F.col("_out")).cast("double").alias("share")
    )


def auth_outcomes(events: DataFrame) -> DataFrame:
    """Count and share of auth events by auth state, success and status."""
    auth = _topic(events, AUTH)
    counts = auth.groupBy("auth", "success", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("auth", "success", "status", "n", _share(auth).alias("share"))


def status_change_mix(events: DataFrame) -> DataFrame:
    """Count and share of each status-change type."""
    changes = _topic(events, STATUS_CHANGE)
    counts = changes.groupBy("statusChangeType").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("statusChangeType", "n", _share(changes).alias("share"))


def subscription_moves(events: DataFrame) -> DataFrame:
    """Each subscription change labelled an upgrade or a downgrade, with the new level."""
    subs = _topic(events, STATUS_CHANGE).where(F.col("statusChangeType") == "subscription_change")
    new_level = F.when(F.col("prevLevel") == "free", "paid").when(F.col("prevLevel") == "paid", "free")
    move = F.when(F.col("prevLevel") == "free", "upgrade").when(F.col("prevLevel") == "paid", "downgrade")
    return subs.select(
        "userId", "sessionId", "itemInSession", F.col("t").alias("timestamp"), "prevLevel",
        new_level.alias("new_level"), move.alias("move"),
    )


def http_outcome_check(events: DataFrame) -> DataFrame:
    """Page views and auth events whose method or status breaks the app's rule."""
    views = _topic(events, PAGE_VIEW)
    m, s = http_outcome("page")
    views = views.select("topic", "userId", "sessionId", "itemInSession", "page", "method", "status",
                         m.alias("expected_method"), s.alias("expected_status"))
    auth = _topic(events, AUTH).select(
        "topic", "userId", "sessionId", "itemInSession", F.lit(None).cast("string").alias("page"),
        "method", "status", F.lit("PUT").alias("expected_method"),
        F.when(F.col("success"), F.lit(307)).otherwise(F.lit(401)).cast("long").alias("expected_status"),
    )
    both = views.unionByName(auth)
    ok = F.col("method").eqNullSafe(F.col("expected_method")) & F.col("status").eqNullSafe(F.col("expected_status"))
    return both.where(~ok)


FUNNEL_STEPS = ["login", "played", "settings", "upgraded"]


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each step: successful login, a play, a settings view, an upgrade."""
    flags = events.groupBy(*SESSION).agg(
        F.bool_or((F.col("topic") == AUTH) & F.col("success")).alias("login"),
        F.bool_or(F.col("topic") == LISTEN).alias("played"),
        F.bool_or((F.col("topic") == PAGE_VIEW) & (F.col("page") == "Settings")).alias("settings"),
        F.bool_or((F.col("topic") == STATUS_CHANGE) & (F.col("statusChangeType") == "subscription_change")
                  & (F.col("prevLevel") == "free")).alias("upgraded"),
    )
    reached = []
    cond = F.lit(True)
    for step in FUNNEL_STEPS:
        cond = cond & F.coalesce(F.col(step), F.lit(False))
        reached.append(F.count_if(cond).alias(step))
    totals = flags.agg(*reached)
    stack = ", ".join(f"'{s}', {i + 1}, `{s}`" for i, s in enumerate(FUNNEL_STEPS))
    return totals.select(F.expr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, step_order, sessions)")).select(
        "step", F.col("step_order").cast("int"), F.col("sessions").cast("long")
    )


def skip_rate_by_song(events: DataFrame) -> DataFrame:
    """Share of plays of each song cut short by the session's next event."""
    items = events.groupBy(*SESSION, "itemInSession").agg(F.min("ts").alias("item_ts"))
    nxt = next_values(items, SESSION, "itemInSession", ["item_ts"], _item_bucket())
    listens = _topic(events, LISTEN).select(*SESSION, "itemInSession", "song", "artist", "ts", "duration")
    judged = listens.join(nxt.select(*SESSION, "itemInSession", "next_item_ts", "has_next"),
                          [*SESSION, "itemInSession"]).where(
        F.col("has_next") & F.col("ts").isNotNull() & F.col("duration").isNotNull()
    )
    skipped = F.coalesce(F.col("next_item_ts") < F.col("ts") + F.col("duration"), F.lit(False))
    counts = judged.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skips"))
    return counts.withColumn("skip_rate", (F.col("skips") / F.col("plays")).cast("double"))


def failed_login_streaks(events: DataFrame) -> DataFrame:
    """Runs of three or more consecutive failed logins by one user."""
    attempts = _topic(events, AUTH).where(
        F.col("success").isNotNull() & ~(F.col("success") & F.coalesce(F.col("auth") == "Logged Out", F.lit(False)))
    ).select("userId", "t", _ts_last().alias("_ts"), "kafka_partition", "kafka_offset", "success")
    order = ["_ts", "kafka_partition", "kafka_offset"]
    # Each attempt belongs to the streak after the latest success at or before it.
    numbered = running_aggregate(attempts, ["userId"], order, F.col("success").cast("int"), "_wins",
                                 _ts_bucket(), how="sum")
    fails = numbered.where(~F.col("success"))
    pos = F.struct(*[F.col(c) for c in order])
    runs = fails.groupBy("userId", "_wins").agg(
        F.min_by("t", pos).alias("first_t"), F.max_by("t", pos).alias("last_t"), F.count(F.lit(1)).alias("failures")
    )
    return runs.where(F.col("failures") >= 3).select("userId", "first_t", "last_t", "failures")


def item_sequence_gaps(events: DataFrame) -> DataFrame:
    """Sessions whose item counter skips numbers."""
    s = events.groupBy(*SESSION).agg(
        F.max("itemInSession").alias("max_item"), F.count_distinct("itemInSession").alias("distinct_items")
    )
    return s.withColumn("missing", F.col("max_item") + 1 - F.col("distinct_items")).where(F.col("missing") > 0)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per UTC day, with listeners and paid users."""
    per_user = events.where(F.col("t").isNotNull()).groupBy(utc_date("t").alias("day"), "userId").agg(
        F.bool_or(F.col("topic") == LISTEN).alias("listened"),
        F.bool_or(F.col("level") == "paid").alias("paid"),
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("listened").alias("listeners"),
        F.count_if(F.coalesce(F.col("paid"), F.lit(False))).alias("paid_users"),
    )


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Daily users split into those first seen that day and those seen before."""
    days = events.where(F.col("t").isNotNull()).select("userId", utc_date("t").alias("day")).distinct()
    first = events.where(F.col("t").isNotNull()).groupBy("userId").agg(utc_date(F.min("t")).alias("first_day"))
    tagged = days.join(first, "userId")
    return tagged.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") != F.col("first_day")).alias("returning_users"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention of users grouped by the Monday-starting week they were first seen."""
    timed = events.where(F.col("t").isNotNull())
    weeks = timed.select("userId", F.to_date(F.date_trunc("week", "t")).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = weeks.join(cohort, "userId").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention"),
    )


def upgrade_latency(events: DataFrame) -> DataFrame:
    """Time from registration and from first seen to each user's first upgrade."""
    timed = events.where(F.col("t").isNotNull())
    per_user = timed.groupBy("userId").agg(
        F.min(F.when((F.col("topic") == STATUS_CHANGE) & (F.col("statusChangeType") == "subscription_change")
                     & (F.col("prevLevel") == "free"), F.col("t"))).alias("first_upgrade"),
        F.min("t").alias("first_seen"),
        F.min("registration").alias("_reg"),
    ).where(F.col("first_upgrade").isNotNull())
    reg = epoch_ms_to_timestamp("_reg")
    return per_user.select(
        "userId", "first_upgrade", "first_seen", reg.alias("registration_time"),
        F.datediff(utc_date("first_upgrade"), utc_date(reg)).alias("days_since_registration"),
        F.datediff(utc_date("first_upgrade"), utc_date("first_seen")).alias("days_since_first_seen"),
    )


def listening_time_per_user(events: DataFrame) -> DataFrame:
    """Plays, time listened, distinct songs, active days, first and last play per user."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull())
    song = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return plays.groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("listened_ms"),
        F.count_distinct(song).alias("distinct_songs"),
        F.count_distinct(utc_date("t")).alias("active_days"),
        F.min("t").alias("first_play"),
        F.max("t").alias("last_play"),
    )


def _top_k(counts: DataFrame, part: str, order: list[Column], k: int) -> DataFrame:
    # A rank filter over a window lets Spark keep only the top rows of each
    # group per task before the shuffle.
    w = Window.partitionBy(part).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_songs_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs of each UTC day."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy(utc_date("t").alias("day"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    top = _top_k(counts, "day", [F.col("plays").desc(), F.col("song"), F.col("artist")], k)
    return top.select("day", F.col("rank").cast("int"), "song", "artist", "plays")


def top_artists_by_state(events: DataFrame, k: int = 5) -> DataFrame:
    """The k most played artists in each state code sent with the plays."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull() & F.col("state").isNotNull() & F.col("artist").isNotNull())
    per_user = plays.groupBy("state", "artist", "userId").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("state", "artist").agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    top = _top_k(counts, "state", [F.col("plays").desc(), F.col("artist")], k)
    return top.select("state", F.col("rank").cast("int"), "artist", F.col("plays").cast("long"), "listeners")


def hourly_plays(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Plays and listeners per calendar hour, with the calendar's day of week and weekend flag."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull())
    per_user = plays.groupBy(F.date_trunc("hour", "t").alias("datetime"), "userId").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_user.groupBy("datetime").agg(F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    cal = hours.select("dateKey", "datetime", "dayOfWeek", "weekendFlag")
    return per_hour.join(cal, "datetime").select("dateKey", "datetime", "dayOfWeek", "weekendFlag", "plays", "listeners")


def weekend_weekday_plays(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Plays, listeners and time listened on weekend versus other calendar hours, by level."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull()).withColumn("datetime", F.date_trunc("hour", "t"))
    cal = hours.select("datetime", "weekendFlag")
    joined = plays.join(cal, "datetime")
    per_user = joined.groupBy("weekendFlag", "level", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration").alias("ms")
    )
    return per_user.groupBy("weekendFlag", "level").agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.coalesce(F.sum("ms"), F.lit(0)).cast("long").alias("listened_ms"),
    )


def agent_lookup(agents: DataFrame) -> DataFrame:
    """Browser and OS per user agent string; a fixed list of a few dozen rows, broadcast."""
    return F.broadcast(agents.groupBy(F.col("useragent").alias("_agent")).agg(
        F.min("Browser").alias("Browser"), F.min("OS").alias("OS")))


def agent_kinds(agents: DataFrame) -> DataFrame:
    """The user agents of ``agent_lookup``, numbered from 1 on."""
    return agent_lookup(agents).withColumn("_kind", F.row_number().over(Window.orderBy("_agent")))


def _classify_agent(df: DataFrame, agents: DataFrame, agent_col: str = "userAgent") -> DataFrame:
    j = df.join(agent_lookup(agents), F.col(agent_col) == F.col("_agent"), "left").drop("_agent")
    unknown = F.col(agent_col).isNull()
    return j.withColumns({
        "Browser": F.when(unknown, "Unknown").otherwise(F.coalesce("Browser", F.lit("Other"))),
        "OS": F.when(unknown, "Unknown").otherwise(F.coalesce("OS", F.lit("Other"))),
    })


def browser_os_mix(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Sessions and users by browser and OS of each session's first event that has a time.

    Each event's agent becomes the number of its browser and OS before events are grouped, and its place
    in the session a number too: groups of such rows are small and need no sort. Copies of an event may stay.
    """
    kinds = F.broadcast(agent_kinds(agents))
    numbered = events.where("ts is not null").select(*SESSION, "itemInSession", "topic", "userAgent").join(kinds, F.col("userAgent") == F.col("_agent"), "left")
    kind = F.when(F.col("userAgent").isNull(), -1).otherwise(F.coalesce("_kind", F.lit(0)))
    topic = F.array_position(F.array(*map(F.lit, sorted(TOPICS))), F.col("topic"))
    first = numbered.groupBy(*SESSION).agg(F.min_by(kind, F.col("itemInSession").cast("decimal(20,0)") * 8 + topic).alias("_first"))
    name = lambda column: F.when(F.col("_first") == -1, "Unknown").otherwise(F.coalesce(column, F.lit("Other"))).alias(column)
    tagged = first.join(kinds, F.col("_first") == F.col("_kind"), "left").select("userId", name("Browser"), name("OS"))
    per_user = tagged.groupBy("Browser", "OS", "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("Browser", "OS").agg(F.sum("n").cast("long").alias("sessions"), F.count(F.lit(1)).alias("users"))


def error_rate_by_browser(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Share of page views that hit the error page, per browser; views without a time don't count."""
    views = _topic(events, PAGE_VIEW).where("t is not null").select("userAgent", "page")
    tagged = _classify_agent(views, agents)
    return tagged.groupBy("Browser").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("page") == "Error").alias("errors")
    ).withColumn("error_rate", (F.col("errors") / F.col("views")).cast("double"))


def level_consistency_check(events: DataFrame) -> DataFrame:
    """Events whose level disagrees with the level implied by the user's previous
    subscription change (after prevLevel 'free' the user is 'paid', and the reverse)."""
    order = ["_ts", "kafka_partition", "kafka_offset", "topic"]
    is_change = (F.col("topic") == STATUS_CHANGE) & F.coalesce(F.col("statusChangeType") == "subscription_change", F.lit(False))
    implies = F.when(F.col("prevLevel") == "free", "paid").when(F.col("prevLevel") == "paid", "free")
    base = events.withColumn("_ts", _ts_last()).select("topic", "userId", "sessionId", "itemInSession", "level", *order[:3],
                         F.when(is_change, F.struct(*[F.col(c) for c in order], implies.alias("_implies"))).alias("_mark"))
    # The latest subscription change strictly before each event: a running max of change positions.
    marked = running_aggregate(base, ["userId"], order, F.col("_mark"), "_last", _ts_bucket(),
                               how="max", inclusive=False)
    implied = F.col("_last._implies")
    return marked.where(F.col("level").isNotNull() & implied.isNotNull() & (F.col("level") != implied)).select(
        "topic", "userId", "sessionId", "itemInSession", "level", implied.alias("implied_level")
    )


def user_profile_changes(events: DataFrame) -> DataFrame:
    """Users whose names, gender or registration vary between events."""
    counts = events.groupBy("userId").agg(
        F.count_distinct("firstName").alias("first_names"),
        F.count_distinct("lastName").alias("last_names"),
        F.count_distinct("gender").alias("genders"),
        F.count_distinct("registration").alias("registrations"),
    )
    return counts.where(
        (F.col("first_names") > 1) | (F.col("last_names") > 1) | (F.col("genders") > 1) | (F.col("registrations") > 1)
    )


def catalog_popularity_compare(events: DataFrame, track_plays: DataFrame) -> DataFrame:
    """Published play counts per track against plays observed in the feed, with dense ranks."""
    from eventmart.operators.ranking import dense_rank_desc

    observed = _topic(events, LISTEN).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("observed"))
    tracks = track_plays.select("track_id", "listen_count", "title", "artist_name")
    joined = tracks.join(observed, (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist")), "left")
    # Several tracks can share a title and artist; each counts the same plays.
    base = joined.select("track_id", "listen_count", F.coalesce("observed", F.lit(0)).cast("long").alias("observed"))
    ranked = dense_rank_desc(base, "listen_count", "published_rank")
    ranked = dense_rank_desc(ranked, "observed", "observed_rank")
    return ranked.select("track_id", "listen_count", "observed", "published_rank", "observed_rank")


def plays_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC day of week (Sunday = 1) and hour of day."""
    plays = _topic(events, LISTEN).where(F.col("t").isNotNull())
    per_user = plays.groupBy(F.dayofweek("t").alias("dayOfWeek"), F.hour("t").alias("hour"), "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("dayOfWeek", "hour").agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )
