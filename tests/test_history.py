"""Type-2 history: hand-written cases and a brute-force check on random input."""

import datetime as dt
import hashlib
import random
import re

from eventmart.operators.history import change_flags, dim_users, user_observations, with_versions

LISTEN_DDL = ("userId string, timestamp timestamp, ts long, kafka_partition int, kafka_offset long, level string, "
              "firstName string, lastName string, gender string, registration_time timestamp")


def _listen(user, when, level, first="Ann", last="Lee", gender="F", offset=0, reg=None):
    ts = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (user, when, ts, 0, offset, level, first, last, gender, reg)


def _history(spark, rows):
    return dim_users(spark.createDataFrame(rows, LISTEN_DDL)).orderBy("userId", "row_activation_date", "userKey").collect()


def test_basic_history(spark):
    rows = [_listen("u", dt.datetime(2024, 1, 1, 9), "free", offset=1),
            _listen("u", dt.datetime(2024, 1, 2, 9), "free", offset=2),
            _listen("u", dt.datetime(2024, 1, 5, 9), "paid", offset=3)]
    h = _history(spark, rows)
    assert [(r.level, str(r.row_activation_date), str(r.row_expiration_date), r.current_row) for r in h] == [
        ("free", "2024-01-01", "2024-01-05", 0), ("paid", "2024-01-05", "9999-12-31", 1)]
    key = hashlib.md5(b"u|free|2024-01-01 09:00:00").hexdigest()
    assert h[0].userKey == key


def test_same_day_change_leaves_empty_interval_and_plays_take_the_last(spark):
    rows = [_listen("u", dt.datetime(2024, 1, 1, 9), "free", offset=1),
            _listen("u", dt.datetime(2024, 1, 1, 15), "paid", offset=2)]
    listens = spark.createDataFrame(rows, LISTEN_DDL)
    h = dim_users(listens)
    got = sorted((r.level, str(r.row_activation_date), str(r.row_expiration_date)) for r in h.collect())
    assert got == [("free", "2024-01-01", "2024-01-01"), ("paid", "2024-01-01", "9999-12-31")]
    plays = listens.select("userId", "timestamp")
    levels = [r.level for r in with_versions(plays, h, "timestamp", ("level",)).collect()]
    assert levels == ["paid", "paid"]


def test_name_change_and_null_levels(spark):
    rows = [_listen("u", dt.datetime(2024, 1, 1), "free", offset=1),
            _listen("u", dt.datetime(2024, 1, 2), "free", last="Kim", offset=2),
            _listen("v", dt.datetime(2024, 1, 1), "free", offset=3),
            _listen("v", dt.datetime(2024, 1, 2), None, offset=4),
            _listen("v", dt.datetime(2024, 1, 3), None, offset=5),
            _listen("v", dt.datetime(2024, 1, 4), "free", offset=6)]
    h = _history(spark, rows)
    assert len([r for r in h if r.userId == "u"]) == 2
    assert [r.level for r in h if r.userId == "v"] == ["free", None, "free"]


def test_one_second_tie_keeps_greatest_position(spark):
    t = dt.datetime(2024, 1, 1, 9)
    rows = [_listen("u", t, "free", offset=1), _listen("u", t, "paid", offset=2)]
    h = _history(spark, rows)
    assert [r.level for r in h] == ["paid"]


def _brute_force(rows):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], {})
        cur = by_user[r[0]].get(r[1])
        if cur is None or (r[2], r[3], r[4]) > (cur[2], cur[3], cur[4]):
            by_user[r[0]][r[1]] = r
    out = set()
    for user, obs in by_user.items():
        seq = [obs[t] for t in sorted(obs)]
        versions = []
        prev = None
        for r in seq:
            vals = (r[5], r[6] or "Unknown", r[7] or "Unknown", r[8] or "Unknown")
            if prev is None or vals != prev:
                versions.append([r[1], vals, []])
            versions[-1][2].append(r[9])
            prev = vals
        for i, (start, vals, regs) in enumerate(versions):
            nxt = versions[i + 1][0].date() if i + 1 < len(versions) else dt.date(9999, 12, 31)
            regs = [x for x in regs if x is not None]
            out.add((user, vals[1], vals[2], vals[3], vals[0], min(regs) if regs else None, start.date(), nxt,
                     int(i + 1 == len(versions))))
    return out


def test_matches_brute_force_on_random_input(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        user = "1" if rnd.random() < 0.35 else str(rnd.randint(2, 12))
        when = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        level = rnd.choice(["free", "paid", "paid", None])
        last = rnd.choice(["Lee", "Lee", "Lee", None, "Kim"])
        reg = rnd.choice([None, base - dt.timedelta(days=rnd.randint(1, 90))])
        rows.append(_listen(user, when, level, last=last, offset=i, reg=reg))
    got = {(r.userId, r.firstName, r.lastName, r.gender, r.level, r.registration_time, r.row_activation_date,
            r.row_expiration_date, r.current_row) for r in dim_users(spark.createDataFrame(rows, LISTEN_DDL)).collect()}
    assert got == _brute_force(rows)


def test_observations_are_shuffled_once(spark):
    obs = user_observations(spark.createDataFrame([_listen("u", dt.datetime(2024, 1, 1, 9), "free")], LISTEN_DDL))
    plan = change_flags(obs, bucket="_hour")._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))) == {"userId, _hour", "userId"}
