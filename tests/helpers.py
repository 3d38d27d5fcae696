"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

INPUT_TABLES = ["topic_messages", "song_catalog", "state_codes", "track_features", "track_plays", "user_agents"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if not math.isfinite(v):
            return str(v)
        if v == int(v) and abs(v) < 1e15:
            return int(v)
        return float(f"{v:.9g}")
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(data_dir: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())
