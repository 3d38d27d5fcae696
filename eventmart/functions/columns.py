"""Scalar column functions: time conversion, keys, cleaning, casts and calendar parts.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation and work the same on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp in whole seconds; milliseconds are dropped."""
    seconds = (_c(col).cast("long") / 1000).cast("long")
    # Seconds beyond the timestamp range would overflow; such values are junk, not times.
    return F.when(F.abs(seconds) < F.lit(9_000_000_000_000), F.timestamp_seconds(seconds))


def utc_date(col: str | Column) -> Column:
    """The calendar date of a timestamp in the session zone, which jobs pin to UTC."""
    return F.to_date(_c(col))


def utc_hour(col: str | Column) -> Column:
    """A timestamp cut down to its hour."""
    return F.date_trunc("hour", _c(col))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values joined by '|'; nulls are skipped, as concat_ws does."""
    return F.md5(F.concat_ws("|", *[_c(c).cast("string") for c in cols]))


def clean_name(col: str | Column) -> Column:
    """Remove every double quote, then every pair of backslashes (one of three survives)."""
    no_quotes = F.regexp_replace(_c(col), '"', "")
    return F.regexp_replace(no_quotes, r"\\\\", "")


def null_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns with fixed values."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()})


def to_double(col: str | Column) -> Column:
    """Text to double: numbers parse, any case of 'nan' is NaN, anything else is null."""
    text = F.trim(_c(col).cast("string"))
    return F.when(F.lower(text) == "nan", F.lit(float("nan"))).otherwise(text.try_cast("double"))


def to_int(col: str | Column) -> Column:
    """Text to int through double, cut toward zero, so '5.0' gives 5; NaN and junk give null."""
    d = to_double(col)
    return F.when(F.isnan(d), F.lit(None)).otherwise(d.try_cast("int")).cast("int")


def typed_casts(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to 'double' or 'int' with the null-on-failure rules above."""
    conv = {"double": to_double, "int": to_int}
    return df.withColumns({name: conv[t](name) for name, t in types.items()})


def calendar_parts(ts: str | Column, weekend_days: tuple[int, ...] = (6, 7)) -> dict[str, Column]:
    """Calendar columns of an hour: epoch seconds, day of week (Sunday = 1), day of month,
    day of year, month, year and a weekend flag.

    The default weekend is days 6 and 7 of Spark's numbering, Friday and Saturday;
    pass (7, 1) for Saturday and Sunday.
    """
    t = _c(ts)
    return {
        "dateKey": F.unix_timestamp(t),
        "datetime": t,
        "dayOfWeek": F.dayofweek(t),
        "dayOfMonth": F.dayofmonth(t),
        "dayOfYear": F.dayofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekendFlag": F.dayofweek(t).isin(list(weekend_days)),
    }


def time_series(spark: SparkSession, start: str | Column, end: str | Column, step_seconds: int = 3600,
                column: str = "datetime") -> DataFrame:
    """Timestamps from start to end inclusive at a fixed step, generated in parallel.

    Uses ``spark.range`` over epoch seconds rather than one exploded array, so a
    long span is split across tasks instead of living in a single row.
    """
    bounds = spark.range(1).select(
        F.unix_timestamp(F.to_timestamp(start if isinstance(start, Column) else F.lit(start))).alias("s"),
        F.unix_timestamp(F.to_timestamp(end if isinstance(end, Column) else F.lit(end))).alias("e"),
    )
    return _series_from_bounds(spark, bounds, step_seconds, column)


def _series_from_bounds(spark: SparkSession, bounds: DataFrame, step_seconds: int, column: str) -> DataFrame:
    row = bounds.first()
    start, end = int(row["s"]), int(row["e"])
    n = (end - start) // step_seconds + 1
    return spark.range(0, max(n, 0), numPartitions=max(1, min(64, n // 50000 + 1))).select(
        F.timestamp_seconds(F.lit(start) + F.col("id") * F.lit(step_seconds)).alias(column)
    )


def http_outcome(page: str | Column, success: str | Column | None = None) -> tuple[Column, Column]:
    """The app's method and status for a page view or auth outcome.

    NextSong is PUT 200; Login and Logout are PUT 307, or 401 when the login
    failed; Error is GET 404; any other page is GET 200.
    """
    p = _c(page)
    failed = F.lit(False) if success is None else F.coalesce(~_c(success), F.lit(False))
    method = F.when(p.isin("NextSong", "Login", "Logout"), F.lit("PUT")).otherwise(F.lit("GET"))
    status = (
        F.when(p == "NextSong", F.lit(200))
        .when(p.isin("Login", "Logout") & failed, F.lit(401))
        .when(p.isin("Login", "Logout"), F.lit(307))
        .when(p == "Error", F.lit(404))
        .otherwise(F.lit(200))
        .cast("long")
    )
    return method, status
