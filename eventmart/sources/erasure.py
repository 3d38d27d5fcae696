"""Erasing one user's rows from stored tables on request.

Tables are kept in parts; for the tables of events a part is a bucket of users, so erasing
someone reads and rewrites one part of each. The rewritten part is committed before the old
files go, so readers see the table with the user or without, never half of it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import checkpoint_root
from eventmart.sources.sinks import append_table, read_if_exists
from eventmart.sources.versioned import VersionedTable

BUCKET = "user_bucket"


def in_buckets(rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Rows with the bucket of their userId, by which event tables are split; null without one."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64("userId"), F.lit(buckets)).cast("int") + F.when(F.col("userId").isNotNull(), 0))


def names_user(payload: Column, user: str) -> Column:
    """Whether a payload, whole or cut off, gives the user's id; one cut off within the id counts if it may be theirs."""
    return payload.rlike(r'"userId"\s*:\s*"?' + re.escape(user) + r'("|\s*[,}]|\s*$)')


def erase_rows(table: VersionedTable, theirs: DataFrame | Column, on: str | None = None) -> dict[str, int]:
    """Remove rows that meet a condition, or whose column ``on`` is in the table ``theirs``.

    Only parts that hold such rows are rewritten. Returns the numbers of rows before, erased and left.
    """
    rows = table.read()
    if rows is None:
        return {"rows_before": 0, "rows_erased": 0, "rows_left": 0}
    before = rows.count()
    if on is None:
        theirs = F.coalesce(theirs, F.lit(False))
        gone, kept = rows.where(theirs), rows.where(~theirs)
    else:
        gone, kept = rows.join(theirs, on, "left_semi"), rows.join(theirs, on, "left_anti")
    # A row per part that holds the user.
    found = gone.groupBy(table.part).count().collect()
    if found:
        parts = [r[0] for r in found]
        known = F.coalesce(F.col(table.part).isin([p for p in parts if p is not None]), F.lit(None in parts))
        table.replace(kept.where(known), parts)
        table.remove_replaced()
    erased = sum(r[1] for r in found)
    return {"rows_before": before, "rows_erased": erased, "rows_left": before - erased}


def erase_user(spark: SparkSession, user: str, events: dict[str, VersionedTable], history: VersionedTable, facts: VersionedTable,
               quarantine: VersionedTable, erased_users: str) -> dict[str, dict[str, int]]:
    """Erase a user from event tables, the user history, the facts and the quarantine.

    The user is first put on the list at ``erased_users``, as a hash of the id, so that an
    ingest that runs meanwhile or later leaves their events out (see ``without_erased``).
    Returns row counts of every table but the quarantine, by the names given and ``dim_users``
    and ``fact_stream``. A run that ended early can be repeated: the history, which leads to
    the facts, is erased after them.
    """
    append_table(spark.createDataFrame([(user,)], "userId string").select(_hashed("userId").alias("user_hash")).coalesce(1), erased_users)
    checkpoint_root(spark)
    theirs = F.col("userId") == user
    counts = {name: erase_rows(table, theirs) for name, table in events.items()}
    versions = history.read()
    if versions is not None:
        # Written down first: the history's own files go before the counts are read.
        keys = versions.where(theirs).select("userKey").distinct().checkpoint()
        counts["fact_stream"] = erase_rows(facts, keys, on="userKey")
    counts["dim_users"] = erase_rows(history, theirs)
    erase_rows(quarantine, names_user(F.col("payload"), user))
    return counts


def _hashed(user: str) -> Column:
    return F.sha2(user, 256)


def without_erased(rows: DataFrame, erased_users: str) -> DataFrame:
    """Rows whose userId isn't on the list of erased users; rows without one stay."""
    erased = read_if_exists(rows.sparkSession, erased_users)
    return rows if erased is None else rows.join(erased, _hashed("userId") == erased["user_hash"], "left_anti")
