"""The daily summary, a gold table that follows the fact table day by day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import star
from eventmart.sources.sinks import overwrite_table, read_if_exists
from eventmart.sources.versioned import VersionedTable
from eventmart.streaming.pipeline import fact_table, silver_tables

COLUMNS = ["day", "by_state", "by_level", "state", "level", "plays", "listeners", "songs", "artists"]
_SOURCE = "day string, versions string"


def daily_summary(wide: DataFrame) -> DataFrame:
    """Plays, listeners, songs and artists per day: as a whole, by state, by level and by both.

    ``by_state`` and ``by_level`` tell a row that isn't split by a column from one whose
    value is null.
    """
    counted = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in ("userId", "songKey", "artistKey")]))
    rows = wide.select(F.to_date("timestamp").alias("day"), "state", "level", counted.alias("counted")).select("day", "state", "level", "counted.*")
    # Dealt out by day and value once, all that is distinct in a day or in a part of it is found without another shuffle.
    once = rows.repartition("day", "kind", "value").groupBy("day", "kind", "value", "state", "level").agg(F.count("*").alias("n"))
    splits = F.array(*[F.struct(F.lit(s).alias("by_state"), F.lit(v).alias("by_level")) for s in (False, True) for v in (False, True)])
    split = once.withColumn("split", F.explode(splits)).select("day", "kind", "value", "n", "split.*", F.when(F.col("split.by_state"), F.col("state")).alias("state"), F.when(F.col("split.by_level"), F.col("level")).alias("level"))
    group = ["day", "by_state", "by_level", "state", "level"]
    of = lambda kind, column: F.when(F.col("kind") == kind, F.col(column))
    return split.groupBy("kind", "value", *group).agg(F.sum("n").alias("n")).groupBy(*group).agg(
        F.sum(of("userId", "n")).alias("plays"), F.count(of("userId", "value")).alias("listeners"),
        F.count(of("songKey", "value")).alias("songs"), F.count(of("artistKey", "value")).alias("artists"),
    ).select(*COLUMNS)


def summary_table(spark: SparkSession, root: str) -> VersionedTable:
    """The daily summary of a pipeline, split by day."""
    return VersionedTable(spark, f"{root}/gold/daily_summary", "day")


def refresh_daily_summary(spark: SparkSession, root: str) -> list[datetime.date]:
    """Sum up the days whose facts were added to or repaired since the last refresh.

    Other days are neither read nor written. Returns the refreshed days.
    """
    facts, sources = fact_table(spark, root), f"{root}/gold/daily_summary_sources"
    now, before = facts.versions(), read_if_exists(spark, sources)
    seen = {} if before is None else dict(before.select("day", "versions").collect())  # a row per day
    changed = sorted(day for day in now.keys() | seen.keys() if day is not None and now.get(day) != seen.get(day))
    if not changed:
        return []
    days, silver = [datetime.date.fromisoformat(day) for day in changed], silver_tables(spark, root)
    dimensions = [silver[name] for name in ("dim_users", "dim_artists", "dim_songs", "dim_location", "dim_datetime")]
    summary_table(spark, root).replace(daily_summary(star.wide_fact(facts.read().where(F.col("date_part").isin(days)), *dimensions)), days)
    # Recorded last: a run that ends before this does the same days again.
    done = spark.createDataFrame([(day, versions) for day, versions in now.items() if day is not None], _SOURCE)
    overwrite_table(done.coalesce(1), sources)
    return days
