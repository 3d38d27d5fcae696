"""The whole pipeline, feed to wide view, each stage awaited before the next.

1. Feed to raw and bronze, one incremental query per topic and layer.
2. Silver dimensions from the bronze listen table: user history, locations,
   songs, artists, and a calendar widened to cover every play.
3. Gold facts: the bronze listen table read as a stream and joined to static
   snapshots of the dimensions. Each micro-batch is committed once to a table
   split by event date, so dates whose keys went stale can be repaired later.
4. The wide view over the facts and dimensions, stored in the catalogue.

All state lives under one root folder, so a second run over the same input
resumes from the checkpoints and writes nothing new.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import dimensions, history, star
from eventmart.schemas import LISTEN
from eventmart.sources.sinks import overwrite_table, publish_view, read_if_exists
from eventmart.sources.streams import message_stream, table_stream
from eventmart.sources.tables import read_table, table_path
from eventmart.sources.versioned import VersionedTable
from eventmart.streaming import ingest
from eventmart.streaming.runner import await_all, incremental_run


def build_silver(spark: SparkSession, data_dir: str, root: str, covering: bool = True, before: str | None = None) -> None:
    """Write the five dimensions and the user-day lookup from the bronze listen table.
    With ``covering`` the calendar is widened to every play's hour. Tables that were
    built from the same files before are left alone. ``before`` leaves out what arrived
    from that day on."""
    listens = spark.read.parquet(f"{root}/bronze/{LISTEN}")
    if before is not None:
        listens = listens.where(F.col("kafka_timestamp") < F.lit(before).cast("timestamp"))
    catalog = read_table(spark, data_dir, "song_catalog")
    states = read_table(spark, data_dir, "state_codes")
    files = sorted(file for df in (listens, catalog, states) for file in df.inputFiles())
    source = hashlib.sha256("\n".join([str(covering), str(before), *files]).encode()).hexdigest()
    built = read_if_exists(spark, f"{root}/silver/built_from")
    if built is not None and built.first()[0] == source:
        return
    plays = star.plays(listens)
    overwrite_table(history.in_order(history.dim_users(listens)), f"{root}/silver/dim_users")
    users = spark.read.parquet(f"{root}/silver/dim_users")
    overwrite_table(dimensions.dim_location(dimensions.location_candidates(listens), states), f"{root}/silver/dim_location")
    overwrite_table(dimensions.dim_songs(catalog), f"{root}/silver/dim_songs")
    overwrite_table(dimensions.dim_artists(catalog), f"{root}/silver/dim_artists")
    calendar = dimensions.covering_calendar(spark, plays) if covering else dimensions.dim_datetime(spark)
    overwrite_table(calendar, f"{root}/silver/dim_datetime")
    overwrite_table(star.user_day_keys(plays, users), f"{root}/silver/user_day_keys")
    overwrite_table(spark.createDataFrame([(source,)], "source string").coalesce(1), f"{root}/silver/built_from")


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ["dim_users", "dim_artists", "dim_songs", "dim_location", "dim_datetime", "user_day_keys"]
    return {n: spark.read.parquet(f"{root}/silver/{n}") for n in names}


def fact_table(spark: SparkSession, root: str) -> VersionedTable:
    """The fact table of a pipeline, split by event date."""
    return VersionedTable(spark, f"{root}/gold/fact_stream", "date_part")


def resolved(plays: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of plays by the silver tables."""
    return star.resolve_keys(plays, silver["dim_users"], silver["dim_artists"], silver["dim_songs"], silver["dim_location"],
                             silver["dim_datetime"], user_days=silver["user_day_keys"])


def fact_query(spark: SparkSession, root: str):
    """Start the stream from bronze listens to the fact table."""
    facts = resolved(star.plays(table_stream(spark, f"{root}/bronze/{LISTEN}")), silver_tables(spark, root))
    table = fact_table(spark, root)
    writer = facts.writeStream.foreachBatch(lambda batch, number: table.append(batch, number))
    return incremental_run(writer, f"{root}/_checkpoints/fact_stream", "fact_stream")


def run_facts(spark: SparkSession, data_dir: str, root: str, covering: bool = True) -> DataFrame | None:
    """Ingest the feed, build the dimensions, then stream the facts; returns the fact table."""
    ingest.multi_topic_ingest(spark, message_stream(spark, table_path(data_dir, "topic_messages")), root)
    build_silver(spark, data_dir, root, covering)
    await_all([fact_query(spark, root)])
    return fact_table(spark, root).read()


def facts_by_arrival(spark: SparkSession, data_dir: str, root: str, days: int, covering: bool = True) -> None:
    """Write the facts of ingested plays as jobs run every ``days`` days would have: each
    period's plays are resolved by the dimensions as they stood at its end. For filling in
    the past of a new fact table; ``repair_facts`` then corrects what later plays changed."""
    table, listens = fact_table(spark, root), spark.read.parquet(f"{root}/bronze/{LISTEN}")
    first, last = listens.agg(F.to_date(F.min("kafka_timestamp")), F.to_date(F.max("kafka_timestamp"))).first()
    start = first
    while start is not None and start <= last:
        end = start + datetime.timedelta(days=days)
        # The last period's dimensions are the present ones and need no second build.
        build_silver(spark, data_dir, root, covering, before=str(end) if end <= last else None)
        arrived = listens.where((F.col("kafka_timestamp") >= F.lit(start).cast("timestamp")) & (F.col("kafka_timestamp") < F.lit(end).cast("timestamp")))
        table.append(resolved(star.plays(arrived), silver_tables(spark, root)), batch=start.toordinal())
        start = end
    build_silver(spark, data_dir, root, covering)


def publish_wide_view(spark: SparkSession, root: str, name: str = "wide_fact") -> DataFrame:
    """Store the wide view over a pipeline's tables in the catalogue. It shows what is
    committed to the fact table whenever it is read."""
    table = fact_table(spark, root)
    empty = "SELECT " + ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in zip(star.FACT_COLUMNS, star.FACT_TYPES, strict=True)) + " WHERE false"
    return publish_view(spark, star.wide_view_sql(empty if table.read() is None else table.query(), f"{root}/silver"), name)


def run_pipeline(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run every stage in order under ``root`` and return the wide view."""
    run_facts(spark, data_dir, root)
    return publish_wide_view(spark, root)


def stale_dates(stored: DataFrame, fresh: DataFrame) -> list:
    """Event dates whose stored fact rows differ from a fresh resolution, as a
    multiset: per date, the row count and an order-free sum of row hashes."""
    cols = star.FACT_COLUMNS[:-1]

    def digest(df: DataFrame) -> DataFrame:
        return df.groupBy("date_part").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")
        )

    a, b = digest(stored).alias("a"), digest(fresh).alias("b")
    diff = a.join(b, a["date_part"].eqNullSafe(b["date_part"]), "full_outer").where(
        ~(F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.h").eqNullSafe(F.col("b.h")))
    ).select(F.coalesce(F.col("a.date_part"), F.col("b.date_part")).alias("d"))
    # One value per event date: bounded by the calendar, so collecting it is cheap.
    return [r["d"] for r in diff.collect()]


def repair_facts(spark: SparkSession, root: str) -> list:
    """Put right the facts of the dates whose keys differ from what the silver tables give now.

    Facts are resolved when their plays arrive. Later plays can change the history of a user
    or add a place, which leaves older facts with keys that no longer hold. Other dates keep
    their files. Returns the dates rewritten.
    """
    table, listens = fact_table(spark, root), spark.read.parquet(f"{root}/bronze/{LISTEN}")
    fresh = resolved(star.plays(listens), silver_tables(spark, root))
    stored = table.read()
    dates = stale_dates(fresh.limit(0) if stored is None else stored, fresh)
    if dates:
        stale = F.col("date_part").isin([d for d in dates if d is not None])
        table.replace(fresh.where(F.coalesce(stale, F.lit(None in dates))), dates)
    return dates
