"""The shared inputs of the batch jobs, built from one data folder.

Each property is a DataFrame plan built on first use, so a job builds only
the parts it reads and Catalyst prunes columns and pushes the topic filter
into the Parquet scan.  The exceptions are the tables that gold jobs read from
several branches: the plays (history, places and facts all read them) and the silver
dimensions.  Each is built once, written as a Parquet table in the session's shared folder
and read back, so every branch reads only the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import dimensions, history, ingest, star
from eventmart.schemas import LISTEN
from eventmart.session import new_work_dir
from eventmart.sources import tables
from eventmart.sources.sinks import overwrite_table

# What the jobs over plays read of the bronze listen table.
PLAY_COLUMNS = ["kafka_timestamp", "kafka_partition", "kafka_offset", "ts", "userId", "timestamp", "level", "firstName", "lastName", "gender",
                "registration_time", "city", "state", "zip", "lat", "lon", "latitude", "longitude", "artist", "song"]


class Inputs:
    """Raw, bronze, silver and gold DataFrames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def messages(self) -> DataFrame:
        return tables.messages(self.spark, self.data_dir)

    @cached_property
    def folder(self) -> str:
        return new_work_dir(self.spark, "tables")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """The table written under this object's folder, and read back."""
        overwrite_table(df, f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def raw(self, topic: str) -> DataFrame:
        return ingest.raw_table(self.messages, topic)

    def bronze(self, topic: str) -> DataFrame:
        return ingest.bronze_enrich(self.raw(topic))

    @cached_property
    def listens(self) -> DataFrame:
        return self.stored(self.bronze(LISTEN).select(*PLAY_COLUMNS), "plays")

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.song_catalog(self.spark, self.data_dir)

    @cached_property
    def states(self) -> DataFrame:
        return tables.state_codes(self.spark, self.data_dir)

    @cached_property
    def dim_users(self) -> DataFrame:
        return self.stored(history.in_order(history.dim_users(self.listens)), "dim_users")

    @cached_property
    def dim_location(self) -> DataFrame:
        places = dimensions.dim_location(dimensions.location_candidates(self.listens), self.states)
        return self.stored(places, "dim_location")

    @cached_property
    def dim_songs(self) -> DataFrame:
        return self.stored(dimensions.dim_songs(self.catalog), "dim_songs")

    @cached_property
    def dim_artists(self) -> DataFrame:
        return self.stored(dimensions.dim_artists(self.catalog), "dim_artists")

    @cached_property
    def dim_datetime(self) -> DataFrame:
        return dimensions.dim_datetime(self.spark)

    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.dim_users, self.dim_artists, self.dim_songs, self.dim_location, self.dim_datetime

    @cached_property
    def fact_stream(self) -> DataFrame:
        return star.fact_stream(self.listens, *self.dims())

    def resolved_plays(self, keep: tuple[str, ...]) -> DataFrame:
        """Fact rows that also carry the named play columns."""
        return star.resolve_keys(star.plays(self.listens), *self.dims(), keep=keep)

    @cached_property
    def wide_fact(self) -> DataFrame:
        return star.wide_fact(self.fact_stream, *self.dims())
