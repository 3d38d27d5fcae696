"""Batch readers for the input tables of a data folder.

A data folder holds one Parquet table per input: ``topic_messages`` (the
message feed with a broker's envelope columns), ``song_catalog``,
``track_features``, ``track_plays``, ``state_codes`` and ``user_agents``.
The catalogue and lookups keep every column as text, as their CSV sources do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; filters and projections applied later reach the Parquet scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message feed: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, data_dir, "topic_messages")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_features")


def track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_plays")


def user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_agents")
