"""Stream sources: the message feed, from a broker or from files with the same columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventmart.schemas import MESSAGE_SCHEMA


def stream_path(path: str) -> str:
    """A path a file stream can watch: a single local file becomes a one-file pattern."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message feed read as a stream of Parquet files with the broker's columns."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def broker_stream(spark: SparkSession, servers: str, topics: list[str], max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed from a Kafka broker: earliest offsets on the first run, then the checkpoint;
    lost offsets (retention, deleted topics) are skipped rather than failing the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended to a Parquet table folder since the last run of the reading query."""
    schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)
