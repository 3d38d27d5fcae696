"""Stateful streaming aggregates whose final state is kept as a table.

Update-mode aggregations emit the new value of every key a micro-batch
changed.  ``latest_per_key_sink`` appends those rows to a log, one folder per
batch id (rewritten, not duplicated, on replay); the current table is the row
from the greatest batch id per key.  Late events update their key and are
never dropped, because the grouping keys carry no watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.streaming.runner import await_all, incremental_run


def latest_per_key_sink(path: str):
    """A foreachBatch function writing each batch's updated keys to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of each key: its row from the greatest batch id."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, "_r.*")


def run_update_aggregate(aggregated: DataFrame, root: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Run an update-mode aggregation to the end of the available input; return its state table."""
    spark = aggregated.sparkSession
    q = incremental_run(
        aggregated.writeStream.outputMode("update").foreachBatch(latest_per_key_sink(f"{root}/state")),
        f"{root}/_checkpoint", name,
    )
    await_all([q])
    return read_latest_per_key(spark, f"{root}/state", keys)


def window_struct_columns(window: Column) -> list[Column]:
    return [window.getField("start").alias("window_start"), window.getField("end").alias("window_end")]
