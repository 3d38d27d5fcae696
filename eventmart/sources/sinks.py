"""Table sinks: overwrite, append, idempotent micro-batch append and views."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import new_work_dir

# Ids and keys are long hex texts, which Parquet's default codec hardly shrinks.
COMPRESSION = {"compression": "zstd"}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written there yet."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException:
        return None


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a table at a path."""
    w = df.write.mode("overwrite").options(**COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """The table written to a fresh folder of the session and read back, so later steps don't repeat its work."""
    path = new_work_dir(df.sparkSession, job)
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table at a path; columns are matched by name on read."""
    w = df.write.mode("append").options(**COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def once_each(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables in which few keys repeat and equal keys mean copies.

    The keys that repeat are found without the other columns and written, so their size is known
    when they are joined: only rows with such a key are shuffled, the others stay where they are.
    """
    again = stored(df.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*[F.col(k).alias(f"_again_{k}") for k in keys]), "repeated")
    same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_again_{k}")) for k in keys])
    return df.join(again, same, "left_anti").unionByName(df.join(again, same, "left_semi").dropDuplicates(list(keys)))


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str], range_col: str | None = None) -> None:
    """Append rows whose key is not in the table yet; ``df`` has each key once.

    Used from ``foreachBatch`` so a replayed micro-batch adds nothing.  When ``range_col`` is given (a position
    such as a broker offset that rises with arrival), only table rows at or
    above the batch's lowest position are compared, which Parquet statistics
    turn into a narrow scan.
    """
    spark, batch = df.sparkSession, df
    existing = read_if_exists(spark, path)
    if existing is not None:
        current = existing.select(*keys)
        if range_col is not None:
            low = batch.agg(F.min(range_col)).first()[0]
            if low is None:
                return
            current = current.where(F.col(range_col) >= F.lit(low))
        batch = batch.join(current, list(keys), "left_anti")
    batch.write.mode("append").options(**COMPRESSION).parquet(path)


def schema_evolving_append(df: DataFrame, path: str) -> None:
    """Append a batch that may carry new columns; older files read them as null.

    Parquet files keep their own schemas, and readers merge them, so no
    existing file is rewritten.
    """
    df.write.mode("append").parquet(path)


def publish_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Store a query over written tables as a view in the catalogue, where other sessions
    and later jobs find it; returns the view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
