"""The app's lookup files loaded into typed tables, with a profile of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.schemas import TRACK_FEATURES_SCHEMA, TRACK_PLAYS_SCHEMA
from eventmart.session import new_work_dir
from eventmart.sources.files import csv_scan, tsv_scan
from eventmart.sources.sinks import overwrite_table

CSV_FILES = ("song_catalog", "state_codes", "user_agents")
TSV_FILES = {"track_features": TRACK_FEATURES_SCHEMA, "track_plays": TRACK_PLAYS_SCHEMA}


def profile(table: DataFrame, name: str) -> DataFrame:
    """Per column: rows, filled values (neither null nor empty), different ones among them, and
    their characters (null for columns that are no text).

    One pass over the table: each value becomes a row of its own with its column's name, and
    equal ones are counted together before anything is shuffled.
    """
    texts = [f.name for f in table.schema if isinstance(f.dataType, T.StringType)]
    # Adding zero makes one number of 0 and -0.
    value = lambda f: F.col(f.name) if f.name in texts else (F.col(f.name) + F.lit(0)).cast("string")
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), value(f).alias("value")) for f in table.schema]))
    counted = table.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    filled = F.col("value").isNotNull() & (F.col("value") != "")
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"), F.count_if(filled).alias("distinct_values"),
        F.coalesce(F.sum(F.when(filled, F.col("n") * F.length("value"))), F.lit(0)).alias("characters"),
    ).select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled", "distinct_values",
             F.when(F.col("column_name").isin(texts), F.col("characters")).alias("characters"))


def load_lookup_files(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame]:
    """Read the five lookup files of a folder and write each as a table under ``target``."""
    loaded = {name: csv_scan(spark, f"{folder}/{name}.csv") for name in CSV_FILES}
    loaded |= {name: tsv_scan(spark, f"{folder}/{name}.tsv.gz", schema) for name, schema in TSV_FILES.items()}
    for name, table in loaded.items():
        overwrite_table(table, f"{target}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{target}/{name}") for name, table in loaded.items()}


def lookup_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lookup files of a folder and profile every column of the loaded tables.

    A table without rows has no values to count, so it doesn't appear.
    """
    tables = load_lookup_files(spark, folder, new_work_dir(spark, "lookup_files"))
    return reduce(DataFrame.unionByName, [profile(table, name) for name, table in tables.items()])
