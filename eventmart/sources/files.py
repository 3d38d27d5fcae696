"""Readers for the text files the pipeline's lookups come from.

Values may hold quotes, backslashes, separators, line breaks and blanks at their ends, as
long as the file puts such values in quotes and doubles the quotes within. Empty text is
read as null. A file is read
by one task, since a line break doesn't tell where a row ends; large sources come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTED = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8",
          "positiveInf": "Infinity", "negativeInf": "-Infinity"}


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every column read as text; typing happens downstream."""
    return spark.read.options(**QUOTED).option("header", True).option("inferSchema", False).csv(path)


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headerless tab-separated file (gzip or plain) read with given column names and types."""
    return spark.read.options(**QUOTED).schema(schema).option("sep", "\t").option("header", False).csv(path)
