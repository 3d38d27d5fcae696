"""Versioned tables: whole commits, one part at a time, and batches that count once."""

import datetime as dt
import os
import tempfile

from eventmart.sources.versioned import VersionedTable

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
SCHEMA = "n int, day date"


def _rows(df):
    return sorted(map(str, map(tuple, df.select("n", "day").collect())))


def _want(*rows):
    return sorted(map(str, rows))


def test_parts_are_replaced_alone(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", "day")
    assert table.read() is None
    table.append(spark.createDataFrame([(1, D1), (2, D2), (3, None)], SCHEMA), batch=0)
    table.append(spark.createDataFrame([(4, D1)], SCHEMA), batch=1)
    table.append(spark.createDataFrame([(4, D1)], SCHEMA), batch=1)
    before = table.read()
    assert _rows(before) == _want((1, D1), (2, D2), (3, None), (4, D1))
    table.replace(spark.createDataFrame([(5, D1)], SCHEMA), [D1, None])
    assert _rows(table.read()) == _want((5, D1), (2, D2))
    table.append(spark.createDataFrame([(4, D1)], SCHEMA), batch=1)
    table.append(spark.createDataFrame([], SCHEMA), batch=2)
    assert _rows(table.read()) == _want((5, D1), (2, D2))
    table.replace(spark.createDataFrame([(6, D2)], SCHEMA))
    assert _rows(table.read()) == _want((6, D2))


def test_failed_writes_and_removed_folders(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = VersionedTable(spark, path, "day")
    table.append(spark.createDataFrame([(1, D1), (2, D2)], SCHEMA))
    spark.createDataFrame([(9, D1)], SCHEMA).write.partitionBy("day").parquet(f"{path}/data/version=unfinished")
    assert _rows(table.read()) == _want((1, D1), (2, D2))
    table.replace(spark.createDataFrame([(3, D1)], SCHEMA), [D1])
    assert table.remove_replaced() == [f"{path}/data/version=unfinished/day={D1}"]
    assert _rows(table.read()) == _want((3, D1), (2, D2))
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(f"{path}/data") for f in files) == 3


def test_keys_take_little_more_than_their_digits(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    keys = spark.range(100_000, numPartitions=1).selectExpr("md5(CAST(id AS string)) AS key", "date'2024-03-01' AS day")
    VersionedTable(spark, path, "day").append(keys)
    size = sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(f"{path}/data") for f in files if f.endswith(".parquet"))
    assert size < 2_200_000  # 16 bytes a key, and a third more at most
