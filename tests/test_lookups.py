"""Text files with awkward values, made up for the test."""

import tempfile

from pyspark.sql import functions as F

from eventmart.plans.lookups import profile
from eventmart.sources.files import QUOTED, csv_scan, tsv_scan
from tests.helpers import rows_of

ROWS = [('say "hi"', 1.5), ("back\\slash\\", float("nan")), ('\\"', -0.0), ("tab\there", 0.0), ("line\nbreak", None), ("cr\rlf\r\n", 1e300), (" outer ", float("inf")),
        ("北京 🙂", float("-inf")), (None, float("nan")), ('"', 5e-324), ("a,b", 3.0), ("#x", 3.0), ("null", 3.0), ("", 3.0), (" ", 3.0)]


def test_awkward_values_survive(spark):
    given, folder = spark.createDataFrame(ROWS, "text string, number double"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    given.write.options(**QUOTED).option("sep", "\t").option("compression", "gzip").csv(f"{folder}/t")
    want = given.withColumn("text", F.nullif("text", F.lit("")))
    assert rows_of(tsv_scan(spark, f"{folder}/t", given.schema)) == rows_of(want)
    given.select("text", F.col("text").alias("again")).write.options(**QUOTED).option("header", True).csv(f"{folder}/c")
    assert rows_of(csv_scan(spark, f"{folder}/c")) == rows_of(want.select("text", F.col("text").alias("again")))


def test_profile(spark):
    got = {r.column_name: tuple(r)[2:] for r in profile(spark.createDataFrame(ROWS, "text string, number double"), "t").collect()}
    texts = [t for t, _ in ROWS if t]
    assert got == {"text": (15, 13, 13, sum(map(len, texts))), "number": (15, 14, 8, None)}
