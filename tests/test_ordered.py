"""The bucketed ordered helpers must equal plain per-key windows, including for a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.operators.ordered import next_values, previous_values, running_aggregate


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        rows.append((key, i * 3 + rnd.randint(0, 2), rnd.choice([None, 1, 2, 3])))
    return rows


def test_neighbours_match_lag_and_lead(spark):
    df = spark.createDataFrame(_rows(), "k string, o long, v int")
    bucket = F.floor(F.col("o") / 17)
    got = previous_values(df, ["k"], "o", ["v", "o"], bucket)
    got = next_values(got, ["k"], "o", ["v"], bucket)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", F.lag("v").over(w).alias("pv"), F.lag("o").over(w).alias("po"), F.lead("v").over(w).alias("nv"))
    a = {(r.k, r.o): (r.prev_v, r.prev_o, r.next_v) for r in got.collect()}
    b = {(r.k, r.o): (r.pv, r.po, r.nv) for r in want.collect()}
    assert a == b


def test_running_sum_and_max_match_window(spark):
    df = spark.createDataFrame(_rows(seed=11), "k string, o long, v int")
    bucket = F.floor(F.col("o") / 13)
    s = running_aggregate(df, ["k"], "o", F.col("v"), "s", bucket, how="sum")
    m = running_aggregate(s, ["k"], "o", F.col("v"), "m", bucket, how="max", inclusive=False)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o",
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
    )
    assert {(r.k, r.o): (r.s, r.m) for r in m.collect()} == {(r.k, r.o): (r.s, r.m) for r in want.collect()}
