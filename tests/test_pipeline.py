"""The pipeline over a feed that arrives in two parts: reruns, repair and the stored view."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventmart.operators.star import FACT_COLUMNS
from eventmart.plans.inputs import Inputs
from eventmart.streaming import pipeline, summary
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def fed(spark, data_root):
    """A data folder whose feed grows by a second file, and the two steps of filling it."""
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("song_catalog", "state_codes"):
        os.symlink(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    feed = spark.read.parquet(f"{source}/topic_messages.parquet")
    early = F.col("timestamp") < F.lit("2024-04-10").cast("timestamp")
    return folder, lambda first: feed.where(early if first else ~early).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def _files(root):
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, files in os.walk(root) for f in files if "_checkpoints" not in d and not f.endswith(".crc")}


def test_late_events_are_repaired_by_date(spark, fed):
    folder, arrive = fed
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrive(first=True)
    pipeline.run_pipeline(spark, folder, root)
    before = _files(root)
    assert pipeline.run_pipeline(spark, folder, root).count() > 0
    assert _files(root) == before
    assert summary.refresh_daily_summary(spark, root) and summary.refresh_daily_summary(spark, root) == []
    summed_up = _files(f"{root}/gold/daily_summary/data")

    arrive(first=False)
    pipeline.run_facts(spark, folder, root, covering=False)
    inputs = Inputs(spark, folder)
    want = rows_of(inputs.fact_stream, FACT_COLUMNS)
    facts = pipeline.fact_table(spark, root)
    assert rows_of(facts.read(), FACT_COLUMNS) != want
    kept = _files(f"{root}/gold/fact_stream/data")
    dates = pipeline.repair_facts(spark, root)
    assert dates and rows_of(facts.read(), FACT_COLUMNS) == want
    assert kept.items() <= _files(f"{root}/gold/fact_stream/data").items()
    assert pipeline.repair_facts(spark, root) == []

    days = set(summary.refresh_daily_summary(spark, root))
    sums = summary.summary_table(spark, root).read()
    assert days >= {d for d in dates if d} and rows_of(sums, summary.COLUMNS) == rows_of(summary.daily_summary(inputs.wide_fact))
    new = _files(f"{root}/gold/daily_summary/data").keys() - summed_up.keys()
    assert {f.split("/day=")[1].split("/")[0] for f in new if "/day=" in f} <= {str(d) for d in days}
    assert len(days) < sums.select("day").distinct().count()

    view = spark.newSession().table("wide_fact")  # stored by the first run; shows the repaired facts
    assert rows_of(view) == rows_of(inputs.wide_fact, view.columns)


def test_history_files_hold_ranges_of_users(spark, data_root):
    users = Inputs(spark, f"{data_root}/sf0.001").dim_users
    rows = users.select("_metadata.file_name", "userId", "row_activation_date").collect()
    parts = {}
    for name, *row in rows:
        parts.setdefault(name, []).append(row)
    in_order = [row for name in sorted(parts) for row in parts[name]]
    assert in_order == sorted(in_order) and len(in_order) == users.count()
