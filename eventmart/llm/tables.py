"""Intermediate tables of a job, and the connected parts of a graph held in such tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import new_work_dir


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the job's shared folder and read it back, so no later step repeats its work."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (one of its nodes) for every node of ``links`` (a long, b long).

    In each round every node joins the neighbour, or itself, that comes first in a new
    random order; links then run between the nodes that were joined. A fixed share of the
    nodes goes in each round, whatever the graph's shape, so long chains take few rounds.
    """
    folder, rounds = new_work_dir(links.sparkSession, "components"), []
    links = save(links.where("a <> b").distinct(), folder, "links-0")
    while not links.isEmpty():
        turn = len(rounds)
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", F.struct(F.xxhash64("a", F.lit(turn)).alias("place"), F.col("a").alias("node")))["node"].alias("joined"))
        first = save(first, folder, f"joined-{turn}")
        rounds.append(first)
        for end in ("a", "b"):
            links = links.join(first.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("joined", end)
        links = save(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), folder, f"links-{turn + 1}")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("joined", "component")
    while rounds:
        later = found.withColumnRenamed("node", "joined")
        found = save(rounds.pop().join(later, "joined", "left").select("node", F.coalesce("component", "joined").alias("component")), folder, f"found-{len(rounds)}")
    return found
