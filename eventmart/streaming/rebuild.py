"""Incremental results rebuilt per touched key: the type-2 history and activity sessions.

A late event can split an old run of a user's history or merge two sessions,
so neither can be patched from the newest rows alone.  Keys are spread over a
fixed number of hash buckets, and each micro-batch

1. writes its rows to its own folder of an append log, split by bucket;
2. rebuilds the result for the keys it touched, from their full log (only the
   touched buckets of the log are read);
3. takes the previous rows of the other keys in those buckets;
4. writes the touched buckets as a new version and then commits a manifest
   naming, for every bucket, the version that holds it.

Buckets the batch did not touch are neither read nor rewritten.  Readers use
the latest committed manifest, so they never see a half-written batch.  A batch that
failed before its manifest is written again from the same inputs; one that has a manifest
is left as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.sinks import read_if_exists

_KB = "_bucket"


class KeyedRebuild:
    """A result table kept current by rebuilding the keys each batch touches."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], build: Callable[[DataFrame], DataFrame],
                 buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.build = build
        self.buckets = buckets
        self.log_path = f"{self.root}/log"
        self.versions_path = f"{self.root}/versions"
        self.manifests_path = f"{self.root}/manifests"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _manifest(self, before: int | None) -> tuple[int | None, dict[int, int]]:
        """The latest committed manifest (optionally older than a batch id): bucket -> version."""
        manifests = read_if_exists(self.spark, self.manifests_path)
        if manifests is None:
            return None, {}
        if before is not None:
            manifests = manifests.where(F.col("v") < before)
        latest = manifests.agg(F.max("v")).first()[0]
        if latest is None:
            return None, {}
        rows = manifests.where(F.col("v") == latest).select("bucket", "version").collect()
        return latest, {r["bucket"]: r["version"] for r in rows}

    def _committed(self, batch_id: int) -> bool:
        manifests = read_if_exists(self.spark, self.manifests_path)
        return manifests is not None and not manifests.where(F.col("v") == batch_id).isEmpty()

    def _read_buckets(self, placement: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.versions_path}/v={v}/{_KB}={b}" for b, v in sorted(placement.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        """The latest committed result, or None before the first batch."""
        _, placement = self._manifest(None)
        return self._read_buckets(placement)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of log rows into the result; empty batches change nothing, nor
        do batches that were committed before, whose files readers may be using."""
        if batch.isEmpty() or self._committed(batch_id):
            return
        batch.withColumn(_KB, self._bucket()).write.mode("overwrite").partitionBy(_KB).parquet(f"{self.log_path}/batch_id={batch_id}")
        batch = self.spark.read.parquet(f"{self.log_path}/batch_id={batch_id}")  # its source isn't read again
        # The touched buckets: at most ``buckets`` small integers.
        touched_buckets = sorted(r[0] for r in batch.select(_KB).distinct().collect())
        log = self.spark.read.parquet(self.log_path).where(F.col(_KB).isin(touched_buckets)).drop("batch_id", _KB)
        touched = batch.select(*self.keys).distinct()
        rebuilt = self.build(log.join(touched, self.keys, "left_semi"))
        _, placement = self._manifest(batch_id)
        before = self._read_buckets({b: v for b, v in placement.items() if b in set(touched_buckets)})
        if before is not None:
            rebuilt = rebuilt.unionByName(before.join(touched, self.keys, "left_anti"))
        out = rebuilt.withColumn(_KB, self._bucket())
        out.write.mode("overwrite").partitionBy(_KB).parquet(f"{self.versions_path}/v={batch_id}")
        written = self.spark.read.parquet(f"{self.versions_path}/v={batch_id}").select(_KB).distinct().collect()
        # A touched bucket is now held by this version, or by none if its keys left no rows.
        placement = {b: v for b, v in placement.items() if b not in set(touched_buckets)}
        for r in written:
            placement[r[0]] = batch_id
        rows = [(b, v) for b, v in sorted(placement.items())]
        self.spark.createDataFrame(rows, "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.manifests_path}/v={batch_id}"
        )
