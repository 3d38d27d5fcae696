"""Parquet tables that can be repaired while others read them.

The table is split by one column, such as the event date. Each write puts its rows in a
folder of its own and then commits a small list that names, for every part, the folders
that hold it. Readers follow the latest list, so they see a write as a whole or not at
all, and a write that failed halfway leaves nothing they would read. One job writes to a
table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.sinks import COMPRESSION, read_if_exists

_ENTRY = "part string, version string, batch long"


class VersionedTable:
    """A table under ``path``, split by the column ``part`` (a date or whole number)."""

    def __init__(self, spark: SparkSession, path: str, part: str, part_type: str = "date"):
        self.spark, self.path, self.part, self.part_type = spark, path.rstrip("/"), part, part_type
        self._written: set[str] = set()

    def _entries(self) -> tuple[int, list]:
        """Number and entries of the latest commit: a row per part and folder."""
        commits = read_if_exists(self.spark, f"{self.path}/commits")
        latest = None if commits is None else commits.agg(F.max("commit")).first()[0]
        return (0, []) if latest is None else (latest, [tuple(r) for r in commits.where(F.col("commit") == latest).select("part", "version", "batch").collect()])

    def read(self) -> DataFrame | None:
        """The rows of the latest commit; None while there are none."""
        return self.spark.sql(self.query()) if any(version for _, version, _ in self._entries()[1]) else None

    def versions(self) -> dict[str | None, str]:
        """For each part, as text, a value that changes whenever its rows do."""
        held: dict = {}
        for part, version, _ in self._entries()[1]:
            if version is not None:
                held.setdefault(part, []).append(version)
        return {part: " ".join(sorted(names)) for part, names in held.items()}

    def query(self) -> str:
        """Spark SQL for the table's current rows, whatever is committed when it runs."""
        schema = self.spark.read.option("mergeSchema", True).parquet(f"{self.path}/data").drop("version").schema
        columns = ", ".join(f"CAST(d.`{f.name}` AS {self.part_type}) AS `{f.name}`" if f.name == self.part else f"d.`{f.name}`" for f in schema)
        commits = f"parquet.`{self.path}/commits`"
        return (f"SELECT {columns} FROM parquet.`{self.path}/data` d LEFT SEMI JOIN (SELECT part, version FROM {commits} WHERE commit = (SELECT max(commit) FROM {commits})) c "
                f"ON d.version = c.version AND CAST(d.`{self.part}` AS string) <=> c.part")

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add rows; a batch id that was committed before adds nothing."""
        number, entries = self._entries()
        if batch is None or all(batch != done for _, _, done in entries):
            self._commit(number, entries + self._write(rows, batch))

    def replace(self, rows: DataFrame, parts: Iterable | None = None) -> None:
        """Put ``rows`` in the place of the given parts (None: of the whole table)."""
        number, entries = self._entries()
        gone = None if parts is None else {None if p is None else str(p) for p in parts}
        # A replaced part keeps the ids of its batches, without a folder.
        kept = [(part, version if gone is not None and part not in gone else None, batch) for part, version, batch in entries]
        self._commit(number, [e for e in kept if e[1:] != (None, None)] + self._write(rows, None))

    def _write(self, rows: DataFrame, batch: int | None) -> list:
        version = uuid.uuid4().hex
        folder = f"{self.path}/data/version={version}"
        rows.write.options(**COMPRESSION).partitionBy(self.part).parquet(folder)
        self._written.add(version)
        written = read_if_exists(self.spark, folder)
        if written is None:  # no rows
            return [(None, None, batch)]
        return [(r[0], version, batch) for r in written.select(F.col(self.part).cast("string")).distinct().collect()]

    def _commit(self, number: int, entries: list) -> None:
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.parquet(f"{self.path}/commits/commit={number + 1}")

    def remove_replaced(self) -> list[str]:
        """Delete the folders that no reader needs any more, of those that this object wrote.

        Returns the other such folders; clearing them is left to the storage's own rules.
        """
        used = {(version, part) for part, version, _ in self._entries()[1]}
        found = self.spark.read.parquet(f"{self.path}/data").select("version", F.col(self.part).cast("string")).distinct().collect()
        left = []
        for version, part in found:
            if (version, part) not in used:
                folder = f"{self.path}/data/version={version}/{self.part}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"
                if version in self._written:
                    path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                    path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                else:
                    left.append(folder)
        return left
