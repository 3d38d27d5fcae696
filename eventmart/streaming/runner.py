"""Running streaming queries to completion: process what has arrived, then stop."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery


_log = logging.getLogger(__name__)


def await_all(queries: Sequence[StreamingQuery]) -> list[dict]:
    """Wait for every query, surface the first failure, and log and return each one's last status."""
    statuses = []
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
        _log.info("%s: %s, %s rows in the last batch", q.name, q.status["message"], (q.lastProgress or {}).get("numInputRows", 0))
        statuses.append({"name": q.name, "status": q.status, "progress": q.lastProgress})
    return statuses


def incremental_run(writer, checkpoint: str, name: str) -> StreamingQuery:
    """Start a writer that drains what is available now and stops; the next run resumes
    from the checkpoint."""
    return writer.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
