"""Ordered operations per key that stay parallel when one key is huge.

``lag``, ``lead`` and running aggregates over ``Window.partitionBy(key)`` put
every row of a key in one task.  When a single user or partition holds a large
share of all rows, that task becomes the whole job.  These helpers split each
key's rows into ordered buckets (for example the hour of the event), do the
ordered work inside each (key, bucket) window, and connect neighbouring
buckets through a small table with one row per (key, bucket).  The result is
identical to the single-window form; only the bucket table is ordered per key,
and it has at most one row per bucket.

``bucket`` must be a column that never decreases along ``order`` within a key.
It may also name a column the frame already has; the column is then kept, and
successive helpers over the same (key, bucket) partitioning reuse it instead
of shuffling the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _order_cols(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _with_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn(_B, bucket), _B


def previous_values(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], values: Sequence[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + v`` (the previous row's value of each v in key order) and ``has_prev``."""
    return _neighbour(df, keys, order, values, bucket, prefix, forward=False)


def next_values(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], values: Sequence[str],
                bucket: Column, prefix: str = "next_") -> DataFrame:
    """Adds ``prefix + v`` (the next row's value of each v in key order) and ``has_next``."""
    return _neighbour(df, keys, order, values, bucket, prefix, forward=True)


def _neighbour(df, keys, order, values, bucket, prefix, forward):
    keys, order, values = list(keys), _order_cols(order), list(values)
    d, b = _with_bucket(df, bucket)
    ord_struct = F.struct(*[F.col(c) for c in order])
    val_struct = F.struct(*[F.col(v).alias(v) for v in values])
    sort = [F.col(c) for c in order]
    w_in = Window.partitionBy(*keys, b).orderBy(*sort)
    shift = F.lead if forward else F.lag
    inner = d.withColumn("_nb_in", shift(val_struct, 1).over(w_in))
    # One row per (key, bucket): its edge row, and the facing edge of the neighbouring bucket.
    pick = F.min_by if forward else F.max_by
    edges = d.groupBy(*keys, b).agg(pick(val_struct, ord_struct).alias("_edge"))
    w_b = Window.partitionBy(*keys).orderBy(F.col(b))
    edges = edges.select(*keys, b, shift(F.col("_edge"), 1).over(w_b).alias("_nb_out"))
    joined = inner.join(edges, [*keys, b], "left")
    nb = F.coalesce(F.col("_nb_in"), F.col("_nb_out"))
    flag = "has_next" if forward else "has_prev"
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[nb.getField(v).alias(prefix + v) for v in values],
        nb.isNotNull().alias(flag),
    )


def running_aggregate(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], value: Column, out: str,
                      bucket: Column, how: str = "max", inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the running max or sum of ``value`` over each key's rows in order.

    With ``inclusive=False`` the current row is left out.  Nulls are ignored;
    a running sum with nothing before it is 0, a running max is null.
    """
    keys, order = list(keys), _order_cols(order)
    agg = {"max": F.max, "sum": F.sum, "min": F.min}[how]
    d, b = _with_bucket(df, bucket)
    d = d.withColumn("_v", value)
    frame_end = 0 if inclusive else -1
    w_in = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, frame_end)
    inner = d.withColumn("_in", agg("_v").over(w_in))
    totals = d.groupBy(*keys, b).agg(agg("_v").alias("_tot"))
    w_b = Window.partitionBy(*keys).orderBy(F.col(b)).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, agg("_tot").over(w_b).alias("_before"))
    joined = inner.join(totals, [*keys, b], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col("_before"), F.col("_in"))
    else:
        combined = F.least(F.col("_before"), F.col("_in"))
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(out))


def hour_bucket(ts: str | Column) -> Column:
    """Bucket of a timestamp: whole hours since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_timestamp(t) / F.lit(3600))
