"""Nearest tracks by standardised audio features, exact, without comparing all pairs.

Tracks are standardised (mean 0, population deviation 1; a constant feature
becomes 0) and dealt into cells of neighbouring tracks by planes across the
feature of greatest spread.  Each track is first compared with its own cell.
Its k-th distance there is an upper bound, so only cells whose bounding box
lies within that distance can hold a nearer track, and only those are
compared in a second pass.  The result is the same as a full comparison; the
work per track is bounded by its neighbourhood rather than by the table.

The planes come from a few rows per cell.  They only decide how even the cells are:
every track is in one of them, and the boxes are those of all tracks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.session import checkpoint_root

FEATURES = ["duration", "loudness", "tempo"] + [f"key_{i}" for i in range(12)] + ["mode_1", "time_signature"]
_PER_CELL = 32  # rows looked at for each cell when its planes are chosen
_MOST_ROWS = 200_000
_PAIRS_HELD = 1 << 16


def standardised(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Tracks with no null feature, each feature scaled to mean 0 and deviation 1."""
    rows = features.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0)
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    if any(math.isnan(x) for x in stats if x is not None):
        # One value that is no number leaves no distance between any two tracks.
        return rows.select("track_id", F.array(*[F.lit(math.nan) for _ in cols]).alias("v"))
    scaled = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        scaled.append((F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return rows.select("track_id", F.array(*scaled).alias("v"))


def nearest_tracks(features: DataFrame, k: int = 5, block_size: int = 512) -> DataFrame:
    """For each analysed track, the k nearest other tracks, ties by neighbour id."""
    checkpoint_root(features.sparkSession)
    pts = standardised(features).where(F.col("track_id").isNotNull()).checkpoint()
    id_type = pts.schema["track_id"].dataType.simpleString()
    n = pts.count()
    share = min(1.0, _PER_CELL / block_size, _MOST_ROWS / max(n, 1))
    seen = pts.where(F.pmod(F.xxhash64("track_id"), F.lit(1 << 20)) < share * (1 << 20)).select("v").collect()
    planes = _planes(np.array([r.v for r in seen]).reshape(len(seen), len(FEATURES)), share * block_size)

    # Within cells a track's numbers travel as the bytes of one vector.
    columns = f"track_id {id_type}, v binary, cell int, reach double"

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = np.array(rows["v"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
            yield pd.DataFrame({"track_id": rows["track_id"], "v": [p.tobytes() for p in points + 0.0], "cell": _cells(points, planes), "reach": math.inf})

    pts = pts.mapInPandas(deal, columns).checkpoint()
    # Of tracks with the same features only the first few ids can be among the k nearest of any
    # other; up to k rows of one id are kept, and as many again in case that id is the one compared.
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("track_id"))
    others = pts.withColumn("_n", rank("cell", "v", "track_id")).where(F.col("_n") <= k)
    others = others.withColumn("_n", rank("cell", "v")).where(F.col("_n") <= 2 * k).select("track_id", "v", "cell").checkpoint()

    def in_own(probes: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        probe, ids, distances = _nearest(probes, cell, k)
        ends = np.searchsorted(probe, np.arange(1, len(probes)))
        distances = np.split(distances, ends)
        reach = [d[-1] if len(d) == k else math.inf for d in distances]
        return probes.assign(reach=reach, ids=np.split(ids, ends), distances=distances)

    def in_other(probes: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        probe, ids, distances = _nearest(probes, cell, k)
        return pd.DataFrame({"track_id": probes["track_id"].to_numpy()[probe], "neighbour_id": ids, "distance": distances})

    own = pts.groupBy("cell").cogroup(others.groupBy("cell"))
    first = own.applyInPandas(in_own, f"{columns}, ids array<{id_type}>, distances array<double>").checkpoint()
    boxes = others.groupBy("cell").applyInPandas(_box, "cell int, low array<double>, high array<double>").collect()
    box_cells = np.array([b.cell for b in boxes])
    low, high = np.array([b.low for b in boxes]), np.array([b.high for b in boxes])

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 1024):
                part = rows.iloc[at : at + 1024]
                near = _boxes_within(_matrix(part["v"]), part["reach"].to_numpy(), low, high)
                row, box = np.nonzero(near & (part["cell"].to_numpy()[:, None] != box_cells))
                yield part.iloc[row].assign(cell=box_cells[box])

    near = first.select("track_id", "v", "cell", "reach").mapInPandas(further, columns).groupBy("cell").cogroup(others.groupBy("cell"))
    second = near.applyInPandas(in_other, f"track_id {id_type}, neighbour_id {id_type}, distance double")
    pairs = first.select("track_id", F.explode(F.arrays_zip("ids", "distances")).alias("p"))
    pairs = pairs.select("track_id", F.col("p.ids").alias("neighbour_id"), F.col("p.distances").alias("distance")).unionByName(second)
    w = Window.partitionBy("track_id").orderBy("distance", "neighbour_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("track_id", "rank", "neighbour_id", "distance")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), len(FEATURES))


def _box(cell: pd.DataFrame) -> pd.DataFrame:
    points = _matrix(cell["v"])
    return pd.DataFrame({"cell": cell["cell"].iloc[:1], "low": [points.min(0)], "high": [points.max(0)]})


def _planes(points: np.ndarray, size: float) -> list[tuple[int, float, int, int]]:
    """Planes (feature, value, next plane below, next above) that part ``points`` into cells of about ``size``.

    A next plane of -1 - c stands for cell c.
    """
    planes, cells = [], 0

    def part(rows: np.ndarray) -> int:
        nonlocal cells
        spread = rows.var(0) if len(rows) > size else np.zeros(1)
        axis = int(np.argmax(spread))
        below = rows[:, axis] <= rows[:, axis].mean() if spread[axis] > 0 else np.ones(len(rows), bool)
        if below.all():
            cells += 1
            return -cells
        at = len(planes)
        planes.append(None)
        planes[at] = (axis, float(rows[:, axis].mean()), part(rows[below]), part(rows[~below]))
        return at

    part(points)
    return planes


def _cells(points: np.ndarray, planes: list[tuple[int, float, int, int]]) -> np.ndarray:
    """The cell of each point."""
    cell = np.zeros(len(points), np.int32)
    left = [(0, np.arange(len(points)))] if planes else []
    while left:
        plane, rows = left.pop()
        if plane < 0:
            cell[rows] = -1 - plane
        elif len(rows):
            axis, value, below, above = planes[plane]
            low = points[rows, axis] <= value
            left += [(below, rows[low]), (above, rows[~low])]
    return cell


def _boxes_within(points: np.ndarray, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which boxes come as close to each point as its ``reach``, with room for rounding."""
    gaps = np.zeros((len(points), len(low)))
    for x, a, b in zip(points.T, low.T, high.T, strict=True):
        gaps += np.maximum(np.maximum(a - x[:, None], x[:, None] - b), 0) ** 2
    return np.sqrt(gaps) <= reach[:, None] * (1 + 1e-9) + 1e-9


def _nearest(probes: pd.DataFrame, others: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each probe, the k nearest of ``others`` within its reach and not of its own id.

    Returned as positions of the probes, ids found and distances, nearest first.
    """
    others = others.sort_values("track_id", kind="stable")
    names = others["track_id"].to_numpy()
    codes, known = pd.factorize(names)
    own = pd.Index(known).get_indexer(probes["track_id"])
    points, targets, reach = _matrix(probes["v"]), _matrix(others["v"]), probes["reach"].to_numpy()
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    step = max(1, _PAIRS_HELD // max(len(others), 1))
    for at in range(0, len(points) if len(others) else 0, step):
        block = points[at : at + step]
        d, gap = np.zeros((2, len(block), len(others)))
        for x, y in zip(block.T, targets.T, strict=True):
            np.subtract(x[:, None], y, out=gap)
            gap *= gap
            d += gap
        np.sqrt(d, out=d)
        same = own[at : at + step, None] == codes
        d[same] = np.nan
        most = min(k, len(others)) - 1
        last = np.fmin(np.partition(d, most, axis=1)[:, most], reach[at : at + step])
        row, col = np.nonzero(~(d > last[:, None]) & ~same)
        order = np.lexsort((d[row, col], row))
        row, col = row[order], col[order]
        nearest = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[nearest], col[nearest]
        found.append((row + at, col, d[row, col]))
    probe, other, distance = (np.concatenate(part) for part in zip(*found, strict=True))
    return probe, names[other], distance
