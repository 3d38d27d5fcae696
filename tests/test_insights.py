"""Sketches, graph jobs and login streaks against exact or brute-force answers."""

import datetime as dt

import numpy as np

from eventmart.operators import behaviour
from eventmart.operators.events import app_events
from eventmart.sources import tables


def _events(spark, data_dir):
    return app_events(tables.messages(spark, data_dir)).cache()


def test_failed_login_streaks(spark):
    # Made-up auth attempts: three failures, a success, four failures, a logout, one failure.
    base = dt.datetime(2024, 3, 1, 10)
    seq = [False, False, False, True, False, False, False, False, None, False]
    rows = []
    for i, ok in enumerate(seq):
        auth, success = ("Logged Out", True) if ok is None else ("Logged In", ok)
        ts = int((base + dt.timedelta(minutes=i)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        rows.append(("auth_events", "u1", "s1", i, auth, success, ts, 0, i, base + dt.timedelta(minutes=i)))
    ev = spark.createDataFrame(rows, "topic string, userId string, sessionId string, itemInSession long, auth string, "
                                     "success boolean, ts long, kafka_partition int, kafka_offset long, t timestamp")
    got = sorted((r.failures, r.first_t) for r in behaviour.failed_login_streaks(ev).collect())
    assert got == [(3, base), (5, base + dt.timedelta(minutes=4))]


def test_nearest_tracks_among_copies_with_little_work(spark):
    import numpy as np
    from eventmart.operators import similarity

    # Made-up tracks: 4,000 apart from each other, and 300 with the same features.
    rng = np.random.default_rng(3)
    values = np.c_[rng.normal(size=(4000, 3)), np.eye(12)[rng.integers(0, 12, 4000)], rng.integers(0, 2, 4000), np.full(4000, 4)]
    values = np.r_[values, np.repeat(values[:1], 300, axis=0)]
    names = [f"t{i:04}" for i in range(len(values))]
    tracks = spark.createDataFrame([(n, *map(float, v)) for n, v in zip(names, values, strict=True)], ["track_id", *similarity.FEATURES])
    got = {}
    for r in similarity.nearest_tracks(tracks, block_size=64).orderBy("track_id", "rank").collect():
        got.setdefault(r.track_id, []).append(r.neighbour_id)
    spread = values.std(0)
    points = (values - values.mean(0)) / np.where(spread > 0, spread, 1)
    for i in [0, 4001, *range(1, 4000, 97)]:
        distance = np.sqrt(((points - points[i]) ** 2).sum(1)).round(9)
        distance[i] = np.inf
        assert got[names[i]] == [names[j] for j in np.argsort(distance, kind="stable")[:5]]
    # Few boxes lie within the fifth distance of a track, here at most 1, so few tracks are compared with it.
    cells = similarity._cells(points, similarity._planes(points, 64))
    sides = [np.array([f(points[cells == c], axis=0) for c in range(cells.max() + 1)]) for f in (np.min, np.max)]
    near = similarity._boxes_within(points[:4000], np.full(4000, 1.0), *sides)
    assert (near @ np.bincount(cells)).mean() < len(points) / 5
