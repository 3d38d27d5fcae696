"""Session load and the subscriber base on small rows, against plain counts."""

import collections
import datetime as dt
import random
from eventmart.operators.sessions import peak_concurrent_sessions

START = 1_700_000_000 - 1_700_000_000 % 3600


def test_open_sessions_equal_a_count_of_every_second(spark):
    rng = random.Random(2)
    spans = [(a := rng.randrange(3 * 3600), a + rng.choice([0, 5, 900, 4000])) for _ in range(60)]
    spans += [(3599, 3599), (3600, 3600), (7199, 7200), (6 * 3600, 9 * 3600), (10, 10 + 4 * 3600)]
    rows = [("u", str(i), (START + s) * 1000 + rng.randrange(1000)) for i, span in enumerate(spans) for s in span]
    got = peak_concurrent_sessions(spark.createDataFrame([*rows, ("u", "no time", None)], "userId string, sessionId string, ts long")).collect()
    open_ = collections.Counter(s for a, b in spans for s in range(a, b + 1))
    want = {}
    for hour in {s // 3600 for s in open_}:
        seconds = [s for s in range(hour * 3600, hour * 3600 + 3600) if open_[s]]
        peak = max(seconds, key=lambda s: (open_[s], -s))
        want[START + hour * 3600] = open_[peak], START + peak, sum(a // 3600 == hour for a, _ in spans)
    seconds = lambda t: int(t.replace(tzinfo=t.tzinfo or dt.timezone.utc).timestamp())
    assert {seconds(r.hour): (r.peak, seconds(r.peak_at), r.started) for r in got} == want
