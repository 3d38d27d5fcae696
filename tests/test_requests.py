"""Requests meet their plays across micro-batches and restarts, in either order."""

from eventmart.streaming.jobs import request_outcomes
from eventmart.streaming.stateful import run_update_aggregate

SCHEMA = "topic string, userId string, sessionId string, itemInSession long, page string, ts long"


def test_a_play_may_arrive_before_its_request(spark, tmp_path):
    def run(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        side = lambda topic: spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/feed").where(f"topic = '{topic}'")
        found = run_update_aggregate(request_outcomes(side("view"), side("listen")), str(tmp_path), "requests", ["userId", "sessionId", "itemInSession"])
        return {r.itemInSession: (r.requested, r.played, r.requested_ts, r.played_ts) for r in found.collect()}

    view = lambda item, ts, page="NextSong", user="u": ("view", user, "s", item, page, ts)
    play = lambda item, ts: ("listen", "u", "s", item, None, ts)
    first = run(play(4, 90), view(7, 70), view(9, 1, "Home"), view(9, 1, user=None))
    assert first == {3: (False, True, None, 90), 7: (True, False, 70, None)}
    second = run(view(3, 50), view(3, 60), play(8, None), play(8, 75), play(4, 90))
    assert second == {3: (True, True, 50, 90), 7: (True, True, 70, 75)}
