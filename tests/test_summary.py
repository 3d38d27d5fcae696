"""The daily summary over a few plays."""

from eventmart.streaming.summary import COLUMNS, daily_summary


def test_counts_of_every_split(spark, capsys):
    rows = [("2024-01-01 10:00:00", "CA", "paid", "1", "s1", "a1"), ("2024-01-01 11:00:00", "CA", None, "1", "s2", "a1"),
            ("2024-01-01 12:00:00", "TX", "paid", "2", "s1", "a1"), ("2024-01-02 00:00:00", "TX", None, "2", "s1", "a1")]
    wide = spark.createDataFrame(rows, "timestamp string, state string, level string, userId string, songKey string, artistKey string")
    summary = daily_summary(wide.withColumn("timestamp", wide["timestamp"].cast("timestamp")))
    summary.explain()
    assert "Expand" not in capsys.readouterr().out  # plays aren't repeated for every split before they are shuffled
    found = {(str(r[0]), *r[1:]) for r in summary.select(*COLUMNS).collect()}
    one, two = "2024-01-01", "2024-01-02"
    assert found == {
        (one, False, False, None, None, 3, 2, 2, 1), (one, True, False, "CA", None, 2, 1, 2, 1), (one, True, False, "TX", None, 1, 1, 1, 1),
        (one, False, True, None, "paid", 2, 2, 1, 1), (one, False, True, None, None, 1, 1, 1, 1),
        (one, True, True, "CA", "paid", 1, 1, 1, 1), (one, True, True, "CA", None, 1, 1, 1, 1), (one, True, True, "TX", "paid", 1, 1, 1, 1),
        (two, False, False, None, None, 1, 1, 1, 1), (two, True, False, "TX", None, 1, 1, 1, 1), (two, False, True, None, None, 1, 1, 1, 1), (two, True, True, "TX", None, 1, 1, 1, 1)}
