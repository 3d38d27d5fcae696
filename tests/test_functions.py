import datetime


from eventmart.functions import calendar_parts, clean_name, epoch_ms_to_timestamp, http_outcome, surrogate_key, to_double, to_int


def test_epoch_ms_drops_milliseconds(spark):
    df = spark.createDataFrame([(1704067207979,), (None,)], "ts long")
    got = [r[0] for r in df.select(epoch_ms_to_timestamp("ts")).collect()]
    assert got == [datetime.datetime(2024, 1, 1, 0, 0, 7), None]


def test_surrogate_key_of_null_is_md5_of_empty(spark):
    df = spark.createDataFrame([(None,)], "song_id string")
    assert df.select(surrogate_key("song_id")).first()[0] == "d41d8cd98f00b204e9800998ecf8427e"


def test_clean_name_removes_quotes_and_backslash_pairs(spark):
    df = spark.createDataFrame([("a\\b",), ("a\\\\b",), ("a\\\\\\b",), ('The "A" Band',)], "n string")
    assert [r[0] for r in df.select(clean_name("n")).collect()] == ["a\\b", "ab", "a\\b", "The A Band"]


def test_text_casts(spark):
    df = spark.createDataFrame([("abc",), ("",), ("5.0",), ("nan",), ("NaN",), ("-2.7",)], "v string")
    ints = [r[0] for r in df.select(to_int("v")).collect()]
    assert ints == [None, None, 5, None, None, -2]
    doubles = [r[0] for r in df.select(to_double("v")).collect()]
    assert doubles[0] is None and doubles[1] is None and doubles[2] == 5.0
    assert doubles[3] != doubles[3] and doubles[4] != doubles[4]


def test_weekend_flag_is_friday_and_saturday_by_default(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 1, d, 12),) for d in (5, 6, 7)], "t timestamp")
    parts = calendar_parts("t")
    assert [r[0] for r in df.select(parts["weekendFlag"]).collect()] == [True, True, False]
    sat_sun = calendar_parts("t", (7, 1))
    assert [r[0] for r in df.select(sat_sun["weekendFlag"]).collect()] == [False, True, True]


def test_http_outcome_rule(spark):
    df = spark.createDataFrame([("NextSong",), ("Login",), ("Error",), ("Home",), (None,)], "page string")
    m, s = http_outcome("page")
    got = [(r[0], r[1]) for r in df.select(m, s).collect()]
    assert got == [("PUT", 200), ("PUT", 307), ("GET", 404), ("GET", 200), ("GET", 200)]
