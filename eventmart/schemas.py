"""Event and lookup schemas.

Each topic carries sixteen shared nullable fields plus a few of its own.  The
schemas are declared, not inferred, so a producer adding a field never changes
what the pipeline reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTEN = "listen_events"
PAGE_VIEW = "page_view_events"
AUTH = "auth_events"
STATUS_CHANGE = "status_change_events"

TOPICS = (LISTEN, PAGE_VIEW, AUTH, STATUS_CHANGE)

# The sixteen fields every event may carry, in the order the raw tables keep them.
SHARED_FIELDS = [
    ("ts", T.LongType()),
    ("sessionId", T.StringType()),
    ("userId", T.StringType()),
    ("auth", T.StringType()),
    ("level", T.StringType()),
    ("itemInSession", T.LongType()),
    ("city", T.StringType()),
    ("zip", T.StringType()),
    ("state", T.StringType()),
    ("userAgent", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("gender", T.StringType()),
    ("registration", T.LongType()),
]

# Fields each topic adds after the shared ones.
TOPIC_FIELDS = {
    LISTEN: [("artist", T.StringType()), ("song", T.StringType()), ("duration", T.LongType())],
    PAGE_VIEW: [("page", T.StringType()), ("method", T.StringType()), ("status", T.LongType())],
    AUTH: [("success", T.BooleanType()), ("method", T.StringType()), ("status", T.LongType())],
    STATUS_CHANGE: [
        ("prevLevel", T.StringType()),
        ("method", T.StringType()),
        ("status", T.LongType()),
        ("statusChangeType", T.StringType()),
    ],
}


def event_fields(topic: str) -> list[tuple[str, T.DataType]]:
    """Shared plus topic fields, in table order."""
    return SHARED_FIELDS + TOPIC_FIELDS[topic]


def event_schema(topic: str) -> T.StructType:
    """The JSON payload schema of one topic."""
    return T.StructType([T.StructField(n, t, True) for n, t in event_fields(topic)])


def all_event_fields() -> list[tuple[str, T.DataType]]:
    """Union of every topic's fields, first occurrence order, for cross-topic tables."""
    seen: dict[str, T.DataType] = {}
    for topic in TOPICS:
        for name, dtype in event_fields(topic):
            seen.setdefault(name, dtype)
    return list(seen.items())


# The message envelope a broker source delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Song catalogue columns, all read as text.
SONG_CATALOG_COLUMNS = [
    "song_id", "title", "artist_id", "artist_name", "artist_latitude", "artist_longitude",
    "artist_location", "duration", "key", "key_confidence", "loudness", "song_hotttnesss",
    "tempo", "year", "release",
]

# Audio analysis columns of the headerless track features file, in file order.
TRACK_FEATURE_FIELDS = (
    [("sample_rate", T.LongType()), ("song_id", T.StringType()),
     ("start_of_fade_out", T.DoubleType()), ("duration", T.DoubleType()),
     ("loudness", T.DoubleType()), ("end_of_fade_in", T.DoubleType())]
    + [(f"key_{i}", T.DoubleType()) for i in range(12)]
    + [("mode_0", T.DoubleType()), ("mode_1", T.DoubleType()),
       ("time_signature_0", T.DoubleType()), ("time_signature_1", T.DoubleType()),
       ("loudness_max", T.DoubleType()), ("loudness_max_time", T.DoubleType()),
       ("loudness_start", T.DoubleType()), ("tempo", T.DoubleType()),
       ("time_signature_confidence", T.DoubleType()), ("time_signature", T.LongType()),
       ("mode_confidence", T.DoubleType()), ("track_id", T.StringType())]
)
TRACK_FEATURES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRACK_FEATURE_FIELDS])

# Published play counts, headerless, in file order.
TRACK_PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("listen_count", T.LongType()),
    ]
)
