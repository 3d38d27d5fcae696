"""Message parsing: raw and bronze tables, quarantine and feed-level reports.

A raw row is one broker message: its envelope columns (``kafka_*``), the event
fields parsed from the JSON value by the topic's declared schema, and the time
of ingestion.  A bronze row adds event time, registration time, coordinates and
audit columns.  Both are narrow projections, so they work on a stream as well
as a batch and add no shuffle; deduplication by message position is the one
shuffle, on (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import epoch_ms_to_timestamp
from eventmart.schemas import LISTEN, TOPICS, all_event_fields, event_fields, event_schema

ENVELOPE = ["kafka_timestamp", "kafka_topic", "kafka_partition", "kafka_offset"]


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic; the filter is pushed to the scan."""
    return messages.where(F.col("topic") == F.lit(topic))


def distinct_messages(messages: DataFrame, keys: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per message position; copies of a message are identical, so any one is kept."""
    return messages.dropDuplicates(list(keys))


def parsed_fields(json_text: Column, schema: T.StructType) -> Column:
    """A generator yielding the fields of a JSON payload as columns, parsed once.

    Written as ``inline(array(from_json(...)))`` rather than ``from_json(...).*``:
    filters on parsed fields cannot be pushed below a generator, so the optimizer
    does not re-parse the payload once per filtered field.  A null struct still
    yields one row of nulls, so no message is lost.

    The payload is read as the first of two elements of an array: text after the object, a
    closing bracket or a second object makes it malformed, which a plain ``from_json`` would
    overlook.
    """
    return F.inline(F.transform(F.array(_with_another(json_text, schema)), lambda found: F.when(F.size(found) == 2, found[0])))


def _with_another(json_text: Column, schema: T.StructType) -> Column:
    return F.from_json(F.concat(F.lit("["), json_text, F.lit(",{}]")), T.ArrayType(schema))


def raw_envelope(messages: DataFrame, topic: str, now: Column | None = None) -> DataFrame:
    """Raw table rows of one topic: envelope, flattened event fields, ingestion time."""
    parsed = messages.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        parsed_fields(F.col("value").cast("string"), event_schema(topic)),
    )
    ingested = (now if now is not None else F.current_timestamp()).alias("ingestion_timestamp")
    return parsed.select(*[F.col(c) for c in ENVELOPE], *[F.col(n) for n, _ in event_fields(topic)], ingested)


def raw_table(messages: DataFrame, topic: str, now: Column | None = None) -> DataFrame:
    """Batch raw table of one topic: one row per distinct (partition, offset).

    Parsing follows Spark's JSON reader: a field whose value does not fit its
    type is null while the rest of the event is kept; a number sent to a text
    field is kept as its text; unknown fields are ignored; a null, empty or
    malformed value gives a row of nulls.
    """
    one_topic = topic_messages(messages, topic).select("topic", "partition", "offset", "timestamp", "value")
    return raw_envelope(distinct_messages(one_topic, ("partition", "offset")), topic, now)


def bronze_enrich(raw: DataFrame, today: Column | None = None) -> DataFrame:
    """Bronze columns on top of raw ones; nothing is validated or dropped.

    ``timestamp`` and ``registration_time`` are epoch milliseconds cut to whole
    seconds; ``bronze_id`` is a random identifier per row.
    """
    return raw.withColumns(
        {
            "timestamp": epoch_ms_to_timestamp("ts"),
            "registration_time": epoch_ms_to_timestamp("registration"),
            "latitude": F.col("lat"),
            "longitude": F.col("lon"),
            "ingestion_date": today if today is not None else F.current_date(),
            "bronze_id": F.expr("uuid()"),
        }
    )


def bronze_table(messages: DataFrame, topic: str) -> DataFrame:
    """Batch bronze table of one topic."""
    return bronze_enrich(raw_table(messages, topic))


# ---------------------------------------------------------------------------
# Quarantine of payloads that do not parse


def _type_name(dtype: T.DataType) -> str:
    return {T.LongType: "bigint", T.DoubleType: "double", T.BooleanType: "boolean"}.get(type(dtype), "string")


def _declared(topic: Column, field: Column) -> Column:
    """The type a topic declares for a field; null for fields it doesn't know."""
    types = {f"{t}.{n}": _type_name(dtype) for t in TOPICS for n, dtype in event_fields(t)}
    return F.create_map(*[F.lit(x) for pair in types.items() for x in pair])[F.concat(topic, F.lit("."), field)]


def _misfit(kind: Column, declared: Column) -> Column:
    """True when a JSON value of variant type ``kind`` cannot be read as ``declared``."""
    ints = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    fits = (
        F.when(declared == "bigint", ints)
        .when(declared == "double", ints | kind.isin("FLOAT", "DOUBLE") | kind.startswith("DECIMAL"))
        .when(declared == "boolean", kind == "BOOLEAN")
        .otherwise(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")))
    )
    return (kind != "NULL") & ~fits


def _one_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it."""
    return F.coalesce(F.size(_with_another(text, T.StructType().add("ts", "long"))) == 2, F.lit(False))


def suspect_payloads(messages: DataFrame) -> DataFrame:
    """Messages the typed parse cannot vouch for, with ``reason`` 'empty' or null (undecided).

    The typed parse records the text of any event with a misfit or a syntax
    error; text fields that look like nested JSON are the only other way a
    payload can be bad.  Everything else is good and goes no further.  All topics
    are parsed in one pass by the fields of all; a misfit in a field that the
    message's own topic doesn't have makes it a suspect only.
    """
    text = F.col("value").cast("string")
    schema = T.StructType([T.StructField(n, t) for n, t in all_event_fields()]).add("_corrupt", T.StringType())
    # Behind a generator the payload is parsed once, not once for each field looked at.
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    one, typed = messages.where(F.col("topic").isin(*TOPICS)).select("*", F.explode(F.array(parsed)).alias("_typed")), F.col("_typed")
    nested = F.lit(False)
    for n, t in all_event_fields():
        if isinstance(t, T.StringType):
            nested = nested | F.coalesce(F.substring(typed.getField(n), 1, 1).isin("{", "["), F.lit(False))
    empty = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    # Nothing can follow an object whose end is the only closing brace; other texts are parsed for it.
    alone = text.rlike(r"^\{[^}]*\}$") | _one_value(text)
    return one.where(empty | typed.getField("_corrupt").isNotNull() | nested | ~alone).withColumn("reason", F.when(empty, F.lit("empty"))).drop("_typed")


def malformed_quarantine(messages: DataFrame) -> DataFrame:
    """Messages of all topics whose payload fails to parse, with payload and position.

    Reasons: 'empty' (null or no bytes), 'not_json' (not one complete JSON
    object) and 'type_mismatch' (an object with a field whose value does not
    fit its declared type, or that holds an object or array).  The fields of
    suspect payloads are checked against the declared types in place, so the
    feed is read once.  The payload is the value decoded as UTF-8 with invalid
    bytes replaced.
    """
    suspects = distinct_messages(suspect_payloads(messages.select("topic", "partition", "offset", "timestamp", "value")))
    text = F.col("value").cast("string")
    parsed = suspects.withColumns({
        "_v": F.try_parse_json(text),
        "_keys": F.json_object_keys(text),
    })
    not_json = F.col("_keys").isNull() | F.col("_v").isNull() | ~_one_value(text)

    def misfit(field: Column) -> Column:
        declared = _declared(F.col("topic"), field["key"])
        return declared.isNotNull() & _misfit(F.schema_of_variant(field["value"]), declared)

    mismatch = F.exists(F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>")), misfit)
    reason = F.coalesce("reason", F.when(not_json, "not_json").when(mismatch, "type_mismatch"))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        "reason",
    )


# ---------------------------------------------------------------------------
# Feed-level reports


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Per topic: distinct messages, repeated deliveries and producer resends.

    A redelivery is a row beyond the first at one (topic, partition, offset); a
    resend is a distinct message beyond the first with a byte-equal non-empty
    value in the same topic.  Both counts come from partial aggregates, so no
    group is ever gathered in one place.  Values are compared by their SHA-256,
    so no payload is shuffled.
    """
    digest = F.when(F.length("value") > 0, F.unhex(F.sha2("value", 256)))
    per_position = messages.select("topic", "partition", "offset", digest.alias("digest")).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("digest").alias("digest")
    )
    per_topic = per_position.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_messages"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
    )
    payloads = (
        per_position.where(F.col("digest").isNotNull())
        .groupBy("topic", "digest")
        .agg(F.count(F.lit(1)).alias("same"))
        .groupBy("topic")
        .agg(F.sum(F.col("same") - 1).alias("resent"))
    )
    return per_topic.join(payloads, "topic", "left").select(
        "topic",
        F.col("distinct_messages").cast("long"),
        F.col("redelivered").cast("long"),
        F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Offsets missing between consecutive messages of each topic partition.

    Each partition is ordered by offset; to keep one busy partition from
    landing in one task, offsets are split into fixed-width ranges, neighbours
    are found within a range, and the first offset of each range is linked to
    the last offset of the range before it.
    """
    from eventmart.operators.ordered import previous_values

    positions = messages.select("topic", "partition", "offset").distinct()
    prev = previous_values(
        positions, keys=["topic", "partition"], order="offset", values=["offset"],
        bucket=F.floor(F.col("offset") / F.lit(1 << 20)),
    )
    gaps = prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic", "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def message_outcomes(messages: DataFrame, fates: DataFrame) -> DataFrame:
    """Messages per arrival day, topic and outcome; every row of the feed counts once.

    ``fates`` names what became of a message (topic, partition, offset, fate). Any other message of a known
    topic has reached bronze, or as a listen event has no user. Further copies of a message are repeats.
    """
    pos = ["topic", "partition", "offset"]
    known = F.coalesce(F.col("topic").isin(*TOPICS), F.lit(False))
    days = messages.groupBy(*pos, F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = (F.row_number().over(Window.partitionBy(*pos).orderBy("day")) == 1).cast("long")
    fate = F.when(~known, "no_table").otherwise(F.coalesce("fate", F.when(F.col("topic") == LISTEN, "no_user").otherwise("bronze")))
    counted = days.withColumn("first", first).join(fates, pos, "left").select("day", "topic", F.explode(F.array(
        F.struct(fate.alias("outcome"), F.col("first").alias("n")),
        F.struct(F.when(known, "repeat").otherwise("no_table").alias("outcome"), (F.col("n") - F.col("first")).alias("n")))).alias("o"))
    return counted.where("o.n > 0").groupBy("day", "topic", "o.outcome").agg(F.sum("o.n").alias("messages"))
