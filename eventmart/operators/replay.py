"""Quarantined payloads corrected field by field.

A payload is edited as a map of JSON values, so fields the schemas don't know, nested
values and JSON nulls go through as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.ingest import malformed_quarantine
from eventmart.schemas import LISTEN

POSITION = ["topic", "partition", "offset"]
_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)$"
_NUMBER = r"^(-?\d+)(?:\.(\d+))?$"


def _thousandths(text: Column, pattern: str) -> Column:
    """The first three digits after the point that ``pattern`` finds as its second group."""
    return F.rpad(F.substring(F.regexp_extract(text, pattern, 2), 1, 3), 3, "0")


def epoch_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO time with a zone, cut to whole ones; null for other text."""
    seconds = F.unix_seconds(F.concat(F.regexp_extract(text, _TIME, 1), F.regexp_extract(text, _TIME, 3)).try_cast("timestamp"))
    return F.when(text.rlike(_TIME), seconds * 1000 + _thousandths(text, _TIME).cast("long"))


def whole_ms(seconds: Column) -> Column:
    """Milliseconds of a decimal number of seconds given as text, cut toward zero; exact, as digits only move."""
    return F.when(seconds.rlike(_NUMBER), F.concat(F.regexp_extract(seconds, _NUMBER, 1), _thousandths(seconds, _NUMBER)).try_cast("long"))


def _with_number(fields: Column, name: str, value: Column) -> Column:
    """A map of JSON values with one changed to a number; unchanged where that is null."""
    return F.transform_values(fields, lambda key, old: F.when((key == name) & value.isNotNull(), F.parse_json(value.cast("string"))).otherwise(old))


def corrected_messages(quarantine: DataFrame) -> DataFrame:
    """The quarantined messages that corrections make whole: position, ts, duration and new payload.

    Producers of another version send ``ts`` as ISO text instead of epoch milliseconds, and a
    listen's ``duration`` as a decimal number of seconds instead of whole milliseconds. Both
    are put right. Messages that still have a fault afterwards are left out.
    """
    found = quarantine.where("reason = 'type_mismatch'").withColumn("_json", F.try_parse_json("payload"))
    kind = lambda field: F.schema_of_variant(F.try_variant_get("_json", f"$.{field}", "variant"))
    text = lambda field: F.try_variant_get("_json", f"$.{field}", "string")
    right = {
        "ts": F.when(kind("ts") == "STRING", epoch_ms(text("ts"))),
        "duration": F.when((F.col("topic") == LISTEN) & kind("duration").startswith("DECIMAL"), whole_ms(text("duration"))),
    }
    fields = F.try_variant_get("_json", "$", "map<string,variant>")
    for name, value in right.items():
        fields = _with_number(fields, name, value)
    new = found.select(*POSITION, "timestamp", F.to_json(fields).alias("value"))
    faulty = malformed_quarantine(new.withColumn("value", F.col("value").cast("binary"))).select(*POSITION)
    number = lambda field: F.get_json_object("value", f"$.{field}").cast("long")
    return new.join(faulty, POSITION, "left_anti").select(
        *POSITION, number("ts").alias("ts"), F.when(F.col("topic") == LISTEN, number("duration")).alias("duration"), "value")
