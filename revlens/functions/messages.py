"""Expressions for topic messages: payload decoding and review members.

Payloads are opaque bytes. A review payload decodes when it is valid UTF-8
holding one complete JSON object; members are read from Spark's VARIANT
(``try_parse_json``), so escaped and raw UTF-8 JSON decode alike and nothing
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of a message as delivered by a message-broker source.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
RECORD_MEMBERS = ["colour", "country", "date", "price", "size", "stars", "text", "title"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Payload bytes as text; invalid byte sequences stay invalid (see ``readable_text``)."""
    return _col(value).cast("string")


def readable_text(value) -> Column:
    """Payload bytes as UTF-8 text with every invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload_text(value))


def json_object(value) -> Column:
    """The payload as a VARIANT when it is valid UTF-8 holding one JSON object, else NULL."""
    text = payload_text(value)
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def undecodable_reason(value) -> Column:
    """'null_value', 'not_utf8' or 'not_json' (the first that applies); NULL when the payload decodes."""
    v = _col(value)
    text = payload_text(v)
    return (
        F.when(v.isNull(), "null_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(json_object(v).isNull(), "not_json")
    )


def member(obj, name: str, type_: str = "string") -> Column:
    """Member ``name`` of a JSON object VARIANT as ``type_``; NULL when missing or null."""
    return F.try_variant_get(_col(obj), f"$.{name}", type_)


def string_member(obj, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else NULL."""
    raw = F.try_variant_get(_col(obj), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
