"""Batch jobs over captured topic messages.

Captured messages may hold the same (topic, partition, offset) twice (a
consumer restart captures rows again); those are copies and count once. A
redelivery at a new offset is a separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.functions import messages as mx
from revlens.streaming.topics import Transport, read_batch, stored_messages

RECORDS_TOPIC = "review-records"
FRAGMENTS_TOPIC = "review-fragments"


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; copies are identical rows."""
    return msgs.dropDuplicates(["topic", "partition", "offset"])


def topic_messages(spark: SparkSession, base_dir: str, topics: list[str] | None,
                   transport: Transport | None = None) -> DataFrame:
    return distinct_messages(read_batch(spark, transport or stored_messages(base_dir), topics))


# --- review-records payloads ----------------------------------------------------------


def decode_records(msgs: DataFrame, keep: list[str]) -> DataFrame:
    """Decodable review-record messages -> ``keep`` columns, product_url and the eight fields."""
    obj = mx.json_object("value")
    return msgs.select(*keep, obj.alias("_obj")).where(F.col("_obj").isNotNull()).select(
        *keep,
        mx.member("_obj", "product_url").alias("product_url"),
        *[mx.member("_obj", m).alias(m) for m in mx.RECORD_MEMBERS],
    )


def records_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-record messages as eight string columns in alphabetical order."""
    msgs = topic_messages(spark, base_dir, [RECORDS_TOPIC])
    rows = decode_records(msgs, ["partition", "offset"])
    return rows.select(*mx.RECORD_MEMBERS, "partition", "offset")


# --- review-fragments payloads --------------------------------------------------------


def _fragment_members(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    msgs = topic_messages(spark, base_dir, [FRAGMENTS_TOPIC])
    obj = mx.json_object("value")
    return msgs.select("partition", "offset", mx.string_member(obj, name).alias("raw")).where(
        F.col("raw").isNotNull()
    )


def normalize_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review date lines of fragment messages -> last three words and dd/MM/yyyy."""
    rows = _fragment_members(spark, base_dir, "review_date")
    raw = fx.last_words("raw", 3)
    return rows.select("partition", "offset", raw.alias("raw"), fx.normalize_written_date(raw).alias("date_text"))


def strip_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragment prices without their first character (the currency sign), commas kept."""
    rows = _fragment_members(spark, base_dir, "price")
    return rows.select("partition", "offset", F.col("raw").alias("price_raw"),
                       fx.strip_currency("raw").alias("price"))


def strip_title_suffix(spark: SparkSession, base_dir: str, suffix_len: int = fx.TITLE_SUFFIX_LEN) -> DataFrame:
    """Fragment titles with their last 19 characters (the variant suffix) cut off."""
    rows = _fragment_members(spark, base_dir, "title")
    return rows.select("partition", "offset", F.col("raw").alias("title_raw"),
                       fx.strip_title_suffix("raw", suffix_len).alias("title"))


def fragment_fields(msgs: DataFrame, keep: list[str]) -> DataFrame:
    """Raw page fragments -> the eight raw review fields by the extractor's rules."""
    obj = mx.json_object("value")
    rows = msgs.select(*keep, obj.alias("o")).where(F.col("o").isNotNull())
    fmt = mx.member("o", "format", "array<string>")
    date_line = mx.member("o", "review_date")
    return rows.select(
        *keep,
        mx.member("o", "product_url").alias("product_url"),
        mx.member("o", "page_no", "int").alias("page_no"),
        mx.member("o", "position", "int").alias("position"),
        fx.colour_from_strip(F.try_element_at(fmt, F.lit(-1))).alias("colour"),
        fx.country_from_date_line(date_line).alias("country"),
        fx.date_from_date_line(date_line).alias("date"),
        fx.strip_currency(mx.member("o", "price")).alias("price"),
        fx.size_from_strip(F.try_element_at(fmt, F.lit(1))).alias("size"),
        fx.first_word(mx.member("o", "stars")).alias("stars"),
        mx.member("o", "body").alias("text"),
        fx.strip_title_suffix(mx.member("o", "title")).alias("title"),
    )


# --- topic health --------------------------------------------------------------------


def topic_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing keys and values, bytes, time span."""
    msgs = topic_messages(spark, base_dir, None)
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def quarantine(msgs: DataFrame) -> DataFrame:
    """Messages whose payload does not decode, with the first reason that applies."""
    return msgs.select("topic", "partition", "offset", mx.undecodable_reason("value").alias("reason"), "value") \
        .where(F.col("reason").isNotNull())


def undecodable_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review messages whose payload does not decode, with the first reason that applies."""
    return quarantine(topic_messages(spark, base_dir, [RECORDS_TOPIC, FRAGMENTS_TOPIC]))


TOPIC_PARTITION_STATS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
SELECT topic, "partition", CAST(COUNT(*) AS BIGINT) AS messages, MIN("offset") AS min_offset,
  MAX("offset") AS max_offset, CAST(COUNT(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
  CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
  CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS value_bytes,
  MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM m GROUP BY topic, "partition"
"""

# DuckDB: each (topic, partition, offset) once, the payload as text when it is
# valid UTF-8, and as a JSON object when it holds one.
DECODED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
d AS (SELECT *, try(decode(value)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM d)
"""

RECORDS_TO_TABLE_SQL = DECODED_MESSAGES_SQL + """
SELECT json_extract_string(obj, '$.colour') AS colour, json_extract_string(obj, '$.country') AS country,
  json_extract_string(obj, '$.date') AS date, json_extract_string(obj, '$.price') AS price,
  json_extract_string(obj, '$.size') AS size, json_extract_string(obj, '$.stars') AS stars,
  json_extract_string(obj, '$.text') AS text, json_extract_string(obj, '$.title') AS title,
  "partition", "offset"
FROM j WHERE topic = 'review-records' AND obj IS NOT NULL
"""


def _sql_fragment_member(name: str) -> str:
    return DECODED_MESSAGES_SQL + f"""
, f AS (SELECT "partition", "offset", json_extract_string(obj, '$.{name}') AS raw FROM j
  WHERE topic = 'review-fragments' AND obj IS NOT NULL AND json_type(obj, '$.{name}') = 'VARCHAR')
"""


STRIP_CURRENCY_SQL = _sql_fragment_member("price") + """
SELECT "partition", "offset", raw AS price_raw, substring(raw, 2) AS price FROM f
"""

STRIP_TITLE_SUFFIX_SQL = _sql_fragment_member("title") + """
SELECT "partition", "offset", raw AS title_raw, substring(raw, 1, greatest(length(raw) - 19, 0)) AS title FROM f
"""

NORMALIZE_DATE_SQL = _sql_fragment_member("review_date") + r"""
, r AS (SELECT "partition", "offset",
  array_to_string(list_slice(string_split(raw, ' '), -3, -1), ' ') AS raw FROM f)
SELECT "partition", "offset", raw,
  strftime(CASE
    WHEN regexp_full_match(raw, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
      THEN coalesce(try_strptime(raw, '%d %B %Y'), try_strptime(raw, '%d %b %Y'))
    WHEN regexp_full_match(raw, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
      THEN coalesce(try_strptime(raw, '%B %d, %Y'), try_strptime(raw, '%b %d, %Y'))
  END, '%d/%m/%Y') AS date_text
FROM r
"""

UNDECODABLE_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset",
  CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'not_utf8' ELSE 'not_json' END AS reason, value
FROM j WHERE topic IN ('review-records', 'review-fragments') AND obj IS NULL
"""
