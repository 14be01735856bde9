"""Structured Streaming jobs over review message topics.

Every job subscribes with ``readStream``, keeps its source offsets and state
in a checkpoint folder, and writes through an exactly-once sink:

* append-only results use Spark's Parquet file sink, whose commit log makes
  a replayed batch invisible, or a ``foreachBatch`` writer that overwrites one
  folder per batch id, so a replay replaces its own output;
* running aggregates add each batch's share to a log of sums, which is folded
  from time to time (``merged``), so messages count however late they come.

The jobs run with ``availableNow`` triggers: they process everything
available, then stop; started again with the same checkpoint they continue
where they stopped, without repeats or gaps. On a cluster the checkpoint and
output folders must be on shared storage (the default is under
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.functions import messages as mx
from revlens.functions.fields import SALES_TYPE
from revlens.operators.messages import (
    DECODED_MESSAGES_SQL,
    FRAGMENTS_TOPIC,
    RECORDS_TOPIC,
    decode_records,
    fragment_fields,
    quarantine,
    topic_messages,
)
from revlens.operators.reviews import (
    avg_price_of,
    avg_rating_of,
    review_records,
    sales_of,
    sql_avg_price,
    sql_avg_rating,
    type_reviews,
)
from revlens.streaming.merged import MergedLog
from revlens.streaming.topics import (
    Transport,
    publish,
    publish_batch,
    read_batch,
    read_stream,
    received,
    stored_messages,
    subscription_start,
)
from revlens.session import new_run_dir


@dataclass
class StreamRun:
    """Folders of one streaming job: checkpoint and output."""

    checkpoint: str
    output: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, checkpoint: str | None = None,
               output: str | None = None) -> "StreamRun":
        root = None if checkpoint and output else new_run_dir(spark, name)
        return cls(checkpoint or os.path.join(root, "checkpoint"), output or os.path.join(root, "output"))

    @classmethod
    def at(cls, folder: str) -> "StreamRun":
        """The run that lives in ``folder``, for jobs that go on where they stopped."""
        return cls(os.path.join(folder, "checkpoint"), os.path.join(folder, "output"))


def run_until_caught_up(writer, checkpoint: str, query_name: str | None = None) -> None:
    """Start ``writer`` with an availableNow trigger and wait until it has caught up."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class BatchFolderSink:
    """foreachBatch writer: each micro-batch overwrites ``<path>/batch_id=<id>``.

    A batch replayed after a failure carries the same id and data, so it
    replaces its own earlier output: the sink is idempotent.
    """

    def __init__(self, path: str, emit: bool = False):
        self.path = path
        self.emit = emit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(self.path, f"batch_id={batch_id}")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
        if self.emit:  # from the stored batch, so that the stream's state is not computed twice
            batch.sparkSession.read.schema(batch.schema).parquet(folder).foreachPartition(print_rows)


def print_rows(rows: Iterable[Row]) -> None:
    """Print every row on the executor that holds it."""
    for row in rows:
        print(" | ".join(f"{k}={v!r}" for k, v in row.asDict().items()))


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``path`` holds, in any file system that Spark reads; nothing when no batch was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batch_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything a ``BatchFolderSink`` wrote, without the batch id column."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    return read_folder(spark, path, full).drop("batch_id")


def _source(spark: SparkSession, base_dir: str, transport: Transport | None, topics: list[str] | None,
            starting: str = "earliest", max_files_per_trigger: int | None = None,
            run: StreamRun | None = None) -> DataFrame:
    """The subscribed messages, each (topic, partition, offset) once.

    A broker delivers every (topic, partition, offset) once, so only captured
    message folders, which may hold a message twice, are deduplicated; that
    keeps one state entry per message.
    """
    t = transport or stored_messages(base_dir)
    started_at = None
    if starting == "latest" and t.kind == "files":
        started_at = subscription_start(spark, run.checkpoint.rstrip("/") + "-started")
    stream = read_stream(spark, t, topics, starting, max_files_per_trigger, started_at)
    return stream if t.kind == "kafka" else stream.dropDuplicates(["topic", "partition", "offset"])


# --- subscribers ---------------------------------------------------------------------


def subscribe_to_folder(spark: SparkSession, stream: DataFrame, run: StreamRun) -> DataFrame:
    """Append a stream to a Parquet folder (exactly once) and return what the folder holds."""
    run_until_caught_up(stream.writeStream.format("parquet").option("path", run.output), run.checkpoint)
    return spark.read.schema(stream.schema).parquet(run.output)


def topic_subscribe(spark: SparkSession, base_dir: str, topic: str = FRAGMENTS_TOPIC, start: str = "earliest",
                    transport: Transport | None = None, run: StreamRun | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic from ``start`` and deliver each message once with its metadata."""
    run = run or StreamRun.create(spark, "subscribe")
    stream = _source(spark, base_dir, transport, [topic], start, max_files_per_trigger, run)
    return subscribe_to_folder(spark, stream, run)


def consume_topic_to_console(spark: SparkSession, base_dir: str, topic: str = RECORDS_TOPIC,
                             transport: Transport | None = None, run: StreamRun | None = None,
                             emit: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumer job: every message of ``topic`` from the earliest offset, printed
    console-style by the executors (unless ``emit`` is off) and kept, resuming from the checkpoint."""
    run = run or StreamRun.create(spark, "consume")
    stream = _source(spark, base_dir, transport, [topic], "earliest", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(BatchFolderSink(run.output, emit)), run.checkpoint)
    return read_batch_folders(spark, run.output, stream.schema)


def stream_console_sink(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                        run: StreamRun | None = None, max_files_per_trigger: int | None = None,
                        emit: bool = True) -> DataFrame:
    """Every message of all topics as a readable line: metadata plus key and value
    as UTF-8 text (invalid bytes replaced by U+FFFD). The executors print every line (unless
    ``emit`` is off), and each batch is kept, so the emitted lines can be read back."""
    run = run or StreamRun.create(spark, "console")
    stream = _source(spark, base_dir, transport, None, "earliest", max_files_per_trigger)
    lines = stream.select(
        "topic", "partition", "offset", "timestamp",
        mx.readable_text("key").alias("key_text"), mx.readable_text("value").alias("value_text"),
    )
    run_until_caught_up(lines.writeStream.foreachBatch(BatchFolderSink(run.output, emit)), run.checkpoint)
    return read_batch_folders(spark, run.output, lines.schema)


def stream_fragments_to_reviews(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                                run: StreamRun | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed raw page fragments -> the eight raw review fields."""
    run = run or StreamRun.create(spark, "fragments")
    stream = _source(spark, base_dir, transport, [FRAGMENTS_TOPIC], "earliest", max_files_per_trigger)
    rows = fragment_fields(stream, ["partition", "offset"])
    return subscribe_to_folder(spark, rows, run)


# --- ingest ----------------------------------------------------------------------------


def typed_record_rows(msgs: DataFrame) -> DataFrame:
    """Decodable review-record messages -> partition, offset, timestamp and nine typed fields."""
    rows = decode_records(msgs, ["partition", "offset", "timestamp"])
    return type_reviews(rows)


class IngestSink:
    """foreachBatch writer of the review table and its quarantine (idempotent per batch)."""

    def __init__(self, table: str, quarantine_path: str):
        self.table = BatchFolderSink(table)
        self.quarantine = BatchFolderSink(quarantine_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.table(typed_record_rows(batch), batch_id)
            self.quarantine(quarantine(batch), batch_id)
        finally:
            batch.unpersist()


def stream_records_to_table(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                            run: StreamRun | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest review-record messages into a typed review table exactly once,
    quarantining undecodable payloads with their reason; returns the table."""
    run = run or StreamRun.create(spark, "ingest")
    stream = _source(spark, base_dir, transport, [RECORDS_TOPIC], "earliest", max_files_per_trigger)
    table = os.path.join(run.output, "reviews")
    sink = IngestSink(table, os.path.join(run.output, "quarantine"))
    run_until_caught_up(stream.writeStream.foreachBatch(sink), run.checkpoint)
    schema = typed_record_rows(spark.createDataFrame([], mx.MESSAGE_SCHEMA)).schema
    return read_batch_folders(spark, table, schema)


# --- running aggregates --------------------------------------------------------------


def _merged_rows(rows: DataFrame, run: StreamRun, keys: list[str], merge=F.sum) -> DataFrame:
    """Run a stream of keys and values into a merged log and return the result so far."""
    log = MergedLog(run.output, rows.schema, keys, merge)
    run_until_caught_up(rows.writeStream.foreachBatch(log), run.checkpoint)
    return log.read(rows.sparkSession)


def _one_if(condition) -> Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def _typed_records_stream(spark, base_dir, transport, max_files_per_trigger) -> DataFrame:
    stream = _source(spark, base_dir, transport, [RECORDS_TOPIC], "earliest", max_files_per_trigger)
    return typed_record_rows(stream)


def stream_sales_by_country(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                            run: StreamRun | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sales total and review count per country over the review-records stream."""
    run = run or StreamRun.create(spark, "sales-by-country")
    rows = _typed_records_stream(spark, base_dir, transport, max_files_per_trigger)
    rows = rows.where(F.col("country").isNotNull()).select(
        "country", F.col("price").cast(SALES_TYPE).alias("sum_price"), F.lit(1).cast("long").alias("reviews"))
    return _merged_rows(rows, run, ["country"]).select("country", sales_of("sum_price").alias("sales"), "reviews")


def stream_kpis(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                run: StreamRun | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dashboard's three KPIs kept up to date over the review-records stream."""
    run = run or StreamRun.create(spark, "kpis")
    rows = _typed_records_stream(spark, base_dir, transport, max_files_per_trigger)
    rows = rows.select(
        _one_if(F.col("colour").isNotNull()).alias("num_sales"),
        F.col("stars").cast("decimal(12,1)").alias("sum_stars"), _one_if(F.col("stars").isNotNull()).alias("n_stars"),
        F.col("price").cast(SALES_TYPE).alias("sum_price"), _one_if(F.col("price").isNotNull()).alias("n_price"),
    )
    return _merged_rows(rows, run, []).select(
        F.coalesce("num_sales", F.lit(0)).cast("long").alias("num_sales"),
        avg_rating_of("sum_stars", "n_stars").alias("avg_rating"),
        avg_price_of("sum_price", "n_price").alias("avg_price"),
    )


def stream_hourly_review_counts(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                                run: StreamRun | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded review messages per product and UTC hour of message time.

    Every message adds to its hour at once, however late it comes: hours are never closed.
    """
    run = run or StreamRun.create(spark, "hourly")
    stream = _source(spark, base_dir, transport, [RECORDS_TOPIC], "earliest", max_files_per_trigger)
    rows = decode_records(stream, ["timestamp"]).where(F.col("product_url").isNotNull()).select(
        F.window("timestamp", "1 hour").start.alias("window_start"), "product_url", F.lit(1).cast("long").alias("reviews"))
    return _merged_rows(rows, run, ["window_start", "product_url"])


def stream_dedup_messages(spark: SparkSession, base_dir: str, transport: Transport | None = None,
                          run: StreamRun | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Review messages without capture copies and producer redeliveries.

    Among messages with a payload that share topic, key and value, the one
    with the smallest (partition, offset) is kept, whatever the arrival order.
    Messages without a payload are all kept.
    """
    run = run or StreamRun.create(spark, "dedup")
    # Messages captured twice have one digest, so the source needs no deduplication of its own.
    stream = read_stream(spark, transport or stored_messages(base_dir), [RECORDS_TOPIC, FRAGMENTS_TOPIC],
                         max_files_per_trigger=max_files_per_trigger)
    digest = F.when(
        F.col("value").isNull(),
        F.concat(F.lit("message:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")),
    ).otherwise(F.concat(F.coalesce(F.sha2("key", 256), F.lit("no-key")), F.lit(":"), F.sha2("value", 256)))
    rows = stream.select("topic", digest.alias("digest"), F.struct("partition", "offset", "key", "value", "timestamp").alias("m"))
    return _merged_rows(rows, run, ["topic", "digest"], F.min).select("topic", "m.*")


# --- producers -------------------------------------------------------------------------


REVIEW_JSON_MEMBERS = ["product_url", *mx.RECORD_MEMBERS]


def publish_reviews(reviews: DataFrame, t: Transport, topic: str) -> None:
    """Publish each review row as one keyless UTF-8 JSON message (NULL as JSON null)."""
    value = F.to_json(F.struct(*REVIEW_JSON_MEMBERS), {"ignoreNullFields": "false"})
    publish(reviews.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value")),
            t, topic)


def publish_reviews_to_topic(spark: SparkSession, base_dir: str, topic: str = "reviews-out",
                             transport: Transport | None = None) -> DataFrame:
    """Producer job: publish every review record, then report what the topic holds, decoded."""
    t = transport or Transport("files", new_run_dir(spark, "topic"))
    publish_reviews(review_records(spark, base_dir), t, topic)
    held = read_batch(spark, t, [topic])
    obj = mx.json_object("value")
    return held.select("topic", obj.alias("o")).select(
        "topic", *[mx.member("o", m).alias(m) for m in REVIEW_JSON_MEMBERS]
    )


def topic_publish(spark: SparkSession, base_dir: str, topic: str = "fragments-copy",
                  transport: Transport | None = None) -> DataFrame:
    """Copy every review-fragments message (keys and payloads unchanged) to ``topic``
    and report what the target topic holds."""
    t = transport or Transport("files", new_run_dir(spark, "topic"))
    publish(topic_messages(spark, base_dir, [FRAGMENTS_TOPIC]).select("key", "value"), t, topic)
    return read_batch(spark, t, [topic]).select("topic", "key", "value")


# --- live extraction ---------------------------------------------------------------------


#: Members of an extracted review's message, with their types.
EXTRACTED_MEMBERS = {"partition": "int", "offset": "long", "product_url": "string", "page_no": "int", "position": "int",
                     **{m: "string" for m in mx.RECORD_MEMBERS}}


class ExtractSink:
    """foreachBatch writer: publishes the reviews of a batch of page fragments on one topic and,
    unchanged, the fragments that do not decode on another."""

    def __init__(self, target: Transport, topic: str, rejected: str, checkpoint: str):
        self.target, self.topic, self.rejected, self.checkpoint = target, topic, rejected, checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        place = ["key", "partition", "offset"]
        value = F.to_json(F.struct(*EXTRACTED_MEMBERS), {"ignoreNullFields": "false"})
        reviews = fragment_fields(batch, place).select(*place, F.encode(value, "UTF-8").alias("value"))
        rejects = batch.where(mx.json_object("value").isNull()).select(*place, "value")
        try:
            publish_batch(reviews, self.target, self.topic, self.checkpoint)
            publish_batch(rejects, self.target, self.rejected, self.checkpoint)
        finally:
            batch.unpersist()


def extracted_reviews(msgs: DataFrame) -> DataFrame:
    """Messages of an extraction topic, decoded; each fragment's review once."""
    rows = msgs.select("topic", "key", mx.json_object("value").alias("o"))
    return (rows.select("topic", "key", *[mx.member("o", m, kind).alias(m) for m, kind in EXTRACTED_MEMBERS.items()])
            .dropDuplicates(["partition", "offset"]))


def stream_extract_to_topic(spark: SparkSession, base_dir: str, topic: str = "reviews-live", rejected_topic: str = "reviews-rejected",
                            source_topic: str = FRAGMENTS_TOPIC, transport: Transport | None = None, target: Transport | None = None,
                            run: StreamRun | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live extraction: turn streamed page fragments into reviews, publish these on ``topic`` and
    undecodable fragments on ``rejected_topic``, and return what ``topic`` has delivered.

    Topics are written to ``target``: by default the broker that is read from, or a folder of
    messages in the run's output. Started again with the same run, the job goes on where it
    stopped, and every fragment's review still arrives once.
    """
    run = run or StreamRun.create(spark, "extract")
    target = target or (transport if transport and transport.kind == "kafka" else Transport("files", os.path.join(run.output, "topics")))
    stream = _source(spark, base_dir, transport, [source_topic], "earliest", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(ExtractSink(target, topic, rejected_topic, run.checkpoint)), run.checkpoint)
    return extracted_reviews(received(spark, target, topic))


# --- reference SQL (DuckDB) over the captured messages -------------------------------

_SQL_ONE_TOPIC = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) WHERE topic = '{topic}'
"""
TOPIC_SUBSCRIBE_SQL = _SQL_ONE_TOPIC.format(topic=FRAGMENTS_TOPIC)
CONSUME_TOPIC_TO_CONSOLE_SQL = _SQL_ONE_TOPIC.format(topic=RECORDS_TOPIC)

TOPIC_PUBLISH_SQL = """
SELECT 'fragments-copy' AS topic, key, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) WHERE topic = 'review-fragments'
"""

PUBLISH_REVIEWS_TO_TOPIC_SQL = """
SELECT 'reviews-out' AS topic, product_url, colour, country, date, price, size, stars, text, title FROM review_records
"""

_SQL_TYPED_STREAM = DECODED_MESSAGES_SQL + r"""
, r AS (SELECT "partition", "offset", "timestamp",
    json_extract_string(obj, '$.product_url') AS product_url, json_extract_string(obj, '$.colour') AS colour,
    json_extract_string(obj, '$.country') AS country, json_extract_string(obj, '$.date') AS date,
    json_extract_string(obj, '$.price') AS price, json_extract_string(obj, '$.size') AS size,
    json_extract_string(obj, '$.stars') AS stars, json_extract_string(obj, '$.text') AS text,
    json_extract_string(obj, '$.title') AS title
  FROM j WHERE topic = 'review-records' AND obj IS NOT NULL),
typed AS (SELECT "partition", "offset", "timestamp", product_url,
    NULLIF(colour, '') AS colour, country,
    CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]{0,2})?')
         THEN TRY_CAST(replace(price, ',', '') AS DECIMAL(12,2)) END AS price,
    NULLIF(size, '') AS size,
    CASE WHEN regexp_full_match(stars, '[0-9]+(\.[0-9]?)?') THEN TRY_CAST(stars AS DECIMAL(2,1)) END AS stars,
    text, title FROM r)
"""

STREAM_RECORDS_TO_TABLE_SQL = _SQL_TYPED_STREAM + "SELECT * FROM typed"

STREAM_SALES_BY_COUNTRY_SQL = _SQL_TYPED_STREAM + """
SELECT country, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS sales, CAST(COUNT(*) AS BIGINT) AS reviews
FROM typed WHERE country IS NOT NULL GROUP BY country
"""

STREAM_HOURLY_REVIEW_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST(date_trunc('hour', CAST("timestamp" AS TIMESTAMPTZ)) AS TIMESTAMPTZ) AS window_start,
  json_extract_string(obj, '$.product_url') AS product_url, CAST(COUNT(*) AS BIGINT) AS reviews
FROM j WHERE topic = 'review-records' AND obj IS NOT NULL AND json_extract_string(obj, '$.product_url') IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DEDUP_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
           WHERE topic IN ('review-records', 'review-fragments'))
SELECT topic, "partition", "offset", key, value, "timestamp" FROM m WHERE value IS NULL
UNION ALL
SELECT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS n
  FROM m WHERE value IS NOT NULL) WHERE n = 1
"""

STREAM_KPIS_SQL = _SQL_TYPED_STREAM + f"""
SELECT CAST(COUNT(colour) AS BIGINT) AS num_sales, {sql_avg_rating()} AS avg_rating, {sql_avg_price()} AS avg_price
FROM typed
"""

STREAM_FRAGMENTS_TO_REVIEWS_SQL = DECODED_MESSAGES_SQL + r"""
, f AS (SELECT "partition", "offset",
    json_extract_string(obj, '$.product_url') AS product_url,
    TRY_CAST(json_extract_string(obj, '$.page_no') AS INTEGER) AS page_no,
    TRY_CAST(json_extract_string(obj, '$.position') AS INTEGER) AS position,
    json_extract_string(obj, '$.format[0]') AS strip_first,
    json_extract_string(obj, '$.format[#-1]') AS strip_last,
    json_extract_string(obj, '$.review_date') AS line,
    json_extract_string(obj, '$.price') AS price,
    json_extract_string(obj, '$.stars') AS stars,
    json_extract_string(obj, '$.body') AS body,
    json_extract_string(obj, '$.title') AS title
  FROM j WHERE topic = 'review-fragments' AND obj IS NOT NULL),
g AS (SELECT *, string_split(line, ' ') AS pieces,
    array_to_string(list_slice(string_split(line, ' '), -3, -1), ' ') AS raw_date FROM f)
SELECT "partition", "offset", product_url, page_no, position,
  COALESCE(string_split(strip_last, ' ')[-1], '') AS colour,
  CASE WHEN line IS NULL THEN NULL WHEN len(pieces) >= 7
       THEN array_to_string(list_slice(pieces, 3, len(pieces) - 4), ' ') ELSE '' END AS country,
  strftime(CASE
    WHEN regexp_full_match(raw_date, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
      THEN coalesce(try_strptime(raw_date, '%d %B %Y'), try_strptime(raw_date, '%d %b %Y'))
    WHEN regexp_full_match(raw_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
      THEN coalesce(try_strptime(raw_date, '%B %d, %Y'), try_strptime(raw_date, '%b %d, %Y'))
  END, '%d/%m/%Y') AS date,
  substring(price, 2) AS price,
  COALESCE(string_split(strip_first, ' ')[3], '') AS size,
  string_split(stars, ' ')[1] AS stars,
  body AS text,
  substring(title, 1, greatest(length(title) - 19, 0)) AS title
FROM g
"""

STREAM_EXTRACT_TO_TOPIC_SQL = (
    "SELECT 'reviews-live' AS topic, m.key, r.* FROM (" + STREAM_FRAGMENTS_TO_REVIEWS_SQL + ") r JOIN "
    """(SELECT DISTINCT ON ("partition", "offset") * FROM messages WHERE topic = 'review-fragments') m USING ("partition", "offset")
""")
