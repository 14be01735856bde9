"""Topic transport: where messages are published to and subscribed from.

Two transports share one message layout (key, value, topic, partition,
offset, timestamp, timestampType):

* ``kafka``: Spark's Kafka source and sink (``location`` is the bootstrap
  servers). Needs the Kafka connector on the cluster's classpath.
* ``files``: a folder of Parquet files holding captured or published
  messages (``location`` is the folder; ``file_glob`` optionally narrows it
  to some files, such as one stored table). Streams read it with Spark's
  file source, which remembers processed files in the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# Partitions of a topic written through the files transport.
FILE_TOPIC_PARTITIONS = 8


@dataclass(frozen=True)
class Transport:
    kind: str
    location: str
    file_glob: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in ("kafka", "files"):
            raise ValueError(f"unknown transport {self.kind!r}")


def stored_messages(base_dir: str, name: str = "messages") -> Transport:
    """The captured-messages table ``<base_dir>/<name>.parquet``, a file or a folder, as a files transport."""
    return Transport("files", f"{base_dir}/{{{name}.parquet}}")  # streams accept a single file only as a pattern


def kafka(servers: str, **options: str) -> Transport:
    return Transport("kafka", servers, None, dict(options))


def _accept_repeated_members(spark: SparkSession) -> None:
    """Let payloads repeat a JSON member, the last one counting. Spark refuses such objects unless told."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _kafka_reader(reader, t: Transport, topics: list[str] | None):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", t.location)
    if topics:
        reader = reader.option("subscribe", ",".join(topics))
    else:
        reader = reader.option("subscribePattern", ".*")
    for k, v in t.options.items():
        reader = reader.option(k, v)
    return reader


def _files_reader(reader, t: Transport):
    reader = reader.schema(MESSAGE_SCHEMA)
    if t.file_glob:
        reader = reader.option("pathGlobFilter", t.file_glob)
    return reader


def read_stream(
    spark: SparkSession, t: Transport, topics: list[str] | None = None, starting: str = "earliest",
    max_files_per_trigger: int | None = None, started_at: dt.datetime | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` (all when None) as an unbounded stream.

    ``starting`` is 'earliest' or 'latest'. With the files transport, 'latest'
    keeps only messages of files modified after ``started_at`` (the moment the
    subscription was first started; see ``subscription_start``).
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    _accept_repeated_members(spark)
    if t.kind == "kafka":
        df = _kafka_reader(spark.readStream, t, topics).option("startingOffsets", starting).load()
        return df.select(*MESSAGE_COLUMNS)
    reader = _files_reader(spark.readStream, t)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(t.location)
    if starting == "latest":
        if started_at is None:
            raise ValueError("a 'latest' subscription over files needs its start time")
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(started_at))
    df = df.select(*MESSAGE_COLUMNS)
    return df.where(F.col("topic").isin(topics)) if topics else df


def received(spark: SparkSession, t: Transport, topic: str) -> DataFrame:
    """What a subscriber to ``topic`` has received by now: each place of the topic once, nothing
    if no message was ever published."""
    try:
        held = read_batch(spark, t, [topic])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return held if t.kind == "kafka" else held.dropDuplicates(["partition", "offset"])


def read_batch(spark: SparkSession, t: Transport, topics: list[str] | None = None) -> DataFrame:
    """Everything the topics hold now, as a batch DataFrame."""
    _accept_repeated_members(spark)
    if t.kind == "kafka":
        df = _kafka_reader(spark.read, t, topics).option("startingOffsets", "earliest") \
            .option("endingOffsets", "latest").load().select(*MESSAGE_COLUMNS)
        return df
    df = _files_reader(spark.read, t).parquet(t.location).select(*MESSAGE_COLUMNS)
    return df.where(F.col("topic").isin(topics)) if topics else df


def publish(df: DataFrame, t: Transport, topic: str, checkpoint: str | None = None) -> None:
    """Publish rows with ``key`` and ``value`` (binary; key may be NULL) to ``topic``.

    A stream is published until it has caught up, and goes on from ``checkpoint`` when
    published again. A batch that is repeated after a failure gets its earlier offsets,
    so subscribers still see each of its messages once.

    The write returns only after every message is written (the Kafka sink
    flushes its producers when each task ends; the files transport commits
    its files). Keys and payload bytes are unchanged.
    """
    msgs = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("publishing a stream needs a checkpoint folder")

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            marker = f"{checkpoint.rstrip('/')}-offsets/{batch_id}"
            _publish_rows(batch, t, topic, None if t.kind == "kafka" else _kept_number(batch.sparkSession, marker, lambda: next_offset(batch.sparkSession, t, topic)))

        query = msgs.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return
    _publish_rows(msgs, t, topic, None if t.kind == "kafka" else next_offset(df.sparkSession, t, topic))


def publish_batch(batch: DataFrame, t: Transport, topic: str, checkpoint: str) -> None:
    """Publish one micro-batch of a stream that reads another topic.

    Rows have ``key`` and ``value``, and ``partition`` and ``offset`` of the message they come from.
    In a folder of messages they keep that partition, and their offsets follow what the topic
    held before the stream began. So a message gets the same place whenever its batch is
    repeated, however the batches are cut, and subscribers see it once. A broker may hold
    the messages of a repeated batch twice; their values should tell them apart.
    """
    if t.kind == "kafka":
        return _publish_rows(batch.select("key", "value"), t, topic, None)
    spark = batch.sparkSession
    first = _kept_number(spark, f"{checkpoint.rstrip('/')}-offsets/{topic}", lambda: next_offset(spark, t, topic))
    rows = batch.select("key", "value", F.lit(topic).alias("topic"), "partition", (F.col("offset") + first).alias("offset"),
                        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.write.mode("append").parquet(t.location)


def next_offset(spark: SparkSession, t: Transport, topic: str) -> int:
    """The first offset after all messages of ``topic`` in a folder of messages."""
    try:
        last = read_batch(spark, t, [topic]).agg(F.max("offset")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def _kept_number(spark: SparkSession, folder: str, make: Callable[[], int]) -> int:
    """The number stored in ``folder``; made and stored the first time."""
    try:
        return spark.read.parquet(folder).first()["number"]
    except AnalysisException:
        number = make()
        spark.createDataFrame([(number,)], "number long").coalesce(1).write.parquet(folder)
        return number


def _publish_rows(msgs: DataFrame, t: Transport, topic: str, first_offset: int | None) -> None:
    if t.kind == "kafka":
        writer = msgs.write.format("kafka").option("kafka.bootstrap.servers", t.location).option("topic", topic)
        for k, v in t.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(FILE_TOPIC_PARTITIONS))) \
        .otherwise(F.pmod(F.spark_partition_id(), F.lit(FILE_TOPIC_PARTITIONS))).cast("int")
    rows = msgs.select(
        "key", "value", F.lit(topic).alias("topic"), part.alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows.write.mode("append").parquet(t.location)


def publish_stub(spark: SparkSession, t: Transport, topic: str, count: int = 100,
                 payload: bytes = b"some_message_bytes") -> None:
    """Publish ``count`` keyless messages with one constant payload."""
    rows = spark.range(count).select(F.lit(None).cast("binary").alias("key"), F.lit(payload).alias("value"))
    publish(rows, t, topic)


def subscription_start(spark: SparkSession, marker_dir: str) -> dt.datetime:
    """The moment a subscription first started, kept in ``marker_dir`` so that a
    restarted subscription keeps its original start."""
    try:
        return spark.read.parquet(marker_dir).first()["started_at"]
    except AnalysisException:
        now = dt.datetime.now()
        spark.createDataFrame([(now,)], "started_at timestamp").coalesce(1).write.mode("errorifexists") \
            .parquet(marker_dir)
        return spark.read.parquet(marker_dir).first()["started_at"]
