"""Broker topics: publish and read message records in batch or as streams.

Two transports sit behind one interface:

* ``kafka`` passes options straight to Spark's Kafka connector (the
  ``spark-sql-kafka`` package must be on the classpath).
* ``files`` keeps each topic as a folder of Parquet files holding records with
  the Kafka source schema (``key``, ``value``, ``topic``, ``partition``,
  ``offset``, ``timestamp``, ``timestampType``).  Any Hadoop file system
  works, so a shared folder can stand in for a broker, and a table captured
  from a broker can be replayed as a topic.

A broker address is required before any input is read: publishing without
one is a configuration error, never a silent no-op.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.schemas import TOPIC_RECORD_SCHEMA
from cairn.sources.tables import path_exists, stream_parquet, written_once

# Session setting naming the broker: ``kafka://host:port[,host:port]`` or the
# URI of a folder used by the file transport.
BROKER_CONF = "cairn.broker"


@dataclass(frozen=True)
class Broker:
    """Where topics live: a Kafka cluster or a folder of topic logs."""

    kind: str
    address: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def parse(spec: str) -> Broker:
        if not spec or not spec.strip():
            raise ValueError("empty broker address")
        spec = spec.strip()
        if spec.startswith("kafka://"):
            return Broker("kafka", spec[len("kafka://") :])
        return Broker("files", spec.rstrip("/"))

    def topic_location(self, topic: str) -> str:
        if self.kind != "files":
            raise ValueError("only the file transport stores topics in folders")
        return f"{self.address}/{topic}"

    def kafka_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.address, **self.options}


def resolve_broker(spark: SparkSession, broker: Broker | str | None = None) -> Broker:
    """The broker to use: the argument, else the session's ``cairn.broker``.

    Without either, this raises before anything is read.
    """
    if isinstance(broker, Broker):
        return broker
    if isinstance(broker, str):
        return Broker.parse(broker)
    configured = spark.conf.get(BROKER_CONF, None)
    if configured:
        return Broker.parse(configured)
    raise ValueError(f"no broker address configured; set {BROKER_CONF} or pass a broker")


def _require(broker: Broker | None) -> Broker:
    if broker is None:
        raise ValueError("no broker address configured")
    return broker


# -- reading ---------------------------------------------------------------


def read_topic_log(spark: SparkSession, location: str) -> DataFrame:
    """Batch-read a file-transport topic log (a folder or one Parquet file)."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(location)


def stream_topic_log(
    spark: SparkSession, location: str, starting: str = "earliest", positions: str | None = None, **options
) -> DataFrame:
    """Stream a file-transport topic log.

    ``location`` may be a folder of Parquet files or a single file; new files
    dropped into the folder arrive as new micro-batches.  ``starting`` is
    ``earliest`` or ``latest``.  The latter delivers only records beyond those
    present at the first start; the last offset of each partition then is kept
    in the folder ``positions``, so a restart continues from the same point.
    Options such as ``maxFilesPerTrigger`` pass through to the file source.
    """
    records = stream_parquet(spark, location, TOPIC_RECORD_SCHEMA, **options)
    if starting == "earliest":
        return records
    if starting != "latest" or not positions:
        raise ValueError("a topic log starts at earliest, or at latest with a folder to keep positions in")
    if not path_exists(spark, positions):
        last_offsets(spark, location).write.parquet(positions)
    last = spark.read.schema("partition int, last long").parquet(positions)
    fresh = F.col("last").isNull() | (F.col("offset") > F.col("last"))
    return records.join(last, "partition", "left").where(fresh).select(*TOPIC_RECORD_SCHEMA.names)


def last_offsets(spark: SparkSession, location: str) -> DataFrame:
    """The greatest offset of each partition of a topic log."""
    return read_topic_log(spark, location).groupBy("partition").agg(F.max("offset").alias("last"))


def read_topic(spark: SparkSession, broker: Broker, topic: str, starting: str = "earliest") -> DataFrame:
    """Batch-read every record of a topic; a file topic that nobody has written to has none."""
    broker = _require(broker)
    if broker.kind == "kafka":
        return (
            spark.read.format("kafka")
            .options(**broker.kafka_options())
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
    location = broker.topic_location(topic)
    return read_topic_log(spark, location) if path_exists(spark, location) else spark.createDataFrame([], TOPIC_RECORD_SCHEMA)


def stream_topic(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    starting: str = "earliest",
    positions: str | None = None,
    **options,
) -> DataFrame:
    """Subscribe to a topic as a stream.

    ``starting`` is the Kafka ``startingOffsets`` setting: ``earliest``,
    ``latest`` or offsets by partition.  The file transport knows the first
    two (see ``stream_topic_log``).
    """
    broker = _require(broker)
    if broker.kind == "kafka":
        reader = spark.readStream.format("kafka").options(**broker.kafka_options())
        reader = reader.option("subscribe", topic).option("startingOffsets", starting)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    return stream_topic_log(spark, broker.topic_location(topic), starting, positions, **options)


def key_value_text(records: DataFrame) -> DataFrame:
    """Keep only key and value, decoded from UTF-8 bytes to text."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# -- publishing ------------------------------------------------------------


def _as_records(messages: DataFrame, topic: str, first_offset: int) -> DataFrame:
    """Give messages the record columns a broker would assign.

    Each Spark task writes its messages as one partition of the topic, with
    offsets that rise from ``first_offset``.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def message_frame(value: Column, key: Column | None = None) -> list[Column]:
    """Columns of an outbound message: text key (null by default) and value."""
    return [
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        value.cast("string").alias("value"),
    ]


def publish(messages: DataFrame, broker: Broker, topic: str) -> DataFrame:
    """Write a bounded table of ``key``/``value`` messages to a topic.

    The messages are computed once, into a table of this run that is sent and
    returned.  Delivery is at least once, as with Kafka: a retried task may
    send its messages again.
    """
    broker = _require(broker)
    messages = written_once(messages, "messages")
    send(messages, broker, topic)
    return messages


def send(messages: DataFrame, broker: Broker, topic: str) -> None:
    """Append messages to a topic.

    The file transport continues after the topic's greatest offset, so
    (partition, offset) names one record; it takes one writer at a time.
    """
    if broker.kind == "kafka":
        (
            messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .options(**broker.kafka_options())
            .option("topic", topic)
            .save()
        )
        return
    location, first = broker.topic_location(topic), 0
    if path_exists(messages.sparkSession, location):
        last = last_offsets(messages.sparkSession, location).agg(F.max("last")).first()[0]
        first = 0 if last is None else last + 1
    _as_records(messages, topic, first).write.mode("append").parquet(location)


def publish_stream(
    messages: DataFrame,
    broker: Broker,
    topic: str,
    checkpoint: str,
    copies: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously publish a stream of messages; progress is checkpointed.

    Each micro-batch is computed once, into the folder ``copies``, and sent
    from there; that folder then holds every message of the stream once.
    After a restart the stream resumes from its checkpoint, so no message is
    lost; the topic may receive one twice, as with Kafka.
    """
    broker = _require(broker)

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        copy = f"{copies}/batch={batch_id}"
        # A batch that failed before it was committed runs again under its number.
        batch.write.mode("overwrite").parquet(copy)
        send(batch.sparkSession.read.schema(batch.schema).parquet(copy), broker, topic)

    writer = messages.writeStream.foreachBatch(send_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
