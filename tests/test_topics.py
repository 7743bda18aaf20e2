import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from cairn.sources.topics import (
    Broker,
    key_value_text,
    message_frame,
    publish,
    read_topic,
    resolve_broker,
    stream_topic,
)


def test_broker_parsing():
    assert Broker.parse("kafka://h1:9092,h2:9092") == Broker("kafka", "h1:9092,h2:9092")
    assert Broker.parse("hdfs://nn/topics/") == Broker("files", "hdfs://nn/topics")
    assert Broker("kafka", "h:1").kafka_options() == {"kafka.bootstrap.servers": "h:1"}
    with pytest.raises(ValueError):
        Broker.parse("  ")


def test_broker_is_required(spark):
    spark.conf.unset("cairn.broker")
    with pytest.raises(ValueError):
        resolve_broker(spark, None)
    with pytest.raises(ValueError):
        publish(spark.range(1).select(*message_frame(F.lit("x"))), None, "t")
    spark.conf.set("cairn.broker", "kafka://h:9092")
    try:
        assert resolve_broker(spark, None).kind == "kafka"
    finally:
        spark.conf.unset("cairn.broker")


CONSOLE_TAIL = """
import sys
from pyspark.sql import SparkSession
from cairn.sources.topics import Broker, key_value_text, stream_topic
from cairn.streaming.sinks import AVAILABLE_NOW, await_all, start_stream

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
stream = key_value_text(stream_topic(spark, Broker.parse(sys.argv[1]), "t"))
await_all([start_stream(stream, "tail", sys.argv[1] + "/ck", trigger=AVAILABLE_NOW)])
"""


def test_console_sink_shows_all_rows_in_full(spark, scratch):
    rows = spark.range(30).select(*message_frame(F.concat(F.lit("x" * 300), F.col("id").cast("string"))))
    publish(rows, Broker.parse(scratch), "t")
    # The JVM prints to its own standard output, so it runs in a process of its own.
    shown = subprocess.run([sys.executable, "-c", CONSOLE_TAIL, scratch], capture_output=True, text=True, check=True, timeout=120).stdout
    assert all(f"{'x' * 300}{i}" in shown for i in range(30))


def test_kafka_transport_reaches_the_connector(spark):
    from pyspark.errors import AnalysisException

    broker = Broker.parse("kafka://127.0.0.1:9")
    # The connector package is not on this classpath: resolving the source is
    # the step that fails, after every option has been set.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        stream_topic(spark, broker, "fixes", starting="latest")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        read_topic(spark, broker, "fixes").collect()
