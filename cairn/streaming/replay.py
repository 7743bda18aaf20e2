"""Replay a captured topic in micro-batches that hold one arrival slot each."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


# Fewer records are not worth a file and a task of their own.
FILE_RECORDS = 50_000


def arrival_slots(records: DataFrame, slot: str) -> dict[dt.datetime, int]:
    """The slots in which any record reached the broker, in order, with their numbers of records."""
    slots = records.groupBy(F.window("timestamp", slot)["start"].alias("start")).agg(F.count("*").alias("records"))
    return {r["start"]: r["records"] for r in slots.orderBy("start").collect()}


def files_for(spark: SparkSession, records: int) -> int:
    """Into how many files a slot of so many records is cut, so that every core reads a part of it."""
    return max(1, min(2 * spark.sparkContext.defaultParallelism, records // FILE_RECORDS))


def deliver(records: DataFrame, slots: Sequence[dt.datetime], slot: str, topic: str, files: int = 1) -> None:
    """Write the records of each slot to a folder of its own under ``topic``, one slot after the other.

    Each slot becomes exactly ``files`` files, so a stream that takes as many at
    a time gets one slot in each micro-batch.
    """
    spark = records.sparkSession
    for start in slots:
        folder = f"{topic}/{start:%Y%m%dT%H%M%S}"
        end = F.lit(start) + F.expr(f"INTERVAL {slot}")
        inside = records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < end))
        inside.repartition(files).write.parquet(folder)
        for _ in range(files - len(spark.read.parquet(folder).inputFiles())):
            spark.createDataFrame([], records.schema).write.mode("append").parquet(folder)


@contextmanager
def more_to_come(spark: SparkSession, expected: bool) -> Iterator[None]:
    """Let streams started inside stop without a closing micro-batch if more records are ``expected``.

    A stream that has run out of records otherwise moves its watermark on once
    more.  Records that arrive after a restart would then be late, though they
    would not have been without it.
    """
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, str(not expected).lower())
    try:
        yield
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)
