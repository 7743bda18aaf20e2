"""Fix topic operators: decoding payloads and per-vehicle speed statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.codecs import decode_by_example, decode_fix_json, parse_fix_time
from cairn.schemas import FIX_COLUMNS

# Record coordinates kept with every decoded fix to identify it.
RECORD_ID = ("partition", "offset")

DECODED_COLUMNS = [*RECORD_ID, *FIX_COLUMNS]


def decode_fixes(records: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = FIX_COLUMNS) -> DataFrame:
    """One typed fix per topic record; undecodable payloads give null fields.

    Re-sent records stay separate rows.  ``keep`` names extra record columns
    to carry along and ``fields`` the fix fields to parse.  Works on batch and streaming records.

    The payload is parsed once per record: the struct is unpacked by a
    one-element ``inline``, which later filters on the fields cannot be
    pushed beneath (a plain projection would be inlined into such filters
    and parse every payload twice).
    """
    return records.select(*keep, *RECORD_ID, F.inline(F.array(decode_fix_json("value", fields))))


def decode_fix_keys_by_example(records: DataFrame) -> DataFrame:
    """Vehicle and event time only, with the field set taken from a sample.

    The time arrives as text and is read as an ISO-8601 instant; text that does
    not parse (a bare number included) is null, never an error.
    """
    return records.select(*RECORD_ID, F.inline(F.array(decode_by_example("value")))).select(
        *RECORD_ID, "vehicle", parse_fix_time(F.col("timestamp")).alias("timestamp")
    )


def speed_stats(fixes: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per group: ``count`` of rows (null speeds included) and ``avg_speed``.

    The aggregate is combined map-side before the shuffle, so a hot group
    (one vehicle sending a large share of fixes) costs one partial row per
    task rather than a skewed partition.
    """
    return fixes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("speed").alias("avg_speed")
    )


def window_speed_stats(fixes: DataFrame, size: str = "30 seconds", time_col: str = "timestamp") -> DataFrame:
    """Count and mean speed per vehicle per epoch-aligned tumbling window.

    Windows are half-open ``[start, start + size)``; rows without a time are
    dropped.  On a stream with a watermark, each window is emitted once it
    closes (append mode).
    """
    return speed_stats(
        fixes.where(F.col(time_col).isNotNull()),
        [F.window(time_col, size).alias("window"), F.col("vehicle")],
    ).select("window", "vehicle", "count", "avg_speed")


def arrival_lag(records: DataFrame, watermark_delay_s: float = 5.0) -> DataFrame:
    """How long after its event time each vehicle's fixes reached the broker.

    Per vehicle (exact text, null a group of its own), over fixes with an
    event time: ``fixes``, the smallest and largest lag in seconds (a negative
    lag means the device clock runs fast), the approximate median and 95th
    percentile, and ``beyond_delay``, the fixes that arrived later than
    ``watermark_delay_s`` after their own event time.  The quantiles are
    mergeable sketches, combined map-side like the counts, so a vehicle that
    sends a large share of the topic does not pile into one task.
    """
    fixes = decode_fixes(records.withColumnRenamed("timestamp", "broker_time"), keep=("broker_time",), fields=("vehicle", "timestamp"))
    lag = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    timed = fixes.where(F.col("timestamp").isNotNull()).select("vehicle", lag.alias("lag_s"))
    return timed.groupBy("vehicle").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("lag_s").alias("min_lag_s"),
        F.percentile_approx("lag_s", 0.5, 10000).alias("p50_lag_s"),
        F.percentile_approx("lag_s", 0.95, 10000).alias("p95_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > F.lit(float(watermark_delay_s))).alias("beyond_delay"),
    )
