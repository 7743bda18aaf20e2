"""Which fixes a windowed stream drops as late, and how many per micro-batch.

A streaming window aggregate drops a row when the row's window had already
closed: its end is at or before the watermark that held in the *previous*
micro-batch.  That watermark is the greatest event time of all batches before
it, less the delay.  So what a stream drops follows from which fixes arrive
together, and is found here in batch: one aggregation of the greatest event
time per arrival slot, a running maximum over the slots, and a join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import fixes as fx


def _micro_batches(slots: DataFrame, delay: str) -> DataFrame:
    """Number the arrival slots and give each the watermark below which it drops windows."""
    # One row per slot, so the running maximum is over a small table.
    order = Window.orderBy("arrival")
    earlier = F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -2))
    return slots.select(
        (F.row_number().over(order) - 1).cast("long").alias("batch_id"),
        "arrival",
        (earlier - F.expr(f"INTERVAL {delay}")).alias("late_watermark"),
        "received",
    )


def late_fixes(records: DataFrame, slot: str = "1 hour", size: str = "30 seconds", delay: str = "5 seconds") -> DataFrame:
    """The fixes dropped by a stream whose micro-batches hold one arrival slot each.

    A record's arrival is its broker time; slots without records make no
    batch.  Every batch has one row per dropped fix, or a single row with null
    fix columns if it drops none: ``batch_id``, ``arrival`` (start of its
    slot), ``late_watermark``, ``received``, ``dropped``, then the fix and its
    ``window``.  How the records are stored does not matter.
    """
    arrived = records.withColumn("arrival", F.window("timestamp", slot)["start"])
    fixes = fx.decode_fixes(arrived, keep=("arrival",))
    slots = fixes.groupBy("arrival").agg(F.count("*").alias("received"), F.max("timestamp").alias("newest"))
    batches = _micro_batches(slots, delay)
    windowed = fixes.withColumn("window", F.window("timestamp", size))
    late = windowed.join(batches.select("arrival", "late_watermark"), "arrival").where(F.col("window.end") <= F.col("late_watermark"))
    counts = late.groupBy("arrival").agg(F.count("*").alias("dropped"))
    counted = batches.join(counts, "arrival", "left").withColumn("dropped", F.coalesce("dropped", F.lit(0)))
    columns = ["batch_id", "arrival", "late_watermark", "received", "dropped", *fx.DECODED_COLUMNS, "window"]
    return counted.join(late.drop("late_watermark"), "arrival", "left").select(*columns)


def window_shares(records: DataFrame, slot: str = "1 hour", size: str = "30 seconds") -> DataFrame:
    """What each arrival slot adds to each window and vehicle: counts and the sum of speeds.

    Fixes without a time (``timed`` is false) belong to no window; they are
    kept because a slot that holds nothing else is a micro-batch all the same.
    """
    arrived = records.withColumn("arrival", F.window("timestamp", slot)["start"])
    fixes = fx.decode_fixes(arrived, keep=("arrival",), fields=("vehicle", "speed", "timestamp"))
    window = F.window(F.coalesce("timestamp", "arrival"), size).alias("window")
    return fixes.groupBy("arrival", window, "vehicle", F.col("timestamp").isNotNull().alias("timed")).agg(
        F.count("*").alias("fixes"), F.count("speed").alias("speeds"), F.sum("speed").alias("speed_sum"), F.max("timestamp").alias("newest")
    )


def backfilled_windows(shares: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Every window a stream has closed, as the stream returned it and with its late fixes added.

    ``streamed_count`` and ``streamed_avg_speed`` leave out the fixes that the
    stream dropped (0 and null if it never returned the window), ``count`` and
    ``avg_speed`` hold all.  ``shares`` comes from ``window_shares``.
    """
    slots = shares.groupBy("arrival").agg(F.sum("fixes").alias("received"), F.max("newest").alias("newest"))
    batches = _micro_batches(slots, delay).select("arrival", "late_watermark")
    closed_at = shares.agg((F.max("newest") - F.expr(f"INTERVAL {delay}")).alias("at")).scalar()
    closed = shares.where(F.col("timed") & (F.col("window.end") <= closed_at)).join(batches, "arrival")
    in_time = F.coalesce(F.col("window.end") > F.col("late_watermark"), F.lit(True))
    return closed.groupBy("window", "vehicle").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("fixes"))), F.lit(0)).alias("streamed_count"),
        _mean(F.when(in_time, F.col("speed_sum")), F.when(in_time, F.col("speeds"))).alias("streamed_avg_speed"),
        F.sum("fixes").alias("count"),
        _mean(F.col("speed_sum"), F.col("speeds")).alias("avg_speed"),
    )


def _mean(total: Column, count: Column) -> Column:
    return F.sum(total) / F.nullif(F.sum(count), F.lit(0))
