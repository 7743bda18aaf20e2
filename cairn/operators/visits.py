"""Visits of vehicles to base points: runs of consecutive fixes near one point.

A visit of a vehicle to a base point is a maximal run of the vehicle's
consecutive fixes (ordered by event time, then partition, then offset) that
all lie within the radius of that point.  Fixes between two runs that are not
near the point end the visit, however short the gap in time.

Plan: every fix gets its position in its vehicle's series (``sequence_rank``,
computed per time slice); the (fix, point) pairs within the radius come from
the cell join; inside each (vehicle, point, slice) consecutive positions form
islands (position minus row number is constant along an island); islands
that reach the first or last position of their slice may continue in the next
one, so only those are merged, in order; all others are complete visits.  No step groups a whole vehicle, or a whole (vehicle, point), in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.proximity import AnchorIndex, anchor_pairs
from cairn.operators.tracks import DEFAULT_SLICE_SECONDS, sequence_rank


def anchor_visits(fixes: DataFrame, index: AnchorIndex, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per visit: ``vehicle, anchor_id, start, end, fixes, dwell_s``."""
    order = ["timestamp", "partition", "offset"]
    rows = fixes.where(
        F.col("vehicle").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select("vehicle", *order, "latitude", "longitude")
    ranked = sequence_rank(rows, order, slice_seconds, "_pos")
    pairs = anchor_pairs(ranked, index, keep=["vehicle", "timestamp", "_pos", "_slice", "_edge"])
    w = Window.partitionBy("vehicle", "anchor_id", "_slice").orderBy("_pos")
    islands = (
        pairs.withColumn("_island", F.col("_pos") - F.row_number().over(w))
        .groupBy("vehicle", "anchor_id", "_slice", "_island")
        .agg(
            F.min("_pos").alias("_first"),
            F.max("_pos").alias("_last"),
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            F.count(F.lit(1)).alias("fixes"),
            F.bool_or("_edge").alias("_edge"),
        )
    )
    # An island inside its slice is a group of its own; the others share theirs.
    islands = islands.withColumn("_alone", F.when(~F.col("_edge"), F.col("_first")))
    wi = Window.partitionBy("vehicle", "anchor_id", "_alone").orderBy("_first")
    opens = (F.lag("_last").over(wi).isNull()) | (F.col("_first") != F.lag("_last").over(wi) + 1)
    numbered = islands.withColumn("_visit", F.sum(opens.cast("int")).over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("vehicle", "anchor_id", "_alone", "_visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("fixes").cast("bigint").alias("fixes")
    )
    return visits.select(
        "vehicle",
        "anchor_id",
        "start",
        "end",
        "fixes",
        ((F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000.0)).alias("dwell_s"),
    )
