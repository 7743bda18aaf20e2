"""Daily figures per vehicle that can be corrected one day at a time.

A day's own fixes give all its figures but one: the distance from the
vehicle's previous fix, which may lie on any earlier day.  So each row keeps
the first and last position of its day, and that step is added from the rows
alone, without reading other days' fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.geo import haversine_m
from cairn.operators.tracks import DEFAULT_SLICE_SECONDS, time_slice
from cairn.schemas import FIX_SCHEMA

POSITION = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])

# A complete fix, each once: where its first copy stands in the topic, its day,
# and whether it lies near a base point.
DAY_FIX_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *FIX_SCHEMA,
        T.StructField("near", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)

REPORT_COLUMNS = ["day", "vehicle", "fixes", "first_seen", "last_seen", "max_speed", "near_fixes", "distance_m"]

# A report row with what later corrections need: the distance within the day
# and the day's first and last position.
DAY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("fixes", T.LongType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("near_fixes", T.LongType()),
        T.StructField("within_m", T.DoubleType()),
        T.StructField("start", POSITION),
        T.StructField("end", POSITION),
        T.StructField("distance_m", T.DoubleType()),
    ]
)


def _step(window: Window, last: str, first: str):
    """Metres from the previous row's position ``last`` to this row's ``first``; 0 without a previous row."""
    before = F.lag(last).over(window)
    return F.coalesce(haversine_m(before["latitude"], before["longitude"], F.col(first)["latitude"], F.col(first)["longitude"]), F.lit(0.0))


def day_figures(fixes: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The figures of each vehicle and day that its fixes alone give.

    Fixes are ordered by time, partition and offset.  Each day is cut into
    slices of ``slice_seconds``, so a vehicle with a large share of all fixes
    does not fill one task.
    """
    # Rows are sorted by this key, so the field that differs most comes first.
    key = ["_slice", "vehicle", "day"]
    order = F.struct("timestamp", "partition", "offset")
    rows = fixes.withColumn("_slice", time_slice("timestamp", slice_seconds)).withColumn("_at", F.struct("latitude", "longitude"))
    steps = rows.withColumn("_step", _step(Window.partitionBy(*key).orderBy("timestamp", "partition", "offset"), "_at", "_at"))
    slices = steps.groupBy(*key).agg(
        F.count("*").alias("fixes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max("speed").alias("max_speed"),
        F.count_if("near").alias("near_fixes"),
        F.sum("_step").alias("_inside"),
        F.min_by("_at", order).alias("start"),
        F.max_by("_at", order).alias("end"),
    )
    linked = slices.withColumn("_link", _step(Window.partitionBy("day", "vehicle").orderBy("_slice"), "end", "start"))
    return linked.groupBy("day", "vehicle").agg(
        F.sum("fixes").alias("fixes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("max_speed").alias("max_speed"),
        F.sum("near_fixes").alias("near_fixes"),
        F.sum(F.col("_inside") + F.col("_link")).alias("within_m"),
        F.min_by("start", "_slice").alias("start"),
        F.max_by("end", "_slice").alias("end"),
    )


def corrected_report(report: DataFrame, figures: DataFrame, days: list) -> DataFrame:
    """All rows of the days that change when ``figures`` replace those of ``days``.

    Beside ``days`` these are the days whose distance changes because a
    vehicle's last fix before them is another one now.
    """
    kept = report.where(~F.col("day").isin(days)).withColumnRenamed("distance_m", "_before")
    rows = kept.unionByName(figures, allowMissingColumns=True)
    linked = rows.withColumn("distance_m", F.col("within_m") + _step(Window.partitionBy("vehicle").orderBy("day"), "end", "start"))
    differs = ~F.col("distance_m").eqNullSafe(F.col("_before"))
    # One row per day, so this table is as small as a calendar.
    changed = linked.groupBy("day").agg(F.bool_or(differs).alias("_changed")).where("_changed").select("day")
    return linked.join(changed, "day", "left_semi").select(*DAY_REPORT_SCHEMA.names)
