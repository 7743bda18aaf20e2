"""A daily report per vehicle, kept up to date as each day's records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import daily, landing
from cairn.operators import proximity as px
from cairn.operators.tracks import DEFAULT_SLICE_SECONDS
from cairn.plans.fixes import FIX_TABLE, anchor_index
from cairn.session import run_folder
from cairn.sources.tables import held, move_days, path_exists, read_days, spread, table_path, utc_day, write_days
from cairn.sources.topics import read_topic_log
from cairn.streaming.replay import arrival_slots


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The report under ``out`` as its latest corrections left it."""
    return read_days(spark, f"{out}/report", daily.DAY_REPORT_SCHEMA).select(*daily.REPORT_COLUMNS)


def take_records(records: DataFrame, anchors: px.AnchorIndex, out: str, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> None:
    """Add newly arrived fix records to the tables ``fixes`` and ``report`` under ``out``.

    Only days that change are written again.  Records taken before add nothing,
    so a batch that failed on its way can simply be taken again: its fixes are
    stored last.
    """
    spark = records.sparkSession
    judged = landing.judged_fixes(records)
    complete = landing.merge_copies(judged.where(F.col("reason").isNull())).drop("copies")
    with held(complete.withColumn("day", utc_day("timestamp")), "arrived-fixes") as arrived:
        # Only fixes stored from the same stretch of a day can equal those that arrived.
        spans = arrived.groupBy("day").agg(F.min("timestamp").alias("from"), F.max("timestamp").alias("to"))
        stored = _stored_fixes(spark, out, _days(arrived)).join(F.broadcast(spans), "day").where(F.col("timestamp").between(F.col("from"), F.col("to")))
        fresh = px.flag_near(arrived.join(stored, landing.FIX_SORT, "left_anti"), anchors)
        with held(fresh.select(*daily.DAY_FIX_SCHEMA.names), "fresh-fixes", out, by=("day",)) as fresh:
            days = _days(fresh)
            if not days:
                return
            figures = daily.day_figures(_stored_fixes(spark, out, days).unionByName(fresh), slice_seconds)
            report = read_days(spark, f"{out}/report", daily.DAY_REPORT_SCHEMA)
            # The correction reads the figures twice.
            with held(figures, "day-figures") as figures, held(daily.corrected_report(report, figures, days), "corrected-days") as corrected:
                write_days(corrected, f"{out}/report")
            move_days(fresh, f"{out}/fixes")


def _days(fixes: DataFrame) -> list:
    """The distinct days of some fixes, to read only those days' files."""
    return [row.day for row in fixes.select("day").distinct().collect()]


def _stored_fixes(spark: SparkSession, out: str, days: list) -> DataFrame:
    if not path_exists(spark, f"{out}/fixes"):
        return spark.createDataFrame([], daily.DAY_FIX_SCHEMA)
    return spark.read.schema(daily.DAY_FIX_SCHEMA).parquet(f"{out}/fixes").where(F.col("day").isin(days))


def vehicle_daily(
    spark: SparkSession,
    folder: str,
    radius_m: float = px.DEFAULT_RADIUS_M,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    folder_out: str | None = None,
) -> DataFrame:
    """Fixes, times, top speed, fixes near a base point and distance of each vehicle and UTC day.

    The topic's records are taken one day of arrival at a time, as a nightly
    job would; late fixes correct the earlier days they belong to.  The result
    equals a report made from all records at once.
    """
    out = folder_out or run_folder(spark, "vehicle_daily")
    records = read_topic_log(spark, table_path(folder, FIX_TABLE))
    anchors = anchor_index(spark, folder, radius_m)
    for start in arrival_slots(records, "1 day"):
        inside = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start) + F.expr("INTERVAL 24 HOURS"))
        take_records(spread(records.where(inside)), anchors, out, slice_seconds)
    return read_report(spark, out)
