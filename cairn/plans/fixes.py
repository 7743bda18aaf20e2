"""Batch jobs over the GPS fix topic and the base-point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import fixes as fx
from cairn.operators import proximity as px
from cairn.operators import sorted_tracks, tracks, visits
from cairn.schemas import ANCHOR_SCHEMA, bind_schema
from cairn.session import run_folder
from cairn.sources.tables import held, read_days, read_table, spread, table_path, utc_day, write_days
from cairn.sources.topics import read_topic_log
from cairn.streaming.late import backfilled_windows, late_fixes, window_shares

FIX_TABLE = "fix_messages"
ANCHOR_TABLE = "base_points"


def fix_records(spark: SparkSession, folder: str) -> DataFrame:
    """The fix topic's records, as captured from the broker."""
    return spread(read_topic_log(spark, table_path(folder, FIX_TABLE)))


def base_points(spark: SparkSession, folder: str) -> DataFrame:
    return bind_schema(read_table(spark, folder, ANCHOR_TABLE), ANCHOR_SCHEMA)


def fix_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every fix record decoded into the six typed fields."""
    return fx.decode_fixes(fix_records(spark, folder))


def fix_decode_by_example(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle and event time of every fix, decoded by a sample payload."""
    return fx.decode_fix_keys_by_example(fix_records(spark, folder))


def fix_vehicle_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Fix count and mean speed per vehicle over the whole topic."""
    return fx.speed_stats(fx.decode_fixes(fix_records(spark, folder), fields=("vehicle", "speed")), ["vehicle"])


def fix_arrival_lag(spark: SparkSession, folder: str, watermark_delay_s: float = 5.0) -> DataFrame:
    """Per-vehicle arrival delay of fixes at the broker, for sizing watermarks."""
    return fx.arrival_lag(fix_records(spark, folder), watermark_delay_s)


def fix_window_stats(spark: SparkSession, folder: str, size: str = "30 seconds") -> DataFrame:
    """Count and mean speed per vehicle per tumbling event-time window."""
    fields = ("vehicle", "speed", "timestamp")
    return fx.window_speed_stats(fx.decode_fixes(fix_records(spark, folder), fields=fields), size)


def fix_late_drops(spark: SparkSession, folder: str, slot: str = "1 hour", size: str = "30 seconds", delay: str = "5 seconds") -> DataFrame:
    """The fixes a windowed stream drops as late when it takes one arrival hour at a time."""
    return late_fixes(fix_records(spark, folder), slot, size, delay)


def fix_window_backfill(
    spark: SparkSession,
    folder: str,
    slot: str = "1 hour",
    size: str = "30 seconds",
    delay: str = "5 seconds",
    folder_out: str | None = None,
) -> DataFrame:
    """Each closed window that lacks late fixes in the stream's result, before and after they are added.

    All closed windows are written, corrected, to the table ``windows`` under
    ``folder_out``.  They are always counted from the topic itself, so
    running the job again adds no fix twice.
    """
    out = folder_out or run_folder(spark, "fix_window_backfill")
    with held(window_shares(fix_records(spark, folder), slot, size), "window-shares") as shares:
        windows = backfilled_windows(shares, delay).withColumn("day", utc_day("window.start"))
        write_days(windows, f"{out}/windows")
    return read_days(spark, f"{out}/windows", windows.schema).where("count > streamed_count").drop("day")


def anchor_index(spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M) -> px.AnchorIndex:
    return px.AnchorIndex(base_points(spark, folder), radius_m)


def fix_nearby(spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M) -> DataFrame:
    """Decoded fixes within ``radius_m`` of any base point, each once."""
    return px.near_any(fix_decode(spark, folder), anchor_index(spark, folder, radius_m))


def fix_near_flag(spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M) -> DataFrame:
    """Every decoded fix, flagged when a base point lies within ``radius_m``."""
    flagged = px.flag_near(fix_decode(spark, folder), anchor_index(spark, folder, radius_m))
    return flagged.select("partition", "offset", "near")


def fix_anchor_pairs(spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M) -> DataFrame:
    """Every (fix record, base point) pair within ``radius_m`` with its distance."""
    return px.anchor_pairs(
        fix_decode(spark, folder), anchor_index(spark, folder, radius_m), keep=["partition", "offset"]
    )


def anchor_fix_counts(spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M) -> DataFrame:
    """For every base point: fix records and distinct vehicles within ``radius_m``."""
    index = anchor_index(spark, folder, radius_m)
    pairs = px.anchor_pairs(fix_decode(spark, folder), index, keep=["vehicle"])
    return px.anchor_counts(pairs, base_points(spark, folder), index)


def nearby_window_stats(
    spark: SparkSession, folder: str, radius_m: float = px.DEFAULT_RADIUS_M, size: str = "30 seconds"
) -> DataFrame:
    """Windowed count and mean speed per vehicle over fixes near a base point."""
    return fx.window_speed_stats(fix_nearby(spark, folder, radius_m), size)


def fix_visits(
    spark: SparkSession,
    folder: str,
    radius_m: float = px.DEFAULT_RADIUS_M,
    slice_seconds: int = tracks.DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Each visit of a vehicle to a base point, with its dwell time."""
    return visits.anchor_visits(fix_decode(spark, folder), anchor_index(spark, folder, radius_m), slice_seconds)


def vehicle_distance(
    spark: SparkSession,
    folder: str,
    slice_seconds: int = tracks.DEFAULT_SLICE_SECONDS,
    strategy: str = "slices",
) -> DataFrame:
    """Great-circle distance each vehicle covers between consecutive fixes.

    ``strategy="slices"`` (default) works in (vehicle, time slice) windows on
    the JVM; ``"sorted"`` range-partitions on the full order for data where a
    single vehicle floods a single slice.
    """
    fixes = fix_decode(spark, folder)
    if strategy == "sorted":
        return sorted_tracks.travelled_distance_sorted(fixes)
    if strategy != "slices":
        raise ValueError(f"unknown strategy {strategy!r}")
    return tracks.travelled_distance(fixes, slice_seconds)
