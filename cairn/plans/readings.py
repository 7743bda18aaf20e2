"""Jobs over device readings: projection, track rebuild and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import readings as rd
from cairn.operators import sorted_tracks, tracks
from cairn.schemas import READING_SCHEMA, bind_schema
from cairn.sources.tables import read_table, written_once
from cairn.sources.topics import Broker, publish, resolve_broker

FIX_TOPIC = "gps-fixes"


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    return bind_schema(read_table(spark, folder, "readings"), READING_SCHEMA)


def now_literal(now: dt.datetime | None) -> Column:
    """A fixed instant for stamping: the given one, else the current time."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    return F.lit(now).cast("timestamp")


def reading_project(spark: SparkSession, folder: str, dt_seconds: float = 1.0) -> DataFrame:
    """Every reading's position projected ``dt_seconds`` ahead."""
    return rd.project_positions(readings_table(spark, folder), dt_seconds)


def _tracks(readings: DataFrame, slice_seconds: int, strategy: str, keep: tuple[str, ...] = ()) -> DataFrame:
    if strategy == "sorted":
        return sorted_tracks.rebuild_tracks_sorted(readings, keep=keep)
    if strategy != "slices":
        raise ValueError(f"unknown strategy {strategy!r}")
    return tracks.rebuild_tracks(readings, slice_seconds, keep=keep)


def reading_track(
    spark: SparkSession,
    folder: str,
    slice_seconds: int = tracks.DEFAULT_SLICE_SECONDS,
    strategy: str = "slices",
) -> DataFrame:
    """Each vehicle's track rebuilt from its first reading by dead reckoning.

    ``strategy="sorted"`` range-partitions the readings instead of slicing
    them by time, for a vehicle that floods a single slice.
    """
    return _tracks(readings_table(spark, folder), slice_seconds, strategy)


def fix_publish(
    spark: SparkSession,
    folder: str,
    topic: str = FIX_TOPIC,
    now: dt.datetime | None = None,
    broker: Broker | str | None = None,
) -> DataFrame:
    """Publish every reading as a JSON fix; returns the messages written."""
    target = resolve_broker(spark, broker)
    messages = rd.fix_messages(rd.publishable(readings_table(spark, folder), now_literal(now)))
    return publish(messages, target, topic)


def fix_publish_track(
    spark: SparkSession,
    folder: str,
    topic: str = FIX_TOPIC,
    now: dt.datetime | None = None,
    broker: Broker | str | None = None,
    slice_seconds: int = tracks.DEFAULT_SLICE_SECONDS,
    strategy: str = "slices",
) -> DataFrame:
    """Publish readings with positions replaced by their dead-reckoned track.

    Missing times are stamped first, so every reading is on a track; speed
    and heading stay the reading's own.
    """
    target = resolve_broker(spark, broker)
    readings, stamp = readings_table(spark, folder), now_literal(now)
    # All readings stamped with the same instant share one place on the track:
    # only the first and last of a vehicle's take part in rebuilding it.
    unstamped = readings.where(F.col("timestamp").isNull())
    row = F.struct(*readings.columns)
    ends = unstamped.groupBy("vehicle").agg(F.min_by(row, "reading_id").alias("first"), F.max_by(row, "reading_id").alias("last"))
    ends = ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("row")).select("row.*")
    series = readings.where(F.col("timestamp").isNotNull()).withColumn("stamped", F.lit(False))
    series = series.unionByName(rd.stamp_times(ends, stamp).withColumn("stamped", F.lit(True)))
    track = written_once(_tracks(series, slice_seconds, strategy, keep=("speed", "heading", "stamped")), "track")
    place = [F.col("track_latitude").alias("latitude"), F.col("track_longitude").alias("longitude")]
    fields = ["vehicle", "latitude", "longitude", "speed", "heading", "timestamp"]
    timed = track.where(~F.col("stamped")).select("*", *place).select(*fields)
    now_at = track.where("stamped").groupBy("vehicle", "timestamp").agg(F.min_by(F.struct(*place), "reading_id").alias("at"))
    stamped = unstamped.select("vehicle", "speed", "heading").join(now_at, "vehicle").select("*", "at.*").select(*fields)
    placed = timed.unionByName(stamped)
    messages = rd.fix_messages(rd.publishable(placed))
    return publish(messages, target, topic)
