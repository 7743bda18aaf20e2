"""Device readings: forward projection and shaping into publishable fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cairn.functions.codecs import encode_fix_json
from cairn.functions.telemetry import dead_reckon_step, round_half_up, stamp_event_time, wrap_heading
from cairn.sources.topics import message_frame

# Decimal places kept when publishing: coordinates, then speed and heading.
COORDINATE_PLACES = 6
MOTION_PLACES = 2


def project_positions(readings: DataFrame, dt_seconds: float = 1.0) -> DataFrame:
    """Each reading's position moved forward by its own speed and heading.

    Uses the reading's own (old) latitude for the longitude step; a null speed
    or heading gives null outputs.  Nothing is rounded.
    """
    lat, lon = dead_reckon_step("latitude", "longitude", "speed", "heading", dt_seconds)
    return readings.select("reading_id", lat.alias("next_latitude"), lon.alias("next_longitude"))


def publishable(readings: DataFrame, now: Column | None = None) -> DataFrame:
    """Readings as fixes ready to publish.

    A missing time becomes ``now``; the heading is wrapped into [0, 360) and
    then rounded, so 359.996 is published as 360.0.  Coordinates keep 6
    decimals, speed and heading 2, rounding half away from zero.
    """
    return readings.select(
        "vehicle",
        round_half_up("latitude", COORDINATE_PLACES).alias("latitude"),
        round_half_up("longitude", COORDINATE_PLACES).alias("longitude"),
        round_half_up("speed", MOTION_PLACES).alias("speed"),
        round_half_up(wrap_heading("heading"), MOTION_PLACES).alias("heading"),
        stamp_event_time("timestamp", now).alias("timestamp"),
    )


def fix_messages(fixes: DataFrame) -> DataFrame:
    """Outbound messages: null key, JSON fix value."""
    return fixes.select(*message_frame(encode_fix_json()))


def stamp_times(readings: DataFrame, now: Column | None = None) -> DataFrame:
    """Readings with every missing time replaced by ``now``."""
    return readings.withColumn("timestamp", stamp_event_time("timestamp", now))
