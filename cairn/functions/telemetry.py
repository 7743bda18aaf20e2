"""Telemetry arithmetic: dead reckoning, heading wrap, rounding, stamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude in the flat-earth step.
KM_PER_DEGREE = 111.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_km(speed, dt_seconds) -> Column:
    """Kilometres covered at ``speed`` km/h over ``dt_seconds`` seconds."""
    return _as_col(speed) * _as_col(dt_seconds) / F.lit(3600.0)


def lat_step(speed, heading, dt_seconds) -> Column:
    """Degrees of latitude moved at a speed and heading over a time step."""
    return step_km(speed, dt_seconds) * F.cos(F.radians(_as_col(heading))) / F.lit(KM_PER_DEGREE)


def lon_step(speed, heading, dt_seconds, latitude) -> Column:
    """Degrees of longitude moved, scaled by the starting latitude."""
    return (
        step_km(speed, dt_seconds)
        * F.sin(F.radians(_as_col(heading)))
        / (F.lit(KM_PER_DEGREE) * F.cos(F.radians(_as_col(latitude))))
    )


def dead_reckon_step(latitude, longitude, speed, heading, dt_seconds=1.0) -> tuple[Column, Column]:
    """Project a position forward; the longitude step uses the old latitude.

    A null speed or heading gives null for both outputs.
    """
    dt = F.lit(float(dt_seconds)) if isinstance(dt_seconds, (int, float)) else _as_col(dt_seconds)
    lat = _as_col(latitude)
    return (
        lat + lat_step(speed, heading, dt),
        _as_col(longitude) + lon_step(speed, heading, dt, lat),
    )


def wrap_heading(heading) -> Column:
    """Bring a heading into [0, 360): ``h − 360·floor(h/360)``."""
    h = _as_col(heading)
    return h - F.lit(360.0) * F.floor(h / F.lit(360.0))


def round_half_up(value, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal spelling."""
    return F.round(_as_col(value), places)


def stamp_event_time(timestamp, now: Column | None = None) -> Column:
    """Fill a missing event time with ``now`` (default: the query's start)."""
    return F.coalesce(_as_col(timestamp), now if now is not None else F.current_timestamp())
