"""Great-circle distance and the cell keys used to join points by proximity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance in the library.
EARTH_RADIUS_M = 6371000.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle metres between two points given in degrees.

    ``h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)`` and the distance is
    ``2R·atan2(√h, √max(0, 1−h))``; the clamp keeps near-antipodal pairs from
    rounding ``1−h`` below zero.  Any null input gives null.
    """
    lat1, lon1, lat2, lon2 = (_as_col(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(F.greatest(F.lit(0.0), 1 - h)))


def unit_xyz_m(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in metres of a point in degrees."""
    lat, lon = _as_col(lat), _as_col(lon)
    r_cos = F.lit(EARTH_RADIUS_M) * F.cos(F.radians(lat))
    return (
        r_cos * F.cos(F.radians(lon)),
        r_cos * F.sin(F.radians(lon)),
        F.lit(EARTH_RADIUS_M) * F.sin(F.radians(lat)),
    )


def cell_edge_m(radius_m: float) -> float:
    """Edge of the cubic cells used to bucket points for a given radius.

    A chord is never longer than its arc, so two points within ``radius_m``
    along the sphere are within ``radius_m`` in every Cartesian axis.  With an
    edge of at least twice the (slightly widened) radius, a ball of that
    radius touches at most two cells per axis.
    """
    return max(2.0 * search_radius_m(radius_m), 1.0)


def search_radius_m(radius_m: float) -> float:
    """The radius widened by a margin far above floating-point error."""
    return float(radius_m) * (1 + 1e-9) + 1e-3


def point_cell(lat, lon, edge_m: float) -> list[Column]:
    """The one cell (three bigint keys) holding a point."""
    return [F.floor(c / F.lit(edge_m)).cast("bigint") for c in unit_xyz_m(lat, lon)]


def ball_cell_ranges(lat, lon, radius_m: float, edge_m: float) -> list[Column]:
    """Per axis, the array of cell keys that a ball around a point touches."""
    reach = search_radius_m(radius_m)
    return [
        F.sequence(
            F.floor((c - F.lit(reach)) / F.lit(edge_m)).cast("bigint"),
            F.floor((c + F.lit(reach)) / F.lit(edge_m)).cast("bigint"),
        )
        for c in unit_xyz_m(lat, lon)
    ]


def near_any_of(lat, lon, points, radius_m: float = 10.0) -> Column:
    """True when a listed (latitude, longitude) point is within ``radius_m``.

    For a short fixed list of points (a handful of depots, say) this is a
    plain column predicate: no join, usable in any filter or stream.  For a
    table of points, the cell join in ``operators.proximity`` scales instead.
    A null coordinate gives false.
    """
    lat, lon = _as_col(lat), _as_col(lon)
    listed = F.array(
        *[F.struct(F.lit(float(p_lat)).alias("lat"), F.lit(float(p_lon)).alias("lon")) for p_lat, p_lon in points]
    )
    test = F.exists(listed, lambda p: haversine_m(lat, lon, p["lat"], p["lon"]) <= F.lit(float(radius_m)))
    return F.coalesce(test, F.lit(False))
