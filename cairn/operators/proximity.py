"""Proximity of fixes to base points (anchors) by great-circle distance.

A fix is near an anchor when their haversine distance is at most the radius.
Testing every fix against every anchor costs fixes × anchors, so both sides
are keyed by cubic cells of Earth-centred coordinates: each fix falls in one
cell and each anchor is listed in the (at most eight) cells its radius ball
touches.  Fixes then equi-join anchors on the cell, and the exact distance is
the residual condition, so no match is lost and none is invented.

When the listed anchors are few enough (the size is counted, not guessed),
they are broadcast and the fixes are never shuffled.  Otherwise both sides
shuffle on the cell, and fixes are spread over ``salt`` sub-keys (anchors are
copied to each) so that one busy cell cannot pile into one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.geo import EARTH_RADIUS_M, ball_cell_ranges, cell_edge_m, haversine_m, point_cell
from cairn.sources.tables import written_once

DEFAULT_RADIUS_M = 10.0

# Largest number of (anchor, cell) rows shipped to every task as a broadcast.
BROADCAST_CELL_ROWS = 2_000_000

# Number of sub-keys a cell is split into when the join shuffles.
DEFAULT_SALT = 16

# Growth of the radius between two searches for the nearest anchor.
WIDENING = 8

_CELL = ["_cx", "_cy", "_cz"]
_JOIN_KEYS = [*_CELL, "_salt"]


class AnchorIndex:
    """Anchors listed by cell for one radius, with the join strategy fixed."""

    def __init__(
        self,
        anchors: DataFrame,
        radius_m: float = DEFAULT_RADIUS_M,
        broadcast_rows: int = BROADCAST_CELL_ROWS,
        salt: int = DEFAULT_SALT,
    ):
        if radius_m < 0:
            raise ValueError("radius must be non-negative")
        self.radius_m = float(radius_m)
        self.edge_m = cell_edge_m(self.radius_m)
        base = anchors.select(
            "anchor_id",
            F.col("latitude").alias("_alat"),
            F.col("longitude").alias("_alon"),
        ).where(F.col("_alat").isNotNull() & F.col("_alon").isNotNull())
        xr, yr, zr = ball_cell_ranges("_alat", "_alon", self.radius_m, self.edge_m)
        cells = (
            base.withColumn("_cx", F.explode(xr))
            .withColumn("_cy", F.explode(yr))
            .withColumn("_cz", F.explode(zr))
        )
        # Size check before any broadcast: each anchor lists at most 8 cells.
        upper = 8 * base.count()
        self.broadcast = upper <= broadcast_rows
        self.salt = 1 if self.broadcast else max(1, int(salt))
        if self.salt > 1:
            cells = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(self.salt - 1))))
        else:
            cells = cells.withColumn("_salt", F.lit(0))
        self.cells = F.broadcast(cells) if self.broadcast else cells

    def key_fixes(self, fixes: DataFrame) -> DataFrame:
        """Add the cell and salt keys of each fix with both coordinates set."""
        keyed = fixes
        for name, c in zip(_CELL, point_cell("latitude", "longitude", self.edge_m)):
            keyed = keyed.withColumn(name, c)
        if self.salt > 1:
            spread = F.pmod(F.xxhash64(*[F.col(c) for c in fixes.columns]), F.lit(self.salt))
            keyed = keyed.withColumn("_salt", spread.cast("int"))
        else:
            keyed = keyed.withColumn("_salt", F.lit(0))
        return keyed

    def _match(self, fix_lat: Column, fix_lon: Column) -> Column:
        return haversine_m(fix_lat, fix_lon, F.col("_alat"), F.col("_alon")) <= F.lit(self.radius_m)

    def _on(self, keyed: DataFrame) -> Column:
        cond = self._match(keyed["latitude"], keyed["longitude"])
        for k in _JOIN_KEYS:
            cond = cond & (keyed[k] == self.cells[k])
        return cond


def _located(fixes: DataFrame) -> DataFrame:
    return fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def near_any(fixes: DataFrame, index: AnchorIndex) -> DataFrame:
    """Fixes within the radius of at least one anchor, each once and unchanged.

    A left-semi join: a fix near several anchors (or near an anchor listed
    twice) is kept once.  Fixes with a null coordinate never match.  Works on
    streams too, with the anchors as a static table.
    """
    keyed = index.key_fixes(_located(fixes))
    return keyed.join(index.cells, index._on(keyed), "left_semi").select(*fixes.columns)


def flag_near(fixes: DataFrame, index: AnchorIndex, name: str = "near") -> DataFrame:
    """Every fix with a boolean: is any anchor within the radius?

    Planned as one existence join, so each fix is read once and kept once;
    a null coordinate gives ``false``.
    """
    keyed = index.key_fixes(fixes)
    # Outer-side names must differ from every anchor-side name for the
    # correlated references to bind to the fix rows.
    outer = {k: f"_fix{k}" for k in [*_JOIN_KEYS, "latitude", "longitude"]}
    keyed = keyed.select(*fixes.columns, *[F.col(k).alias(v) for k, v in outer.items()])
    cond = index._match(F.col(outer["latitude"]).outer(), F.col(outer["longitude"]).outer())
    for k in _JOIN_KEYS:
        cond = cond & (F.col(k) == F.col(outer[k]).outer())
    exists = index.cells.where(cond).exists()
    return keyed.select(*fixes.columns, F.coalesce(exists, F.lit(False)).alias(name))


def anchor_pairs(fixes: DataFrame, index: AnchorIndex, keep: list[str] | None = None) -> DataFrame:
    """Every (fix, anchor) pair within the radius, with ``distance_m``.

    A fix falls in exactly one cell, so each pair is produced once.
    """
    keep = keep if keep is not None else fixes.columns
    keyed = index.key_fixes(_located(fixes))
    joined = keyed.join(index.cells, index._on(keyed), "inner")
    return joined.select(
        *[keyed[c] for c in keep],
        index.cells["anchor_id"],
        haversine_m(keyed["latitude"], keyed["longitude"], F.col("_alat"), F.col("_alon")).alias("distance_m"),
    )


def anchor_counts(pairs: DataFrame, anchors: DataFrame, index: AnchorIndex | None = None) -> DataFrame:
    """Per anchor: paired fix records and distinct non-null vehicles.

    Counted in two levels, (anchor, vehicle) then anchor, each combined
    map-side, so a busy anchor or a busy vehicle never lands whole in one
    task.  Anchors with no pairs are kept with zero counts.  When ``index``
    broadcast the anchors, the per-anchor counts (at most one row per
    anchor) are broadcast back too.
    """
    per_vehicle = pairs.groupBy("anchor_id", "vehicle").agg(F.count(F.lit(1)).alias("_n"))
    per_anchor = per_vehicle.groupBy("anchor_id").agg(
        F.sum("_n").alias("fixes"), F.count("vehicle").alias("vehicles")
    )
    if index is not None and index.broadcast:
        per_anchor = F.broadcast(per_anchor)
    return (
        anchors.select("anchor_id")
        .join(per_anchor, "anchor_id", "left")
        .select(
            "anchor_id",
            F.coalesce(F.col("fixes"), F.lit(0)).cast("bigint").alias("fixes"),
            F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
        )
    )


def nearest_anchors(points: DataFrame, anchors: DataFrame, key: str) -> DataFrame:
    """Each point with its nearest anchor, however far, and ``distance_m``.

    ``key`` is unique.  Points look for anchors within the default radius
    first; those that find none try again with a radius ``WIDENING`` times
    greater, up to half the Earth's girth.  So only points far from everything
    meet many anchors.  Of equally near anchors the lowest id is taken.  Points
    without a coordinate, and all points if there is no anchor, are left out.
    """
    left, radius, found = written_once(points, "points"), DEFAULT_RADIUS_M, []
    while True:
        pairs = anchor_pairs(left, AnchorIndex(anchors, radius), keep=[key])
        nearest = pairs.groupBy(key).agg(F.min(F.struct("distance_m", "anchor_id")).alias("nearest"))
        found.append(written_once(left.join(nearest, key).select(*points.columns, "nearest.anchor_id", "nearest.distance_m"), "nearest"))
        left = written_once(left.join(found[-1], key, "left_anti"), "points")
        if radius > math.pi * EARTH_RADIUS_M or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        radius *= WIDENING
