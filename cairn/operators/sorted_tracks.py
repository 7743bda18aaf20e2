"""Ordered per-vehicle work for data that no time slice can split.

The sliced forms in ``operators.tracks`` keep one (vehicle, time slice) in
one task.  When a single vehicle floods a single slice (many devices behind
one id reporting at the same instant), these forms range-partition the rows
on the full order instead: Spark samples the bounds, so even ties at one
instant are spread evenly over tasks.  Each sorted partition is walked once
with numpy, carrying state across Arrow batches, and partitions are joined
through at most one summary row per partition (or one run per vehicle per
partition).  The walks run in Python tasks, so the package must be on the
executors' path (``--py-files`` or an installed wheel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geo import haversine_m
from cairn.session import checkpoint_root


SEGMENT_SCHEMA = (
    "part int, seg long, vehicle string, n long, inner double, "
    "first_lat double, first_lon double, last_lat double, last_lon double"
)


def _segment_scan(batches):
    """Per sorted partition: one summary row per run of a vehicle's rows.

    Runs inside a task over Arrow batches in sort order; consecutive rows of
    the same vehicle contribute their haversine step to the run's ``inner``
    sum, and the run keeps its first and last position for the bridge to the
    neighbouring partition.
    """
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    radius2 = 2 * 6371000.0
    runs: list[list] = []

    def steps(lat1, lon1, lat2, lon2):
        h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(
            np.radians(lat2)
        ) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
        return radius2 * np.arctan2(np.sqrt(h), np.sqrt(np.maximum(0.0, 1 - h)))

    for pdf in batches:
        if pdf.empty:
            continue
        v = pdf["vehicle"].to_numpy(dtype=object)
        lat = pdf["latitude"].to_numpy(dtype=float)
        lon = pdf["longitude"].to_numpy(dtype=float)
        same = v[1:] == v[:-1]
        d = np.where(same, steps(lat[:-1], lon[:-1], lat[1:], lon[1:]), 0.0)
        starts = np.flatnonzero(np.r_[True, ~same])
        ends = np.r_[starts[1:], len(v)] - 1
        inner = np.add.reduceat(np.r_[d, 0.0], starts) if len(d) else np.zeros(len(starts))
        for s, e, total in zip(starts, ends, inner):
            # The step out of the run's last row belongs to no run.
            run_inner = float(total) - (float(d[e]) if e < len(d) else 0.0)
            # A run is [vehicle, rows, inner metres, first lat, first lon, last lat, last lon].
            if runs and runs[-1][0] == v[s]:
                last = runs[-1]
                link = float(steps(np.array([last[5]]), np.array([last[6]]), lat[s : s + 1], lon[s : s + 1])[0])
                last[1] += int(e - s + 1)
                last[2] += link + run_inner
                last[5], last[6] = lat[e], lon[e]
            else:
                runs.append([v[s], int(e - s + 1), run_inner, lat[s], lon[s], lat[e], lon[e]])
    yield pd.DataFrame(
        {
            "part": [part] * len(runs),
            "seg": list(range(len(runs))),
            "vehicle": [r[0] for r in runs],
            "n": [r[1] for r in runs],
            "inner": [r[2] for r in runs],
            "first_lat": [r[3] for r in runs],
            "first_lon": [r[4] for r in runs],
            "last_lat": [r[5] for r in runs],
            "last_lon": [r[6] for r in runs],
        }
    )


def travelled_distance_sorted(fixes: DataFrame, partitions: int | None = None) -> DataFrame:
    """``travelled_distance`` for data no time slice can split.

    Rows are range-partitioned on the full order (vehicle, time, partition,
    offset); Spark samples the bounds, so even one vehicle reporting a third
    of all rows at one instant is spread evenly over tasks.  Each sorted
    partition is scanned once with numpy and reduced to one row per run of a
    vehicle; runs continuing across partitions are bridged on that small
    table (at most one run per vehicle per partition).  One shuffle of the
    rows, like the sliced form, at the cost of moving them through Arrow.
    The scan runs in Python tasks, so the package must be on the executors'
    path (``--py-files`` or an installed wheel).
    """
    order = ["vehicle", "timestamp", "partition", "offset"]
    rows = fixes.where(
        F.col("vehicle").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(*order, "latitude", "longitude")
    n = int(partitions or fixes.sparkSession.sparkContext.defaultParallelism)
    ordered = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    runs = ordered.mapInPandas(_segment_scan, SEGMENT_SCHEMA)
    w = Window.partitionBy("vehicle").orderBy("part", "seg")
    bridged = runs.withColumn(
        "_bridge",
        haversine_m(F.lag("last_lat").over(w), F.lag("last_lon").over(w), F.col("first_lat"), F.col("first_lon")),
    )
    return bridged.groupBy("vehicle").agg(
        F.sum("n").cast("bigint").alias("fixes"),
        (F.sum("inner") + F.coalesce(F.sum("_bridge"), F.lit(0.0))).alias("distance_m"),
    )


_NO_ROW = object()

_TRACK_SUMMARY = (
    "part int, first_vehicle string, first_us long, first_lat double, first_lon double, "
    "last_vehicle string, last_us long, last_speed double, last_heading double, "
    "last_tlat double, last_tlon double"
)


def _track_walk(batches, starts: dict, summary: bool, columns: list):
    """Dead-reckon one sorted partition, carrying state across Arrow batches.

    ``starts`` maps a partition to the track (lat, lon) of its first row when
    that row continues a vehicle from earlier partitions (either may be None:
    the row's own coordinate is used).  With ``summary`` the partition yields
    one row describing its first and last rows; otherwise every row with its
    track position.
    """
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    lat_start, lon_start = starts.get(part, (None, None))
    prev = None
    first = None
    for pdf in batches:
        if pdf.empty:
            continue
        n = len(pdf)
        v = pdf["vehicle"].to_numpy(dtype=object)
        us = pdf["_us"].to_numpy(dtype=np.int64)
        sp = pdf["speed"].to_numpy(dtype=float)
        hd = pdf["heading"].to_numpy(dtype=float)
        lat = pdf["latitude"].to_numpy(dtype=float)
        lon = pdf["longitude"].to_numpy(dtype=float)
        if first is None:
            first = (v[0], int(us[0]), float(lat[0]), float(lon[0]))
        prev_v = np.empty(n, dtype=object)
        prev_v[1:] = v[:-1]
        # Before the partition's first row there is no vehicle at all.
        prev_v[0] = prev[0] if prev else _NO_ROW
        prev_us = np.r_[prev[1] if prev else 0, us[:-1]].astype(np.int64)
        prev_sp = np.r_[prev[2] if prev else np.nan, sp[:-1]]
        prev_hd = np.r_[prev[3] if prev else np.nan, hd[:-1]]
        new_run = prev_v != v
        moves = ~new_run & ~np.isnan(prev_sp) & ~np.isnan(prev_hd)
        km = np.where(moves, prev_sp * ((us - prev_us) / 1_000_000.0) / 3600.0, 0.0)
        heading = np.radians(np.where(moves, prev_hd, 0.0))
        run_at = np.maximum.accumulate(np.where(new_run, np.arange(n), -1))

        def walk(steps, own, carried, opening):
            total = np.cumsum(steps)
            base = np.where(run_at >= 0, total[np.maximum(run_at, 0)], 0.0)
            origin = np.where(run_at >= 0, own[np.maximum(run_at, 0)], carried)
            if opening is not None and new_run[0]:
                origin = np.where(run_at == 0, opening, origin)
            return origin + total - base

        dlat = np.where(moves, km * np.cos(heading) / 111.0, 0.0)
        tlat = walk(dlat, lat, prev[4] if prev else np.nan, lat_start if prev is None else None)
        prev_tlat = np.r_[prev[4] if prev else np.nan, tlat[:-1]]
        dlon = np.where(moves, km * np.sin(heading) / (111.0 * np.cos(np.radians(prev_tlat))), 0.0)
        tlon = walk(dlon, lon, prev[5] if prev else np.nan, lon_start if prev is None else None)
        prev = (v[-1], int(us[-1]), sp[-1], hd[-1], float(tlat[-1]), float(tlon[-1]))
        if not summary:
            yield pdf[columns].assign(track_latitude=tlat, track_longitude=tlon)
    if summary and first is not None:
        yield pd.DataFrame(
            [[part, *first, prev[0], prev[1], prev[2], prev[3], prev[4], prev[5]]],
            columns=[c.split()[0] for c in _TRACK_SUMMARY.split(", ")],
        )


def _missing(x) -> bool:
    return x is None or x != x


def _stitch(summaries: list, lat_starts: dict | None) -> tuple[dict, dict]:
    """Track positions where each partition's first row continues a vehicle.

    Walks the (at most one per partition) summaries in partition order.
    Returns the start table for the next scan and the absolute last-row
    latitudes and longitudes per partition.
    """
    import math

    starts, last_abs = {}, None
    for s in sorted(summaries, key=lambda r: r.part):
        if last_abs and last_abs["vehicle"] == s.first_vehicle:
            moves = not (_missing(last_abs["speed"]) or _missing(last_abs["heading"]))
            km = last_abs["speed"] * ((s.first_us - last_abs["us"]) / 1_000_000.0) / 3600.0 if moves else 0.0
            h = math.radians(last_abs["heading"]) if moves else 0.0
            first_lat = last_abs["lat"] + km * math.cos(h) / 111.0
            first_lon = last_abs["lon"] + (km * math.sin(h) / (111.0 * math.cos(math.radians(last_abs["lat"]))) if moves else 0.0)
        else:
            first_lat, first_lon = s.first_lat, s.first_lon
        if lat_starts is None:
            starts[s.part] = (first_lat, None)
            single_lat = first_lat + (s.last_tlat - s.first_lat)
            last_lat = single_lat if s.first_vehicle == s.last_vehicle else s.last_tlat
            last_lon = float("nan")
        else:
            first_lat = lat_starts[s.part][0]
            starts[s.part] = (first_lat, first_lon)
            last_lat = s.last_tlat
            single_lon = first_lon + (s.last_tlon - s.first_lon)
            last_lon = single_lon if s.first_vehicle == s.last_vehicle else s.last_tlon
        last_abs = {
            "vehicle": s.last_vehicle, "us": s.last_us, "speed": s.last_speed,
            "heading": s.last_heading, "lat": last_lat, "lon": last_lon,
        }
    return starts, last_abs


def rebuild_tracks_sorted(
    readings: DataFrame, keep: tuple[str, ...] = (), partitions: int | None = None
) -> DataFrame:
    """``rebuild_tracks`` for data no time slice can split.

    Readings are range-partitioned on (vehicle, time, reading_id), so a hot
    vehicle is spread evenly over tasks, then each sorted partition is walked
    with numpy.  A partition's first row may continue a vehicle from the
    partition before it; those hand-overs are resolved on the driver from at
    most one summary row per partition: latitude first (its steps do not
    depend on position), then longitude (its steps depend on the track
    latitude), and a last walk writes the rows.  The sorted readings are
    checkpointed once to the session's checkpoint folder, so the three walks
    share one shuffle.  The walks run in Python tasks, so the package must be
    on the executors' path.
    """
    base = ["reading_id", "vehicle", "latitude", "longitude", "speed", "heading", "timestamp"]
    order = ["vehicle", "timestamp", "reading_id"]
    columns = [*base, *[c for c in keep if c not in base]]
    rows = readings.where(F.col("timestamp").isNotNull()).select(*columns, F.unix_micros("timestamp").alias("_us"))
    n = int(partitions or readings.sparkSession.sparkContext.defaultParallelism)
    checkpoint_root(readings.sparkSession)
    ordered = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)

    def scan(starts: dict, summary: bool):
        def run(batches):
            return _track_walk(batches, starts, summary, columns)

        return run

    first_pass = ordered.mapInPandas(scan({}, True), _TRACK_SUMMARY).collect()
    lat_starts, _ = _stitch(first_pass, None)
    second_pass = ordered.mapInPandas(scan(lat_starts, True), _TRACK_SUMMARY).collect()
    starts, _ = _stitch(second_pass, lat_starts)
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "_us"]
        + ["track_latitude double", "track_longitude double"]
    )
    walked = ordered.mapInPandas(scan(starts, False), out_schema)
    return walked.select(
        "reading_id", "vehicle", "timestamp", "track_latitude", "track_longitude", *[c for c in keep]
    )
