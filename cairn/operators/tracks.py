"""Ordered per-vehicle computations: distance travelled and dead-reckoned tracks.

Both need each vehicle's rows in time order, and a plain window partitioned
by vehicle would put a whole vehicle in one task; one shared device id can
carry a large share of all fixes.  So each vehicle's series is cut into
event-time slices of ``slice_seconds``:

1. a window partitioned by (vehicle, slice) handles consecutive rows inside
   a slice;
2. one summary row per (vehicle, slice) carries what crosses a slice
   boundary (first and last row, totals);
3. a window over the small summary table links slices in order;
4. the summaries join back on (vehicle, slice), the key the rows are
   already partitioned by, so only the summaries move.

The result equals a row-by-row pass over each vehicle for any slice length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geo import haversine_m
from cairn.functions.telemetry import lat_step, lon_step

DEFAULT_SLICE_SECONDS = 60

_BEFORE = (Window.unboundedPreceding, -1)
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def time_slice(ts: str | Column, slice_seconds: int) -> Column:
    """Index of the epoch-aligned slice of ``slice_seconds`` holding ``ts``."""
    if int(slice_seconds) < 1:
        raise ValueError("slice_seconds must be at least 1")
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(int(slice_seconds) * 1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double; null when either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def travelled_distance(fixes: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Per vehicle: fixes used and the great-circle metres between consecutive ones.

    Rows need vehicle, time and both coordinates; they are ordered by time,
    then partition, then offset.  Re-sent copies add zero-length steps.
    """
    rows = fixes.where(
        F.col("vehicle").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        "vehicle", "timestamp", "partition", "offset", "latitude", "longitude",
        time_slice("timestamp", slice_seconds).alias("_slice"),
    )
    w = Window.partitionBy("vehicle", "_slice").orderBy("timestamp", "partition", "offset")
    steps = rows.withColumn(
        "_step",
        haversine_m(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")),
    )
    order = F.struct("timestamp", "partition", "offset")
    pos = F.struct("latitude", "longitude")
    slices = steps.groupBy("vehicle", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_step").alias("_inner"),
        F.min_by(pos, order).alias("_first"),
        F.max_by(pos, order).alias("_last"),
    )
    wv = Window.partitionBy("vehicle").orderBy("_slice")
    bridged = slices.withColumn(
        "_bridge",
        haversine_m(
            F.lag("_last.latitude").over(wv),
            F.lag("_last.longitude").over(wv),
            F.col("_first.latitude"),
            F.col("_first.longitude"),
        ),
    )
    return bridged.groupBy("vehicle").agg(
        F.sum("_n").cast("bigint").alias("fixes"),
        (F.coalesce(F.sum("_inner"), F.lit(0.0)) + F.coalesce(F.sum("_bridge"), F.lit(0.0))).alias("distance_m"),
    )


def rebuild_tracks(
    readings: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Dead-reckon each vehicle's track from its first reading.

    Readings with a time are ordered by time, then ``reading_id``.  The first
    track position is the first reading's own; reading ``i`` is reached from
    track position ``i−1`` with reading ``i−1``'s speed and heading over the
    gap between their times.  The longitude step divides by the cosine of the
    previous *track* latitude.  A null speed or heading moves nothing.  Later
    recorded positions are ignored and nothing is rounded.

    Latitude steps do not depend on position, so the track latitude is a
    running sum; longitude steps then depend only on that latitude, so the
    track longitude is a second running sum.  Each running sum is computed
    per slice and offset by the totals of earlier slices.

    Returns ``reading_id, vehicle, timestamp, track_latitude, track_longitude``
    followed by the ``keep`` columns of the reading.
    """
    key = ["vehicle", "_slice"]
    base = ["reading_id", "vehicle", "latitude", "longitude", "speed", "heading", "timestamp"]
    rows = (
        readings.where(F.col("timestamp").isNotNull())
        .select(*base, *[c for c in keep if c not in base], time_slice("timestamp", slice_seconds).alias("_slice"))
        .where(F.col("_slice").isNotNull())
    )
    w = Window.partitionBy(*key).orderBy("timestamp", "reading_id")
    w_before = w.rowsBetween(*_BEFORE)
    wv = Window.partitionBy("vehicle").orderBy("_slice")
    moves = F.col("speed").isNotNull() & F.col("heading").isNotNull()
    order = F.struct("timestamp", "reading_id")

    # Latitude: steps to the next row inside the slice; the slice's last row
    # steps across the boundary, handled on the summary.
    local = rows.withColumn("_next_ts", F.lead("timestamp").over(w))
    local = local.withColumn("_dt", seconds_between(F.col("timestamp"), F.col("_next_ts")))
    local = local.withColumn(
        "_dlat", F.when(moves & F.col("_dt").isNotNull(), lat_step("speed", "heading", "_dt")).otherwise(0.0)
    )
    local = local.withColumn("_lat_before_rows", F.sum("_dlat").over(w_before))
    local = local.withColumn("_lat_before", F.coalesce(F.col("_lat_before_rows"), F.lit(0.0)))

    lat_slices = local.groupBy(*key).agg(
        F.min("timestamp").alias("_first_ts"),
        F.min_by(F.struct("latitude", "longitude"), order).alias("_first_pos"),
        F.max_by(F.struct("speed", "heading", "timestamp"), order).alias("_last"),
        F.sum("_dlat").alias("_dlat_inner"),
    )
    lat_slices = lat_slices.withColumn("_next_first_ts", F.lead("_first_ts").over(wv))
    tail_dt = seconds_between(F.col("_last.timestamp"), F.col("_next_first_ts"))
    tail_moves = F.col("_last.speed").isNotNull() & F.col("_last.heading").isNotNull() & tail_dt.isNotNull()
    lat_slices = lat_slices.withColumn(
        "_dlat_total",
        F.col("_dlat_inner")
        + F.when(tail_moves, lat_step(F.col("_last.speed"), F.col("_last.heading"), tail_dt)).otherwise(0.0),
    )
    lat_slices = lat_slices.select(
        *key,
        "_next_first_ts",
        F.coalesce(F.sum("_dlat_total").over(wv.rowsBetween(*_BEFORE)), F.lit(0.0)).alias("_lat_offset"),
        F.first("_first_pos").over(wv.rowsBetween(*_ALL)).alias("_start"),
        (F.col("_slice") == F.min("_slice").over(wv.rowsBetween(*_ALL))).alias("_first_slice"),
    )

    # The vehicle's first reading sits at its own position.  Reading that
    # position here (rather than only through the summary) makes both join
    # branches need the same columns, so Spark shuffles the readings once
    # and reuses that exchange.
    first_row = F.col("_first_slice") & F.col("_lat_before_rows").isNull()
    with_lat = local.join(lat_slices, key)
    with_lat = with_lat.withColumn(
        "track_latitude",
        F.when(first_row, F.col("latitude")).otherwise(
            F.col("_start.latitude") + F.col("_lat_offset") + F.col("_lat_before")
        ),
    )
    with_lat = with_lat.withColumn("_first_row", first_row)
    full_dt = seconds_between(F.col("timestamp"), F.coalesce(F.col("_next_ts"), F.col("_next_first_ts")))
    with_lat = with_lat.withColumn(
        "_dlon",
        F.when(moves & full_dt.isNotNull(), lon_step("speed", "heading", full_dt, "track_latitude")).otherwise(0.0),
    )
    with_lat = with_lat.withColumn("_lon_before", F.coalesce(F.sum("_dlon").over(w_before), F.lit(0.0)))

    lon_slices = with_lat.groupBy(*key).agg(
        F.sum("_dlon").alias("_dlon_total"),
        F.first(F.when(F.col("_first_row"), F.col("longitude")), ignorenulls=True).alias("_own_lon"),
    )
    lon_slices = lon_slices.select(
        *key,
        F.coalesce(F.sum("_dlon_total").over(wv.rowsBetween(*_BEFORE)), F.lit(0.0)).alias("_lon_offset"),
        F.first("_own_lon", ignorenulls=True).over(wv.rowsBetween(*_ALL)).alias("_start_lon"),
    )
    tracked = with_lat.join(lon_slices, key)
    return tracked.select(
        "reading_id",
        "vehicle",
        "timestamp",
        "track_latitude",
        F.when(F.col("_first_row"), F.col("longitude"))
        .otherwise(F.col("_start_lon") + F.col("_lon_offset") + F.col("_lon_before"))
        .alias("track_longitude"),
        *keep,
    )


def sequence_rank(
    rows: DataFrame, order: list[str], slice_seconds: int = DEFAULT_SLICE_SECONDS, name: str = "rank"
) -> DataFrame:
    """Each row's 0-based position in its vehicle's ordered series.

    ``order`` starts with the time column (non-null).  Ranks are counted per
    (vehicle, time slice) and offset by the row counts of the vehicle's
    earlier slices, so no task holds a whole vehicle.  Adds ``name``, the row's
    ``_slice`` and ``_edge``, whether it is the first or last of that slice.
    """
    key = ["vehicle", "_slice"]
    sliced = rows.withColumn("_slice", time_slice(order[0], slice_seconds)).where(F.col("_slice").isNotNull())
    w = Window.partitionBy(*key).orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(w) - 1)
    # The slice's row count is its last row number plus one.  Taking it from
    # the windowed rows, through a struct that carries every column, keeps
    # this branch's input identical to the main branch's, so Spark reuses
    # the one shuffle instead of reading and parsing the input again.
    last = F.max(F.struct("_local", *[c for c in sliced.columns if c not in key]))
    counts = local.groupBy(*key).agg((last["_local"] + 1).alias("_n"))
    wv = Window.partitionBy("vehicle").orderBy("_slice").rowsBetween(*_BEFORE)
    offsets = counts.select(*key, "_n", F.coalesce(F.sum("_n").over(wv), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, key)
    ranked = ranked.withColumn("_edge", F.col("_local").isin(0, F.col("_n") - 1))
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_local", "_offset", "_n")
