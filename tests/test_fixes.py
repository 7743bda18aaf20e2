import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.operators import fixes as fx
from cairn.plans import fixes as plans
from cairn.plans import plain_sql as sql
from cairn.schemas import TOPIC_RECORD_SCHEMA
from tests.sql_check import assert_same_rows, duck, duck_rows, spark_rows

UTC = dt.timezone.utc


def records(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "t", 0, i, dt.datetime(2026, 3, 2, tzinfo=UTC), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


# Payloads made up for the test, covering the dirty shapes a fix topic holds.
PAYLOADS = [
    '{"vehicle":"a","latitude":1.5,"longitude":2,"speed":3.25,"heading":4,"timestamp":"2026-03-02T00:00:01.500+00:00"}',
    '{"vehicle":"a","latitude":1.5,"longitude":2,"speed":"fast","heading":4,"timestamp":"2026-03-02T00:00:01.500Z"}',
    '{"vehicle":"a","speed":"12.5","timestamp":1704067205}',
    '{"Vehicle":"b","Speed":9,"timestamp":"yesterday"}',
    '{"timestamp":"2026-03-02T00:00:02.000+00:00","vehicle":" A ","extra":[1,2],"speed":null}',
    '{"vehicle":"a","lat',
    "not json",
    "[1,2]",
    "",
    None,
]


def test_decode_edge_cases(spark):
    out = fx.decode_fixes(records(spark, PAYLOADS)).orderBy("offset").collect()
    t1 = dt.datetime(2026, 3, 2, 0, 0, 1, 500000)
    got = [(r.vehicle, r.latitude, r.longitude, r.speed, r.heading, r.timestamp) for r in out]
    assert got[0] == ("a", 1.5, 2.0, 3.25, 4.0, t1)
    assert got[1] == ("a", 1.5, 2.0, None, 4.0, t1)
    assert got[2] == ("a", None, None, None, None, dt.datetime(2024, 1, 1, 0, 0, 5))
    assert got[3] == (None, None, None, None, None, None)
    assert got[4] == (" A ", None, None, None, None, dt.datetime(2026, 3, 2, 0, 0, 2))
    assert all(g == (None,) * 6 for g in got[5:])


def test_decode_by_example_reads_text_times_only(spark):
    out = fx.decode_fix_keys_by_example(records(spark, PAYLOADS)).orderBy("offset").collect()
    got = [(r.vehicle, r.timestamp) for r in out]
    assert got[0] == ("a", dt.datetime(2026, 3, 2, 0, 0, 1, 500000))
    assert got[2] == ("a", None)
    assert got[3] == (None, None)
    assert got[4] == (" A ", dt.datetime(2026, 3, 2, 0, 0, 2))
    assert all(g == (None, None) for g in got[5:])


def test_window_stats_counts_null_speed_and_drops_null_time(spark):
    out = fx.window_speed_stats(fx.decode_fixes(records(spark, PAYLOADS)))
    rows = {(r.window.start, r.vehicle): (r["count"], r.avg_speed) for r in out.collect()}
    start = dt.datetime(2026, 3, 2)
    assert rows[(start, "a")] == (2, 3.25)
    assert rows[(start, " A ")] == (1, None)
    assert len(rows) == 3


SQL_JOBS = [
    ("fix_decode", plans.fix_decode, sql.DECODED_FIXES_SQL),
    ("fix_decode_by_example", plans.fix_decode_by_example, sql.DECODED_FIX_KEYS_SQL),
    ("fix_vehicle_speed", plans.fix_vehicle_speed, sql.FIX_VEHICLE_SPEED_SQL),
    ("fix_window_stats", plans.fix_window_stats, sql.FIX_WINDOW_STATS_SQL),
    ("fix_nearby", plans.fix_nearby, sql.FIX_NEARBY_SQL),
    ("fix_near_flag", plans.fix_near_flag, sql.FIX_NEAR_FLAG_SQL),
    ("fix_anchor_pairs", plans.fix_anchor_pairs, sql.FIX_ANCHOR_PAIRS_SQL),
    ("anchor_fix_counts", plans.anchor_fix_counts, sql.ANCHOR_FIX_COUNTS_SQL),
    ("nearby_window_stats", plans.nearby_window_stats, sql.NEARBY_WINDOW_STATS_SQL),
    ("vehicle_distance", plans.vehicle_distance, sql.VEHICLE_DISTANCE_SQL),
]


@pytest.mark.parametrize("name, job, statement", SQL_JOBS, ids=[j[0] for j in SQL_JOBS])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fix_jobs_match_sql(spark, data_dir, name, job, statement, sf):
    folder = f"{data_dir}/{sf}"
    con = duck(folder, ["fix_messages", "base_points"])
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(con, statement))


def test_speed_counts_sum_to_records(spark, small):
    total = plans.fix_records(spark, small).count()
    assert plans.fix_vehicle_speed(spark, small).agg(F.sum("count")).first()[0] == total


def test_near_flag_agrees_with_nearby(spark, small):
    flagged = plans.fix_near_flag(spark, small).where("near").select("partition", "offset")
    nearby = plans.fix_nearby(spark, small).select("partition", "offset")
    assert flagged.exceptAll(nearby).count() == 0 and nearby.exceptAll(flagged).count() == 0


def test_arrival_lag_against_exact_values(spark, small):
    import numpy as np

    records = plans.fix_records(spark, small)
    got = {r.vehicle: r for r in fx.arrival_lag(records).collect()}
    decoded = fx.decode_fixes(records.withColumnRenamed("timestamp", "broker_time"), keep=("broker_time",))
    rows = decoded.where("timestamp is not null").select(
        "vehicle", ((F.unix_micros("broker_time") - F.unix_micros("timestamp")) / 1e6).alias("lag")
    ).toPandas()
    assert set(got) == set(rows["vehicle"].where(rows["vehicle"].notna(), None).tolist())
    for vehicle, group in rows.groupby("vehicle", dropna=False):
        key = None if isinstance(vehicle, float) and np.isnan(vehicle) else vehicle
        r = got[key]
        lags = np.sort(group["lag"].to_numpy())
        assert r.fixes == len(lags)
        assert r.min_lag_s == pytest.approx(lags[0]) and r.max_lag_s == pytest.approx(lags[-1])
        assert r.beyond_delay == int((lags > 5.0).sum())
        # The sketch returns a listed value whose rank is within n/10000 of the target.
        low = int(np.searchsorted(lags, r.p50_lag_s, side="left"))
        high = int(np.searchsorted(lags, r.p50_lag_s, side="right"))
        tol = 1 + len(lags) / 10000
        assert low - tol <= 0.5 * len(lags) <= high + tol


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sorted_distance_matches_sql(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    con = duck(folder, ["fix_messages"])
    got = spark_rows(plans.vehicle_distance(spark, folder, strategy="sorted"))
    assert_same_rows(got, duck_rows(con, sql.VEHICLE_DISTANCE_SQL))


def test_sorted_distance_splits_one_vehicle_at_one_instant(spark):
    from cairn.operators import sorted_tracks, tracks

    # One vehicle, every fix at the same instant: only the record order
    # (partition, offset) separates them, so no time slice could split it.
    rows = [(0, i, "hot", dt.datetime(2026, 3, 2), 10.0 + (i % 7) * 1e-4, 20.0, None, None) for i in range(3000)]
    rows += [(1, i, "other", dt.datetime(2026, 3, 2, 0, 0, i), 0.0, i * 1e-5, None, None) for i in range(50)]
    df = spark.createDataFrame(
        rows,
        "partition int, offset long, vehicle string, timestamp timestamp, latitude double, longitude double, speed double, heading double",
    )
    sliced = {r.vehicle: (r.fixes, r.distance_m) for r in tracks.travelled_distance(df).collect()}
    for parts in (1, 7, 32):
        ranged = {r.vehicle: (r.fixes, r.distance_m) for r in sorted_tracks.travelled_distance_sorted(df, parts).collect()}
        assert ranged.keys() == sliced.keys()
        for k in sliced:
            assert ranged[k][0] == sliced[k][0]
            assert ranged[k][1] == pytest.approx(sliced[k][1], rel=1e-9)
    spread = df.where("vehicle = 'hot'").repartitionByRange(32, "vehicle", "timestamp", "partition", "offset")
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 8 and max(r["count"] for r in sizes) < 3000 / 4


def loop_visits(fix_rows, anchor_rows, radius=10.0):
    """Every run of a vehicle's consecutive fixes near one base point, by brute force."""
    import numpy as np

    series = {}
    for r in fix_rows:
        if None not in (r.vehicle, r.timestamp, r.latitude, r.longitude):
            series.setdefault(r.vehicle, []).append(r)
    a_id = np.array([a.anchor_id for a in anchor_rows])
    a_lat = np.radians(np.array([a.latitude for a in anchor_rows]))
    a_lon = np.array([a.longitude for a in anchor_rows])
    out = []
    for vehicle, rows in series.items():
        rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        lat = np.array([r.latitude for r in rows])[:, None]
        lon = np.array([r.longitude for r in rows])[:, None]
        h = np.sin((a_lat - np.radians(lat)) / 2) ** 2 + np.cos(np.radians(lat)) * np.cos(a_lat) * np.sin(
            np.radians(a_lon - lon) / 2
        ) ** 2
        near = 2 * 6371000.0 * np.arctan2(np.sqrt(h), np.sqrt(np.maximum(0.0, 1 - h))) <= radius
        for j in np.flatnonzero(near.any(axis=0)):
            col = near[:, j]
            i = 0
            while i < len(rows):
                if col[i]:
                    k = i
                    while k + 1 < len(rows) and col[k + 1]:
                        k += 1
                    out.append((vehicle, int(a_id[j]), rows[i].timestamp, rows[k].timestamp, k - i + 1))
                    i = k + 1
                else:
                    i += 1
    return sorted(out, key=str)


@pytest.mark.parametrize("sf, slice_seconds", [("sf0.01", 60), ("sf0.01", 5), ("odd", 60), ("odd", 86400)])
def test_visits_match_brute_force(spark, data_dir, sf, slice_seconds):
    folder = f"{data_dir}/{sf}"
    got = sorted(
        ((r.vehicle, r.anchor_id, r.start, r.end, r.fixes) for r in plans.fix_visits(spark, folder, slice_seconds=slice_seconds).collect()),
        key=str,
    )
    want = loop_visits(plans.fix_decode(spark, folder).collect(), plans.base_points(spark, folder).collect())
    assert len(got) == len(want)
    assert got == want


def test_visits_match_sql(spark, small):
    con = duck(small, ["fix_messages", "base_points"])
    assert_same_rows(spark_rows(plans.fix_visits(spark, small)), duck_rows(con, sql.FIX_VISITS_SQL))


def test_number_words_are_not_numbers(spark):
    # Payloads made up for the test.
    values = ['{"vehicle":"v","speed":"NaN"}', '{"vehicle":"v","speed":"Infinity"}', '{"vehicle":"v","speed":"-INF"}', '{"vehicle":"v","speed":7}']
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert [r.speed for r in fx.decode_fixes(df, fields=("vehicle", "speed")).orderBy("offset").collect()] == [None, None, None, 7.0]
