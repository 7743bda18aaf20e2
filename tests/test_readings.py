import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cairn.functions.codecs import decode_fix_json
from cairn.operators import readings as rd
from cairn.operators import sorted_tracks, tracks
from cairn.plans import readings as plans
from cairn.plans import plain_sql as sql
from cairn.schemas import READING_SCHEMA
from cairn.sources.topics import Broker, key_value_text, read_topic
from tests.sql_check import assert_same_rows, duck, duck_rows, normalized, spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def loop_track(rows):
    """Row-by-row dead reckoning, the definition the job must equal."""
    by_vehicle = {}
    for r in rows:
        if r["timestamp"] is not None:
            by_vehicle.setdefault(r["vehicle"], []).append(r)
    out = {}
    for series in by_vehicle.values():
        series.sort(key=lambda r: (r["timestamp"], r["reading_id"]))
        lat, lon = series[0]["latitude"], series[0]["longitude"]
        out[series[0]["reading_id"]] = (lat, lon)
        for prev, cur in zip(series, series[1:]):
            if prev["speed"] is not None and prev["heading"] is not None:
                secs = (cur["timestamp"] - prev["timestamp"]).total_seconds()
                km = prev["speed"] * secs / 3600.0
                h = math.radians(prev["heading"])
                new_lat = lat + km * math.cos(h) / 111.0
                lon = lon + km * math.sin(h) / (111.0 * math.cos(math.radians(lat)))
                lat = new_lat
            out[cur["reading_id"]] = (lat, lon)
    return out


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


# Readings made up for the test, with equal times, null motion, a missing time,
# unwrapped headings and a vehicle id that differs only by a space.
ODD_READINGS = [
    (1, "v", 10.0, 20.0, 50.0, 90.0, T0),
    (2, "v", 99.0, 99.0, 40.0, -30.0, T0 + dt.timedelta(seconds=5)),
    (3, "v", 99.0, 99.0, None, 10.0, T0 + dt.timedelta(seconds=5)),  # equal time: ordered by id
    (4, "v", 99.0, 99.0, 30.0, 400.0, T0 + dt.timedelta(seconds=9)),
    (5, "v", 99.0, 99.0, -0.01, 180.0, T0 + dt.timedelta(seconds=70)),
    (6, "v", 99.0, 99.0, 10.0, 0.0, None),  # no time: not on the track
    (7, "w", -30.0, 170.0, 60.0, 45.0, T0 + dt.timedelta(hours=3)),
    (8, "w", 0.0, 0.0, 60.0, 45.0, T0 + dt.timedelta(hours=3, seconds=1)),
    (9, " v", 1.0, 1.0, 60.0, 45.0, T0),
]


@pytest.mark.parametrize("slice_seconds", [1, 7, 60, 86400])
def test_track_matches_loop_on_odd_rows(spark, slice_seconds):
    df = readings(spark, ODD_READINGS)
    got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in tracks.rebuild_tracks(df, slice_seconds).collect()}
    want = loop_track([r.asDict() for r in df.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


@pytest.mark.parametrize("slice_seconds", [5, 60])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_track_matches_loop_on_table(spark, data_dir, sf, slice_seconds):
    df = plans.readings_table(spark, f"{data_dir}/{sf}")
    got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in tracks.rebuild_tracks(df, slice_seconds).collect()}
    want = loop_track([r.asDict() for r in df.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_project_matches_sql(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_dir}/{sf}"
        con = duck(folder, ["readings"])
        assert_same_rows(spark_rows(plans.reading_project(spark, folder)), duck_rows(con, sql.READING_PROJECT_SQL))


def test_project_null_motion_gives_null(spark):
    out = rd.project_positions(readings(spark, ODD_READINGS)).where("reading_id = 3").first()
    assert out.next_latitude is None and out.next_longitude is None


def test_publishable_rules(spark):
    rows = [
        (1, "v", 1.0000005, -0.0000005, 1.005, 359.996, None),
        (2, "v", 2.0, 3.0, -0.125, -400.0, T0),
        (3, "v", 2.0, 3.0, None, None, T0),
    ]
    now = F.lit(dt.datetime(2026, 3, 9, 12, 0, 0, 123000, tzinfo=UTC)).cast("timestamp")
    msgs = rd.fix_messages(rd.publishable(readings(spark, rows), now)).collect()
    values = [json.loads(m.value) for m in msgs]
    assert all(m.key is None for m in msgs)
    assert [list(v) for v in values] == [["vehicle", "latitude", "longitude", "speed", "heading", "timestamp"]] * 3
    assert values[0] == {
        "vehicle": "v", "latitude": 1.000001, "longitude": -0.000001, "speed": 1.01, "heading": 360.0,
        "timestamp": "2026-03-09T12:00:00.123+00:00",
    }
    assert values[1]["speed"] == -0.13 and values[1]["heading"] == 320.0
    assert values[1]["timestamp"] == "2026-03-02T00:00:00.000+00:00"
    assert values[2]["speed"] is None and values[2]["heading"] is None


def test_published_fixes_decode_back(spark, small, scratch):
    broker = Broker.parse(scratch)
    now = dt.datetime(2026, 3, 9, tzinfo=UTC)
    written = plans.fix_publish(spark, small, now=now, broker=broker)
    on_topic = key_value_text(read_topic(spark, broker, "gps-fixes"))
    assert on_topic.count() == written.count() == plans.readings_table(spark, small).count()
    decoded = on_topic.select(decode_fix_json("value").alias("f")).select("f.*")
    expected = rd.publishable(plans.readings_table(spark, small), F.lit(now).cast("timestamp"))
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_publish_track_places_readings_on_track(spark, small, scratch):
    now = dt.datetime(2026, 3, 9, tzinfo=UTC)
    msgs = plans.fix_publish_track(spark, small, now=now, broker=Broker.parse(scratch))
    got = msgs.select(decode_fix_json("value").alias("f")).select("f.*").collect()
    raw = [r.asDict() for r in plans.readings_table(spark, small).collect()]
    for r in raw:
        if r["timestamp"] is None:
            r["timestamp"] = now.replace(tzinfo=None)
    want = loop_track(raw)
    assert len(got) == len(raw)
    placed = sorted((round(lat, 6), round(lon, 6)) for lat, lon in want.values())
    published = sorted((r.latitude, r.longitude) for r in got)
    flat = [x for pair in published for x in pair]
    assert flat == pytest.approx([x for pair in placed for x in pair], abs=1.1e-6)


def test_publish_track_with_many_unstamped_readings(spark, scratch):
    # Readings made up for the test: thousands without a time, before and after timed ones.
    now = dt.datetime(2026, 3, 2, 0, 0, 30, tzinfo=UTC)
    rows = [(i, "v", 1.0 + i, 2.0, 30.0 + i % 7, float(i % 360), None) for i in range(3000)]
    rows += [(4000 + i, "v", 5.0, 6.0, 40.0, 45.0, T0 + dt.timedelta(seconds=10 * i)) for i in range(8)]
    rows += [(5000 + i, "w", 7.0 + i, 8.0, 20.0, 10.0, None) for i in range(5)]
    df = readings(spark, rows)
    df.write.parquet(f"{scratch}/readings.parquet")
    messages = plans.fix_publish_track(spark, scratch, now=now, broker=f"{scratch}/topics")
    got = sorted((r.f.latitude, r.f.longitude) for r in messages.select(decode_fix_json("value").alias("f")).collect())
    raw = [r.asDict() for r in df.collect()]
    for r in raw:
        r["timestamp"] = r["timestamp"] or now.replace(tzinfo=None)
    want = sorted((round(lat, 6), round(lon, 6)) for lat, lon in loop_track(raw).values())
    assert len(got) == len(rows)
    assert [x for p in got for x in p] == pytest.approx([x for p in want for x in p], abs=1.1e-6)


def test_track_matches_recursive_sql(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_dir}/{sf}"
        con = duck(folder, ["readings"])
        assert_same_rows(spark_rows(plans.reading_track(spark, folder)), duck_rows(con, sql.READING_TRACK_SQL))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_sorted_track_matches_loop_on_odd_rows(spark, partitions):
    df = readings(spark, ODD_READINGS)
    got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in sorted_tracks.rebuild_tracks_sorted(df, partitions=partitions).collect()}
    want = loop_track([r.asDict() for r in df.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sorted_track_matches_loop_on_table(spark, data_dir, sf):
    df = plans.readings_table(spark, f"{data_dir}/{sf}")
    got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in plans.reading_track(spark, f"{data_dir}/{sf}", strategy="sorted").collect()}
    want = loop_track([r.asDict() for r in df.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_sorted_track_spreads_one_vehicle_at_one_instant(spark):
    # Readings made up for the test: one id reporting 2,000 readings at the
    # same instant (ordered only by reading_id), then moving on.
    rows = [(i, "hot", 10.0, 20.0, 36.0 + (i % 5), float(i % 360), T0) for i in range(2000)]
    rows += [(5000 + i, "hot", 0.0, 0.0, 50.0, 90.0, T0 + dt.timedelta(seconds=1 + i)) for i in range(20)]
    df = readings(spark, rows)
    want = loop_track([r.asDict() for r in df.collect()])
    got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in sorted_tracks.rebuild_tracks_sorted(df, partitions=16).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_sorted_walks_carry_state_across_arrow_batches(spark, small):
    from cairn.operators.sorted_tracks import travelled_distance_sorted
    from cairn.operators.tracks import travelled_distance
    from cairn.plans.fixes import fix_decode

    df = plans.readings_table(spark, small)
    fixes = fix_decode(spark, small)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.reading_id: (r.track_latitude, r.track_longitude) for r in sorted_tracks.rebuild_tracks_sorted(df, partitions=5).collect()}
        ranged = {r.vehicle: (r.fixes, r.distance_m) for r in travelled_distance_sorted(fixes, 5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = loop_track([r.asDict() for r in df.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    sliced = {r.vehicle: (r.fixes, r.distance_m) for r in travelled_distance(fixes).collect()}
    assert ranged.keys() == sliced.keys()
    for k in sliced:
        assert ranged[k][0] == sliced[k][0] and ranged[k][1] == pytest.approx(sliced[k][1], rel=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_values_match_sql(spark, data_dir, sf, scratch):
    folder = f"{data_dir}/{sf}"
    now = dt.datetime(2026, 3, 9, 12, 0, 0, 250000, tzinfo=UTC)
    messages = plans.fix_publish(spark, folder, now=now, broker=Broker.parse(scratch))
    got = []
    for m in messages.collect():
        v = json.loads(m.value)
        assert list(v) == ["vehicle", "latitude", "longitude", "speed", "heading", "timestamp"]
        got.append(tuple(v.values()))
    con = duck(folder, ["readings"])
    want = con.execute(sql.PUBLISHED_FIX_FIELDS_SQL.format(now="2026-03-09 12:00:00.250")).fetchall()
    assert_same_rows(normalized(got), normalized(want))
