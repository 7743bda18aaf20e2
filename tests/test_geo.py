import math
import random

import pytest
from pyspark.sql import functions as F

from cairn.functions.geo import EARTH_RADIUS_M, haversine_m
from cairn.operators import proximity as px
from cairn.schemas import ANCHOR_SCHEMA


def py_haversine(lat1, lon1, lat2, lon2):
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)
    ) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


@pytest.mark.parametrize(
    "a, b, metres",
    [
        ((10, 20), (10, 20), 0.0),
        ((0, 0), (0.0000899, 0), 9.996424),
        ((0, 0), (0.00009, 0), 10.007543),
        ((0, 179.99995), (0, -179.99995), 11.119493),
        ((0, 0), (0, 1), 111194.926645),
        ((0, 0), (0, 180), 20015086.796021),
    ],
)
def test_haversine_values(spark, a, b, metres):
    got = spark.range(1).select(haversine_m(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1]))).first()[0]
    assert got == pytest.approx(metres, abs=1e-6)


def test_haversine_null_and_symmetry(spark):
    rows = [(random.uniform(-90, 90), random.uniform(-180, 180), random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(200)]
    df = spark.createDataFrame(rows + [(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    out = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    assert out[-1].x is None
    assert all(r.x == pytest.approx(r.y, abs=1e-6) for r in out[:-1])


def scatter(rng, centre, spread_deg, n):
    lat0, lon0 = centre
    pts = []
    for _ in range(n):
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-spread_deg, spread_deg)))
        lon = lon0 + rng.uniform(-spread_deg, spread_deg)
        lon = (lon + 180.0) % 360.0 - 180.0
        pts.append((round(lat, 6), round(lon, 6)))
    return pts


CASES = [
    ("mid-latitude", (37.7749, -122.4194), 0.0004, 10.0),
    ("antimeridian", (0.0, 179.99999), 0.0003, 10.0),
    ("north pole", (89.99995, 0.0), 0.0002, 10.0),
    ("wide radius", (-14.49, -75.95), 0.05, 1000.0),
    ("zero radius", (1.0, 1.0), 0.00001, 0.0),
]


@pytest.mark.parametrize("label, centre, spread, radius", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("broadcast_rows, salt", [(px.BROADCAST_CELL_ROWS, 1), (0, 4)], ids=["broadcast", "salted"])
def test_cell_join_equals_all_pairs(spark, label, centre, spread, radius, broadcast_rows, salt):
    rng = random.Random(hash(label) & 0xFFFF)
    anchors = scatter(rng, centre, spread, 25)
    fixes = scatter(rng, centre, spread, 400)
    if radius == 0.0:
        fixes += anchors[:5]
    fixes += [(None, centre[1]), (centre[0], None)]
    fix_df = spark.createDataFrame(
        [(0, i, "v", lat, lon) for i, (lat, lon) in enumerate(fixes)],
        "partition int, offset long, vehicle string, latitude double, longitude double",
    )
    anchor_rows = [(i, lat, lon) for i, (lat, lon) in enumerate(anchors)] + [(99, anchors[0][0], anchors[0][1])]
    anchor_df = spark.createDataFrame(anchor_rows, ANCHOR_SCHEMA)
    index = px.AnchorIndex(anchor_df, radius, broadcast_rows=broadcast_rows, salt=salt)
    assert index.broadcast == (broadcast_rows > 0)

    want_pairs = {
        (i, a)
        for i, (lat, lon) in enumerate(fixes)
        if lat is not None and lon is not None
        for a, alat, alon in anchor_rows
        if py_haversine(lat, lon, alat, alon) <= radius
    }
    got_pairs = {(r.offset, r.anchor_id) for r in px.anchor_pairs(fix_df, index).collect()}
    assert got_pairs == want_pairs
    near = {i for i, _ in want_pairs}
    assert {r.offset for r in px.near_any(fix_df, index).collect()} == near
    flags = {r.offset: r.near for r in px.flag_near(fix_df, index).collect()}
    assert flags == {i: i in near for i in range(len(fixes))}
    assert px.near_any(fix_df, index).count() == len(near)


def test_anchor_counts_keep_unvisited_points(spark):
    anchors = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 50.0, 50.0)], ANCHOR_SCHEMA)
    fixes = spark.createDataFrame(
        [(0, 1, "a", 0.0, 0.00001), (0, 2, "a", 0.0, 0.0), (0, 3, "A", 0.0, 0.0), (0, 4, None, 0.0, 0.0)],
        "partition int, offset long, vehicle string, latitude double, longitude double",
    )
    index = px.AnchorIndex(anchors, 10.0)
    counts = {r.anchor_id: (r.fixes, r.vehicles) for r in px.anchor_counts(px.anchor_pairs(fixes, index), anchors).collect()}
    assert counts == {1: (4, 2), 2: (4, 2), 3: (0, 0)}


def test_fixed_point_list_agrees_with_cell_join(spark):
    from cairn.functions.geo import near_any_of

    rng = random.Random(7)
    anchors = scatter(rng, (37.7749, -122.4194), 0.0004, 20)
    fixes = scatter(rng, (37.7749, -122.4194), 0.0004, 300) + [(None, 1.0)]
    fix_df = spark.createDataFrame(
        [(0, i, "v", lat, lon) for i, (lat, lon) in enumerate(fixes)],
        "partition int, offset long, vehicle string, latitude double, longitude double",
    )
    anchor_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(anchors)], ANCHOR_SCHEMA)
    by_list = {r.offset: r.near for r in fix_df.select("offset", near_any_of("latitude", "longitude", anchors).alias("near")).collect()}
    by_join = {r.offset: r.near for r in px.flag_near(fix_df, px.AnchorIndex(anchor_df)).collect()}
    assert by_list == by_join
    assert any(by_list.values()) and not all(by_list.values())


def test_bind_schema_selects_casts_and_requires(spark):
    from pyspark.errors import AnalysisException

    from cairn.schemas import bind_schema

    df = spark.createDataFrame([("1", "2.5", "x")], "anchor_id string, latitude string, extra string")
    with pytest.raises(AnalysisException):
        bind_schema(df, ANCHOR_SCHEMA).collect()
    bound = bind_schema(df.withColumn("longitude", F.lit(3)), ANCHOR_SCHEMA)
    assert [(f.name, f.dataType) for f in bound.schema] == [(f.name, f.dataType) for f in ANCHOR_SCHEMA]
    assert bound.first() == (1, 2.5, 3.0)
