import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from cairn.operators import landing
from cairn.operators.proximity import nearest_anchors
from cairn.plans import fixes
from cairn.plans import landing as plans
from cairn.schemas import HUT_SCHEMA, TOPIC_RECORD_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def records(spark, values):
    """Records made up for the test, one second apart at the broker."""
    rows = [(None, None if v is None else v.encode(), "t", 0, i, START + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_fixes_land_once_and_the_rest_is_set_aside(spark, small, scratch):
    landed = plans.fix_land(spark, small, f"{scratch}/out")
    aside = spark.read.parquet(f"{scratch}/out/quarantine")
    decoded = fixes.fix_decode(spark, small)
    usable = decoded.dropna()
    assert landed.agg(F.sum("copies")).first()[0] == usable.count()
    assert usable.count() + aside.count() == decoded.count()
    assert landed.count() == usable.drop("partition", "offset").distinct().count()
    assert aside.where("reason is null").isEmpty()


def test_first_copy_names_the_fix(spark):
    fix = '{"vehicle":"a","latitude":1,"longitude":2,"speed":3,"heading":4,"timestamp":"2026-03-02T00:00:01%s"}'
    judged = landing.judged_fixes(records(spark, [None, "", "[1]", fix % "Z", fix % ".000+00:00", '{"vehicle":"a"}']))
    reasons = [r.reason for r in judged.orderBy("offset").collect()]
    assert reasons[:2] == ["empty payload"] * 2 and reasons[3:5] == [None, None]
    assert reasons[5] == "no readable latitude, longitude, speed, heading, timestamp"
    (row,) = landing.merge_copies(judged.where("reason is null")).collect()
    assert (row.offset, row.copies) == (3, 2)


def test_latest_record_gives_the_status(spark):
    values = ["T|s|a|b|Utah", "null|s|a|b|Utah", "T|null|n|null", "T|null|n|null", "T||| ", "a|b|c", "", None]
    judged = landing.judged_huts(records(spark, values))
    assert [r.reason for r in judged.orderBy("offset").collect()][5:] == ["too few fields", "empty payload", "empty payload"]
    huts = landing.latest_huts(judged.where("reason is null")).collect()
    got = {(r.system, r.name, r.state): (r.status, r.messages) for r in huts}
    assert got == {("s", "a|b", "Utah"): (None, 2), (None, "n", None): ("T", 2), ("", "", " "): ("T", 1)}


def test_every_hut_message_is_counted_or_set_aside(spark, small, scratch):
    huts = plans.hut_topic_catalogue(spark, small, f"{scratch}/out")
    aside = spark.read.parquet(f"{scratch}/out/quarantine").count()
    assert huts.agg(F.sum("messages")).first()[0] + aside == spark.read.parquet(f"{small}/hut_messages.parquet").count()


def metres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371000 * math.atan2(math.sqrt(h), math.sqrt(max(0, 1 - h)))


def test_nearest_anchor_at_any_distance(spark):
    pick = random.Random(1)
    anchors = [(i, 40 + pick.random() / 100, -105 + pick.random() / 100) for i in range(30)]
    anchors.append((99, *anchors[3][1:]))
    points = [(i, 40 + pick.gauss(0, 10.0**-e), -105 + pick.gauss(0, 10.0**-e)) for i, e in enumerate([-1, 0, 1, 2, 3, 4] * 5)]
    points += [(100, *anchors[3][1:]), (101, -40.0, 75.0), (102, None, 1.0)]
    there = spark.createDataFrame(anchors, "anchor_id long, latitude double, longitude double")
    found = nearest_anchors(spark.createDataFrame(points, "id long, latitude double, longitude double"), there, "id").collect()
    assert len(found) == len(points) - 1
    for row in found:
        best = min(metres((row.latitude, row.longitude), a[1:]) for a in anchors)
        # Near the antipode the formula itself rounds to about 1e-5 m.
        assert abs(row.distance_m - best) < (1e-6 if best < 2e7 else 1e-4)
    assert next(r.anchor_id for r in found if r.id == 100) == 3


def test_last_seen_names_each_located_vehicle_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    seen = plans.vehicle_last_seen(spark, folder)
    located = fixes.fix_decode(spark, folder).dropna(subset=["vehicle", "timestamp", "latitude", "longitude"])
    latest = {r.vehicle: r.t for r in located.groupBy("vehicle").agg(F.max("timestamp").alias("t")).collect()}
    assert sorted((r.vehicle, r.timestamp) for r in seen.collect()) == sorted(latest.items())


def huts_of(rows):
    """Catalogue rows made up for the test, from status, system, name and state."""
    return [(*row, *[None] * 13) for row in rows]


def test_catalogue_lands_in_one_spelling(spark, scratch):
    states = ["Utah", "ut", "\u00a0UTAH\t", "U\u0301tah", "Utahh", None, "new\u2003 mexico"]
    rows = huts_of([("T", "s", "n", state) for state in states] + [("F", "s", "\u3000", "Utah"), (" t", "s", "n", "Utah"), (None, "", "n", "Utah")])
    spark.createDataFrame(rows, HUT_SCHEMA).write.parquet(f"{scratch}/huts.parquet")
    landed = plans.hut_land(spark, scratch, f"{scratch}/out")
    assert {(r.status, r.state, r.copies) for r in landed.collect()} == {("T", "Utah", 4), ("T", "New Mexico", 1), (" t", "Utah", 1)}
    aside = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(r.reason for r in aside.collect()) == ["no name", "no state", "no status, system", "unknown state"]
    landed.drop("copies").write.parquet(f"{scratch}/again/huts.parquet")
    assert plans.hut_land(spark, f"{scratch}/again").drop("copies").exceptAll(landed.drop("copies")).isEmpty()


def test_only_changed_huts_are_published(spark, scratch):
    rows = [("T", "s", "new"), ("T", "s", "new"), ("F", "s", "changed"), ("T", "s", "same"), ("T", "s", "both"), (None, "s", "both"), ("T", None, "a|b")]
    spark.createDataFrame(huts_of([(*r, "Utah") for r in rows] + [("T", "s", "other", "Ohio")]), HUT_SCHEMA).write.parquet(f"{scratch}/huts.parquet")
    old = ["F|s|same|Utah", "T|s|same|Utah", "T|s|changed|Utah", "null|null|a|b|Utah", "T|s|new|Ohio", "T|s|gone|Utah", ""]
    records(spark, old).write.parquet(f"{scratch}/broker/huts")
    settings = {"state": "Utah", "topic": "huts", "broker": f"{scratch}/broker"}
    sent = plans.hut_publish_changes(spark, scratch, folder_out=f"{scratch}/out", **settings)
    assert {(r.key, r.value, r.change) for r in sent.collect()} == {
        (None, "T|s|new|Utah", "new"), (None, "F|s|changed|Utah", "status"), (None, "T|null|a|b|Utah", "status")
    }
    ambiguous = spark.read.parquet(f"{scratch}/out/ambiguous").collect()
    assert {(r.name, r.status) for r in ambiguous} == {("both", "T"), ("both", None)}
    assert plans.hut_publish_changes(spark, scratch, **settings).isEmpty()
    # A topic that does not exist yet lacks every hut.
    assert plans.hut_publish_changes(spark, scratch, **{**settings, "topic": "fresh"}).count() == 4
