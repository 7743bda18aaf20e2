import datetime as dt
import glob
import json
import random

from cairn.operators.proximity import AnchorIndex
from cairn.plans import daily, fixes, landing
from cairn.plans import plain_sql as sql
from cairn.schemas import ANCHOR_SCHEMA, TOPIC_RECORD_SCHEMA
from tests.sql_check import assert_same_rows, duck, duck_rows, spark_rows

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def record(offset, vehicle, day, latitude, seconds=0):
    """A fix record made up for the test; ``day`` counts from the first one."""
    time = START + dt.timedelta(days=day, seconds=seconds)
    fix = {"vehicle": vehicle, "latitude": latitude, "longitude": 0.0, "speed": 1.0, "heading": 0.0, "timestamp": time.isoformat()}
    return (None, json.dumps(fix).encode(), "t", 0, offset, START, 0)


def files(out):
    return set(glob.glob(f"{out}/report/update=*/day=*/*.parquet"))


def days(paths):
    return sorted({p.split("day=")[1][:10] for p in paths})


def test_only_changed_days_are_written(spark, scratch):
    anchors = AnchorIndex(spark.createDataFrame([(1, 0.0, 0.0)], ANCHOR_SCHEMA))
    first = [record(0, "a", 0, 0.0), record(1, "a", 3, 1.0), record(2, "b", 1, 5.0), record(3, "b", 4, 5.0)]
    first.append((None, b"{}", "t", 0, 4, START, 0))

    def take(rows):
        before = files(scratch)
        daily.take_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), anchors, scratch)
        return days(files(scratch) - before)

    assert take(first) == ["2026-03-02", "2026-03-03", "2026-03-05", "2026-03-06"]
    assert take(first) == []
    # A late fix changes its own day and the step into the vehicle's next day.
    assert take([record(9, "a", 1, -1.0), record(10, "a", 0, 0.0)]) == ["2026-03-03", "2026-03-05"]
    report = {(r.vehicle, r.day.day): (r.fixes, r.near_fixes, round(r.distance_m / 111194.93, 3)) for r in daily.read_report(spark, scratch).collect()}
    assert report == {("a", 2): (1, 1, 0), ("a", 3): (1, 0, 1), ("a", 5): (1, 0, 2), ("b", 3): (1, 0, 0), ("b", 6): (1, 0, 0)}


def test_figures_are_computed_once_and_fixes_stored_once(spark, scratch, monkeypatch):
    plans, correct = [], daily.daily.corrected_report

    def corrected(report, figures, days):
        plans.append(figures._jdf.queryExecution().optimizedPlan().toString())
        return correct(report, figures, days)

    monkeypatch.setattr(daily.daily, "corrected_report", corrected)
    anchors = AnchorIndex(spark.createDataFrame([(1, 0.0, 0.0)], ANCHOR_SCHEMA))
    first, late = [record(0, "a", 0, 0.0), record(1, "a", 1, 1.0)], [record(2, "a", 0, 0.0), record(3, "a", 0, 2.0, seconds=5)]
    for rows in (first, late, late):
        daily.take_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), anchors, scratch)
    # The correction reads the figures twice, so it gets them from a table.
    assert len(plans) == 2 and not any("Window" in p or "Aggregate" in p for p in plans)
    stored = spark.read.schema(daily.daily.DAY_FIX_SCHEMA).parquet(f"{scratch}/fixes")
    assert sorted((r.offset, r.day.day, r.near) for r in stored.collect()) == [(0, 2, True), (1, 3, False), (3, 2, False)]
    assert sorted(glob.glob(f"{scratch}/*")) == [f"{scratch}/fixes", f"{scratch}/report"]


def test_no_records_give_an_empty_report(spark, scratch):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/fix_messages.parquet")
    spark.createDataFrame([], ANCHOR_SCHEMA).write.parquet(f"{scratch}/base_points.parquet")
    assert daily.vehicle_daily(spark, scratch).count() == 0
    assert fixes.fix_window_backfill(spark, scratch).count() == 0


def test_slices_do_not_change_the_figures(spark):
    from cairn.operators.daily import day_figures
    from cairn.sources.tables import utc_day

    pick = random.Random(5)
    rows = [(0, i, "v", pick.random(), pick.random(), 1.0, 1.0, START + dt.timedelta(seconds=pick.randrange(90000)), False) for i in range(300)]
    table = spark.createDataFrame(rows, "partition int, offset long, vehicle string, latitude double, longitude double, speed double, heading double, timestamp timestamp, near boolean")
    table = table.withColumn("day", utc_day("timestamp"))
    assert_same_rows(spark_rows(day_figures(table, 60)), spark_rows(day_figures(table, 86400 * 7)))


def test_jobs_match_sql(spark, small):
    con = duck(small, ["fix_messages", "base_points", "huts"])
    assert_same_rows(spark_rows(daily.vehicle_daily(spark, small)), duck_rows(con, sql.VEHICLE_DAILY_SQL))
    assert_same_rows(spark_rows(fixes.fix_window_backfill(spark, small)), duck_rows(con, sql.FIX_WINDOW_BACKFILL_SQL))
    assert_same_rows(spark_rows(landing.hut_land(spark, small)), duck_rows(con, sql.HUT_LAND_SQL))
