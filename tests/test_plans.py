import contextlib
import io

import pytest

from cairn.plans import catalogue, fixes, readings


def physical(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_report_is_one_scan_of_two_columns(spark, small):
    plan = physical(catalogue.hut_report_table(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<status:string,state:string>" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [fixes.fix_nearby, fixes.fix_near_flag, fixes.fix_anchor_pairs, fixes.anchor_fix_counts, fixes.nearby_window_stats],
)
def test_proximity_is_a_hash_join_on_cells(spark, small, job):
    plan = physical(job(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        fixes.fix_decode, fixes.fix_vehicle_speed, fixes.fix_window_stats, fixes.fix_nearby,
        fixes.vehicle_distance, readings.reading_track, readings.reading_project,
    ],
)
def test_no_python_in_the_plan(spark, small, job):
    plan = physical(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_decode_reads_only_needed_columns(spark, small):
    plan = physical(fixes.fix_vehicle_speed(spark, small))
    assert "ReadSchema: struct<value:binary>" in plan


def test_ordered_jobs_partition_by_vehicle_and_slice(spark, small):
    for job in (fixes.vehicle_distance, readings.reading_track):
        plan = physical(job(spark, small))
        assert "hashpartitioning(vehicle" in plan and "_slice" in plan


def test_track_shuffles_readings_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(readings.reading_track(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_filters_do_not_parse_payloads_twice(spark, small):
    for job in (fixes.fix_window_stats, fixes.vehicle_distance, fixes.fix_nearby):
        assert physical(job(spark, small)).count("from_json(") == 1


def test_visits_never_window_a_whole_vehicle(spark, small):
    plan = physical(fixes.fix_visits(spark, small))
    assert "EvalPython" not in plan and "NestedLoopJoin" not in plan
    assert "hashpartitioning(vehicle" in plan and "_slice" in plan


def test_visits_parse_payloads_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(fixes.fix_visits(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("from_json(") == 1 and "ReusedExchange" in plan


def test_spread_only_touches_under_split_inputs(spark):
    from cairn.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=cores)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(narrow).count() == 1000
    assert spread(wide) is wide
