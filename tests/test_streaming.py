import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cairn.sources.topics import stream_topic_log
from cairn.streaming import monitor

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def write_topic_file(folder, name, fixes, index):
    """One topic-log file of made-up fix records, with a rising modification time."""
    values = []
    for vehicle, secs, speed in fixes:
        stamp = None if secs is None else (T0 + dt.timedelta(seconds=secs)).strftime("%Y-%m-%dT%H:%M:%S.000+00:00")
        values.append(json.dumps({"vehicle": vehicle, "speed": speed, "timestamp": stamp}).encode())
    n = len(values)
    table = pa.table(
        {
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array(values, pa.binary()),
            "topic": pa.array(["fixes"] * n, pa.string()),
            "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array([index * 100 + i for i in range(n)], pa.int64()),
            "timestamp": pa.array([T0] * n, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32()),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


# Micro-batches of (vehicle, seconds after the epoch start, speed).
SEQUENCE = [
    [("a", 0, 10.0), ("a", 5, 20.0), ("a", 29, 30.0), ("b", 30, 40.0), ("b", 31, None), ("c", None, 1.0)],
    [("a", 34, 50.0)],
    [("a", 10, 60.0), ("a", 35, 70.0)],
    [("a", 12, 80.0)],
    [("a", 13, 90.0)],
    [("a", 65, 100.0)],
]


def test_late_fixes_agree_with_the_stream(spark, scratch):
    from cairn.streaming.late import late_fixes

    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    for i, batch in enumerate(SEQUENCE):
        write_topic_file(topic, f"part-{i:03d}.parquet", batch, i)
    # One arrival hour for each file, as the stream takes one file at a time.
    number = F.regexp_extract(F.col("_metadata.file_path"), r"part-(\d+)", 1).cast("long")
    records = spark.read.parquet(topic).withColumn("timestamp", F.timestamp_seconds(number * 3600))
    expected = None
    for files in (1, 2, 8):
        rows = late_fixes(records.repartition(files)).collect()
        assert sorted(r.batch_id for r in rows) == list(range(len(SEQUENCE)))
        dropped = [(r.batch_id, r.vehicle, r.speed, r.late_watermark) for r in rows if r.dropped]
        assert dropped == [(4, "a", 90.0, dt.datetime(2024, 1, 1, 0, 0, 30))]
        expected = expected or sorted(map(str, rows))
        assert sorted(map(str, rows)) == expected


def test_monitor_failing_branch_stops_the_rest(spark, scratch):
    from cairn.operators import proximity as px
    from cairn.schemas import ANCHOR_SCHEMA

    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    write_topic_file(topic, "part-000.parquet", SEQUENCE[0], 0)
    out = os.path.join(scratch, "monitor")
    os.makedirs(out)
    with open(os.path.join(out, "nearbyEvents"), "w") as blocker:
        blocker.write("not a folder")
    anchors = px.AnchorIndex(spark.createDataFrame([(1, 0.0, 0.0)], ANCHOR_SCHEMA))
    with pytest.raises(Exception):
        run = monitor.start_monitor(stream_topic_log(spark, topic), anchors, out)
        run.wait(timeout_s=120)
    assert not [q for q in spark.streams.active if q.name in (monitor.RAW, monitor.NEARBY, monitor.WINDOWS)]
