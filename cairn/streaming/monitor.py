"""The fix monitor: one fix topic fanned out to three streaming queries.

* ``raw`` delivers every decoded fix, late or not;
* ``nearbyEvents`` delivers the fixes within the radius of a base point
  (a stream-static semi join against the base-point table);
* ``windowAgg`` counts fixes and averages speed per vehicle per tumbling
  event-time window, emitting each window once the watermark (greatest
  event time seen minus the delay) passes its end.

Each branch is its own query with its own checkpoint: branches read and
decode the topic independently, so one can fail, restart or lag without
touching the others, and a restart resumes each from its committed offsets.
"""

from __future__ import annotations

import json
import logging
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cairn.operators import fixes as fx
from cairn.operators import proximity as px
from cairn.sources.tables import path_exists
from cairn.streaming.sinks import await_all, start_stream, state_partitions

log = logging.getLogger(__name__)

RAW, NEARBY, WINDOWS = "raw", "nearbyEvents", "windowAgg"


def windowed_speed_stream(
    fixes: DataFrame, size: str = "30 seconds", delay: str = "5 seconds"
) -> DataFrame:
    """Finalised per-vehicle window statistics over a stream of decoded fixes.

    Every record first enters its window by its place in the topic.  A late one
    is dropped there, before fixes are merged into statistics, so Spark's count
    of dropped rows is one of fixes; and a record delivered twice counts once.
    The state holds the places of the records of open windows only.
    """
    timed = fixes.withWatermark("timestamp", delay).where(F.col("timestamp").isNotNull())
    entered = timed.withColumn("window", F.window("timestamp", size)).dropDuplicates(["window", *fx.RECORD_ID])
    return fx.speed_stats(entered, ["window", "vehicle"]).select("window", "vehicle", "count", "avg_speed")


LATE_ROWS_SCHEMA = "batch_id long, input_rows long, watermark string, dropped long"
# How long to wait for the report of a finished query's last micro-batch.
REPORT_TIMEOUT_S = 60


class LateRowLog(StreamingQueryListener):
    """Records what the window branch drops as late, one small file per micro-batch.

    Each file is written as soon as its batch is reported, so the record
    covers every batch of a run of any length and goes on after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.run_id: str | None = None
        self.complete = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == WINDOWS:
            self.run_id = str(event.runId)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if str(p.runId) != self.run_id:
            return
        dropped = sum(o.numRowsDroppedByWatermark or 0 for o in p.stateOperators)
        watermark = (p.eventTime or {}).get("watermark")
        if dropped:
            log.warning("batch %s dropped %s late rows (watermark %s)", p.batchId, dropped, watermark)
        path = f"{self.folder}/batch-{p.batchId:012d}.json"
        if not path_exists(self.spark, path):
            row = {"batch_id": p.batchId, "input_rows": p.numInputRows, "watermark": watermark, "dropped": dropped}
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            out = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(target)
            out.write(bytearray(json.dumps(row).encode()))
            out.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id:
            self.complete.set()


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late rows of a monitor run under ``folder``, one row per micro-batch.

    Holds ``batch_id``, ``input_rows``, the ``watermark`` in force and the number
    of fixes ``dropped`` as late.
    """
    return spark.read.schema(LATE_ROWS_SCHEMA).json(f"{folder}/late_rows")


@dataclass
class MonitorRun:
    """The three started queries, where each writes, and the record of late rows."""

    queries: dict[str, StreamingQuery]
    late_log: LateRowLog
    outputs: dict[str, str] = field(default_factory=dict)

    def wait(self, timeout_s: float | None = None) -> None:
        """Wait until all branches stop and their last micro-batch is on record."""
        try:
            await_all(list(self.queries.values()), timeout_s)
            if not self.late_log.complete.wait(REPORT_TIMEOUT_S):
                raise TimeoutError("the last micro-batch was not reported")
        finally:
            self.late_log.spark.streams.removeListener(self.late_log)


def start_monitor(
    records: DataFrame,
    anchors: px.AnchorIndex,
    folder: str,
    sink: str = "parquet",
    size: str = "30 seconds",
    delay: str = "5 seconds",
    trigger: dict | None = None,
    partitions: int | None = None,
    state_store: str | None = None,
) -> MonitorRun:
    """Start the three branches over a stream of fix topic records.

    Outputs and checkpoints live under ``folder`` (``<folder>/<branch>`` and
    ``<folder>/checkpoints/<branch>``), late-row counts in ``<folder>/late_rows``; starting again with the same folder
    resumes every branch where it stopped.  ``partitions`` sets the window
    branch's state partitions on its first start (default: total cores) and
    ``state_store`` its state store provider (see ``sinks.ROCKSDB_STATE_STORE``).
    """
    decoded = fx.decode_fixes(records)
    branches = {
        RAW: decoded,
        NEARBY: px.near_any(decoded, anchors),
        WINDOWS: windowed_speed_stream(fx.decode_fixes(records, fields=("vehicle", "speed", "timestamp")), size, delay),
    }
    spark = records.sparkSession
    run = MonitorRun(queries={}, late_log=LateRowLog(spark, f"{folder}/late_rows"))
    spark.streams.addListener(run.late_log)
    try:
        with state_partitions(spark, partitions, state_store):
            for name, df in branches.items():
                out = f"{folder}/{name}"
                run.outputs[name] = out
                run.queries[name] = start_stream(
                    df, name, f"{folder}/checkpoints/{name}", sink=sink, path=out, trigger=trigger
                )
    except Exception:
        for q in run.queries.values():
            q.stop()
        spark.streams.removeListener(run.late_log)
        raise
    return run
