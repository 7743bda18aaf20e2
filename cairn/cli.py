"""Run a job from the command line.

    spark-submit --py-files cairn.zip cairn/cli.py JOB FOLDER [--output PATH] [--show N]

``FOLDER`` holds the job's input tables (for the ``exports_*`` jobs, the
catalogue CSV exports).  With ``--output`` the result is
written there as Parquet; otherwise ``--show`` rows are printed.  The
streaming monitor runs continuously with ``--follow`` (default: drain what
is available and stop).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairn.plans import catalogue, daily, exports, fixes, landing, readings, streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    "hut_report_table": catalogue.hut_report_table,
    "enabled_by_state": catalogue.enabled_by_state,
    "hut_enabled": catalogue.hut_enabled,
    "enabled_profile": catalogue.enabled_profile,
    "hut_state_variants": catalogue.hut_state_variants,
    "hut_publish_table": catalogue.hut_publish_table,
    "exports_report": exports.exports_report,
    "exports_publish": exports.exports_publish,
    "fix_decode": fixes.fix_decode,
    "fix_decode_by_example": fixes.fix_decode_by_example,
    "fix_vehicle_speed": fixes.fix_vehicle_speed,
    "fix_arrival_lag": fixes.fix_arrival_lag,
    "fix_window_stats": fixes.fix_window_stats,
    "fix_nearby": fixes.fix_nearby,
    "fix_near_flag": fixes.fix_near_flag,
    "fix_anchor_pairs": fixes.fix_anchor_pairs,
    "anchor_fix_counts": fixes.anchor_fix_counts,
    "nearby_window_stats": fixes.nearby_window_stats,
    "vehicle_distance": fixes.vehicle_distance,
    "fix_visits": fixes.fix_visits,
    "fix_late_drops": fixes.fix_late_drops,
    "reading_project": readings.reading_project,
    "reading_track": readings.reading_track,
    "fix_publish": readings.fix_publish,
    "fix_publish_track": readings.fix_publish_track,
    "fix_raw_stream": streams.fix_raw_stream,
    "fix_nearby_stream": streams.fix_nearby_stream,
    "fix_monitor": streams.fix_monitor,
    "hut_topic_tail": streams.hut_topic_tail,
    "fix_publish_stream": streams.fix_publish_stream,
    "fix_monitor_restart": streams.fix_monitor_restart,
    "reading_monitor": streams.reading_monitor,
    "hut_relay": streams.hut_relay,
    "exports_load": exports.exports_load,
    "fix_land": landing.fix_land,
    "hut_topic_catalogue": landing.hut_topic_catalogue,
    "vehicle_last_seen": landing.vehicle_last_seen,
    "hut_land": landing.hut_land,
    "hut_publish_changes": landing.hut_publish_changes,
    "fix_window_backfill": fixes.fix_window_backfill,
    "vehicle_daily": daily.vehicle_daily,
}

# Jobs that can follow a live topic.
SUBSCRIBERS = {"fix_raw_stream", "fix_nearby_stream", "fix_monitor", "hut_topic_tail"}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cairn", description="Run a cairn job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the job's Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--follow", action="store_true", help="keep the fix monitor running")
    parser.add_argument("--topic", help="stream from this topic of the broker instead of the captured table")
    parser.add_argument("--broker", help="broker address (default: the session's cairn.broker)")
    parser.add_argument("--starting", default="earliest", help="where a stream first starts: earliest, latest or Kafka offsets")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    settings = {}
    if args.job in SUBSCRIBERS:
        settings["source"] = streams.Subscription(args.topic, args.broker, args.starting)
    if args.job == "fix_monitor" and args.follow:
        streams.fix_monitor(spark, args.folder, folder_out=args.output, trigger=None, **settings)
        return None
    result = JOBS[args.job](spark, args.folder, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"cairn-{args.job}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
