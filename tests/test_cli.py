import inspect

from cairn import cli
from cairn.plans import daily, fixes

# Readers of single tables that jobs share.
HELPERS = {"huts_table", "readings_table", "fix_records", "base_points", "anchor_index", "read_exports"}


def test_cli_writes_a_job_result(spark, small, scratch):
    args = cli.parse_args(["hut_report_table", small, "--output", f"{scratch}/report"])
    cli.run(spark, args)
    rows = spark.read.parquet(f"{scratch}/report").orderBy("position").collect()
    assert [r.metric for r in rows][:2] == ["total", "enabled"] and len(rows) == 9
