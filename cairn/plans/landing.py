"""Jobs that land a captured topic or table as a clean table beside a quarantine.

Both tables are written under ``folder_out`` (by default a new folder of this
run): the clean one as ``table``, the records set aside, payload unchanged and
with the reason, as ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import landing
from cairn.operators.catalogue import state_messages
from cairn.operators.fixes import decode_fixes
from cairn.operators.proximity import nearest_anchors
from cairn.plans.catalogue import HUT_TOPIC, huts_table
from cairn.plans.fixes import FIX_TABLE, base_points, fix_records
from cairn.plans.streams import HUT_TABLE
from cairn.session import run_folder
from cairn.sources.tables import held, table_path
from cairn.sources.topics import Broker, publish, read_topic, read_topic_log, resolve_broker


def _land(clean: DataFrame, aside: DataFrame, out: str) -> DataFrame:
    aside.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/table")
    return clean.sparkSession.read.schema(clean.schema).parquet(f"{out}/table")


def fix_land(spark: SparkSession, folder: str, folder_out: str | None = None) -> DataFrame:
    """Each complete fix of the topic once, with the number of its copies."""
    # Written before it is split, so that payloads are parsed once for both tables.
    with held(landing.judged_fixes(fix_records(spark, folder)), "judged-fixes") as judged:
        aside = judged.where(F.col("reason").isNotNull()).select("partition", "offset", "broker_time", "value", "reason")
        clean = landing.merge_copies(judged.where(F.col("reason").isNull()))
        return _land(clean, aside, folder_out or run_folder(spark, FIX_TABLE))


def hut_land(spark: SparkSession, folder: str, folder_out: str | None = None) -> DataFrame:
    """Each complete catalogue record once, states spelt in full, with the number of its copies."""
    judged = landing.judged_catalogue(huts_table(spark, folder))
    aside = judged.where(F.col("reason").isNotNull()).drop("likely_state")
    return _land(landing.distinct_huts(judged), aside, folder_out or run_folder(spark, "huts"))


def hut_topic_catalogue(spark: SparkSession, folder: str, folder_out: str | None = None) -> DataFrame:
    """Every hut published to the hut topic once, with its latest status."""
    records = read_topic_log(spark, table_path(folder, HUT_TABLE))
    judged = landing.judged_huts(records)
    aside = judged.where(F.col("reason").isNotNull()).select(*records.columns, "reason")
    clean = landing.latest_huts(judged.where(F.col("reason").isNull()))
    return _land(clean, aside, folder_out or run_folder(spark, HUT_TABLE))


def hut_publish_changes(
    spark: SparkSession,
    folder: str,
    state: str = "New Mexico",
    topic: str = HUT_TOPIC,
    broker: Broker | str | None = None,
    folder_out: str | None = None,
) -> DataFrame:
    """Publish only those huts of ``state`` that the topic lacks or holds with another status.

    Returns the messages written, each with its ``change``: ``new`` or ``status``.
    Nothing is published for huts that the catalogue lists with several
    statuses; these are written, one row for each status, to ``ambiguous`` under
    ``folder_out``.  A second run right after the first publishes nothing.
    """
    target = resolve_broker(spark, broker)
    out = folder_out or run_folder(spark, "hut_publish_changes")
    # Messages about the same hut end alike, so other states' records are not compared.
    records = read_topic(spark, target, topic).where(F.col("value").cast("string").endswith(state))
    published = landing.latest_huts(landing.judged_huts(records).where(F.col("reason").isNull()))
    compared = landing.compared_huts(state_messages(huts_table(spark, folder), state), published)
    compared.where("change = 'ambiguous'").select("system", "name", "state", "status").write.parquet(f"{out}/ambiguous")
    return publish(compared.where("change in ('new', 'status')").select("key", "value", "change"), target, topic)


def vehicle_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's latest located fix, and the base point nearest to it."""
    fields = ("vehicle", "latitude", "longitude", "timestamp")
    records = fix_records(spark, folder).withColumnRenamed("timestamp", "broker_time")
    fixes = decode_fixes(records, keep=("broker_time",), fields=fields).dropna(subset=list(fields))
    latest = F.max(F.struct("timestamp", "broker_time", "partition", "offset", "latitude", "longitude")).alias("latest")
    seen = fixes.groupBy("vehicle").agg(latest).select("vehicle", "latest.*").drop("broker_time")
    return nearest_anchors(seen, base_points(spark, folder), "vehicle").select(
        "vehicle", "partition", "offset", "timestamp", "latitude", "longitude", "anchor_id", "distance_m"
    )
