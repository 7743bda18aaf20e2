"""Catalogue jobs over the landed ``huts`` table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import catalogue as ops
from cairn.operators import states
from cairn.schemas import HUT_SCHEMA, bind_schema
from cairn.sources.tables import read_table, written_once
from cairn.sources.topics import Broker, publish, resolve_broker

HUT_TOPIC = "hut-catalog"


def huts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The landed catalogue, in its fixed column order."""
    return bind_schema(read_table(spark, folder, "huts"), HUT_SCHEMA)


def hut_report_table(
    spark: SparkSession, folder: str, states: Sequence[str] = ops.DEFAULT_STATES
) -> DataFrame:
    """Nine counts over the catalogue table: total, enabled, enabled per state."""
    return ops.catalogue_report(huts_table(spark, folder), states)


def enabled_by_state(
    spark: SparkSession, folder: str, states: Sequence[str] = ops.DEFAULT_STATES
) -> DataFrame:
    """Enabled huts per requested state, with zero rows for states with none."""
    return ops.enabled_by_state(huts_table(spark, folder), states)


def hut_enabled(spark: SparkSession, folder: str) -> DataFrame:
    """The enabled subset of the catalogue, all 17 columns unchanged.

    ``enabled_profile`` runs several counts over it while it is kept in memory.
    """
    return ops.filter_enabled(huts_table(spark, folder))


def enabled_profile(
    spark: SparkSession, folder: str, columns: Sequence[str] = ("state", "system", "dogs", "snowmachine")
) -> DataFrame:
    """How many enabled huts hold each value of several columns: ``field, value, count``.

    The enabled subset is read once, kept in memory across the counts, and
    released when they are written.
    """
    with ops.cached(hut_enabled(spark, folder).select(*columns)) as enabled:
        counts = [
            enabled.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("count")).select(F.lit(c).alias("field"), "value", "count")
            for c in columns
        ]
        return written_once(reduce(DataFrame.unionByName, counts), "enabled-profile")


def hut_state_variants(spark: SparkSession, folder: str) -> DataFrame:
    """State values the exact match rejects, their row counts and likely states."""
    return states.state_variants(huts_table(spark, folder))


def hut_publish_table(
    spark: SparkSession,
    folder: str,
    state: str = "New Mexico",
    topic: str = HUT_TOPIC,
    broker: Broker | str | None = None,
) -> DataFrame:
    """Publish every hut of ``state`` to ``topic`` as pipe-delimited text.

    The broker is resolved before the catalogue is read, so a missing address
    fails the job up front.  Returns the messages written.
    """
    target = resolve_broker(spark, broker)
    messages = ops.state_messages(huts_table(spark, folder), state)
    return publish(messages, target, topic)
