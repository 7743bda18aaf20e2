"""Hut catalogue operators: enabled subset, state filters, counts, messages.

Matching is exact text comparison: ``t``, `` T``, ``colorado`` or
``New  Mexico`` never match ``T`` / ``Colorado`` / ``New Mexico``.  A null
status or state never matches, but the row still counts in the total.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.codecs import encode_delimited
from cairn.sources.topics import message_frame

# The states the catalogue report covers, in report order.
DEFAULT_STATES = (
    "Washington",
    "Colorado",
    "California",
    "Oregon",
    "Wyoming",
    "Montana",
    "New Mexico",
)

# The status value that marks an enabled hut.
ENABLED_STATUS = "T"

# Fields published for each hut, in message order.
MESSAGE_FIELDS = ("status", "system", "name", "state")


def is_enabled() -> Column:
    return F.col("status") == F.lit(ENABLED_STATUS)


def filter_enabled(huts: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``T``."""
    return huts.where(is_enabled())


def filter_state(huts: DataFrame, state: str) -> DataFrame:
    """Rows whose state equals ``state`` exactly."""
    return huts.where(F.col("state") == F.lit(state))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER) -> Iterator[DataFrame]:
    """Keep ``df`` materialised across several actions, then release it.

    Partitions that do not fit in memory spill to local disk instead of being
    recomputed; lost partitions are rebuilt from lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def catalogue_report(huts: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Total, enabled, and enabled-per-state counts as ``(position, metric, n)``.

    All counts come from one scan and one aggregation: each task emits a single
    partial row, so the shuffle is one row per task whatever the input size.
    Positions follow ``states``; a state with no enabled rows gives 0.
    """
    enabled = is_enabled()
    counts = [F.count(F.lit(1)), F.count_if(enabled)] + [
        F.count_if(enabled & (F.col("state") == F.lit(s))) for s in states
    ]
    metrics = ["total", "enabled", *states]
    totals = huts.select("status", "state").agg(*[c.alias(f"n{i}") for i, c in enumerate(counts)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(m).alias("metric"),
                F.col(f"n{i}").cast("bigint").alias("n"),
            )
            for i, m in enumerate(metrics)
        ]
    )
    return totals.select(F.inline(rows))


def enabled_by_state(huts: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Enabled-hut count for every requested state, zero rows included.

    A name listed twice gives one row.  Like the report, this is one scan of
    two columns and one aggregation with a single partial row per task; the
    requested names are a small driver-side parameter, so no join is needed
    to keep states that have no rows.
    """
    wanted = list(dict.fromkeys(states))
    if not wanted:
        return huts.sparkSession.createDataFrame([], "state string, n bigint")
    enabled = is_enabled()
    totals = huts.select("status", "state").agg(
        *[F.count_if(enabled & (F.col("state") == F.lit(s))).alias(f"n{i}") for i, s in enumerate(wanted)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(s).cast("string").alias("state"), F.col(f"n{i}").cast("bigint").alias("n"))
            for i, s in enumerate(wanted)
        ]
    )
    return totals.select(F.inline(rows))


def state_messages(huts: DataFrame, state: str) -> DataFrame:
    """Outbound messages for every hut of ``state``, enabled or not.

    The value is ``status|system|name|state`` with ``null`` for a null field and
    no escaping; the key is null.
    """
    return filter_state(huts, state).select(*message_frame(encode_delimited(list(MESSAGE_FIELDS))))
