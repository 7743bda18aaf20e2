"""Intermediate tables, bounded samples and joins that a frequent key cannot stall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import run_folder

# A key counts as frequent above this share of all rows, so at most this many
# keys are frequent and their table is always small enough to broadcast.
FREQUENT_KEYS = 1000


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Cuts the lineage with a table every executor can reach, so a lost executor
    never repeats the work before it, and values such as generated row ids are
    the same for every later reader.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, table: DataFrame, key: str | list[str], count: str, total: int) -> DataFrame:
    """Inner join of many ``rows`` to one row per key, for keys of any frequency.

    ``table`` holds one row per ``key`` and, in ``count``, how many of the
    ``total`` rows carry it.  Frequent keys are few by definition and are
    broadcast; the rest, none of which can fill a task, is joined by shuffle.
    The result holds ``rows``' columns and those of ``table`` but ``count``.
    """
    frequent = table.filter(F.col(count) * FREQUENT_KEYS > total).drop(count)
    rare = table.filter(F.col(count) * FREQUENT_KEYS <= total).drop(count)
    hot = rows.join(F.broadcast(frequent), key)
    cold = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(rare, key)
    return hot.unionByName(cold)


def sample_rows(df: DataFrame, row_id: str, size: int, within: str | None = None) -> DataFrame:
    """At most ``size`` rows (of each non-null value of ``within``), picked by a hash of ``row_id``.

    The rows with the smallest hashes are taken.  Counts by the hash's
    magnitude first show which magnitudes can hold them, so only a small
    multiple of ``size`` ids is ever sorted, however many tasks read ``df``.
    The rows themselves are fetched by a broadcast of the chosen ids.
    """
    group = F.col(within) if within else F.lit(0)
    keys = df.select(row_id, group.alias("_group"), F.shiftrightunsigned(F.xxhash64(row_id), 1).alias("_pick"))
    keys = keys.withColumn("_magnitude", F.floor(F.log2(F.col("_pick").cast("double") + 1)))
    counts = keys.groupBy("_group", "_magnitude").agg(F.count("*").alias("_rows"))
    smaller = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_magnitude")) - F.col("_rows")
    needed = counts.withColumn("_smaller", smaller).filter(F.col("_smaller") < size).groupBy("_group").agg(F.max("_magnitude").alias("_last"))
    near = keys.join(F.broadcast(needed), "_group").filter("_magnitude <= _last")
    nth = F.row_number().over(Window.partitionBy("_group").orderBy("_pick", row_id))
    chosen = near.withColumn("_nth", nth).filter(F.col("_nth") <= size).select(row_id).distinct()
    return df.join(F.broadcast(chosen), row_id, "left_semi")
