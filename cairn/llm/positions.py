"""Gapless positions and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cairn.llm.staging import staged


def with_positions(df: DataFrame, key: str, order: list[str], size: str | None = None) -> DataFrame:
    """Number the rows of each ``key`` from 0 in ``order``.

    Adds ``position`` and, when a ``size`` column is named, ``before``: the sum
    of the sizes ahead of the row within its key.  ``key`` and ``size`` must
    not be null.  Rows that tie in ``order`` get distinct positions.

    Rows are range-partitioned on (key, order), so one large key spreads over
    many tasks.  Each task numbers its sorted rows, and the counts of earlier
    tasks are added from a table of at most (partitions + keys) rows.
    """
    by = [key, *order]
    measure = F.col(size).cast("long") if size else F.lit(1).cast("long")
    ranged = df.withColumn("_size", measure).repartitionByRange(*by).sortWithinPartitions(*by)
    added = StructType().add("_part", IntegerType()).add("_nth", LongType()).add("_sum", LongType())
    schema = StructType([*ranged.schema.fields, *added.fields])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, count, total = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sizes = batch.column(key).to_pandas(), batch.column("_size").to_pandas()
            nth, up_to = keys.groupby(keys, sort=False).cumcount(), sizes.groupby(keys, sort=False).cumsum()
            if last is not None:
                same = keys == last
                nth, up_to = nth + count * same, up_to + total * same
            last, count, total = keys.iloc[-1], nth.iloc[-1] + 1, up_to.iloc[-1]
            columns = [pa.array(np.full(batch.num_rows, part, "int32")), pa.array(nth), pa.array(up_to - sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added.names])

    local = staged(ranged.mapInArrow(number, schema), "positions")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(key, "_part")
        .agg(F.count("*").alias("_rows"), F.sum("_size").alias("_total"))
        .select(
            key,
            "_part",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total"),
        )
    )
    numbered = local.join(F.broadcast(offsets), [key, "_part"])
    results = [(F.col("_nth") + F.col("_rows")).alias("position")]
    if size:
        results.append((F.col("_sum") + F.col("_total")).alias("before"))
    return numbered.select(*df.columns, *results)
