"""Mix sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.positions import with_positions
from cairn.llm.staging import staged

# The golden ratio's part below 1, in units of 2**-64.  Whole numbers keep the points exact at any slot.
GOLDEN = 0x9E3779B97F4A7C15
# Words of a block, however large the corpus is, so that small sources keep their place in it.
BLOCK = 32


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight, with none above ``most`` times its size.

    What a capped source leaves goes to the others by weight, until none
    exceeds its cap.
    """
    left, result = share * sum(sizes), [0.0] * len(sizes)
    active = [i for i, size in enumerate(sizes) if size]
    while active:
        unit = left / sum(weights[i] for i in active)
        over = [i for i in active if unit * weights[i] > most * sizes[i]]
        for i in over or active:
            result[i] = float(most * sizes[i]) if over else unit * weights[i]
            left -= result[i]
        active = [i for i in active if i not in over] if over else []
    return result


def local_table(spark: SparkSession, columns: dict[str, tuple[list, pa.DataType]]) -> DataFrame:
    """An Arrow table, unlike a list of rows, needs no Python worker to become a DataFrame."""
    return spark.createDataFrame(pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()}))


def schedule(docs: DataFrame, aims: list[int]) -> DataFrame:
    """``slot``, ``source_no`` and ``nth``: which block of which source comes when.

    Slot i takes the source under the point frac(i * golden ratio) on the line
    of cumulative targets.  Such points fill every stretch of the line evenly,
    so at any time each source has had its share to within a few blocks.  In
    the end each has exactly the blocks that its target fills, the last one
    perhaps in part: slots beyond that go to sources that are short of some.
    """
    total = sum(aims)
    edges = np.array([min(2**64 * up_to // max(total, 1), 2**64 - 1) for up_to in accumulate(aims[:-1])], dtype=np.uint64)

    @F.pandas_udf("int")
    def source(slots: pd.Series) -> pd.Series:
        points = slots.to_numpy().astype(np.uint64) * np.uint64(GOLDEN) + np.uint64(GOLDEN // 2)
        return pd.Series(np.searchsorted(edges, points, side="right").astype(np.int32))

    count, blocks = math.ceil(total / BLOCK), [math.ceil(aim / BLOCK) for aim in aims]
    slots = docs.sparkSession.range(count).toDF("slot")
    numbered = with_positions(slots.withColumn("source_no", source("slot")), "source_no", ["slot"]).withColumnRenamed("position", "nth")
    due = F.col("nth") < F.coalesce(F.get(F.array(*[F.lit(n).cast("long") for n in blocks or [0]]), F.col("source_no")), F.lit(0))
    given = {r["source_no"]: r["count"] for r in numbered.groupBy("source_no").count().collect()}
    short = [(no, nth) for no, n in enumerate(blocks) for nth in range(given.get(no, 0), n)]
    spare = sorted(r["slot"] for r in numbered.filter(~due).select("slot").collect())
    free = [*spare, *range(count, count + len(short))][: len(short)]
    columns = {"slot": (free, pa.int64()), "source_no": ([no for no, _ in short], pa.int32()), "nth": ([nth for _, nth in short], pa.int64())}
    return numbered.filter(due).select(*columns).unionByName(local_table(docs.sparkSession, columns))


def mixed_blocks(docs: DataFrame, sources: list, aims: list[float], most: int, seed: int = 0) -> DataFrame:
    """The mix itself: ``slot``, ``row``, ``pass``, ``first_word`` and ``words``.

    ``docs`` has ``row`` (unique), ``source_no`` (index into ``sources``) and
    ``size`` in words.  Each source's documents are shuffled by a hash of
    ``row`` and ``seed``, laid end to end up to ``most`` times, and cut into
    blocks of equal word counts until its target is met; its n-th slot takes
    its n-th block.
    """
    whole = [round(aim) for aim in aims]
    ends = F.array(*[F.lit(n).cast("long") for n in whole or [0]])
    lengths = F.array(*[F.lit(int(s["size"])) for s in sources]) if sources else F.array(F.lit(0))
    laid = with_positions(docs.filter("size > 0").withColumn("mix", F.xxhash64("row", F.lit(seed))), "source_no", ["mix", "row"], "size")
    passes = laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    placed = passes.withColumn("begin", F.col("before") + F.col("pass") * F.get(lengths, F.col("source_no")))
    used = placed.withColumn("end", F.least(F.col("begin") + F.col("size"), F.get(ends, F.col("source_no")))).filter("begin < end")
    cut = used.withColumn("nth", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))))
    start = F.greatest("begin", F.col("nth") * BLOCK)
    end = F.least("end", (F.col("nth") + 1) * BLOCK)
    return cut.join(schedule(docs, whole), ["source_no", "nth"]).select(
        "slot", "row", "pass", (start - F.col("begin")).alias("first_word"), (end - start).alias("words")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    keep: list[str],
    share: float = 1.5,
    most: int = 2,
    source: str = "source",
    text: str = "text",
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` by weight.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words; none is used more than ``most`` times over.
    Returns two tables.  The first has one row per row of ``docs``: ``doc``
    (its columns named in ``keep``), ``row``, ``size``, ``source_size``,
    ``target`` (its source's), ``taken``: the words the mix takes of the row,
    repeats counted, never above ``most * size``; and ``slots``: where the mix
    first uses the row, for each time it does.  Documents in the order of their
    slots keep every stretch of the mix near the targets.  The second table
    holds the mix (see ``mixed_blocks``), joined by ``row``.

    A document without words takes part with size 0.  Repeated rows count
    separately.  An empty table gives an empty mix.  The number of distinct
    sources, not that of documents, must fit the driver.
    """
    # The row number keeps repeated documents apart and is fixed by writing it.
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    number, size = F.monotonically_increasing_id().alias("row"), word_count(F.col(text)).alias("size")
    known = staged(docs.select(doc, F.col(source).alias("source"), number, size), "mix-sizes")
    sources = known.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda s: (s["source"] is None, s["source"] or ""))
    aims = targets([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))], share, most)
    columns = {
        "source_name": ([s["source"] for s in sources], pa.string()),
        "source_no": (range(len(sources)), pa.int32()),
        "source_size": ([s["size"] for s in sources], pa.int64()),
        "target": (aims, pa.float64()),
    }
    shares = local_table(docs.sparkSession, columns)
    located = known.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("source_name"))).drop("source", "source_name")
    mix = staged(mixed_blocks(located.select("row", "source_no", "size"), sources, aims, most, seed), "mix")
    uses = mix.groupBy("row", "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    # At most ``most`` uses of a row.
    order = F.array_sort(F.collect_list(F.struct("pass", "slot")))["slot"]
    taken = uses.groupBy("row").agg(F.sum("words").alias("taken"), order.alias("slots"))
    return located.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop("source_no"), mix
