"""SimHash near-duplicate groups, with pigeonring chains to find close fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.runs import links_in_runs, whole_runs
from cairn.llm.staging import join_counted, staged

BITS = 64
SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than ``shingle`` is one shingle; one without words gives 0.  A
    bit is set where more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    last = ends[shingle - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<i8")[0])


class Ring:
    """64 bits cut into ``distance + 1`` segments on a ring.

    If two fingerprints differ in at most ``distance`` bits, some segment
    starts a chain in which the first l segments differ in at most
    l * distance / (distance + 1) bits, for every l.  That is 0 bits in the
    first segment, at most 1 in the first two, at most 2 in the first three.
    """

    def __init__(self, distance: int):
        cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
        masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        self.first = masks
        self.second = [masks[(i + 1) % len(masks)] if distance else 0 for i in range(len(masks))]
        self.third = [masks[(i + 2) % len(masks)] if distance > 1 else 0 for i in range(len(masks))]

    def keys(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Chain starts, row numbers and keys under which close fingerprints meet.

        A key holds a segment and the next one.  Each row lists its own, and
        its own with one unset bit of the next segment set: of two rows that
        differ there in one bit, exactly one has it unset.
        """
        rows = np.arange(prints.size)
        for start, (first, second) in enumerate(zip(self.first, self.second)):
            own = prints & np.uint64(first | second)
            yield start, rows, own
            for bit in range(BITS):
                if second >> bit & 1:
                    unset = (prints >> np.uint64(bit) & np.uint64(1)) == 0
                    yield start, rows[unset], own[unset] | np.uint64(1 << bit)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between ``node`` values whose ``print`` differ in at most ``distance`` bits.

    The links connect the same nodes as all such pairs would, but a group of
    near copies yields about one link a node and key instead of every pair.
    """
    ring = Ring(distance)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints, nodes = frame["print"].to_numpy().view(np.uint64), frame["node"].to_numpy()
            for start, rows, keys in ring.keys(prints):
                yield pd.DataFrame({"start": np.int32(start), "key": keys.view(np.int64), "print": prints[rows].view(np.int64), "node": nodes[rows]})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chains = np.array([a | b | c for a, b, c in zip(ring.first, ring.second, ring.third)], dtype=np.uint64)
        for frame in whole_runs(frames, "chain"):
            prints, nodes = frame["print"].to_numpy().view(np.uint64), frame["node"].to_numpy()
            chain = chains[frame["start"].to_numpy()]

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                differing = prints[a] ^ prints[b]
                within = np.bitwise_count(differing & chain[b]) <= min(distance, 2)
                within[within] = np.bitwise_count(differing[within]) <= distance
                return within

            a, b = links_in_runs(frame["chain"].to_numpy(), near)
            yield pd.DataFrame({"a": nodes[a], "b": nodes[b]}).drop_duplicates()

    rows = prints.select("print", "node").mapInPandas(spread, "start int, key long, print long, node long")
    chained = rows.select(F.xxhash64("start", "key").alias("chain"), "start", "print", "node")
    return chained.repartition("chain").sortWithinPartitions("chain").mapInPandas(meet, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Two documents link when their fingerprints differ in at most ``distance``
    bits.  Returns one row per row of ``docs``: ``doc_id``, ``print`` (the
    fingerprint as a signed long) and ``component``, the smallest id reachable
    over links.  Null and empty texts have fingerprint 0 and link like any
    other.  Ids may be of any type that sorts, and may repeat.  A null id takes
    part but names no group: one of such rows alone has a null ``component``.
    Other columns are ignored.

    Equal fingerprints are merged before any comparison, so a text copied many
    times takes part once.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("print")), "simhash")
    nodes = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "simhash-nodes")
    reach = components(close_links(nodes.select("print", F.col("print").alias("node")), distance))
    grouped = nodes.join(reach.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    # Groups of several fingerprints take the smallest id of all of them.
    names = grouped.groupBy("component").agg(F.min("first").alias("name"))
    classes = grouped.join(names, "component").select("print", "copies", F.col("name").alias("component"))
    return join_counted(prints, classes, "print", "copies", prints.count())
