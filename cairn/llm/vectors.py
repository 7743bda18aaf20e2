"""Near-duplicate embeddings: binary codes of random rotations pick the pairs to compute exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.runs import links_in_runs, spanning_links, whole_runs
from cairn.llm.staging import join_counted, staged

ROTATIONS = 4
# A pair at cosine 0.93 shares no band about once in 17,000.
BANDS = 40
BAND_BITS = 12
# Width of the confidence bound in standard deviations: a pair at the
# threshold is rejected unseen about once in 30,000.
CONFIDENCE = 4.0
# Rows of one group that a task compares with each other.
BLOCK = 20_000
SEED = 7


def random_rotations(dims: int, count: int, seed: int | list[int]) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(count)])


@lru_cache(maxsize=16)
def rotations(dims: int) -> np.ndarray:
    """Random orthogonal matrices, the same in every task."""
    return random_rotations(dims, ROTATIONS, SEED + dims)


@lru_cache(maxsize=16)
def band_axes(dims: int) -> np.ndarray:
    """A direction for each bit of each band, from as many further rotations as that takes."""
    bits = BANDS * BAND_BITS
    axes = np.concatenate(random_rotations(dims, -(-bits // dims), [SEED, dims]), axis=1)
    return axes[:, np.random.default_rng(SEED).permutation(axes.shape[1])[:bits]]


def unit_vectors(vectors: pd.Series) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Which vectors can be compared, and their row numbers and unit vectors by length.

    Null, empty and zero vectors and those with a null or non-finite component
    cannot.
    """
    sizes = np.array([0 if v is None else len(v) for v in vectors])
    usable, by_size = np.zeros(sizes.size, dtype=bool), {}
    for dims in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == dims)
        matrix = np.stack([np.asarray(vectors.iloc[i], dtype=np.float64) for i in rows])
        scale = np.abs(matrix).max(axis=1)
        good = np.isfinite(scale) & (scale > 0)
        usable[rows[good]] = True
        if good.any():
            matrix = matrix[good] / scale[good, None]
            by_size[int(dims)] = (rows[good], matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    return usable, by_size


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of each rotated vector, and its inner product with them.

    That product is the correction factor: dividing by it makes the estimate
    of an inner product unbiased.
    """
    dims = unit.shape[1]
    turned = np.einsum("nd,rde->nre", unit, rotations(dims))
    return turned > 0, np.abs(turned).sum(axis=2) / np.sqrt(dims)


class Estimates:
    """Inner products of unit vectors, estimated from their codes."""

    def __init__(self, bits: np.ndarray, factors: np.ndarray, threshold: float):
        dims = bits.shape[2]
        signs = (2.0 * bits - 1.0) / (np.sqrt(dims) * factors[:, :, None])
        self.parts = np.einsum("nre,rde->nrd", signs, rotations(dims)).astype(np.float32)
        self.sums = self.parts.sum(axis=1)
        self.noise = ((1 - factors**2).clip(0) / factors**2).mean(axis=1) / max(1, dims - 1)
        self.dims, self.threshold = dims, threshold

    def may_reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the confidence bound of each pair's estimate reaches the threshold.

        Codes of the same rotation share their errors, so only products of
        different rotations enter the mean.
        """
        same = (self.parts[a] * self.parts[b]).sum(axis=(-1, -2))
        mean = ((self.sums[a] * self.sums[b]).sum(axis=-1) - same) / (ROTATIONS * (ROTATIONS - 1))
        one, other = self.noise[a], self.noise[b]
        spread = (one + other) * (1 - self.threshold**2) / ROTATIONS + one * other * self.dims / (ROTATIONS * (ROTATIONS - 1))
        return mean + CONFIDENCE * np.sqrt(spread) >= self.threshold


def bucketed(vectors: DataFrame) -> DataFrame:
    """Each comparable vector's code under one key per band."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, (rows, unit) in unit_vectors(frame["vector"])[1].items():
                bits, factors = encode(unit)
                packed = np.packbits(bits.reshape(len(rows), -1), axis=1)
                values = (unit @ band_axes(dims) > 0).reshape(len(rows), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
                codes = [c.tobytes() + f.tobytes() for c, f in zip(packed, factors.astype("<f4"))]
                labels, ids = frame["label"].to_numpy()[rows], frame["id"].to_numpy()[rows]
                for band in range(BANDS):
                    yield pd.DataFrame({"label": labels, "dims": dims, "band": band, "value": values[:, band], "id": ids, "code": codes})

    rows = vectors.mapInPandas(spread, "label string, dims int, band int, value int, id long, code binary")
    return rows.select(F.xxhash64("label", "dims", "band", "value").alias("bucket"), "dims", "id", "code")


def split_blocks(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Cut large groups so that each pair of rows meets in at least one block.

    ``sizes`` has ``key`` and ``n``.  A group of up to BLOCK rows is one block.
    A larger one is dealt into parts by id, and each pair of parts is a block.
    Adds ``block``, and ``part`` and ``other`` (equal for a part by itself).
    """
    large = sizes.filter(F.col("n") > BLOCK).select(key, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))).drop("parts")


def candidate_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``cluster`` of vectors connected by pairs that may reach the threshold."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, "block"):
            frame = frame[frame.duplicated("block", keep=False)]
            for dims, rows in frame.groupby("dims"):
                raw = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
                factors = np.ascontiguousarray(raw[:, -4 * ROTATIONS :]).view("<f4").astype(np.float64)
                bits = np.unpackbits(raw[:, : -4 * ROTATIONS], axis=1)[:, : ROTATIONS * dims].reshape(len(rows), ROTATIONS, dims)
                a, b = links_in_runs(rows["block"].to_numpy(), Estimates(bits, factors, threshold).may_reach)
                ids = rows["id"].to_numpy()
                yield pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()

    rows = bucketed(vectors)
    blocks = split_blocks(rows, "bucket", rows.groupBy("bucket").agg(F.count("*").alias("n")))
    linked = blocks.select("block", "dims", "id", "code").repartition("block").sortWithinPartitions("block")
    found = components(linked.mapInPandas(meet, "a long, b long"))
    return found.union(found.select("component", "component").distinct()).toDF("id", "cluster")


def exact_links(vectors: DataFrame, clusters: DataFrame, threshold: float) -> DataFrame:
    """Exact cosines within each cluster: ``id``, links counted in a block, and a linked ``parent``.

    A link counts as often as the other vector occurs (``copies``).
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_runs(frames, "block"):
            for _, frame in batch.groupby("block", sort=False):
                frame = frame.drop_duplicates("id")
                crossing = frame["part"].iloc[0] != frame["other"].iloc[0]
                ids, parts, copies = frame["id"].to_numpy(), frame["part"].to_numpy(), frame["copies"].to_numpy(np.float64)
                unit = next(iter(unit_vectors(frame["vector"])[1].values()))[1]

                def near(i, others):
                    close = unit[others] @ unit[i] >= threshold
                    return close & (parts[others] != parts[i]) if crossing else close

                counts = np.zeros(len(ids), dtype=np.int64)
                for at in range(0, len(ids), 1000):
                    close = unit[at : at + 1000] @ unit.T >= threshold
                    if crossing:
                        close &= parts[at : at + 1000, None] != parts
                    else:
                        close[np.arange(len(close)), at + np.arange(len(close))] = False
                    counts[at : at + 1000] = close @ copies
                parent = ids.copy()
                a, b = spanning_links(len(ids), near)
                parent[b] = ids[a]
                yield pd.DataFrame({"id": ids, "links": counts, "parent": parent})

    rows = vectors.join(clusters, "id").select("cluster", "id", "vector", "copies")
    blocks = split_blocks(rows, "cluster", clusters.groupBy("cluster").agg(F.count("*").alias("n")))
    return blocks.drop("cluster").repartition("block").sortWithinPartitions("block").mapInPandas(compare, "id long, links long, parent long")


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, all components finite."""
    low, high, infinity = F.array_min(vector), F.array_max(vector), F.lit(float("inf"))
    whole = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(whole & (low > -infinity) & (high < infinity) & ((low != 0) | (high != 0)), F.lit(False))


def similar_vectors(
    table: DataFrame, threshold: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per row of ``table``: ``vec_id``, ``n_links`` (other ids
    linked directly) and ``component`` (smallest id reachable, itself
    included).  A null label, and a vector that is null, empty, zero or holds a
    null or non-finite component, links with nothing, as do vectors of
    different lengths.  A null id links with nothing either; one that repeats
    with an equal vector counts once.  Other columns are ignored.

    Equal vectors of a label are merged before any comparison, so a vector
    copied many times takes part once, with its number of copies.

    Vectors meet in buckets of a few code bits, where only codes travel: 64
    dimensions take 48 bytes instead of 256.  Estimates from the codes discard
    nearly all pairs there.  What may link is then brought together once, and
    cosines are computed exactly in double precision.  A pair is missed only if
    it shares no bucket directly or over common neighbours.
    """
    rows = table.select(F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("vector"))
    # Two 64-bit hashes tell any number of different vectors apart.
    content = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(SEED), "label", "vector").alias("b"))
    keyed = rows.withColumn("content", F.when(usable, content))
    members = keyed.filter("content is not null").select("id", "content")
    classes = staged(members.distinct().groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    single = keyed.filter("content is not null").join(classes, ["id", "content"]).select("id", "label", "vector", "copies")
    clusters = staged(candidate_groups(single, threshold), "vector-clusters")
    exact = staged(exact_links(single, clusters, threshold), "vector-links")
    reach = components(exact.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    counts = exact.groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes.join(counts, "id", "left").join(reach.withColumnRenamed("node", "id"), "id", "left")
    found = linked.select(
        "content", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    alone = keyed.filter("content is null").select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    together = join_counted(members, found, "content", "copies", members.count())
    return together.select(F.col("id").alias("vec_id"), "n_links", "component").unionByName(alone)
