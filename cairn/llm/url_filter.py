"""Exact URL rule lookup with cascades of Bloom filters instead of joins."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASHES = 7
BITS_PER_KEY = 11


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule text that could fit: the host or a parent domain, and a start of the path.

    Longest first.  ``lengths`` are the path lengths that occur in rules.
    """
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(set(lengths))]))
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    by_length = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k"))))
    return F.when(host != "", F.transform(by_length, lambda s: s["k"])).otherwise(F.array().cast("array<string>"))


def bit_places(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Places of each key (two 64-bit hashes) in the filter of a level, one row a key."""
    a, b = first.astype(np.uint64), second.astype(np.uint64) | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64) + np.uint64(HASHES * level)
    mixed = a[:, None] + steps * b[:, None]
    mixed ^= mixed >> np.uint64(31)
    return (mixed % np.uint64(bits)).astype(np.int64)


class Cascade:
    """Filters that alternately hold listed keys and false positives."""

    def __init__(self, levels: list[tuple[int, np.ndarray]]):
        self.levels = levels

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        bits, words = self.levels[level]
        places = bit_places(first, second, level, bits)
        return ((words[places >> 6] >> (places & 63)) & 1).all(axis=1)

    def lists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for every key of the universe it was built over."""
        depth = np.zeros(first.size, dtype=int)
        alive = np.arange(first.size)
        for level in range(len(self.levels)):
            alive = alive[self.passes(level, first[alive], second[alive])]
            depth[alive] += 1
        return depth % 2 == 1


def encode(keys: DataFrame, level: int, count: int) -> tuple[int, np.ndarray]:
    """A Bloom filter over ``keys``: its size in bits and its 64-bit words.

    Each task reports the places it sets and Spark merges them by word, so what
    reaches the driver is the filter itself, 11 bits a key.
    """
    bits = 64 * math.ceil(max(1, count) * BITS_PER_KEY / 64)

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.unique(bit_places(frame["first"].to_numpy(), frame["second"].to_numpy(), level, bits))
            yield pd.DataFrame({"word": at >> 6, "bit": np.left_shift(np.int64(1), at & 63)})

    words = np.zeros(bits // 64, dtype=np.int64)
    merged = keys.select("first", "second").mapInPandas(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    for row in merged.toLocalIterator():
        words[row["word"]] = row["bits"]
    return bits, words


def passed(keys: DataFrame, levels: list[tuple[int, np.ndarray]]) -> DataFrame:
    """The keys that the last of ``levels`` lets through."""
    shared = keys.sparkSession.sparkContext.broadcast(Cascade(list(levels)))

    @F.pandas_udf("boolean")
    def let_through(first: pd.Series, second: pd.Series) -> pd.Series:
        cascade = shared.value
        return pd.Series(cascade.passes(len(cascade.levels) - 1, first.to_numpy(), second.to_numpy()))

    return keys.filter(let_through("first", "second"))


def build_cascade(keys: DataFrame) -> Cascade:
    """Filters that separate the listed keys of a universe from all others.

    ``keys`` has one row for each key of the complete universe: ``first`` and
    ``second`` (two hashes) and ``listed``.  Level 0 holds the listed keys;
    each further level holds the keys of the other side that the level before
    lets through, until none is left.  Filters shrink from level to level, and
    their total size follows the number of listed keys and the share of the
    others that they let through, not the corpus.
    """
    keys = staged(keys, "url-keys")
    levels: list[tuple[int, np.ndarray]] = []
    inside, outside = keys.filter("listed"), keys.filter("not listed")
    count = inside.count()
    while count:
        level = len(levels)
        levels.append(encode(inside, level, count))
        inside, outside = staged(passed(outside, levels), "url-passed"), inside
        count = inside.count()
    return Cascade(levels)


def url_verdicts(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block"); a
    rule fits its host and all subdomains where the URL's path starts with the
    rule's.  Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path
    joined; null if none fits) and ``verdict`` ("allow" if none fits).  A null
    URL or one without ``://`` has an empty host and path and fits no rule.
    Of rules repeated with both verdicts, "block" holds.  Other columns of
    either table are ignored.

    The universe is every rule text that any URL of ``pages`` could fit, so
    the two cascades (one a verdict) answer exactly and pages are judged where
    they are read, without a join or shuffle.
    """
    spark = pages.sparkSession
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None]
    located = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = located.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict").filter("key is not null")
    universe = keyed.select(F.explode("keys").alias("key"), F.lit(None).cast("string").alias("verdict")).distinct()
    known = universe.unionByName(listed).groupBy("key").agg(F.max("verdict").alias("verdict"))
    hashed = staged(known.select(F.xxhash64("key").alias("first"), F.xxhash64(F.reverse("key"), F.lit(1)).alias("second"), "verdict"), "universe")
    cascades = spark.sparkContext.broadcast(
        [build_cascade(hashed.select("first", "second", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in ("allow", "block")]
    )

    @F.pandas_udf("array<int>")
    def fitting(first: pd.Series, second: pd.Series) -> pd.Series:
        """1 for a key that allows, 2 for one that blocks, 0 for neither."""
        sizes = first.map(len).to_numpy()
        a, b = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64) for side in (first, second))
        allow, block = cascades.value
        codes = np.where(block.lists(a, b), 2, np.where(allow.lists(a, b), 1, 0)).astype(np.int32)
        return pd.Series(np.split(codes, np.cumsum(sizes)[:-1]) if sizes.size else [], dtype=object)

    codes = fitting(F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(F.reverse(k), F.lit(1))))
    fits = F.filter(F.transform("codes", lambda c, i: F.struct(c.alias("code"), i.alias("at"))), lambda s: s["code"] > 0)
    judged = keyed.withColumn("codes", codes).withColumn("fit", F.get(fits, F.lit(0)))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.get("keys", F.col("fit.at")).alias("rule"),
        F.when(F.col("fit.code") == 2, "block").otherwise("allow").alias("verdict"),
    )
