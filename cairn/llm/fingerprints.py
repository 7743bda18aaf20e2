"""Consistent weighted sampling: fingerprints that agree as often as texts are similar."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
WORD = re.compile(r"\w+")


def uniforms(terms: np.ndarray, count: int) -> np.ndarray:
    """``count`` uniform numbers in (0, 1) for each 64-bit term hash, always the same ones."""
    # Each 64-bit mix gives two numbers of 24 bits.
    salts = np.random.default_rng(count).integers(0, 2**63, (count + 1) // 2, dtype=np.uint64)
    mixed = terms[:, None] ^ salts
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    halves = (mixed ^ (mixed >> np.uint64(31))).view(np.uint32)[:, :count]
    return (halves >> np.uint32(8)).astype(np.float32) * np.float32(2**-24) + np.float32(2**-26)


def fingerprints(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit samples per text.

    Terms are lower-cased words, weighted by their count.  Sample s of a text
    is the term, with its quantised weight, that minimises
    c / exp(r * (t - b + 1)), where t = floor(ln(weight) / r + b), r and c are
    gamma(2, 1) and b is uniform, all drawn from the term and s alone.  Two
    texts agree in a sample with probability sum(min) / sum(max) of their
    weights.  Texts without words share one fingerprint of zeros.
    """
    bags = [Counter(WORD.findall(text.lower())) for text in texts]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for bag in bags for term in bag))}
    result = np.zeros((len(texts), samples), dtype=np.uint16)
    if not vocabulary:
        return result
    hashes = np.array([xxhash.xxh64_intdigest(term) for term in vocabulary], dtype=np.uint64)
    drawn = uniforms(hashes, 5 * samples).reshape(len(hashes), 5, samples)
    rate = -np.log(drawn[:, 0] * drawn[:, 1])
    cost = np.log(-np.log(drawn[:, 2] * drawn[:, 3]))
    shift = drawn[:, 4]
    for row, bag in enumerate(bags):
        if bag:
            terms = np.fromiter((vocabulary[term] for term in bag), dtype=np.int64, count=len(bag))
            weight = np.log(np.fromiter(bag.values(), dtype=np.float32, count=len(bag)))
            r, b = rate[terms], shift[terms]
            level = np.floor(weight[:, None] / r + b)
            best = np.argmin(cost[terms] - r * (level - b + 1), axis=0)
            chosen = level[best, np.arange(samples)].astype(np.int64).view(np.uint64)
            code = (hashes[terms[best]] ^ (chosen * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
            result[row] = code >> np.uint64(48)
    return result


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, four digits a sample."""
    return [row.astype(">u2").tobytes().hex() for row in prints]


def with_successor(docs: DataFrame, row_id: str) -> DataFrame:
    """Deal rows so that each lies directly before its successor in one task.

    The order is descending ``row_id``, and the first row succeeds the last.
    Adds ``block`` and ``guest``.  Ids are cut into even ranges; the greatest
    row of a range succeeds the smallest of the next higher range, so it is
    also sent there, as a guest.  That copies one row per range, and rows are
    shuffled once.
    """
    parts = 4 * max(docs.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism)
    marks = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx(row_id, marks, 20 * parts)).first()[0]
    edges = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def home(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy()).astype(np.int32))

    tops = sorted((r["block"], r["top"]) for r in docs.groupBy(home(row_id).alias("block")).agg(F.max(row_id).alias("top")).collect())
    visits = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    table = docs.sparkSession.createDataFrame(list(visits.items()) or [(0, 0)], "top long, visited int")
    placed = docs.withColumn("block", home(row_id)).join(F.broadcast(table), F.col(row_id) == F.col("top"), "left")
    stay = F.struct(F.col("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("visited").alias("block"), F.lit(True).alias("guest"))
    both = F.when(F.col("visited").isNull(), F.array(stay)).otherwise(F.array(stay, visit))
    dealt = placed.withColumn("place", F.explode(both)).select(*docs.columns, "place.block", "place.guest")
    return dealt.repartition("block").sortWithinPartitions("block", "guest", F.desc(row_id))


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint each text and a copy whose second half comes from the next document.

    Documents follow each other by descending id, the first after the last.
    The copy replaces the last floor(n / 2) code points by the first as many
    (or all) of the next text.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: the estimated similarity to the copy and to the next
    text.  A null text counts as empty, and empty texts are equal to each
    other.  A null id comes after all others.  Rows that repeat an id follow
    each other in an order that is not fixed.  Other columns are ignored.
    """
    no_id = F.lit(-(2**63))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), no_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in (frame.iloc[at : at + 500] for frame in frames for at in range(0, len(frame), 500)):
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            held = frame.iloc[-1:]
            block, guest = frame["block"].to_numpy(), frame["guest"].to_numpy()
            first = np.flatnonzero((block[1:] == block[:-1]) & ~guest[:-1])
            if not first.size:
                continue
            texts = frame["text"].tolist()
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in first]
            prints = fingerprints([*texts, *edited], samples)
            own, following, changed = prints[first], prints[first + 1], prints[len(texts) :]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].to_numpy()[first],
                    "n_chars": [len(texts[i]) for i in first],
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                    "fingerprint": as_text(own),
                    "edited_fingerprint": as_text(changed),
                    "near_edited": (own == changed).mean(axis=1),
                    "near_next": (own == following).mean(axis=1),
                }
            )

    found = with_successor(rows, "doc_id").mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return found.withColumn("doc_id", F.nullif("doc_id", no_id))
