"""How far the sources of a language differ in the terms they use.

The counts of terms by source are a large and mostly empty matrix.  It is cut
into squares, each held as a quadtree that knows which quadrants are all zero.
Two sources are compared by walking both trees together: where neither has a
count the terms all cost the same and are priced at once, and only where one of
them has a count are the leaves visited.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.positions import with_positions
from cairn.llm.staging import staged

# Shares of a term are whole numbers of this unit.
UNIT = 1_000_000_000
# A square has so many rows (sources) and columns (terms), a task so many columns.
SIDE = 64
STRIP = 16 * SIDE
# A task hands its counts on when it holds so many terms.
HELD_TERMS = 300_000
# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNT_SCHEMA = "lang string, source string, term binary, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source.

    An empty term stands for the group itself, so groups without terms are kept.
    """
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in docs.items():
            found = counts[lang, source]
            columns = [[lang] * len(terms), [source] * len(terms), list(terms), [found[t] for t in terms], list(terms.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*[(v.as_py() for v in batch.column(c)) for c in ("lang", "source", "text")]):
            terms = text.translate(TERM_BYTES).split()
            counts[lang, source].update(terms)
            docs[lang, source].update({b"", *terms})
        if sum(map(len, docs.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``, exact for totals below 2**53."""
    rest, whole, quotient = counts + 2, totals + 2 * terms, 0
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // whole, rest % whole
    return 1 + quotient


def distance(p, q):
    return (p - q) * (p - q) // (p + q)


def quadrants(counts: np.ndarray) -> list[np.ndarray]:
    """For each level of the tree, from the whole square to single cells: which quadrants hold any count."""
    levels = [counts > 0]
    while levels[0].shape[0] > 1:
        half = levels[0].shape[0] // 2
        levels.insert(0, levels[0].reshape(half, 2, half, 2).any(axis=(1, 3)))
    return levels


def used_cells(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk two trees together: (row of one, row of the other, column) wherever either has a count."""
    a = b = c = np.zeros(1, dtype=np.int64)
    for level, (ones, others) in enumerate(zip(left, right)):
        if level:
            a, b, c = [(2 * side[:, None] + np.array(half)).ravel() for side, half in zip((a, b, c), zip(*np.ndindex(2, 2, 2)))]
        used = ones[a, c] | others[b, c]
        a, b, c = a[used], b[used], c[used]
    return a, b, c


def price_pairs(left: np.ndarray, right: np.ndarray, left_totals: np.ndarray, right_totals: np.ndarray, terms: int, width: int) -> np.ndarray:
    """Sum of ``distance`` over the first ``width`` columns for every row of one square and every row of the other."""
    p, q = shares(left, left_totals[:, None], terms), shares(right, right_totals[:, None], terms)
    a, b, c = used_cells(quadrants(left), quadrants(right))
    found, seen = np.zeros((SIDE, SIDE), dtype=np.int64), np.zeros((SIDE, SIDE), dtype=np.int64)
    np.add.at(found, (a, b), distance(p[a, c], q[b, c]))
    np.add.at(seen, (a, b), 1)
    zero = np.zeros(SIDE, dtype=np.int64)
    absent = distance(shares(zero, left_totals, terms)[:, None], shares(zero, right_totals, terms)[None, :])
    return found + (width - seen) * absent


def compare_sources(frame: pd.DataFrame) -> pd.DataFrame:
    """Price all pairs between two blocks of sources over one strip of terms.

    Rows with ``column`` -1 name a source and its total; all others are cells.
    """
    lang, strip, upper, lower = (frame[c].iloc[0] for c in ("lang", "strip", "upper", "lower"))
    heads, cells = frame[frame["column"] < 0], frame[frame["column"] >= 0]
    terms = int(heads["terms"].iloc[0])
    grids, totals = {}, {}
    for block in {upper, lower}:
        rows, own = heads[heads["row"] // SIDE == block], cells[cells["row"] // SIDE == block]
        totals[block], grids[block] = np.zeros(SIDE, dtype=np.int64), np.zeros((SIDE, STRIP), dtype=np.int64)
        totals[block][rows["row"] % SIDE] = rows["n"]
        grids[block][own["row"] % SIDE, own["column"] % STRIP] = own["n"]
    value = np.zeros((SIDE, SIDE), dtype=np.int64)
    for start in range(0, min(STRIP, terms - strip * STRIP), SIDE):
        width = min(SIDE, terms - strip * STRIP - start)
        squares = [grids[block][:, start : start + SIDE] for block in (upper, lower)]
        value += price_pairs(*squares, totals[upper], totals[lower], terms, width)
    a, b = np.indices(value.shape) + SIDE * np.array([upper, lower])[:, None, None]
    last = heads["row"].max()
    wanted = (a < b) & (b <= last)
    return pd.DataFrame({"lang": lang, "row": a[wanted], "other": b[wanted], "value": value[wanted]})


def share_of(count: str, total: str) -> Column:
    """``shares`` as a column; decimals keep it exact."""
    return F.expr(f"1 + CAST({count} + 2 AS DECIMAL(19, 0)) * {UNIT} DIV CAST({total} + 2 * terms AS DECIMAL(19, 0))")


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    A term is a run of ASCII letters and non-ASCII characters, ASCII letters in
    lower case.  Each language keeps the terms of at least ``min_docs`` of its
    documents.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``, greatest value first:

    * ``pair``: the distance of the source to every other source of the
      language, over all kept terms;
    * ``term``: the ``top`` terms that the source uses more than the language
      as a whole does.

    Distances are those of ``distance`` between smoothed ``shares``, in whole
    numbers.  Null counts as empty text in all three columns; a source without
    any kept term takes part with zero counts; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))],
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(count_terms, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = staged(found, "term-counts")
    known = counts.filter(F.octet_length("term") > 0)

    # Frequent terms come first, so that the sparse part of the matrix is left with large empty quadrants.
    kept = known.groupBy("lang", "term").agg((-F.sum("docs")).alias("rarity"), F.sum("n").alias("lang_n")).filter(F.col("rarity") <= -min_docs)
    columns = with_positions(kept, "lang", ["rarity", "term"]).withColumnRenamed("position", "column").drop("rarity")
    cells = staged(known.drop("docs").join(columns, ["lang", "term"]), "term-cells")

    sizes = columns.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter(F.octet_length("term") == 0).select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    numbered = groups.na.fill(0).withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    groups = staged(numbered.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / SIDE)), "term-sources")

    located = cells.join(groups, ["lang", "source"])
    marked = located.withColumn("p", share_of("n", "total")).withColumn("q", share_of("lang_n", "lang_total")).filter("p > q")
    terms = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                          F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))

    strips = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / STRIP) - 1, F.lit(0)))
    heads = groups.select("lang", "row", "blocks", F.explode(strips).alias("strip"), F.lit(-1).cast("long").alias("column"), F.col("total").alias("n"), "terms")
    leaves = located.select("lang", "row", "blocks", F.floor(F.col("column") / STRIP).alias("strip"), "column", "n", "terms")
    own = F.floor(F.col("row") / SIDE)
    paired = heads.unionByName(leaves).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    blocks = paired.withColumn("upper", F.least("block", own)).withColumn("lower", F.greatest("block", own)).drop("block", "blocks")
    priced = blocks.groupBy("lang", "strip", "upper", "lower").applyInPandas(compare_sources, "lang string, row long, other long, value long")
    summed = priced.groupBy("lang", "row", "other").agg(F.sum("value").alias("value"))
    both = summed.select("lang", "value", F.inline(F.array(F.struct("row", "other"), F.struct(F.col("other").alias("row"), F.col("row").alias("other")))))
    names = groups.select("lang", "row", "source")
    others = groups.select("lang", F.col("row").alias("other"), F.col("source").alias("item"))
    pairs = both.join(names, ["lang", "row"]).join(others, ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return ranked(pairs).unionByName(ranked(terms).filter(F.col("rank") <= top))
