"""Catalogue state values that exact matching rejects, and what they mean.

The report counts rows per state, but only exact names match: ``colorado``,
`` Montana``, ``NEW MEXICO``, ``New  Mexico``, ``CO`` or ``Oregón`` all fall
out.  This report lists every state value that is not exactly a US state
name, how many rows carry it, and the state it most likely means: the value
is trimmed, runs of white space are collapsed, case is folded and accents are
removed, then it is matched against the state names and their two-letter
postal codes.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 50 US states with their two-letter postal codes.
US_STATES = (
    ("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"),
    ("California", "CA"), ("Colorado", "CO"), ("Connecticut", "CT"), ("Delaware", "DE"),
    ("Florida", "FL"), ("Georgia", "GA"), ("Hawaii", "HI"), ("Idaho", "ID"),
    ("Illinois", "IL"), ("Indiana", "IN"), ("Iowa", "IA"), ("Kansas", "KS"),
    ("Kentucky", "KY"), ("Louisiana", "LA"), ("Maine", "ME"), ("Maryland", "MD"),
    ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"), ("Mississippi", "MS"),
    ("Missouri", "MO"), ("Montana", "MT"), ("Nebraska", "NE"), ("Nevada", "NV"),
    ("New Hampshire", "NH"), ("New Jersey", "NJ"), ("New Mexico", "NM"), ("New York", "NY"),
    ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"), ("Oklahoma", "OK"),
    ("Oregon", "OR"), ("Pennsylvania", "PA"), ("Rhode Island", "RI"), ("South Carolina", "SC"),
    ("South Dakota", "SD"), ("Tennessee", "TN"), ("Texas", "TX"), ("Utah", "UT"),
    ("Vermont", "VT"), ("Virginia", "VA"), ("Washington", "WA"), ("West Virginia", "WV"),
    ("Wisconsin", "WI"), ("Wyoming", "WY"),
)


def _accented_letters() -> tuple[str, str]:
    """Every character that is one ASCII letter with accents, and those letters, position by position."""
    pairs = [(c, unicodedata.normalize("NFD", c)) for c in map(chr, range(0xC0, 0x2130))]
    folds = {c: d[0] for c, d in pairs if c != d and re.fullmatch(r"[A-Za-z][\u0300-\u036f]*", d)}
    return "".join(folds), "".join(folds.values())


ACCENTED, PLAIN = _accented_letters()

# White space of any kind: ASCII, next line and all Unicode separators.
WHITE_SPACE = r"[\s\x0B\x85\p{Z}]+"


def is_blank(text: Column) -> Column:
    """Whether text is null, empty or nothing but white space."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, "") == "", F.lit(True))


def fold_state(state: Column) -> Column:
    """Trimmed, single-spaced, accent-free, lower-case form of a state value."""
    spaced = F.trim(F.regexp_replace(state, WHITE_SPACE, " "))
    return F.lower(F.regexp_replace(F.translate(spaced, ACCENTED, PLAIN), r"\p{M}+", ""))


def state_names(spark: SparkSession) -> DataFrame:
    """``folded`` and ``likely_state`` for each state's name and postal code: 100 rows."""
    pairs = [(n.lower(), n) for n, _ in US_STATES] + [(c.lower(), n) for n, c in US_STATES]
    rows = F.array(*[F.struct(F.lit(f).alias("folded"), F.lit(n).alias("likely_state")) for f, n in pairs])
    return spark.range(1).select(F.inline(rows))


def state_variants(huts: DataFrame) -> DataFrame:
    """``state, rows, likely_state`` for every value that is not a state name.

    Null states are listed too (``likely_state`` null).  Counting happens
    first, combined map-side, so only one row per distinct value is matched
    against the 100-entry name and code table, which is broadcast.
    """
    counts = huts.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    exact = F.col("state").isin([n for n, _ in US_STATES])
    odd = counts.where(F.col("state").isNull() | ~exact)
    return (
        odd.withColumn("folded", fold_state(F.col("state")))
        .join(F.broadcast(state_names(huts.sparkSession)), "folded", "left")
        .select("state", F.col("rows").cast("bigint").alias("rows"), "likely_state")
    )
