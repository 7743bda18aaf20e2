"""Clean tables from captured topics: each item once, unusable records set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.codecs import encode_delimited
from cairn.operators.catalogue import MESSAGE_FIELDS
from cairn.operators.fixes import decode_fixes
from cairn.operators.states import fold_state, is_blank, state_names
from cairn.schemas import FIX_COLUMNS, HUT_COLUMNS
from cairn.sources.topics import message_frame

# The fields of a fix with the time first: Spark sorts by them, and vehicle ids begin alike.
FIX_SORT = sorted(FIX_COLUMNS, key=lambda c: c != "timestamp")

# status|system|name|state; further separators belong to the name.
HUT_SEPARATORS = 3


def judged_fixes(records: DataFrame) -> DataFrame:
    """Every fix record decoded, with its ``value``, ``broker_time`` and ``reason``.

    ``reason`` says why a record is unusable: its payload is empty or lacks a
    readable value for some of the six fields.  It is null for complete fixes.
    """
    fixes = decode_fixes(records.withColumnRenamed("timestamp", "broker_time"), keep=("value", "broker_time"))
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in FIX_COLUMNS])
    empty = F.coalesce(F.octet_length("value"), F.lit(0)) == 0
    reason = F.when(empty, "empty payload").when(missing != "", F.concat(F.lit("no readable "), missing))
    return fixes.withColumn("reason", reason)


def merge_copies(fixes: DataFrame) -> DataFrame:
    """One row per distinct fix, with the number of its records in ``copies``.

    Records are copies when all six fields agree.  ``partition`` and ``offset``
    are those of the copy that reached the broker first.
    """
    first = F.min(F.struct("broker_time", "partition", "offset")).alias("first")
    merged = fixes.groupBy(*FIX_SORT).agg(first, F.count("*").alias("copies"))
    return merged.select("first.partition", "first.offset", *FIX_COLUMNS, "copies")


def judged_huts(records: DataFrame) -> DataFrame:
    """Every hut record with ``reason`` and the four fields of its message.

    ``reason`` is null for messages of at least four fields; the text ``null``
    stands for a missing field.
    """
    parts = F.split(F.col("value").cast("string"), r"\|", -1)
    cells = {
        "status": F.get(parts, F.lit(0)),
        "system": F.get(parts, F.lit(1)),
        "name": F.array_join(F.slice(parts, 3, F.greatest(F.size(parts) - HUT_SEPARATORS, F.lit(0))), "|"),
        "state": F.element_at(parts, -1),
    }
    empty = F.coalesce(F.octet_length("value"), F.lit(0)) == 0
    reason = F.when(empty, "empty payload").when(F.size(parts) <= HUT_SEPARATORS, "too few fields")
    return records.select("*", reason.alias("reason"), *[F.nullif(c, F.lit("null")).alias(n) for n, c in cells.items()])


def latest_huts(messages: DataFrame) -> DataFrame:
    """Each (system, name, state) once, with the status of its latest record."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "status")).alias("latest")
    huts = messages.groupBy("system", "name", "state").agg(latest, F.count("*").alias("messages"))
    return huts.select(
        "system", "name", "state", F.col("latest.status").alias("status"), F.col("latest.timestamp").alias("last_published"), "messages"
    )


def judged_catalogue(huts: DataFrame) -> DataFrame:
    """Every catalogue row unchanged, with ``reason`` and the full name of its state in ``likely_state``.

    ``reason`` says why a row is unusable: a message field (status, system, name
    or state) is null or blank, or the state is not one of the 50 US states.
    States are recognised by name or postal code, whatever their case, accents
    and white space.
    """
    named = huts.withColumn("folded", fold_state(F.col("state"))).join(F.broadcast(state_names(huts.sparkSession)), "folded", "left")
    missing = F.concat_ws(", ", *[F.when(is_blank(F.col(c)), F.lit(c)) for c in MESSAGE_FIELDS])
    reason = F.when(missing != "", F.concat(F.lit("no "), missing)).when(F.col("likely_state").isNull(), "unknown state")
    return named.select(*HUT_COLUMNS, "likely_state", reason.alias("reason"))


def distinct_huts(judged: DataFrame) -> DataFrame:
    """Each usable catalogue row once, its state spelt in full, with the number of its ``copies``."""
    usable = judged.where(F.col("reason").isNull()).withColumn("state", F.col("likely_state"))
    return usable.groupBy(*HUT_COLUMNS).agg(F.count("*").alias("copies"))


def compared_huts(candidates: DataFrame, published: DataFrame) -> DataFrame:
    """Each hut and status among candidate messages, and how it differs from what a topic holds.

    ``candidates`` are messages, ``published`` the result of ``latest_huts``.
    ``change`` is ``new`` for a hut that the topic lacks, ``status`` for one whose
    latest status there differs, ``ambiguous`` for one whose candidates carry
    different statuses, and null otherwise.
    """
    hut = ("system", "name", "state")
    messages = judged_huts(candidates.select("value").distinct()).select("status", *hut)
    # Each distinct message is one status of its hut.
    statuses = messages.groupBy(*hut).agg(F.count("*").alias("statuses"))
    known = published.select(*hut, F.col("status").alias("last_status"), F.lit(True).alias("known"))
    change = (
        F.when(F.col("statuses") > 1, "ambiguous")
        .when(F.col("known").isNull(), "new")
        .when(~F.col("status").eqNullSafe(F.col("last_status")), "status")
    )
    compared = _join_huts(_join_huts(messages, statuses, hut), known, hut)
    return compared.select(*message_frame(encode_delimited(list(MESSAGE_FIELDS))), "status", *hut, change.alias("change"))


def _join_huts(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join on ``keys`` where nulls equal each other."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same, "left").drop(*[f"_{k}" for k in keys])
