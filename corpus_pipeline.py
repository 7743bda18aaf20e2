"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet under the session's shared checkpoint folder and read again
for the next one, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import language, mixing, packing, secret_scan, simhash
from cairn.llm.jobs import MIX_WEIGHTS, SHINGLE_WORDS, SIMHASH_DISTANCE
from cairn.llm.staging import staged
from cairn.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing languages."""
    model = language.learn_languages(docs, "doc_id", "text", "lang")
    found = docs.withColumn("_found", language.language_of(docs, model)["lang"])
    lang = F.coalesce("lang", F.when(F.col("_found") != language.UNKNOWN, F.col("_found")))
    readable = (F.col("_found") != language.UNKNOWN) | (F.lit(not model.languages) & F.col("text").rlike(r"\p{L}"))
    return found.filter(readable).withColumn("lang", lang).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A missing id counts as the largest.  Different texts under one id are
    different documents.
    """
    identity = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text"))
    known = docs.withColumn("_identity", identity)
    groups = simhash.simhash_groups(known, SHINGLE_WORDS, SIMHASH_DISTANCE, doc_id="_identity")
    kept = groups.filter("doc_id = component").select(F.col("doc_id").alias("_identity"))
    return known.join(kept, "_identity", "left_semi").dropDuplicates(["_identity"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    hidden = docs.withColumn("text", secret_scan.without_secrets(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their target weights.

    A document appears as often as the mix takes its words, rounded, and in the
    order of the mix, so every stretch of the result holds the sources as
    weighted.
    """
    taken, _ = mixing.mix_sources(docs, MIX_WEIGHTS, keep=docs.columns)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    used = taken.filter("taken > 0").select("doc", F.explode(F.slice("slots", F.lit(1), copies)).alias("slot"))
    return used.repartitionByRange("slot").sortWithinPartitions("slot").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay every document's tokens out in sequences of 4096.

    A null text is an empty document: its only token is the closing one.
    ``ids`` are little-endian unsigned 16-bit numbers.  Places are found from
    the lengths alone and joined to them, so the tokens are moved only once.
    """
    numbered = packing.token_pieces(docs, id_bytes=2).withColumn("piece", F.monotonically_increasing_id())
    pieces = staged(numbered, "token-pieces", compression="zstd")
    places = packing.assign_sequences(pieces.select("piece", "doc_id", "start", "length"), ["doc_id", "start"])
    return pieces.join(places.select("piece", "sequence_id", "offset"), "piece").drop("piece")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
