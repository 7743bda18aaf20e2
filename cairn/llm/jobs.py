"""Jobs over a folder of corpus tables, each ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import divergence, fingerprints, language, licenses, mixing, packing, secret_scan, sharding, simhash, toxicity, url_filter, vectors
from cairn.llm.staging import staged
from cairn.sources.tables import read_table

SHARDS = 24
MIX_WEIGHTS = [3, 1, 2]
SHINGLE_WORDS = 3
SIMHASH_DISTANCE = 3
VECTOR_COSINE = 0.93
# Host, path and verdict; a rule holds for its host's subdomains too.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot: equal texts together, row counts at most one apart."""
    text = F.col("text")
    docs = staged(
        read_table(spark, folder, "documents").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
            text.isNull().alias("missing"),
        ),
        "documents",
    )
    links = docs.filter("not missing").select("row", "link")
    placed = sharding.balanced_shards(docs.select("row"), links, SHARDS)
    return docs.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.url_verdicts(read_table(spark, folder, "pages"), rules)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's fingerprint, and how it compares with an edited copy and the next text."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group at cosine 0.93, within its label."""
    found = vectors.similar_vectors(read_table(spark, folder, "embeddings"), VECTOR_COSINE)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.simhash_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the documents that matches a licence template."""
    templates = spark.createDataFrame(licenses.LICENSE_TEMPLATES, "license string, text string")
    return licenses.license_matches(read_table(spark, folder, "documents"), templates)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of the pattern matches."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans(docs).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "format")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, _, _ in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, and where it first does."""
    taken, _ = mixing.mix_sources(read_table(spark, folder, "documents"), MIX_WEIGHTS, keep=["doc_id"])
    return taken.select("doc.doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.assign_sequences(digests, ["doc_id", "start"])
    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a third of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.filter(~held_out), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
