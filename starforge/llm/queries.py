"""The operators applied to whole tables of a folder, with the parameters used in production.

Each function takes (spark, folder) and returns a DataFrame. Tokenizer files are found in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (byte_pairs, fingerprints, nearest, packing, phrases, quality, repeats, secret_scan, sharding, simhash,
                           toxicity, url_rules, whitening)
from starforge.llm.storage import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(128))
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
QUERY_STEP = 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot and shard."""
    return sharding.place(read_table(spark, folder, "documents"), "doc_id", SHARDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text, by its metadata and by both, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs, training_labels(spark, folder)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece of a document."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, from labels of the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    machine = toxicity.fit(docs, training_labels(spark, folder))
    return toxicity.score(docs, machine).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least doc_id of its near copies."""
    return simhash.groups(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and what they show of their likeness."""
    return fingerprints.compare_edits(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides each page's url, and its verdict."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return url_rules.judge(read_table(spark, folder, "pages"), rules)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in secret_scan.BASE_RULES]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, rule.kind)).alias(rule.kind) for rule in secret_scan.BASE_RULES]
    counts = [(F.size("spans") - count).cast("long").alias(f"n_{rule.kind}") for rule, count in zip(secret_scan.BASE_RULES, counts)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words keep together most."""
    return phrases.collocations(read_table(spark, folder, "documents")).withColumn("rank", F.col("rank").cast("long"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first principal components, whitened."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
