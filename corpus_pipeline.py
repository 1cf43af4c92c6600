"""From raw documents to packed training sequences: filter, deduplicate, mask secrets, pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works on all documents that the
step before kept, and returns them with the columns of ``documents``; the last returns the packed
pieces. ``run`` applies them one after another and writes what lies between below the checkpoint
folder, so a lost executor never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import packing, quality, secret_scan, simhash, toxicity
from starforge.llm.queries import tokenizer_file, training_labels
from starforge.llm.storage import keep, read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit(docs, training_labels(spark, folder))
    found = quality.quality(F.col("text"), F.col("lang"), F.col("source"), model)
    return docs.where(found["score"] >= quality.KEEP_FROM)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    machine = toxicity.fit(docs, training_labels(spark, folder))
    return docs.where(toxicity.toxicity(F.col("text"), machine) < toxicity.TOXIC_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the least id.

    Rows that share an id are told apart by their text, the least hash first; a row without an id comes
    last. Of rows with equal id and text one stays.
    """
    grouped = keep(simhash.groups(docs), "groups")
    # Only rows with their group's least id can stay, so a large group is never brought together.
    least_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    leading = grouped.where(least_id).groupBy("component", "doc_id", "text_hash").count()
    shared = (leading.groupBy("component").agg(F.min("text_hash").alias("first"), F.count(F.lit(1)).alias("texts"))
              .where("texts > 1").select("component", "first"))
    further = leading.join(shared, "component").where("text_hash > first")
    dropped = grouped.where(~least_id).select("doc_id", "text_hash").union(further.select("doc_id", "text_hash"))
    repeated = leading.where("count > 1").select("doc_id", "text_hash")

    def joined(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        same_text = F.xxhash64(F.coalesce(rows["text"], F.lit(""))) == listed["text_hash"]
        return rows.join(listed, rows["doc_id"].cast("long").eqNullSafe(listed["doc_id"]) & same_text, how)

    rest = joined(docs, dropped, "left_anti")
    if repeated.isEmpty():
        return rest
    once = joined(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return joined(rest, repeated, "left_anti").unionByName(once)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials in the texts; every document stays."""
    return (docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of equal length, one row per piece, with its ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents in ``folder`` that pass the filters."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
