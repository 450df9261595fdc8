"""Turns raw documents into packed training sequences.

Toxic documents go, then copies, then near copies; secrets are taken out of
the texts that stay, and these are tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import queries
from linkpulse.llm.exact_dedup import exact_groups
from linkpulse.llm.secrets import secrets
from linkpulse.llm.simhash import near_duplicates
from linkpulse.llm.work import table, unused, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text isn't toxic."""
    score = unused(docs, "toxicity")
    return queries.scored_for_toxicity(spark, docs, sf_dir, score).where(F.col(score) < queries.TOXIC).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the smallest id."""
    return docs.join(exact_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicates(docs, width=3, radius=3).where("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def take_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; in their texts the kind of each secret stands in its place."""
    name = unused(docs, "redacted")
    found = docs.withColumn(name, secrets(F.col("text"))["redacted"])
    found = found.withColumn("text", F.coalesce(name, "text"))
    return found.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in which training sequence."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", take_out_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each reads what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
