"""The operators of this package applied to whole tables, with the parameters used in production.

Each query takes the session and the folder of the tables and returns one row
per document, piece, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import html_text, language, quality, tokens, toxicity
from linkpulse.llm.conversation_trie import ordered_turns, prefix_trie, sequences
from linkpulse.llm.exact_dedup import exact_groups
from linkpulse.llm.features import held_out
from linkpulse.llm.hard_negatives import hard_negatives
from linkpulse.llm.packing import pack, pieces
from linkpulse.llm.secrets import BASE_RULES, secrets
from linkpulse.llm.simhash import near_duplicates
from linkpulse.llm.token_counts import token_count
from linkpulse.llm.vectors import near_vectors
from linkpulse.llm.work import table, written

#: Tokens of a training sequence.
SEQUENCE = 4096
#: Tokens that a document may have before it counts as too long for one context.
CONTEXT = 2048
#: Score from which a text counts as toxic.
TOXIC = 0.7
#: The token that ends a document, as its id's four bytes.
END = b"\x01\x00\x00\x00"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(docs: DataFrame) -> DataFrame:
    """Documents as pieces packed into sequences of 4096 tokens, a checksum in place of the ids."""
    ids = F.concat(tokens.word_ids(F.col("text"), vocabulary("word_bpe_49k.json")), F.lit(END))
    cut = pieces(docs.select("doc_id", "text"), ids, SEQUENCE)
    rows = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(rows, ["doc_id", "piece"], SEQUENCE).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenised and packed: where each of its pieces lies in which sequence."""
    return packed(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"), width=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return exact_groups(table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as counts and digests."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, folder, "documents").select("doc_id", tokens.byte_ids(F.col("text"), path).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it: counts of the base kinds and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", secrets(F.col("text"))["spans"].alias("found"))
    kinds = [kind for kind, *_ in BASE_RULES]
    counts = [F.size(_of_kinds(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return docs.select("doc_id", *counts, F.sha2(_listed(_of_kinds(F.col("found"), *kinds)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language, learned from the two thirds that aren't held out."""
    docs = table(spark, folder, "documents")
    profiles = language.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the quality that a model of the labels gives its text."""
    docs = table(spark, folder, "documents")
    model = quality.learn(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scored_for_toxicity(spark: SparkSession, docs: DataFrame, folder: str, name: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of their text, as ``name``, by a model of the labels of the tables' documents."""
    model = toxicity.learn(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.withColumn(name, toxicity.toxicity(F.col("text"), model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the toxicity of its text."""
    scored = scored_for_toxicity(spark, table(spark, folder, "documents"), folder)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links to others of its label and the smallest id reachable over them."""
    return near_vectors(table(spark, folder, "embeddings"), least=0.98)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page with its main text."""
    pages = table(spark, folder, "pages")
    texts = pages.select("page_id", "url", html_text.extracted(F.col("html"), html_text.learn(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its text in bytes and tokens, and whether it is too long for one context."""
    docs = table(spark, folder, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding and each of its positives, the negatives that score nearly as high.

    Components are rounded down to whole 256ths, so that scores are exact.
    Every seventh embedding moves to the next of the ten labels, as noise
    that negatives must stand.
    """
    vectors = table(spark, folder, "embeddings")
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda v: F.when(F.abs(v) < 2.0**45, F.floor(v * 256).cast("double")).otherwise(v * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", whole.alias("embedding"), label.alias("label")), F.col("vec_id") % 100 == 0)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each regrown from the first turns of its group's first conversation.

    Twenty conversations in a row are a group. Each begins with the first 0 to
    3 turns of the group's first one, by a checksum of its number, in place of
    as many of its own. That is how conversations branch off from a shared
    opening when answers are sampled again.
    """
    turns = written(ordered_turns(table(spark, folder, "conversations")), "turns")
    borrowed = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    convs = turns.select("conv_id").distinct()
    opening = turns.where((F.col("conv_id") % 20 == 0) & (F.col("position") < 3)).withColumnRenamed("conv_id", "group")
    openings = convs.withColumn("group", F.col("conv_id") - F.col("conv_id") % 20).join(opening, "group").where(F.col("position") < borrowed)

    def placed(rows: DataFrame, source: int) -> DataFrame:
        return rows.select("conv_id", F.struct(F.lit(source).alias("source"), "position").alias("place"), "id", "words")

    named = convs.select("conv_id", F.lit(0).cast("bigint").alias("position"), F.lit(None).cast("binary").alias("id"), F.lit(0).alias("words"))
    own = turns.where(F.col("position") >= borrowed)
    return prefix_trie(sequences(placed(named, 0).unionByName(placed(openings, 0)).unionByName(placed(own, 1))))
