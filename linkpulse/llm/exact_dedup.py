"""Exact duplicates among texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.work import HOT_SHARE, written

#: Bits that mark the hashes of several rows, 16 MB in all, for telling most other texts apart before they move.
MARKS = 1 << 27


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def marked(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Those ``rows`` whose ``hash`` may be one of ``hashes``, without a shuffle of the rows.

    Every hash of ``hashes`` sets one of ``MARKS`` bits, which are broadcast.
    """
    place = F.pmod(F.xxhash64("hash"), F.lit(MARKS))
    bits = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the one that stays of those with an equal text: the smallest id.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per row of ``docs``; ids are unique and not null.
    Null texts count as empty and form a group like any other.

    Rows are grouped by a 128-bit hash of their text. Only texts whose hash
    occurs again are compared by their bytes, so that two texts that share a
    hash stay apart; of those, each task passes on every distinct text once.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    texts = texts.select("id", "text", content_hash(F.col("text")).alias("hash"))
    rows = written(texts.select("id", "hash", F.sha2("text", 256).alias("text_sha256")), "texts")
    again = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    groups = marked(texts, again).groupBy("hash", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = written(groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text-groups")
    # Rows of very large groups would meet in one task; there are at most HOT_SHARE such groups.
    large = F.col("group_size") > rows.count() / HOT_SHARE
    first = rows.join(F.broadcast(groups.where(large)), "text_sha256", "left")
    others = first.where("keep_id is null").select("id", "text_sha256").join(groups.where(~large), "text_sha256", "left")
    columns = ["id", "keep_id", "group_size", "text_sha256"]
    found = first.where("keep_id is not null").select(*columns).unionByName(others.select(*columns))
    keep = F.coalesce("keep_id", "id")
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (F.col("id") == keep).alias("kept"), "text_sha256")
