"""Work tables, joins to classes of very uneven size, and byte views of text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.session import run_dir

#: A class is hot if it holds more than one in this many rows, so there are fewer hot classes than this.
HOT_SHARE = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and read back from a new table in the shared work folder.

    Cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def attach(rows: DataFrame, classes: DataFrame, key: str, size: str) -> DataFrame:
    """Join each of ``rows`` to the class with its ``key``; ``classes`` has one row per key.

    ``size`` is the column with the number of rows of a class. The join on
    the key leaves out hot classes, whose rows would meet in one task. They
    are at most ``HOT_SHARE`` in number and are broadcast instead. ``rows``
    is read three times, so pass a written table.
    """
    least = rows.count() / HOT_SHARE
    hot = F.broadcast(classes.where(F.col(size) > least))
    usual = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(usual.join(classes.where(F.col(size) <= least), key))


def in_blocks(rows: DataFrame, keys: list[str], spread_by: str, limit: int) -> DataFrame:
    """Deal the rows of each key out into blocks of about ``limit`` rows for comparing them.

    Adds ``block`` and ``blocks``, the key's number of blocks. Keys with a
    single row are dropped, as there is nothing to compare.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("blocks"))
    return rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(spread_by, F.lit("block")), "blocks").cast("int"))


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string array without nulls, end to end, and where each value starts; plus the end."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def by_size(texts: pa.Array, most: int = 4 << 20):
    """Slices of ``texts`` of about ``most`` bytes, to bound the memory of vectorised work; a longer text is alone."""
    _, at = as_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
