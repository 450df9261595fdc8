"""Object listings of the lake, for freshness checks and data-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None, bucket: str | None = None) -> DataFrame:
    """List every file under ``path`` with its size and modification time.

    Uses the ``binaryFile`` source without selecting ``content``, so no file
    is read; the listing itself is distributed for large folders. Output
    matches a bucket listing: ``object_uri, bucket, object_key, size_bytes,
    modified_at``, with keys relative to ``path`` and ``bucket`` the given
    name (default: the folder's last path segment), so the health checks
    run on it as on an inventory table.

    Spark's file index skips names that start with ``_`` or ``.`` and
    zero-length files, so this lists data files only. A missing folder gives
    an empty listing.
    """
    root = path.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    name = bucket or root.rstrip("/").rsplit("/", 1)[-1]
    schema = "object_uri string, bucket string, object_key string, size_bytes bigint, modified_at timestamp"
    try:
        files = reader.load(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    uri = F.col("path")
    # Keys are what follows the listed folder in each file's URI.
    key = F.regexp_replace(uri, r"^.*?" + _escape(root.split("://")[-1].lstrip("/")) + "/", "")
    return files.select(
        uri.alias("object_uri"),
        F.lit(name).alias("bucket"),
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
