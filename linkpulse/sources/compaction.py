"""Compaction: a table's many small files rewritten as few per day."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.timeutil import utc_date

#: A day of up to so many rows ends in one file.
FILE_ROWS = 1_000_000

REPORT = "day date, n_rows bigint, files_before bigint, files_after bigint, bytes_before bigint, bytes_after bigint"


def _days(spark: SparkSession, path: str, time: Column) -> dict:
    """Per UTC day of a table: its rows, its data files in the folder and their bytes, and a sum over the rows' contents."""
    table = spark.read.parquet(path)
    # A column's own hash first: within one call nulls would leave no trace.
    content = F.xxhash64(*[F.xxhash64(c) for c in table.columns]).cast("decimal(20,0)")
    rows = table.select(utc_date(time).alias("day"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), content.alias("content"))
    files = rows.groupBy("day", "file", "size").agg(F.count("*").alias("rows"), F.sum("content").alias("content"))
    days = files.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("content").alias("content"))
    return {row["day"]: row for row in days.collect()}


def compact(spark: SparkSession, path: str, out: str, time: str = "window.start", file_rows: int = FILE_ROWS) -> DataFrame:
    """Write the Parquet table at ``path`` to the new folder ``out`` with few files per day; the files before and after, per day.

    The rows stay as they are, repeats and nulls included. A file holds rows
    of one UTC day of ``time`` only; rows without a time are a day of their
    own. A day gets one file for each ``file_rows`` rows, but never more than
    it had, so compacting again changes no count.

    The table at ``path`` isn't touched: readers keep it until they are
    pointed to ``out``, also if the run fails midway. The rows in ``out`` are
    compared with it before this returns, and a difference is an error. Drop
    the old folder when nothing reads it any more. No job may write to the
    table meanwhile. The driver receives one row per day.
    """
    before = _days(spark, path, F.col(time))
    n_files = [min(row["files"], -(-row["rows"] // file_rows)) for row in before.values()]
    first = [0, *accumulate(n_files)]
    plan = spark.createDataFrame([(day, *numbers) for day, *numbers in zip(before, first, n_files)], "_day date, _first int, _files int")
    table = spark.read.parquet(path)
    placed = table.join(F.broadcast(plan), utc_date(F.col(time)).eqNullSafe(F.col("_day")))
    file = F.col("_first") + F.pmod(F.xxhash64(*table.columns), F.col("_files")).cast("int")
    packed = placed.repartitionById(max(1, first[-1]), file).sortWithinPartitions(time).select(*table.columns)
    packed.write.option("maxRecordsPerFile", 0).parquet(out)

    after = _days(spark, out, F.col(time))
    changed = [day for day in before.keys() | after.keys() if day not in before or day not in after or any(before[day][c] != after[day][c] for c in ("rows", "content"))]
    if changed:
        raise RuntimeError(f"{out} differs from {path} in the rows of {len(changed)} days, such as {changed[0]}; keep using {path}")
    report = [(day, old["rows"], old["files"], after[day]["files"], old["bytes"], after[day]["bytes"]) for day, old in before.items()]
    return spark.createDataFrame(report, REPORT)
