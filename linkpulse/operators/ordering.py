"""Global positions (1, 2, 3, ...) over a sort order, without one-task windows.

A ``row_number()`` over an unpartitioned window pulls every row into a single
task. Here the rows are range-partitioned and sorted by Spark, each task
numbers its own rows, and a small table of per-partition counts (one number
per partition) turns local numbers into global positions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its partition in the low 33 bits


def sorted_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted over the cluster, with the number of each row's partition as ``_pid``.

    ``_mid`` holds the row's place in its partition in its low bits. The rows
    are checkpointed to the shared folder, so every later pass sees the same
    partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write reuse the sorted rows
    # instead of sorting again.
    rows = numbered.checkpoint(eager=True)
    numbered.unpersist()
    return rows


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` in the given order with a 1-based ``name`` column.

    The order must be total (ties broken by the sort keys) for positions to
    be reproducible.
    """
    sorted_df = sorted_rows(df, order)
    counts = dict(
        (r["_pid"], r["n"]) for r in sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_parts = sorted_df.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_col = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_pid") + 1)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    cols = [c for c in df.columns]
    # Rows stay in partition order, which is position order.
    return sorted_df.select((offset_col + local + F.lit(1)).cast("int").alias(name), *cols)
