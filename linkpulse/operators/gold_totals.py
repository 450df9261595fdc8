"""Gold kept up to date from stored totals, so that an update reads only new windows.

Each batch of windows leaves a few sums per client under its own name. The
gold summary adds up those of all batches. Landing a batch again replaces its
sums, so a repeated run counts every window once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.rounding import round_half_away
from linkpulse.functions.timeutil import as_of_literal
from linkpulse.schema import METRIC_COLUMNS


def add_windows(windows: DataFrame, totals: str, batch: str) -> None:
    """Store the sums of a batch of Silver windows per client in the folder ``totals``."""
    sums = [F.sum(c).alias(f"{c}_sum") for c in METRIC_COLUMNS] + [F.count(c).alias(f"{c}_n") for c in METRIC_COLUMNS]
    per_client = windows.groupBy("client_id").agg(*sums, F.sum("n_anomalies").alias("n_anomalies"), F.sum("n_samples").alias("n_samples"))
    per_client.write.mode("overwrite").parquet(f"{totals.rstrip('/')}/batch={batch}")


def gold_from_totals(spark: SparkSession, totals: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The gold summary of all batches in ``totals``, as ``client_summary`` gives it for their windows together."""
    means = [round_half_away(F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")), 2).alias(c) for c in METRIC_COLUMNS]
    return (
        spark.read.parquet(totals)
        .groupBy("client_id")
        .agg(*means, F.sum("n_anomalies").alias("total_anomalies"), F.sum("n_samples").alias("total_samples"))
        .withColumn("computed_at", as_of_literal(as_of))
    )
