"""Keyed merge of Silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.schema import SILVER_SCHEMA

KEY = ["window", "client_id", "device_id"]
#: What decides between rows of one key, in this order.
RANKED = ["n_samples", "avg_latency", "avg_throughput", "avg_availability", "n_anomalies"]


def merge_windows(*tables: DataFrame) -> DataFrame:
    """One row per window, client and device of all ``tables``: the greatest, taken whole.

    Rows of a key are compared by ``n_samples``, then the three means and
    ``n_anomalies``; null is smallest, NaN largest. Null ids match null ids.
    So a window that was rebuilt from more readings replaces the one that
    landed first, whatever the order of the tables, and merging again changes
    nothing. Each task passes on one row per key.
    """
    rows = reduce(DataFrame.unionByName, (table.select(*KEY, *RANKED) for table in tables))
    best = rows.groupBy(*KEY).agg(F.max(F.struct(*RANKED)).alias("best")).select(*KEY, "best.*")
    return best.select(*SILVER_SCHEMA.names)
