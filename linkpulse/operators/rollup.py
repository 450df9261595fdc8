"""Readings to event-time windows (Silver), and Silver to per-client gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.rounding import round_half_away
from linkpulse.functions.timeutil import as_of_literal


def rollup(readings: DataFrame, window: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Per (tumbling window, client, device): three means, anomalies, samples.

    Windows are ``[start, end)`` and aligned to the epoch, so one-day windows
    run midnight to midnight UTC. Rows without an event time fall out. Means
    skip null metrics; ``n_anomalies`` counts ``is_anomaly`` true and is null
    when every label is null; ``n_samples`` counts every row. Null ids form
    their own groups.

    The same function serves batch and streaming input; on a watermarked
    stream it becomes a stateful aggregate. Partial aggregation runs before
    the shuffle, so a device holding a large share of readings sends one
    partial row per window and task, not its readings.
    """
    return readings.groupBy(F.window(F.col(time_col), window).alias("window"), "client_id", "device_id").agg(
        F.avg("latency_ms").alias("avg_latency"),
        F.avg("throughput_mbps").alias("avg_throughput"),
        F.avg("availability_pct").alias("avg_availability"),
        F.sum(F.col("is_anomaly").cast("long")).alias("n_anomalies"),
        F.count(F.lit(1)).alias("n_samples"),
    )


def flatten_window(silver: DataFrame) -> DataFrame:
    """Serving shape of Silver: ``window`` replaced by ``window_start``."""
    return silver.select(
        F.col("window.start").alias("window_start"),
        "client_id",
        "device_id",
        "avg_latency",
        "avg_throughput",
        "avg_availability",
        "n_anomalies",
        "n_samples",
    )


def client_summary(silver: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Gold: one row per client over its Silver windows.

    The three means are plain means of window means (not weighted by
    ``n_samples``), rounded to 2 decimals with halves away from zero.
    ``total_anomalies`` is null when every window's count is null;
    ``computed_at`` is ``as_of`` (the run's start by default) on every row.
    """
    return silver.groupBy("client_id").agg(
        round_half_away(F.avg("avg_latency"), 2).alias("avg_latency"),
        round_half_away(F.avg("avg_throughput"), 2).alias("avg_throughput"),
        round_half_away(F.avg("avg_availability"), 2).alias("avg_availability"),
        F.sum("n_anomalies").alias("total_anomalies"),
        F.sum("n_samples").alias("total_samples"),
    ).withColumn("computed_at", as_of_literal(as_of))
