"""Maintenance planned days ahead, from each device's long-run trend."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite
from linkpulse.functions.timeutil import duration_micros
from linkpulse.operators.alerts import watched_values
from linkpulse.session import ship_package


def change_per_day(hours: np.ndarray, levels: np.ndarray) -> float | None:
    """Median change per day over all pairs of hours that lie whole days apart; None without such a pair.

    Only equal hours of the day are compared, so the daily cycle cancels
    out, and the median holds against days that are out of line (Hirsch,
    Slack and Smith, 1982). ``hours`` are numbered from any midnight, each
    once. A year of hours has 1.6 million pairs.
    """
    found = []
    for hour in range(24):
        same = np.flatnonzero(hours % 24 == hour)
        same = same[np.argsort(hours[same])]
        days, level = hours[same] // 24, levels[same]
        found += [(level[k:] - level[:-k]) / (days[k:] - days[:-k]) for k in range(1, len(same))]
    return float(np.median(np.concatenate(found))) if found else None


def _trend(rows: pa.Table) -> pa.Table:
    hours, levels = rows["hour"].to_numpy(), rows["level"].to_numpy()
    change = change_per_day(hours, levels)
    if change is None:
        return rows.select(["device_id", "source_column", "level"]).append_column("change_per_day", rows["level"]).slice(0, 0)
    latest = float(np.median(levels[hours > hours.max() - 24]))
    return rows.select(["device_id", "source_column"]).slice(0, 1).append_column("level", pa.array([latest])).append_column("change_per_day", pa.array([change]))


def maintenance_plan(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Per device and alert rule: the metric's level, its change per day, and the days until it reaches the threshold.

    An hour's level is the median of its windows' finite values, all clients
    of the device together; ``level`` is the median over the device's last 24
    hours with the metric. ``days_left`` is 0 beyond the threshold and null if
    the metric doesn't move towards it. Devices without two levels at the same
    hour of different days, and rows without a device or a start, are left out.

    Windows become hourly levels before a device's history meets in one task,
    so that task holds 16 bytes an hour and metric.
    """
    ship_package(silver.sparkSession)
    values = watched_values(silver, rules).withColumn("value", finite(F.col("value"))).where("value IS NOT NULL AND start IS NOT NULL")
    hour = F.floor(F.unix_micros("start") / duration_micros("1 hour")).alias("hour")
    levels = values.groupBy("device_id", "source_column", hour).agg(F.median("value").alias("level"))
    trends = levels.groupBy("device_id", "source_column").applyInArrow(_trend, "device_id string, source_column string, level double, change_per_day double")
    above = F.col("direction") == "above"
    to_go = F.when(above, F.col("threshold") - F.col("level")).otherwise(F.col("level") - F.col("threshold"))
    nearing = F.when(above, F.col("change_per_day")).otherwise(-F.col("change_per_day"))
    days_left = F.when(to_go < 0, 0.0).when(nearing > 0, F.try_divide(to_go, nearing))
    return trends.join(rules, "source_column").select("device_id", "metric", "level", "change_per_day", days_left.alias("days_left"))
