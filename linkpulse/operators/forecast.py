"""Per-device forecasting: eligibility, owner, horizon, straight-line model.

Every per-device figure here is one hash aggregate grouped by ``device_id``
(partial aggregation first, so a busy device costs no more than a quiet one),
followed by a narrow ``explode`` over the horizon. Nothing loops over devices
on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite
from linkpulse.functions.timeutil import duration_micros
from linkpulse.operators.alerts import AlertRule, threshold_alerts
from linkpulse.schema import FORECAST_COLUMNS, FORECAST_METRICS

HORIZON = 30
STEP = "1 minute"
MIN_POINTS = 10


def _start() -> Column:
    return F.col("window.start")


def owner_expr() -> Column:
    """Client on the device's earliest row; ties to the smallest id, nulls last."""
    order = F.struct(_start(), F.col("client_id").isNull(), F.col("client_id"))
    return F.min_by(F.col("client_id"), order)


def eligible_series(silver: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Devices with at least ``min_points`` rows (repeats counted)."""
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= min_points)
    )


def device_owner(silver: DataFrame) -> DataFrame:
    """The client a device's forecasts are reported under (its first client)."""
    return silver.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(owner_expr().alias("client_id"))


def future_grid(silver: DataFrame, periods: int = HORIZON, step: str = STEP) -> DataFrame:
    """``periods`` future stamps after each device's own last window start."""
    step_us = duration_micros(step)
    last = silver.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.max(_start()).alias("_last"))
    return last.select(
        "device_id", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step_no"), "_last"
    ).select(
        "device_id",
        F.col("step_no").cast("int"),
        F.timestamp_micros(F.unix_micros("_last") + F.col("step_no") * F.lit(step_us)).alias("forecast_ts"),
    )


def _x_seconds() -> Column:
    return F.unix_micros(_start()) / F.lit(1e6)


def line_stats(silver: DataFrame, metrics: dict[str, str] | None = None, min_points: int = MIN_POINTS) -> DataFrame:
    """One row per eligible device with a least-squares line per metric.

    Columns: ``device_id, client_id, _last`` and per metric ``<m>_n``
    (finite values; others don't count), ``<m>_slope``, ``<m>_xbar``, ``<m>_ybar``. Time is in
    seconds; the fitted line is evaluated as ``ybar + slope * (x - xbar)`` so
    no large intercept cancels. The slope is null when all values share one
    time, and the line is then their mean.
    """
    metrics = metrics or FORECAST_METRICS
    x = _x_seconds()
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max(_start()).alias("_last"), owner_expr().alias("client_id")]
    for m, col in metrics.items():
        y = finite(F.col(col))
        aggs += [
            F.regr_count(y, x).alias(f"{m}_n"),
            F.regr_slope(y, x).alias(f"{m}_slope"),
            F.regr_avgx(y, x).alias(f"{m}_xbar"),
            F.regr_avgy(y, x).alias(f"{m}_ybar"),
        ]
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(*aggs)
        .where(F.col("_rows") >= min_points)
    )


def _line_at(m: str, x_future: Column) -> Column:
    slope = F.coalesce(F.col(f"{m}_slope"), F.lit(0.0))
    return F.col(f"{m}_ybar") + slope * (x_future - F.col(f"{m}_xbar"))


def linear_forecast_long(
    silver: DataFrame, periods: int = HORIZON, step: str = STEP, metrics: dict[str, str] | None = None
) -> DataFrame:
    """Straight-line forecasts in long form: device, metric, time, prediction.

    A metric with fewer than 2 finite values on a device is absent for
    that device; the other metrics still appear.
    """
    metrics = metrics or FORECAST_METRICS
    step_us = duration_micros(step)
    stats = line_stats(silver, metrics)
    per_metric = stats.select(
        "device_id",
        "_last",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"{m}_n").alias("n"),
                        F.col(f"{m}_slope").alias("slope"),
                        F.col(f"{m}_xbar").alias("xbar"),
                        F.col(f"{m}_ybar").alias("ybar"),
                    )
                    for m in metrics
                ]
            )
        ).alias("_m"),
    ).where(F.col("_m.n") >= 2)
    steps = per_metric.select(
        "device_id", "_last", "_m.*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k")
    )
    ts_us = F.unix_micros("_last") + F.col("_k") * F.lit(step_us)
    pred = F.col("ybar") + F.coalesce(F.col("slope"), F.lit(0.0)) * (ts_us / F.lit(1e6) - F.col("xbar"))
    return steps.select("device_id", "metric", F.timestamp_micros(ts_us).alias("forecast_ts"), pred.alias("pred"))


def align_forecasts(long: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Long forecasts to one row per (device, time) that has every metric.

    A conditional aggregate per metric replaces a chain of inner joins; a
    (device, time) pair missing any metric is dropped, nothing is filled in.
    """
    metrics = metrics or list(FORECAST_METRICS)
    aggs = []
    for m in metrics:
        aggs += [
            F.max(F.when(F.col("metric") == F.lit(m), F.col("pred"))).alias(f"{m}_pred"),
            F.count_if(F.col("metric") == F.lit(m)).alias(f"_{m}_n"),
        ]
    wide = long.groupBy("device_id", "forecast_ts").agg(*aggs)
    complete = reduce_and([F.col(f"_{m}_n") > 0 for m in metrics])
    return wide.where(complete).select("device_id", "forecast_ts", *[f"{m}_pred" for m in metrics])


def reduce_and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def linear_forecast(
    silver: DataFrame,
    rules: list[AlertRule],
    periods: int = HORIZON,
    step: str = STEP,
    metrics: dict[str, str] | None = None,
) -> DataFrame:
    """Straight-line forecasts of all metrics with threshold alerts (wide).

    One aggregate per device gives the lines, the owner and the last window;
    a device lacking 2 finite values for any metric gets no rows.
    """
    metrics = metrics or FORECAST_METRICS
    step_us = duration_micros(step)
    stats = line_stats(silver, metrics).where(reduce_and([F.col(f"{m}_n") >= 2 for m in metrics]))
    steps = stats.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    ts_us = F.unix_micros("_last") + F.col("_k") * F.lit(step_us)
    x_future = ts_us / F.lit(1e6)
    wide = steps.select(
        "client_id",
        "device_id",
        F.timestamp_micros(ts_us).alias("forecast_ts"),
        *[_line_at(m, x_future).alias(f"{m}_pred") for m in metrics],
    )
    return threshold_alerts(wide, rules).select(*FORECAST_COLUMNS)
