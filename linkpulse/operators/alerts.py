"""Threshold alerts on forecasts, and the alert reports built on them."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite
from linkpulse.schema import METRIC_COLUMNS, READING_COLUMNS


@dataclass(frozen=True)
class AlertRule:
    """Alert when ``<metric>_pred`` is strictly above or below ``threshold``; NaN never alerts."""

    metric: str
    threshold: float
    direction: str  # "above" or "below"
    source_column: str | None = None

    def condition(self) -> Column:
        pred = F.col(f"{self.metric}_pred")
        if self.direction == "above":
            return (pred > F.lit(float(self.threshold))) & ~F.isnan(pred)  # Spark ranks NaN above all numbers
        if self.direction == "below":
            return pred < F.lit(float(self.threshold))
        raise ValueError(f"unknown direction {self.direction!r}")


# Forecast alert thresholds used when no rules table is given: latency above
# 100 ms, throughput below 50 Mbps, availability below 95 %.
DEFAULT_RULES = [
    AlertRule("latency", 100.0, "above", "avg_latency"),
    AlertRule("throughput", 50.0, "below", "avg_throughput"),
    AlertRule("availability", 95.0, "below", "avg_availability"),
]


def rules_from_table(rules: DataFrame) -> list[AlertRule]:
    """Read an ``alert_rules`` table (metric, source_column, threshold, direction).

    Of several rules that watch a metric in one direction only the one that
    alerts first matters: the smallest threshold above, the largest below. So
    the driver receives two rules per metric at most, however long the table.
    """
    first = F.when(F.col("direction") == "above", F.min("threshold")).otherwise(F.max("threshold"))
    rows = rules.groupBy("metric", "direction", "source_column").agg(first.alias("threshold")).orderBy("metric", "direction")
    return [AlertRule(r["metric"], r["threshold"], r["direction"], r["source_column"]) for r in rows.collect()]


def watched_values(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Silver in long form, ``device_id, start, source_column, value``, for the columns that ``rules`` watch.

    Rows without a device are left out, and so are rules on columns that Silver doesn't have.
    """
    named = rules.where(F.col("source_column").isin(silver.columns)).select("source_column").distinct()
    columns = sorted(row[0] for row in named.collect()) or METRIC_COLUMNS
    watched = F.inline(F.array(*(F.struct(F.lit(c).alias("source_column"), F.col(c).cast("double").alias("value")) for c in columns)))
    return silver.where("device_id IS NOT NULL").select("device_id", F.col("window.start").alias("start"), watched)


def threshold_alerts(forecasts: DataFrame, rules: list[AlertRule]) -> DataFrame:
    """Add ``<metric>_alert``, whether any rule of the metric alerts, and ``any_alert``, their OR."""
    by_metric: dict[str, list[Column]] = {}
    for rule in rules:
        by_metric.setdefault(f"{rule.metric}_alert", []).append(rule.condition())
    alerts = {name: reduce(operator.or_, conditions) for name, conditions in by_metric.items()}
    out = forecasts.withColumns(alerts)
    return out.withColumn("any_alert", reduce(operator.or_, [F.col(c) for c in alerts]))


def alert_outcomes(forecasts: DataFrame, readings: DataFrame, rules: list[AlertRule]) -> DataFrame:
    """Per metric with a rule: what became of its forecast alerts, by the readings that came in later.

    A forecast minute is judged for a metric if the device sent finite values
    of it within the minute; their mean, beyond a threshold, is a breach.
    ``n_hits`` were predicted and observed, ``n_false_alarms`` only
    predicted, ``n_missed`` only observed.

    Forecast minutes needn't start on a full minute, so each is looked up
    under the one or two clock minutes it lies in. Only readings from the
    forecast span are joined.
    """
    metrics = sorted({rule.metric for rule in rules})
    start, minute = F.unix_micros("forecast_ts"), 60_000_000
    asked = forecasts.select("device_id", start.alias("_from"), *[f"{m}_alert" for m in metrics])
    asked = asked.withColumn("_minute", F.explode(F.array_distinct(F.array(F.floor(F.col("_from") / minute), F.floor((F.col("_from") + minute - 1) / minute)))))
    first, last = forecasts.agg(F.min(start), F.max(start)).first()
    at = F.unix_micros("event_time")
    seen = readings.where(at.between(first or 0, (last or 0) + minute)).select(
        "device_id", at.alias("_at"), F.floor(at / minute).alias("_minute"), *[finite(F.col(READING_COLUMNS[m])).alias(m) for m in metrics]
    )
    both = asked.join(seen, ["device_id", "_minute"]).where((F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_from") + minute))
    alerts = [F.any_value(f"{m}_alert").alias(f"{m}_alert") for m in metrics]
    observed = both.groupBy("device_id", "_from").agg(*alerts, *[F.avg(m).alias(f"{m}_pred") for m in metrics])
    judged = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}_pred").isNotNull().alias("judged"),
            F.col(f"{m}_alert").alias("predicted"),
            reduce(operator.or_, [rule.condition() for rule in rules if rule.metric == m]).alias("observed"),
        )
        for m in metrics
    ])
    named = forecasts.sparkSession.createDataFrame([(m, False, False, False) for m in metrics], "metric string, judged boolean, predicted boolean, observed boolean")
    rows = observed.select(F.inline(judged)).unionByName(named)
    predicted, breached = F.col("judged") & F.col("predicted"), F.col("judged") & F.col("observed")
    return rows.groupBy("metric").agg(
        F.count_if("judged").alias("n_judged"),
        F.count_if(predicted).alias("n_predicted"),
        F.count_if(breached).alias("n_observed"),
        F.count_if(predicted & breached).alias("n_hits"),
        F.count_if(predicted & ~F.col("observed")).alias("n_false_alarms"),
        F.count_if(breached & ~F.col("predicted")).alias("n_missed"),
    )


def alert_counts(forecasts: DataFrame) -> DataFrame:
    """Per forecast device: its client, alerting minutes and whether any."""
    return (
        forecasts.groupBy("device_id")
        .agg(F.any_value("client_id").alias("client_id"), F.count_if(F.col("any_alert")).alias("n_alerts"))
        .withColumn("has_alert", F.col("n_alerts") > 0)
        .select("device_id", "client_id", "n_alerts", "has_alert")
    )


def alert_status(forecasts: DataFrame) -> DataFrame:
    """One row: alerting (device, minute) rows in total and whether any."""
    return forecasts.agg(F.coalesce(F.count_if(F.col("any_alert")), F.lit(0)).alias("n_alerts")).withColumn(
        "has_alert", F.col("n_alerts") > 0
    )


def forecast_series(forecasts: DataFrame, metric: str = "latency") -> DataFrame:
    """One forecast metric per device in time order."""
    return forecasts.select("device_id", "forecast_ts", F.col(f"{metric}_pred").alias("value")).orderBy(
        "device_id", "forecast_ts"
    )
