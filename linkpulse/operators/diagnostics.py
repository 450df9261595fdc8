"""Diagnostics: how late readings arrive, how flags meet labels, how well
forecasts hold up on history they did not see."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.timeutil import duration_micros, utc_date
from linkpulse.operators.alerts import AlertRule, watched_values
from linkpulse.operators.forecast import HORIZON, linear_forecast
from linkpulse.operators.quantiles import exact_quantiles
from linkpulse.schema import FORECAST_METRICS


def record_lags(readings: DataFrame) -> DataFrame:
    """Per record: topic partition, whether it has an event time, lag in seconds.

    Lag is broker time minus event time (negative for a device whose clock
    runs ahead).
    """
    lag_s = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    return readings.select("topic_partition", F.col("event_time").isNotNull().alias("_timed"), lag_s.alias("lag_s"))


def ingest_lag(lags: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Per topic partition: how far broker time trails event time.

    ``lags`` is ``record_lags`` of the decoded records; it is read several
    times, so pass a materialised copy rather than a decode. Columns:
    records, records with an event time, exact median and 95th percentile
    lag, largest lag, and the records later than ``watermark`` (those a live
    Silver stream may drop).
    """
    timed = lags
    totals = timed.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("_timed").alias("n_timed"),
        F.max("lag_s").alias("lag_max_s"),
        F.count_if(F.col("lag_s") > F.lit(duration_micros(watermark) / 1e6)).alias("n_late"),
    )
    q = (
        exact_quantiles(timed, "lag_s", [0.5, 0.95], by=["topic_partition"])
        .groupBy("topic_partition")
        .agg(
            F.max(F.when(F.col("q_index") == 0, F.col("quantile"))).alias("lag_p50_s"),
            F.max(F.when(F.col("q_index") == 1, F.col("quantile"))).alias("lag_p95_s"),
        )
    )
    return totals.join(q, "topic_partition", "left").select(
        "topic_partition", "n_records", "n_timed", "lag_p50_s", "lag_p95_s", "lag_max_s", "n_late"
    )


def label_agreement(outliers: DataFrame) -> DataFrame:
    """How the model's flags meet the devices' own labels, window by window.

    One row per (is_outlier, labelled), ``labelled`` being ``n_anomalies >
    0`` (null when the count is unknown): windows and their share of all
    windows, in percent.
    """
    total = outliers.select(F.count(F.lit(1))).scalar()
    return (
        outliers.groupBy("is_outlier", (F.col("n_anomalies") > 0).alias("labelled"))
        .agg(F.count(F.lit(1)).alias("n_windows"))
        .withColumn("share_pct", F.try_divide(F.col("n_windows") * F.lit(100.0), total))
    )


def linear_backtest(silver: DataFrame, holdout: str = "30 minutes", metrics: dict[str, str] | None = None) -> DataFrame:
    """Held-out accuracy of the straight-line forecast, per device and metric.

    Each device's rows within ``holdout`` of its last window start are held
    out; the line is fitted on the earlier rows (at least two non-null values)
    and evaluated at each held-out row's time. Columns: device, metric,
    training and held-out counts, mean absolute and mean signed error.
    """
    metrics = metrics or FORECAST_METRICS
    hold_us = duration_micros(holdout)
    rows = silver.where(F.col("device_id").isNotNull()).select(
        "device_id",
        F.unix_micros(F.col("window.start")).alias("_us"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("y")) for m, c in metrics.items()])
        ).alias("_m"),
    ).select("device_id", "_us", "_m.metric", "_m.y")
    last = F.max("_us").over(Window.partitionBy("device_id"))
    marked = rows.withColumn("_test", F.col("_us") > last - F.lit(hold_us)).where(F.col("y").isNotNull())
    x = F.col("_us") / F.lit(1e6)
    train = (
        marked.where(~F.col("_test"))
        .groupBy("device_id", "metric")
        .agg(
            F.regr_count("y", x).alias("n_train"),
            F.regr_slope("y", x).alias("_slope"),
            F.regr_avgx("y", x).alias("_xbar"),
            F.regr_avgy("y", x).alias("_ybar"),
        )
        .where(F.col("n_train") >= 2)
    )
    test = marked.where(F.col("_test")).join(train, ["device_id", "metric"])
    pred = F.col("_ybar") + F.coalesce(F.col("_slope"), F.lit(0.0)) * (x - F.col("_xbar"))
    return (
        test.withColumn("_err", pred - F.col("y"))
        .groupBy("device_id", "metric", "n_train")
        .agg(
            F.count(F.lit(1)).alias("n_holdout"),
            F.avg(F.abs("_err")).alias("mae"),
            F.avg("_err").alias("bias"),
        )
        .select("device_id", "metric", "n_train", "n_holdout", "mae", "bias")
    )


def silver_gaps(silver: DataFrame) -> DataFrame:
    """Per device: the minutes with no window between its first and last.

    Columns: distinct window starts, first and last start, span in minutes
    (inclusive), missing minutes, and the longest run of missing minutes,
    the gaps a forecast has to fit across. One aggregate over the device's
    distinct starts plus a per-device window for the longest gap.
    """
    starts = (
        silver.where(F.col("device_id").isNotNull())
        .select("device_id", (F.unix_micros(F.col("window.start")) / F.lit(60_000_000)).cast("long").alias("_m"))
        .distinct()
    )
    gap = F.col("_m") - F.lag("_m").over(Window.partitionBy("device_id").orderBy("_m")) - F.lit(1)
    return (
        starts.withColumn("_gap", gap)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.min("_m").alias("_first"),
            F.max("_m").alias("_last"),
            F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_minutes"),
        )
        .select(
            "device_id",
            "n_windows",
            F.timestamp_micros(F.col("_first") * F.lit(60_000_000)).alias("first_start"),
            F.timestamp_micros(F.col("_last") * F.lit(60_000_000)).alias("last_start"),
            (F.col("_last") - F.col("_first") + 1).alias("span_minutes"),
            (F.col("_last") - F.col("_first") + 1 - F.col("n_windows")).alias("missing_minutes"),
            "longest_gap_minutes",
        )
    )


def device_moves(silver: DataFrame) -> DataFrame:
    """Devices reported under more than one client, with each owner's span.

    One row per (device, client) for devices seen under at least two
    distinct non-null clients: the first and last window start under that
    client and its window count.
    """
    per_owner = (
        silver.where(F.col("device_id").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("device_id", "client_id")
        .agg(
            F.min("window.start").alias("first_seen"),
            F.max("window.start").alias("last_seen"),
            F.count(F.lit(1)).alias("n_windows"),
        )
    )
    owners = F.count(F.lit(1)).over(Window.partitionBy("device_id"))
    return per_owner.withColumn("_owners", owners).where(F.col("_owners") > 1).drop("_owners")


def availability_breaches(silver: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Per client and UTC day: windows whose mean availability is under ``threshold``.

    Columns: client, day, windows, windows in breach (strictly below), and
    their share in percent. Null clients form their own group; windows with
    a null availability count as windows but not as breaches.
    """
    return (
        silver.groupBy("client_id", utc_date(F.col("window.start")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.count_if(F.col("avg_availability") < F.lit(float(threshold))).alias("n_breaches"),
        )
        .withColumn("breach_pct", F.col("n_breaches") * F.lit(100.0) / F.col("n_windows"))
    )


def alert_onset(forecasts: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per forecast device and metric: first alerting minute and alert minutes.

    ``forecasts`` has ``<metric>_alert`` columns. Only (device, metric) pairs
    with at least one alerting minute appear.
    """
    metrics = metrics or ["latency", "throughput", "availability"]
    long = forecasts.select(
        "device_id",
        "client_id",
        "forecast_ts",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_alert").alias("alert")) for m in metrics])
        ).alias("_a"),
    ).where(F.col("_a.alert"))
    return long.groupBy("device_id", "client_id", F.col("_a.metric").alias("metric")).agg(
        F.min("forecast_ts").alias("first_alert_ts"), F.count(F.lit(1)).alias("alert_minutes")
    )


def device_health(silver: DataFrame, flags: DataFrame, rules: list[AlertRule]) -> DataFrame:
    """Rank each day's devices by how much needs a look, the worst first.

    ``flags`` is the outlier table of all of ``silver``. The score is 100
    times the mean of three shares: windows flagged as outliers, of the 30
    minutes forecast from the day's own windows those that alert, and windows
    with an availability under its threshold. Rows without a device are left
    out; a device's clients are pooled.
    """
    days = silver.where("device_id IS NOT NULL").withColumn("day", utc_date(F.col("window.start")))
    breaches = [F.col(r.source_column) < F.lit(float(r.threshold)) for r in rules if r.metric == "availability" and r.direction == "below"]
    windows = days.groupBy("device_id", "day").agg(
        F.count("*").alias("n_windows"), F.count_if(reduce(or_, breaches, F.lit(False))).alias("n_breaches")
    )
    flagged = flags.where("is_outlier").groupBy("device_id", utc_date(F.col("window_start")).alias("day")).agg(F.count("*").alias("n_flagged"))
    # The day in front of its id makes a device's day a series of its own.
    own = days.withColumn("device_id", F.concat(F.col("day").cast("string"), F.lit(" "), "device_id")).drop("day")
    alerts = linear_forecast(own, rules).where("any_alert").groupBy("device_id").agg(F.count("*").alias("alert_minutes"))
    alerts = alerts.select(F.expr("substring(device_id, 12)").alias("device_id"), F.to_date(F.substring("device_id", 1, 10)).alias("day"), "alert_minutes")
    rows = windows.join(flagged, ["device_id", "day"], "left").join(alerts, ["device_id", "day"], "left")
    rows = rows.fillna(0, ["n_flagged", "alert_minutes"]).select(
        "day",
        "device_id",
        "n_windows",
        (F.col("n_flagged") / F.col("n_windows")).alias("outlier_share"),
        "alert_minutes",
        (F.col("n_breaches") / F.col("n_windows")).alias("breach_share"),
    )
    rows = rows.withColumn("score", 100 * (F.col("outlier_share") + F.col("alert_minutes") / HORIZON + F.col("breach_share")) / 3)
    position = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "device_id"))
    return rows.select("day", position.alias("position"), *rows.columns[1:])


def threshold_incidents(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Runs of minutes in which a device's metric was beyond its threshold.

    A minute in which the device reported the metric and was within the
    threshold ends a run; an unreported one doesn't. Of several values in a
    minute the worst counts. Rows without a device are left out. An incident
    is open if the device hasn't reported the metric since.
    """
    values = watched_values(silver, rules).withColumnRenamed("start", "minute").where("value IS NOT NULL AND NOT isnan(value)")
    minutes = values.groupBy("device_id", "source_column", "minute").agg(F.max("value").alias("high"), F.min("value").alias("low"))
    above = F.col("direction") == "above"
    minutes = minutes.join(rules, "source_column").withColumn("worst", F.when(above, F.col("high")).otherwise(F.col("low")))
    minutes = minutes.withColumn("breach", F.when(above, F.col("worst") > F.col("threshold")).otherwise(F.col("worst") < F.col("threshold")))
    series = Window.partitionBy("device_id", "metric", "direction", "threshold")
    minutes = minutes.withColumn("run", F.count_if(~F.col("breach")).over(series.orderBy("minute"))).withColumn("latest", F.max("minute").over(series))
    runs = minutes.where("breach").groupBy("device_id", "metric", "direction", "threshold", "run", "latest").agg(
        F.min("minute").alias("started_at"),
        F.max("minute").alias("last"),
        F.count("*").alias("n_minutes"),
        F.max("worst").alias("most"),
        F.min("worst").alias("least"),
    )
    return runs.select(
        "device_id",
        "metric",
        "started_at",
        (F.col("last") + F.expr("INTERVAL 1 MINUTE")).alias("ended_at"),
        "n_minutes",
        F.when(above, F.col("most")).otherwise(F.col("least")).alias("worst_value"),
        (F.col("last") == F.col("latest")).alias("is_open"),
    )
