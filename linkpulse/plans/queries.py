"""Named queries over a lake folder: each takes ``(spark, root)``.

``root`` holds the tables ``kpi_topic`` (raw topic records), ``kpi_windows``
(Silver), ``lake_objects`` (object listing) and ``alert_rules``, each as
``<root>/<name>.parquet``. Optional keyword parameters follow the
dashboard's and jobs' own (client, metric, thresholds, as_of ...). Jobs that
write (snapshots, streams, serving tables) write under a new folder in
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import alerts as al
from linkpulse.operators import forecast as fc
from linkpulse.operators import diagnostics, health, outliers, reports, validation
from linkpulse.operators.drift import drift
from linkpulse.operators.gold_totals import add_windows
from linkpulse.operators.maintenance import maintenance_plan as plan_maintenance
from linkpulse.operators.rollup import client_summary, flatten_window, rollup
from linkpulse.operators.sketches import hourly_sketches, percentiles, profile_of_days, store_day_profiles
from linkpulse.operators.trend_seasonal import forecast_long, model_backtest, model_forecast
from linkpulse.plans import jobs
from linkpulse.schema import SERVING_SILVER_COLUMNS
from linkpulse.session import run_dir
from linkpulse.sources.serving import FolderTarget, publish, read_serving
from linkpulse.sources.tables import Lake, write_snapshot
from linkpulse.sources.topic import decode_records, read_json_lines_stream, read_topic_batch, read_topic_stream
from linkpulse.streaming import ingest, live, replay

DEFAULT_SPLIT = "2026-11-02T03:00:00+00:00"


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return Lake(root).read(spark, "kpi_windows")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_batch(spark, "parquet", Lake(root).path("kpi_topic"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return decode_records(_records(spark, root))


def _rules(spark: SparkSession, root: str) -> list[al.AlertRule]:
    return al.rules_from_table(Lake(root).read(spark, "alert_rules"))


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return Lake(root).read(spark, "lake_objects")


def _gold(spark: SparkSession, root: str, client: str | None = None, as_of=None) -> DataFrame:
    return reports.for_client(client_summary(_silver(spark, root), as_of), client)


# Topic records and readings


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded into a typed reading."""
    return _readings(spark, root)


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that failed to decode, or whose time is unreadable, with a reason."""
    return validation.undecodable_messages(_records(spark, root))


def backfill_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver rebuilt in batch from all decoded readings; replaces the table."""
    path = out or run_dir(spark, "silver") + "/kpi_windows"
    write_snapshot(rollup(_readings(spark, root), "1 minute"), path)
    return spark.read.parquet(path)


def readings_rollup_day(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings rolled up into one-day windows per client and device."""
    return rollup(_readings(spark, root), "1 day")


def topic_client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic to per-client summary over one-minute windows."""
    return client_summary(rollup(_readings(spark, root), "1 minute")).drop("computed_at")


def daily_client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic to per-client summary over one-day windows."""
    return client_summary(rollup(_readings(spark, root), "1 day")).drop("computed_at")


def late_rows_dropped(spark: SparkSession, root: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Readings a Silver stream restarted at broker time ``split`` drops as late."""
    readings = decode_records(_records(spark, root), keep=["topic_partition", "msg_offset", "broker_ts"])
    return validation.late_rows(readings, split)


def clean_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Usable readings once each, with one spelling per device and possible values only; replaces the table."""
    work = out or run_dir(spark, "clean")
    return jobs.clean_readings(spark, _records(spark, root), work)


# Streams


def _stored_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records with all columns, to be replayed."""
    return Lake(root).read(spark, "kpi_topic")


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_stream(spark, "parquet", Lake(root).stream_path("kpi_topic"))


def ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic to the bronze table to its end; the table's content."""
    work = run_dir(spark, "bronze")
    sink = ingest.Sink(f"{work}/table", f"{work}/_checkpoint")
    q = ingest.start_bronze(ingest.readings_stream(_topic_stream(spark, root)), sink, available_now=True)
    ingest.run_to_end(q)
    return spark.read.parquet(sink.path)


def ingest_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into watermarked Silver windows; the windows emitted."""
    work = run_dir(spark, "silver-stream")
    sink = ingest.Sink(f"{work}/table", f"{work}/_checkpoint")
    q = ingest.start_silver(ingest.readings_stream(_topic_stream(spark, root)), sink, available_now=True)
    ingest.run_to_end(q)
    return spark.read.parquet(sink.path)


def start_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze and Silver from one topic source as two queries, run to the end.

    Returns one row per query: its sink and the rows the sink holds.
    """
    work = run_dir(spark, "ingest")
    bronze = ingest.Sink(f"{work}/bronze", f"{work}/_checkpoints/bronze")
    silver = ingest.Sink(f"{work}/silver", f"{work}/_checkpoints/silver")
    ingest.start_ingest(spark, _topic_stream(spark, root), bronze, silver, available_now=True)
    b = spark.read.parquet(bronze.path).select(F.lit("bronze").alias("query"), F.lit(bronze.path).alias("sink"))
    s = spark.read.parquet(silver.path).select(F.lit("silver").alias("query"), F.lit(silver.path).alias("sink"))
    return b.unionByName(s).groupBy("query", "sink").agg(F.count(F.lit(1)).alias("rows"))


def ingest_restart(spark: SparkSession, root: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Silver windows of a stream that stopped at broker time ``split`` and resumed."""
    return replay.restarted_silver(spark, _stored_topic(spark, root), split)


def late_window_gaps(spark: SparkSession, root: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Windows of which the restarted Silver stream lost late readings, and how many."""
    latest, path = Observation(), run_dir(spark, "backfill")
    # One pass decodes, rolls up and notes the latest event time.
    readings = _readings(spark, root).observe(latest, F.max(F.unix_micros("event_time")).alias("us"))
    rollup(readings, "1 minute").write.parquet(path)
    final = spark.range(1).select(F.timestamp_micros(F.lit(latest.get["us"]) - F.lit(120_000_000)).alias("w2"))
    return validation.window_gaps(spark.read.parquet(path), ingest_restart(spark, root, split), final)


def ingest_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Every payload landed as a line of JSON-lines files, followed as a stream and decoded."""
    work = run_dir(spark, "json-landing")
    sink = ingest.Sink(f"{work}/readings", f"{work}/_checkpoint")
    replay.land_json_lines(_stored_topic(spark, root), f"{work}/landing")
    ingest.run_to_end(ingest.start_json_files(read_json_lines_stream(spark, f"{work}/landing"), sink, available_now=True))
    return spark.read.parquet(sink.path)


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """What hourly ingest runs over the topic read, appended and dropped as late."""
    work, topic = run_dir(spark, "hourly"), _stored_topic(spark, root)
    bronze = ingest.Sink(f"{work}/bronze", f"{work}/_checkpoints/bronze")
    silver = ingest.Sink(f"{work}/silver", f"{work}/_checkpoints/silver")
    hours = replay.busy_hours(topic)
    for hour, records in zip(hours, replay.replayed(topic, f"{work}/landing", hours[1:])):
        live.ingest_run(spark, records, bronze, silver, f"{work}/report", hour)
    return spark.read.schema(live.REPORT).parquet(f"{work}/report").drop("n_open")


def score_live_windows(spark: SparkSession, root: str) -> DataFrame:
    """Live windows flagged as they close, by the isolation forest fitted on Silver's history."""
    work = run_dir(spark, "live-outliers")
    jobs.save_live_model(spark, _silver(spark, root), f"{work}/model")
    sink = ingest.Sink(f"{work}/windows", f"{work}/_checkpoint")
    readings = ingest.readings_stream(_topic_stream(spark, root))
    ingest.run_to_end(live.start_flagged(spark, readings, f"{work}/model", sink, available_now=True))
    return spark.read.parquet(sink.path)


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """One alarm for each time a device sent nothing for more than five minutes."""
    work = run_dir(spark, "silences")
    sink = ingest.Sink(f"{work}/alarms", f"{work}/_checkpoint")
    records = decode_records(_topic_stream(spark, root), keep=["topic_partition", "msg_offset", "broker_ts"])
    ingest.run_to_end(live.start_silences(records, sink, available_now=True))
    return spark.read.parquet(sink.path)


def merge_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver's history merged with the windows rebuilt from the topic; replaces the table."""
    path = out or run_dir(spark, "silver") + "/kpi_windows"
    return jobs.merge_silver(spark, _silver(spark, root), rollup(_readings(spark, root), "1 minute"), path)


# Lake listing and health


def lake_data_files(spark: SparkSession, root: str, bucket: str = "silver", prefix: str = "kpi_windows/") -> DataFrame:
    """Data files of a lake table: no logs, markers, hidden or empty files."""
    return health.lake_data_files(_listing(spark, root), bucket, prefix)


def newest_file(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The most recently modified object of each bucket."""
    return health.newest_file(_listing(spark, root), prefix)


def silver_freshness(spark: SparkSession, root: str, as_of=None, max_age: str = "5 minutes") -> DataFrame:
    """Is Silver's newest object at most 5 minutes old, missing or stale?"""
    return health.freshness(_listing(spark, root), "silver", "kpi_windows/", max_age, as_of, "minutes")


def gold_freshness(spark: SparkSession, root: str, as_of=None, max_age: str = "24 hours") -> DataFrame:
    """Is the gold bucket's newest object at most 24 hours old, missing or stale?"""
    return health.freshness(_listing(spark, root), "gold", "", max_age, as_of, "hours")


# Silver reports


def silver_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Silver in serving shape: window replaced by its start."""
    return flatten_window(_silver(spark, root))


def client_windows(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Serving-shape Silver rows of one client (default: the first client id)."""
    silver = _silver(spark, root)
    chosen = client if client is not None else reports.first_client(silver)
    return reports.client_windows(silver, chosen)


def client_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct clients, numbered."""
    return reports.distinct_keys(_silver(spark, root), "client_id")


def device_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct devices, numbered."""
    return reports.distinct_keys(_silver(spark, root), "device_id")


def silver_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First n serving-shape rows in a fixed order."""
    return reports.preview(_silver(spark, root), n)


def silver_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column statistics of Silver, exact quartiles."""
    return reports.profile(_silver(spark, root))


def silver_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The Silver profile with approximate quartiles, from stored daily summaries."""
    path = run_dir(spark, "day-profiles")
    store_day_profiles(_silver(spark, root), path)
    return profile_of_days(spark.read.parquet(path))


def device_stats(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Per-device means at 1 decimal and anomaly totals."""
    return reports.device_stats(reports.for_client(_silver(spark, root), client))


def metric_series(spark: SparkSession, root: str, metric: str = "latency", client: str | None = None) -> DataFrame:
    """One metric per device in time order."""
    return reports.metric_series(reports.for_client(_silver(spark, root), client), metric)


def chart_series(spark: SparkSession, root: str, points: int = 400) -> DataFrame:
    """Every device's history cut down to the points a chart can show, peaks and dips kept."""
    return reports.chart_series(_silver(spark, root), points)


def client_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of every metric per client and hour, and over all hours from the stored hourly sketches."""
    path = run_dir(spark, "sketches")
    write_snapshot(hourly_sketches(_readings(spark, root)), path)
    return percentiles(spark.read.parquet(path))


# Gold and overview


def gold_summary(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Per-client gold summary; replaces the gold snapshot."""
    path = out or run_dir(spark, "gold") + "/client_summary"
    return jobs.gold_job(spark, _silver(spark, root), path, as_of)


def overview(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Overview figures over the gold rows."""
    return reports.overview(_gold(spark, root, client))


def client_table(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """The overview's client table."""
    return reports.client_table(_gold(spark, root, client))


def throughput_share(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Each client's share of summed mean throughput."""
    return reports.throughput_share(_gold(spark, root, client))


def availability_ranking(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Clients by mean availability, worst first."""
    return reports.availability_ranking(_gold(spark, root, client))


def update_gold(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Gold over the history and the stream's new windows, from stored totals; replaces the snapshot."""
    work = run_dir(spark, "gold-totals")
    add_windows(_silver(spark, root), f"{work}/totals", "history")
    readings = ingest.readings_stream(_topic_stream(spark, root))
    ingest.run_to_end(live.start_gold_totals(readings, f"{work}/totals", f"{work}/_checkpoint", available_now=True))
    return jobs.update_gold(spark, f"{work}/totals", out or f"{work}/client_summary", as_of)


# Forecasts


def eligible_series(spark: SparkSession, root: str, min_points: int = fc.MIN_POINTS) -> DataFrame:
    """Devices with enough history to forecast."""
    return fc.eligible_series(_silver(spark, root), min_points)


def future_grid(spark: SparkSession, root: str, periods: int = fc.HORIZON, step: str = fc.STEP) -> DataFrame:
    """Thirty future minute stamps per device."""
    return fc.future_grid(_silver(spark, root), periods, step)


def device_owner(spark: SparkSession, root: str) -> DataFrame:
    """The client each device's forecasts are reported under."""
    return fc.device_owner(_silver(spark, root))


def forecast_linear_long(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line forecasts in long form."""
    return fc.linear_forecast_long(_silver(spark, root))


def align_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line long forecasts aligned on forecast time."""
    return fc.align_forecasts(fc.linear_forecast_long(_silver(spark, root)))


def _linear(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    return reports.for_client(fc.linear_forecast(_silver(spark, root), _rules(spark, root)), client)


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line forecasts of the three means with threshold alerts."""
    return _linear(spark, root)


def alert_counts(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Alerting minutes per device over the straight-line forecasts."""
    return al.alert_counts(_linear(spark, root, client))


def alert_status(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Alerting minutes in total over the straight-line forecasts."""
    return al.alert_status(_linear(spark, root, client))


def forecast_series(spark: SparkSession, root: str, metric: str = "latency", client: str | None = None) -> DataFrame:
    """One straight-line forecast metric per device in time order."""
    return al.forecast_series(_linear(spark, root, client), metric)


def metric_forecast_long(spark: SparkSession, root: str) -> DataFrame:
    """Trend-and-seasonality forecasts in long form."""
    return forecast_long(_silver(spark, root))


def _model(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    return reports.for_client(model_forecast(_silver(spark, root), _rules(spark, root)), client)


def forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Model forecasts with alerts; replaces the forecast snapshot."""
    path = out or run_dir(spark, "ml") + "/forecasts"
    return jobs.forecast_job(spark, _silver(spark, root), _rules(spark, root), path)


def model_alert_counts(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Alerting minutes per device over the model forecasts."""
    return al.alert_counts(_model(spark, root, client))


def model_alert_status(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Alerting minutes in total over the model forecasts."""
    return al.alert_status(_model(spark, root, client))


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hits, false alarms and misses of the model forecasts' alerts, by the topic's later readings."""
    return al.alert_outcomes(forecast_job(spark, root), _readings(spark, root), _rules(spark, root))


# Outliers


def outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest score of every window with all three means."""
    scored = outliers.scored_windows(_silver(spark, root))
    return scored.where(F.col("score").isNotNull()).select("client_id", "device_id", "window_start", "score")


def outlier_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Isolation-forest flags; replaces the outlier snapshot."""
    path = out or run_dir(spark, "ml") + "/outliers"
    return jobs.outlier_job(spark, _silver(spark, root), path)


def _model_outliers(spark: SparkSession, root: str, client: str | None) -> DataFrame:
    return reports.for_client(outlier_job(spark, root), client)


def model_outlier_rate(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Flagged windows over the isolation-forest output."""
    return outliers.outlier_rate(_model_outliers(spark, root, client))


def model_outlier_details(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Flagged windows' details over the isolation-forest output."""
    return outliers.outlier_details(_model_outliers(spark, root, client))


def outlier_flags_standin(spark: SparkSession, root: str) -> DataFrame:
    """Outlier table from the latency mean, cut at its exact 95th percentile."""
    return outliers.outlier_table(outliers.standin_scores(_silver(spark, root)))


def outlier_flags_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Outlier table from the latency mean, cut at an approximate 95th percentile."""
    return outliers.outlier_table(outliers.standin_scores(_silver(spark, root)), approx_accuracy=accuracy)


def _standin(spark: SparkSession, root: str, client: str | None) -> DataFrame:
    return reports.for_client(outlier_flags_standin(spark, root), client)


def outlier_rate(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Flagged windows, windows and percentage."""
    return outliers.outlier_rate(_standin(spark, root, client))


def outliers_by_device(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Flagged windows per device, ascending."""
    return outliers.outliers_by_device(_standin(spark, root, client))


def outlier_details(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Flagged windows' ids, rounded means and labelled anomalies."""
    return outliers.outlier_details(_standin(spark, root, client))


def outlier_points(spark: SparkSession, root: str, client: str | None = None) -> DataFrame:
    """Latency against throughput with the flag."""
    return outliers.outlier_points(_standin(spark, root, client))


def explain_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Each flagged window with the metric that sets it apart from its device's usual values."""
    return outliers.explained(outlier_job(spark, root), _silver(spark, root))


def live_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the live windows' metrics have moved from Silver's history, overall and per device."""
    return drift(_silver(spark, root), ingest_silver(spark, root))


# Publishing


def publish_serving(spark: SparkSession, root: str, target=None) -> DataFrame:
    """Replace the four serving tables from Silver, gold, flags and forecasts."""
    silver = _silver(spark, root)
    target = target or FolderTarget(run_dir(spark, "serving"))
    gold = client_summary(silver)
    flags = outliers.outlier_table(outliers.standin_scores(silver))
    forecasts = fc.linear_forecast(silver, _rules(spark, root))
    return jobs.publish_serving(spark, silver, gold, flags, forecasts, target)


def serving_client_kpis(spark: SparkSession, root: str, client: str | None = None, target=None) -> DataFrame:
    """Publish Silver's serving table, then read it back with the client filter."""
    target = target or FolderTarget(run_dir(spark, "serving"))
    publish(spark, {"silver_kpis": flatten_window(_silver(spark, root))}, target)
    return read_serving(spark, target, "silver_kpis", client).select(*SERVING_SILVER_COLUMNS)


def refresh_all(spark: SparkSession, root: str, as_of=None, target=None) -> DataFrame:
    """The hourly refresh: three snapshots, then four serving tables."""
    work = run_dir(spark, "refresh")
    target = target or FolderTarget(f"{work}/serving")
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    return jobs.refresh(spark, _silver(spark, root), _rules(spark, root), work, target, as_of)


# Diagnostics


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: broker-versus-event-time lag and late records.

    The topic is decoded once into a work table of per-record lags, which
    the quantile passes then read.
    """
    readings = decode_records(_records(spark, root), keep=["topic_partition", "msg_offset", "broker_ts"])
    path = run_dir(spark, "lags")
    write_snapshot(diagnostics.record_lags(readings), path)
    return diagnostics.ingest_lag(spark.read.parquet(path))


def outlier_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest flags against the devices' own anomaly labels."""
    return diagnostics.label_agreement(outlier_job(spark, root))


def forecast_backtest(spark: SparkSession, root: str, holdout: str = "30 minutes") -> DataFrame:
    """Held-out error of the straight-line forecast per device and metric."""
    return diagnostics.linear_backtest(_silver(spark, root), holdout)


def model_forecast_backtest(spark: SparkSession, root: str, holdout: str = "30 minutes") -> DataFrame:
    """Held-out error of the trend-and-seasonality model per device and metric."""
    return model_backtest(_silver(spark, root), holdout)


def silver_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per device: minutes without a window between its first and last."""
    return diagnostics.silver_gaps(_silver(spark, root))


def client_device_moves(spark: SparkSession, root: str) -> DataFrame:
    """Devices reported under more than one client, with each owner's span."""
    return diagnostics.device_moves(_silver(spark, root))


def client_availability_breaches(spark: SparkSession, root: str, threshold: float = 95.0) -> DataFrame:
    """Per client and UTC day: windows with mean availability under the threshold."""
    return diagnostics.availability_breaches(_silver(spark, root), threshold)


def alert_onset(spark: SparkSession, root: str) -> DataFrame:
    """Per device and metric: first alerting forecast minute and alert minutes (straight line)."""
    return diagnostics.alert_onset(_linear(spark, root))


def model_alert_onset(spark: SparkSession, root: str) -> DataFrame:
    """Per device and metric: first alerting minute and alert minutes (model forecasts)."""
    return diagnostics.alert_onset(_model(spark, root))


def health_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Are Silver and gold fresh? One row each; ``jobs.check_health`` fails unless both are."""
    return health.health_check(_listing(spark, root), as_of)


def device_health_score(spark: SparkSession, root: str) -> DataFrame:
    """Each day's devices ranked by outliers, forecast alerts and availability breaches."""
    return diagnostics.device_health(_silver(spark, root), outlier_job(spark, root), _rules(spark, root))


def threshold_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Per device and metric: runs of minutes beyond the alert threshold."""
    return diagnostics.threshold_incidents(_silver(spark, root), Lake(root).read(spark, "alert_rules"))


def maintenance_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per device and metric: the long-run trend and the days until it reaches the alert threshold."""
    return plan_maintenance(_silver(spark, root), Lake(root).read(spark, "alert_rules"))
