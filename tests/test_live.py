"""Streaming jobs beside plain ingestion, and jobs that repair or update tables from the topic."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.operators.gold_totals import add_windows, gold_from_totals
from linkpulse.operators.merge import merge_windows
from linkpulse.operators.rollup import client_summary
from linkpulse.plans import jobs, queries
from linkpulse.schema import SILVER_SCHEMA, TOPIC_SCHEMA
from linkpulse.session import run_dir
from linkpulse.sources.topic import decode_records
from linkpulse.streaming import Sink, live, replay, run_to_end
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
METRICS = {"latency": ("latency_ms", 100, 1), "throughput": ("throughput_mbps", 50, -1), "availability": ("availability_pct", 95, -1)}


def _window(minute, client="c", device="d", lat=1.0, thr=1.0, av=1.0, anomalies=0, samples=1):
    start = T0 + dt.timedelta(minutes=minute)
    return ((start, start + dt.timedelta(minutes=1)), client, device, lat, thr, av, anomalies, samples)


def _record(offset, minutes, device="d", client="c", partition=0):
    """A made-up topic record."""
    sent = T0 + dt.timedelta(minutes=minutes)
    value = f'{{"timestamp": "{sent:%Y-%m-%dT%H:%M:%S}", "client_id": "{client}", "equipement_id": "{device}", "latence_ms": 5}}'
    return (offset, partition, "t", sent, value.encode())


def test_merge_takes_the_greatest_row_whole(spark):
    landed = spark.createDataFrame([_window(0, samples=3, lat=9.0), _window(0, samples=3, lat=None), _window(1, client=None), _window(2, lat=math.nan), _window(2, lat=7.0)], SILVER_SCHEMA)
    rebuilt = spark.createDataFrame([_window(0, samples=5, lat=None, anomalies=None), _window(1, client=None, samples=0), _window(3)], SILVER_SCHEMA)
    merged = merge_windows(landed, rebuilt)
    assert merged.schema.names == SILVER_SCHEMA.names
    got = {r["window"]["start"].minute: (r["client_id"], r["avg_latency"], r["n_anomalies"], r["n_samples"]) for r in merged.collect()}
    assert got.pop(2)[1] != got.get(2)  # NaN is the largest
    assert got == {0: ("c", None, None, 5), 1: (None, 1.0, 0, 1), 3: ("c", 1.0, 0, 1)}
    assert_same_rows(merge_windows(rebuilt, merged, landed).collect(), [tuple(r) for r in merged.collect()])


def test_merged_table_replaces_its_own_input(spark, odd):
    path = run_dir(spark, "silver")
    spark.read.parquet(f"{odd}/kpi_windows.parquet").write.parquet(path)
    rebuilt = queries.backfill_silver(spark, odd)
    first = [tuple(r) for r in jobs.merge_silver(spark, spark.read.parquet(path), rebuilt, path).collect()]
    again = jobs.merge_silver(spark, spark.read.parquet(path), rebuilt, path).collect()
    assert first and len({r[:3] for r in first}) == len(first)
    assert_same_rows(again, first)


def test_live_windows_score_like_equal_ones_of_the_history(spark, odd):
    live_rows = queries.score_live_windows(spark, odd).collect()
    columns = ["window_start", "client_id", "device_id", "avg_latency", "avg_throughput", "avg_availability", "n_anomalies", "n_samples"]
    emitted = queries.ingest_silver(spark, odd).withColumn("window_start", F.col("window.start")).select(*columns)
    assert_same_rows([r[:8] for r in live_rows], [tuple(r) for r in emitted.collect()])
    assert 0 < sum(r["is_outlier"] for r in live_rows) < len(live_rows)

    history = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    path = run_dir(spark, "model")
    jobs.save_live_model(spark, history, path)
    again = live.flag_live(history, *live.load_forest(spark, path))
    expected = queries.outlier_job(spark, odd)
    assert_same_rows(again.select(*expected.columns).collect(), [tuple(r) for r in expected.collect()])


def test_live_windows_without_a_history_have_no_score(spark):
    path = run_dir(spark, "model")
    jobs.save_live_model(spark, spark.createDataFrame([_window(0), _window(1, lat=None)], SILVER_SCHEMA), path)
    row = live.flag_live(spark.createDataFrame([_window(5)], SILVER_SCHEMA), *live.load_forest(spark, path)).first()
    assert row["score"] is None and row["is_outlier"] is False


def _expected_report(readings):
    """The report worked out record by record."""
    hours, latest, appended, open_ = defaultdict(list), None, set(), set()
    for row in readings:
        hours[row["broker_ts"].replace(minute=0, second=0, microsecond=0)].append(row)
    minute, report = dt.timedelta(minutes=1), []
    for hour in sorted(hours):
        before = latest and latest - 2 * minute
        late = timed = 0
        for row in hours[hour]:
            if (time := row["event_time"]) is None:
                continue
            timed += 1
            end = time.replace(second=0, microsecond=0) + minute
            if before and end <= before:
                late += 1
            else:
                open_.add((end, row["client_id"], row["device_id"]))
            latest = max(latest or time, time)
        mark = latest and latest - 2 * minute
        closed = {key for key in open_ if mark and key[0] <= mark} - appended
        appended |= closed
        report.append((hour, len(hours[hour]), timed, late, len(closed), mark))
    return report


def test_run_report_adds_up(spark, odd):
    readings = decode_records(spark.read.parquet(f"{odd}/kpi_topic.parquet"), keep=["broker_ts"]).collect()
    report = queries.ingest_run_report(spark, odd)
    assert report.columns == ["run_hour", "n_records", "n_timed", "n_late", "n_windows", "watermark"]
    assert_same_rows(report.collect(), _expected_report(readings))


def test_runs_without_an_event_time_have_no_watermark(spark):
    work = run_dir(spark, "runs")
    topic = spark.createDataFrame([(0, 0, "t", T0, b"nothing"), _record(1, 70), _record(2, 130), (3, 0, "t", T0 + dt.timedelta(minutes=200), b"")], TOPIC_SCHEMA)
    bronze, silver = (Sink(f"{work}/{name}", f"{work}/_checkpoints/{name}") for name in ("bronze", "silver"))
    hours = replay.busy_hours(topic)
    for hour, records in zip(hours, replay.replayed(topic, f"{work}/landing", hours[1:])):
        live.ingest_run(spark, records, bronze, silver, f"{work}/report", hour)
    rows = sorted(tuple(r)[1:5] for r in spark.read.parquet(f"{work}/report").collect())
    assert rows == [(1, 0, 0, 0), (1, 0, 0, 0), (1, 1, 0, 0), (1, 1, 0, 1)]


def test_alert_outcomes_equal_a_count_by_hand(spark, odd):
    forecasts = queries.forecast_job(spark, odd).collect()
    values = defaultdict(list)
    for row in queries.decode_readings(spark, odd).where("event_time is not null").collect():
        for metric, (column, *_) in METRICS.items():
            if row[column] is not None and math.isfinite(row[column]):
                values[row["device_id"], metric, row["event_time"].replace(second=0, microsecond=0)].append(row[column])
    expected = {metric: Counter() for metric in METRICS}
    for row in forecasts:
        assert row["forecast_ts"].second == 0
        for metric, (_, threshold, sign) in METRICS.items():
            if seen := values.get((row["device_id"], metric, row["forecast_ts"])):
                observed, predicted = bool(sign * (np.mean(seen) - threshold) > 0), row[f"{metric}_alert"]
                expected[metric].update(["n_judged", *["n_predicted"] * predicted, *["n_observed"] * observed])
                expected[metric].update(["n_hits"] * (predicted and observed) + ["n_false_alarms"] * (predicted and not observed) + ["n_missed"] * (observed and not predicted))
    got = {row["metric"]: row.asDict() for row in queries.alert_outcomes(spark, odd).collect()}
    assert expected["latency"]["n_judged"] > 0
    for metric, row in got.items():
        assert {k: v for k, v in row.items() if k != "metric" and v} == dict(expected[metric])
    assert set(got) == set(METRICS)


def test_forecasts_between_full_minutes_are_judged_by_their_own_minute(spark):
    from linkpulse.operators.alerts import DEFAULT_RULES, alert_outcomes

    at = T0 + dt.timedelta(seconds=30)
    forecasts = spark.createDataFrame([("d", at, True, False, False)], "device_id string, forecast_ts timestamp, latency_alert boolean, throughput_alert boolean, availability_alert boolean")
    times = [(29, 1.0), (30, 500.0), (89, 300.0), (90, 1.0), (40, math.nan)]
    readings = spark.createDataFrame([("d", T0 + dt.timedelta(seconds=s), v, None, None) for s, v in times], "device_id string, event_time timestamp, latency_ms double, throughput_mbps double, availability_pct double")
    rows = {r["metric"]: tuple(r)[1:] for r in alert_outcomes(forecasts, readings, DEFAULT_RULES).collect()}
    assert rows == {"latency": (1, 1, 1, 1, 0, 0), "throughput": (0,) * 6, "availability": (0,) * 6}
    assert {r["metric"]: r["n_judged"] for r in alert_outcomes(forecasts.where("false"), readings, DEFAULT_RULES).collect()} == dict.fromkeys(METRICS, 0)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_updated_gold_equals_a_rebuild(spark, folder, request):
    root = request.getfixturevalue(folder)
    every = spark.read.parquet(f"{root}/kpi_windows.parquet").unionByName(queries.ingest_silver(spark, root))
    assert_same_rows(queries.update_gold(spark, root, as_of=T0).collect(), [tuple(r) for r in client_summary(every, T0).collect()])


def test_a_batch_landed_twice_counts_once(spark):
    totals, rows = run_dir(spark, "totals"), [_window(0, lat=3.0), _window(1, lat=None, client=None), _window(2, anomalies=None)]
    windows = spark.createDataFrame(rows, SILVER_SCHEMA)
    for batch in ["a", "b", "a"]:
        add_windows(windows, totals, batch)
    assert_same_rows(gold_from_totals(spark, totals, T0).collect(), [tuple(r) for r in client_summary(windows.unionByName(windows), T0).collect()])


def test_silences_are_the_same_over_restarts(spark):
    """Exactly five minutes are no silence; the last device stops for good."""
    minutes = {"a": [0, 5, 10.5, 16, 29], " A ": [4], "b": [1, 2], "": [3], "c": [24.0], "d": [24.01]}
    records = [_record(i * 10 + k, m, device) for i, (device, times) in enumerate(minutes.items()) for k, m in enumerate(times)]
    topic = spark.createDataFrame(records, TOPIC_SCHEMA)
    expected = {("a", 5), ("a", 10.5), ("a", 16), ("b", 2)}
    for ends in ([], [8], [2, 3, 9, 17, 28]):
        work = run_dir(spark, "silences")
        sink = Sink(f"{work}/alarms", f"{work}/_checkpoint")
        for part in replay.replayed(topic, f"{work}/landing", [T0 + dt.timedelta(minutes=m) for m in ends]):
            run_to_end(live.start_silences(decode_records(part, ["topic_partition", "msg_offset", "broker_ts"]), sink, available_now=True))
        rows = spark.read.parquet(sink.path).select("device_id", F.unix_micros("last_seen").alias("us"), F.unix_micros("alarm_at").alias("alarm")).collect()
        assert Counter((r["device_id"], (r["us"] / 1e6 - T0.timestamp()) / 60) for r in rows) == Counter(expected)
        assert all(r["alarm"] - r["us"] == 300_000_000 for r in rows)


def test_percentiles_keep_their_rank(spark, odd):
    groups = defaultdict(list)
    for row in queries.decode_readings(spark, odd).where("event_time is not null").collect():
        hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
        for metric, (column, *_) in METRICS.items():
            if row[column] is not None and math.isfinite(row[column]):
                for key in (hour, None):
                    groups[row["client_id"], metric, key].append(row[column])
    rows = queries.client_percentiles(spark, odd).collect()
    assert {tuple(r)[:3]: r["n"] for r in rows} == {key: len(values) for key, values in groups.items()} and len(rows) == len(groups)
    for row in rows:
        values, found = np.sort(groups[tuple(row)[:3]]), [row[c] for c in ("p01", "p05", "p50", "p95", "p99")]
        assert found == sorted(found) and set(found) <= set(values.tolist())
        slack = max(1, 0.002 * len(values))
        for q, value in zip((0.01, 0.05, 0.5, 0.95, 0.99), found):
            assert np.searchsorted(values, value, "left") <= q * len(values) + slack
            assert np.searchsorted(values, value, "right") >= q * len(values) - slack


def test_restart_loses_only_late_readings(spark, odd):
    restarted = queries.ingest_restart(spark, odd)
    assert restarted.groupBy("window", "client_id", "device_id").count().where("count > 1").count() == 0
    gaps = queries.late_window_gaps(spark, odd)
    assert gaps.where("n_lost <= 0").count() == 0
    assert (gaps.agg(F.sum("n_lost")).first()[0] or 0) == queries.late_rows_dropped(spark, odd).first()["rows_dropped"]


def test_json_lines_decode_like_the_topic(spark, odd):
    files = queries.ingest_json_files(spark, odd)
    topic = queries.decode_readings(spark, odd).drop("topic_partition", "msg_offset")
    assert files.columns == topic.columns
    assert files.exceptAll(topic).count() == 0 and topic.exceptAll(files).count() == 0
