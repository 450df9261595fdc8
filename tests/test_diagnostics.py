"""Diagnostics checked against plain Python over the odd-rows tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkpulse.operators.diagnostics import label_agreement
from linkpulse.plans import queries
from linkpulse.schema import SILVER_SCHEMA


def test_ingest_lag_matches_numpy(spark, odd):
    readings = queries.decode_readings(spark, odd).collect()
    topic = pq.read_table(f"{odd}/kpi_topic.parquet").to_pydict()
    broker = {(p, o): b for p, o, b in zip(topic["topic_partition"], topic["msg_offset"], topic["broker_ts"])}
    lags, counts, late = defaultdict(list), defaultdict(int), defaultdict(int)
    for r in readings:
        key = (r["topic_partition"], r["msg_offset"])
        counts[r["topic_partition"]] += 1
        if r["event_time"] is not None:
            b = broker[key].astimezone(dt.timezone.utc).replace(tzinfo=None)
            lag = (b - r["event_time"]) / dt.timedelta(microseconds=1) / 1e6
            lags[r["topic_partition"]].append(lag)
            late[r["topic_partition"]] += lag > 120
    got = {r["topic_partition"]: r for r in queries.ingest_lag(spark, odd).collect()}
    assert set(got) == set(counts)
    for p, r in got.items():
        values = np.array(lags[p])
        assert r["n_records"] == counts[p] and r["n_timed"] == len(values) and r["n_late"] == late[p]
        assert r["lag_p50_s"] == pytest.approx(np.quantile(values, 0.5), rel=1e-9, abs=1e-6)
        assert r["lag_p95_s"] == pytest.approx(np.quantile(values, 0.95), rel=1e-9, abs=1e-6)
        assert r["lag_max_s"] == pytest.approx(values.max(), abs=1e-6)


def test_label_agreement_adds_up(spark, sf001):
    flags = queries.outlier_flags_standin(spark, sf001)
    rows = label_agreement(flags).collect()
    assert sum(r["n_windows"] for r in rows) == flags.count()
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)
    flagged = sum(r["n_windows"] for r in rows if r["is_outlier"])
    assert flagged == flags.where("is_outlier").count()


def test_backtest_matches_numpy(spark, odd):
    silver = pq.read_table(f"{odd}/kpi_windows.parquet").to_pandas()
    silver = silver[silver["device_id"].notna()].copy()
    silver["us"] = silver["window"].map(lambda w: int(w["start"].timestamp() * 1_000_000))
    got = {(r["device_id"], r["metric"]): r for r in queries.forecast_backtest(spark, odd).collect()}
    expected = {}
    for device, rows in silver.groupby("device_id"):
        last = rows["us"].max()
        test_mask = rows["us"] > last - 30 * 60_000_000
        for metric, col in [("latency", "avg_latency"), ("throughput", "avg_throughput"), ("availability", "avg_availability")]:
            train = rows[~test_mask & rows[col].notna()]
            test = rows[test_mask & rows[col].notna()]
            if len(train) < 2 or len(test) == 0:
                continue
            x, y = train["us"].to_numpy() / 1e6, train[col].to_numpy()
            slope = np.cov(x, y, bias=True)[0, 1] / np.var(x) if np.var(x) > 0 else 0.0
            pred = y.mean() + slope * (test["us"].to_numpy() / 1e6 - x.mean())
            expected[(device, metric)] = (len(train), len(test), np.mean(np.abs(pred - test[col].to_numpy())))
    assert set(got) == set(expected)
    for k, (n_train, n_test, mae) in expected.items():
        assert got[k]["n_train"] == n_train and got[k]["n_holdout"] == n_test
        assert got[k]["mae"] == pytest.approx(mae, rel=1e-6, abs=1e-6)


def test_model_backtest_matches_direct_fits(spark, odd):
    from linkpulse.operators.trend_seasonal import fit_predict

    silver = pq.read_table(f"{odd}/kpi_windows.parquet").to_pandas()
    silver = silver[silver["device_id"].notna()].copy()
    silver["us"] = silver["window"].map(lambda w: int(w["start"].timestamp() * 1_000_000))
    got = {(r["device_id"], r["metric"]): r for r in queries.model_forecast_backtest(spark, odd).collect()}
    linear = {(r["device_id"], r["metric"]) for r in queries.forecast_backtest(spark, odd).collect()}
    assert set(got) == linear
    for (device, metric), r in list(got.items())[:12]:
        rows = silver[silver["device_id"] == device]
        col = {"latency": "avg_latency", "throughput": "avg_throughput", "availability": "avg_availability"}[metric]
        test = rows["us"] > rows["us"].max() - 30 * 60_000_000
        train, held = rows[~test & rows[col].notna()], rows[test & rows[col].notna()]
        pred = fit_predict(train["us"].to_numpy() / 1e6, train[col].to_numpy(), held["us"].to_numpy() / 1e6)
        assert r["n_train"] == len(train) and r["n_holdout"] == len(held)
        assert r["mae"] == pytest.approx(np.mean(np.abs(pred - held[col].to_numpy())), rel=1e-9, abs=1e-9)


def test_model_alert_onset_agrees_with_alert_rows(spark, sf001):
    from linkpulse.operators.alerts import rules_from_table
    from linkpulse.operators.trend_seasonal import model_forecast

    silver = spark.read.parquet(f"{sf001}/kpi_windows.parquet")
    rules = rules_from_table(spark.read.parquet(f"{sf001}/alert_rules.parquet"))
    rows = model_forecast(silver, rules).collect()
    onset = {(r["device_id"], r["metric"]): r for r in queries.model_alert_onset(spark, sf001).collect()}
    expected = defaultdict(list)
    for r in rows:
        for metric in ["latency", "throughput", "availability"]:
            if r[f"{metric}_alert"]:
                expected[(r["device_id"], metric)].append(r["forecast_ts"])
    assert set(onset) == set(expected)
    for key, times in expected.items():
        assert onset[key]["alert_minutes"] == len(times) and onset[key]["first_alert_ts"] == min(times)


def test_device_health_ranks_the_worst_first(spark):
    from linkpulse.operators.alerts import DEFAULT_RULES
    from linkpulse.operators.diagnostics import device_health

    start = dt.datetime(2026, 11, 1, 12, 0)
    rows, flags = [], []
    for device, availability, latency in [("good", 99.0, 20.0), ("bad", 90.0, 200.0), (None, 90.0, 200.0)]:
        for i in range(10):
            at = start + dt.timedelta(minutes=i)
            low = device == "bad" and i < 5
            rows.append(((at, at + dt.timedelta(minutes=1)), "c", device, latency, 100.0, availability if low else 99.0, 0, 1))
            flags.append((device, at, device == "bad" and i < 2))
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    flagged = spark.createDataFrame(flags, "device_id string, window_start timestamp, is_outlier boolean")
    worst, best = device_health(silver, flagged, DEFAULT_RULES).orderBy("position").collect()
    assert (worst["device_id"], worst["day"], worst["n_windows"]) == ("bad", dt.date(2026, 11, 1), 10)
    assert (worst["outlier_share"], worst["alert_minutes"], worst["breach_share"]) == (0.2, 30, 0.5)
    assert worst["score"] == pytest.approx(100 * (0.2 + 1 + 0.5) / 3)
    assert (best["device_id"], best["position"], best["score"]) == ("good", 2, 0.0)


def test_incidents_against_a_plain_walk(spark, odd):
    silver = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    rules = spark.read.parquet(f"{odd}/alert_rules.parquet").collect()
    expected = set()
    for rule in rules:
        minutes = defaultdict(lambda: defaultdict(list))
        for r in silver.select("device_id", "window.start", rule["source_column"]).collect():
            if r[0] is not None and r[2] is not None and r[2] == r[2]:
                minutes[r[0]][r[1]].append(r[2])
        above = rule["direction"] == "above"
        for device, by_minute in minutes.items():
            run = []
            for at in [*sorted(by_minute), None]:
                worst = None if at is None else (max if above else min)(by_minute[at])
                if at is not None and (worst > rule["threshold"] if above else worst < rule["threshold"]):
                    run.append((at, worst))
                elif run:
                    values = [v for _, v in run]
                    end = run[-1][0] + dt.timedelta(minutes=1)
                    expected.add((device, rule["metric"], run[0][0], end, len(run), (max if above else min)(values), at is None))
                    run = []
    assert {tuple(r) for r in queries.threshold_incidents(spark, odd).collect()} == expected
