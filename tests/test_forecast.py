"""Forecast horizon, eligibility, owner, straight line and the full model."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from linkpulse.operators import alerts as al
from linkpulse.operators import forecast as fc
from linkpulse.operators.trend_seasonal import fit_predict, forecast_long, model_forecast
from linkpulse.plans import queries
from linkpulse.schema import FORECAST_COLUMNS, SILVER_SCHEMA

T0 = dt.datetime(2026, 11, 1, 10, 0)


def _silver(spark, rows):
    """rows: (minute offset, client, device, latency, throughput, availability)."""
    data = []
    for m, client, device, lat, thr, av in rows:
        start = T0 + dt.timedelta(minutes=m)
        data.append(((start, start + dt.timedelta(minutes=1)), client, device, lat, thr, av, 0, 1))
    return spark.createDataFrame(data, SILVER_SCHEMA)


def test_line_continues_and_alerts(spark):
    silver = _silver(spark, [(t, "A", "d", 70.0 + 2 * t, 100.0, 99.0) for t in range(10)])
    out = fc.linear_forecast(silver, al.DEFAULT_RULES).orderBy("forecast_ts").collect()
    assert len(out) == 30
    preds = [round(r["latency_pred"], 9) for r in out]
    assert preds[0] == 90.0 and preds[-1] == 148.0
    assert out[0]["forecast_ts"] == T0 + dt.timedelta(minutes=10)
    assert sum(r["any_alert"] for r in out) == 24
    assert not any(r["throughput_alert"] or r["availability_alert"] for r in out)
    assert list(out[0].asDict()) == FORECAST_COLUMNS


def test_thresholds_are_strict(spark):
    rows = [(t, "A", "d", 100.0, 50.0, 95.0) for t in range(10)]
    out = fc.linear_forecast(_silver(spark, rows), al.DEFAULT_RULES).collect()
    assert not any(r["any_alert"] for r in out)
    rows = [(t, "A", "d", 100.01, 50.0, 95.0) for t in range(10)]
    out = fc.linear_forecast(_silver(spark, rows), al.DEFAULT_RULES).collect()
    assert all(r["latency_alert"] and r["any_alert"] and not r["throughput_alert"] for r in out)


def test_eligibility_owner_and_grid(spark):
    rows = [(t, "A", "nine", 10.0, 10.0, 10.0) for t in range(9)]
    rows += [(t, "A" if t < 5 else "B", "ten", 10.0, 10.0, 10.0) for t in range(10)]
    rows += [(0, None, "ten", 1.0, 1.0, 1.0), (3, "Z", None, 1.0, 1.0, 1.0)]
    silver = _silver(spark, rows)
    eligible = {r["device_id"]: r["n_rows"] for r in fc.eligible_series(silver).collect()}
    assert eligible == {"ten": 11}
    owners = {r["device_id"]: r["client_id"] for r in fc.device_owner(silver).collect()}
    assert owners == {"nine": "A", "ten": "A"}
    grid = fc.future_grid(silver).where("device_id = 'ten'").orderBy("step_no").collect()
    assert len(grid) == 30 and grid[0]["forecast_ts"] == T0 + dt.timedelta(minutes=10)
    assert grid[-1]["forecast_ts"] == T0 + dt.timedelta(minutes=39)


def test_metric_without_two_values_is_absent(spark):
    rows = [(t, "A", "d", 10.0 + t, None if t else 5.0, 99.0) for t in range(12)]
    long = fc.linear_forecast_long(_silver(spark, rows)).collect()
    assert {r["metric"] for r in long} == {"latency", "availability"}
    assert fc.align_forecasts(fc.linear_forecast_long(_silver(spark, rows))).count() == 0
    assert fc.linear_forecast(_silver(spark, rows), al.DEFAULT_RULES).count() == 0


def test_no_eligible_device_gives_empty_typed_table(spark):
    silver = _silver(spark, [(t, "A", "d", 1.0, 1.0, 1.0) for t in range(3)])
    out = model_forecast(silver, al.DEFAULT_RULES)
    assert out.count() == 0 and out.columns == FORECAST_COLUMNS


def test_model_constant_series_gives_constant():
    secs = np.arange(100) * 60.0 + 1.8e9
    pred = fit_predict(secs, np.full(100, 42.5), secs[-1] + 60.0 * np.arange(1, 31))
    assert np.all(pred == 42.5)


def test_model_continues_a_line_closely():
    secs = np.arange(200) * 60.0 + 1.8e9
    y = 50.0 + 0.1 * np.arange(200)
    future = secs[-1] + 60.0 * np.arange(1, 31)
    pred = fit_predict(secs, y, future)
    truth = 50.0 + 0.1 * (199 + np.arange(1, 31))
    assert np.max(np.abs(pred - truth)) < 0.05


def test_model_recovers_a_daily_cycle():
    minutes = np.arange(0, 3 * 1440, 5)
    secs = 1.8e9 - (1.8e9 % 86400) + minutes * 60.0
    y = 100.0 + 10.0 * np.sin(2 * math.pi * minutes / 1440.0)
    future = secs[-1] + 60.0 * np.arange(1, 31)
    pred = fit_predict(secs, y, future)
    fut_minutes = minutes[-1] + np.arange(1, 31)
    truth = 100.0 + 10.0 * np.sin(2 * math.pi * fut_minutes / 1440.0)
    assert np.max(np.abs(pred - truth)) < 1.0


def test_model_result_does_not_depend_on_row_order_or_partitioning(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/kpi_windows.parquet")
    a = {(r["device_id"], r["metric"], r["forecast_ts"]): r["pred"] for r in forecast_long(silver).collect()}
    shuffled = silver.repartition(7).orderBy("n_samples")
    b = {(r["device_id"], r["metric"], r["forecast_ts"]): r["pred"] for r in forecast_long(shuffled).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


def test_model_devices_match_linear_devices(spark, sf001):
    model = {(r["device_id"], r["client_id"]) for r in queries.model_alert_counts(spark, sf001).collect()}
    linear = {(r["device_id"], r["client_id"]) for r in queries.alert_counts(spark, sf001).collect()}
    assert model == linear
    status = queries.model_alert_status(spark, sf001).first()
    counts = queries.model_alert_counts(spark, sf001).collect()
    assert status["n_alerts"] == sum(r["n_alerts"] for r in counts) <= 30 * len(counts)


@pytest.mark.parametrize("metric", ["latency", "throughput", "availability"])
def test_forecast_series_is_ordered(spark, sf001, metric):
    rows = queries.forecast_series(spark, sf001, metric).collect()
    keys = [(r["device_id"], r["forecast_ts"]) for r in rows]
    assert keys == sorted(keys)


def test_model_fit_is_a_local_minimum_of_the_posterior():
    from linkpulse.operators.trend_seasonal import fit_series, neg_log_posterior

    rng = np.random.default_rng(3)
    minutes = np.arange(0, 3 * 1440, 7)
    secs = 1.8e9 - (1.8e9 % 86400) + minutes * 60.0
    trend = np.where(minutes < 2000, 0.01 * minutes, 20 - 0.005 * (minutes - 2000))
    y = 60 + trend + 5 * np.sin(2 * math.pi * minutes / 1440) + rng.normal(0, 1, len(minutes))
    fit = fit_series(secs, y, iters=2000)
    x = fit.design(secs)
    ys = y / fit.scale
    n_cp = len(fit.changepoints)
    best = neg_log_posterior(fit.theta, fit.sigma2, x, ys, n_cp)
    for _ in range(300):
        step = rng.normal(0, 1e-3, len(fit.theta)) * (1 + np.abs(fit.theta))
        factor = 1 + rng.normal(0, 1e-2)
        assert neg_log_posterior(fit.theta + step, fit.sigma2 * factor, x, ys, n_cp) >= best - 1e-6 * abs(best)


def test_every_rule_of_a_metric_can_alert(spark):
    rules = spark.createDataFrame(
        [("latency", "avg_latency", 100.0, "above"), ("latency", "avg_latency", 150.0, "above"), ("latency", "avg_latency", 5.0, "below"), ("latency", "avg_latency", 1.0, "below")],
        "metric string, source_column string, threshold double, direction string",
    )
    forecasts = spark.createDataFrame([(120.0,), (50.0,), (4.0,), (100.0,), (None,)], "latency_pred double")
    rows = al.threshold_alerts(forecasts, al.rules_from_table(rules)).collect()
    assert [r["any_alert"] for r in rows] == [True, False, True, False, None]


def test_history_of_many_parts_is_fitted_as_a_whole(spark):
    rng = np.random.default_rng(5)
    minutes = np.sort(rng.choice(np.arange(0, 80 * 1440, 20), 3000, replace=False))
    minutes = minutes[(minutes < 30 * 1440) | (minutes > 41 * 1440)]
    latency = 60 + 0.0002 * minutes + 5 * np.sin(2 * math.pi * minutes / 1440) + rng.normal(0, 1, len(minutes))
    throughput = np.where(minutes > 60 * 1440, np.nan, 100 + 10 * np.cos(2 * math.pi * minutes / 10080) + rng.normal(0, 1, len(minutes)))
    rows = [(int(m), "A", "d", float(a), float(b), 99.0) for m, a, b in zip(minutes, latency, throughput)]
    got = {(r["metric"], r["forecast_ts"]): r["pred"] for r in forecast_long(_silver(spark, rows + rows[:50])).collect()}
    assert len(got) == 90
    secs = T0.replace(tzinfo=dt.timezone.utc).timestamp() + np.append(minutes, minutes[:50]) * 60.0
    future = secs.max() + 60.0 * np.arange(1, 31)
    for metric, values in [("latency", latency), ("throughput", throughput), ("availability", np.full(len(minutes), 99.0))]:
        values = np.append(values, values[:50])
        seen = ~np.isnan(values)
        want = fit_predict(secs[seen], values[seen], future)
        assert [v for (m, _), v in sorted(got.items()) if m == metric] == pytest.approx(list(want), abs=1e-6)


def test_sums_of_products_equal_those_of_the_whole_design():
    from linkpulse.operators.trend_seasonal import _changepoint_ranks, _design, _sums, _with_changepoints

    rng = np.random.default_rng(6)
    t = np.sort(rng.integers(0, 50, 90)) / 49.0
    y, seasons, ranks = rng.normal(0, 1, 90), [(1.0, 2)], _changepoint_ranks(90)
    whole = np.column_stack([_design(t, t * 2e5, t[ranks], seasons), y])
    found = _with_changepoints(list(enumerate(_sums(t, t * 2e5, y, ranks, seasons))), t[ranks])
    assert np.allclose(found, whole.T @ whole, atol=1e-10)


def test_values_that_are_not_finite_do_not_change_the_model(spark):
    good = [(t, "A", "d", 10.0 + t % 3, 80.0 + t % 5, 99.0 - t % 2) for t in range(40)]
    odd = [(t, "A", "d", v, v, v) for t, v in [(5, math.inf), (7, -math.inf), (9, math.nan), (11, None)]]
    want = {(r["metric"], r["forecast_ts"]): r["pred"] for r in forecast_long(_silver(spark, good)).collect()}
    got = {(r["metric"], r["forecast_ts"]): r["pred"] for r in forecast_long(_silver(spark, good + odd)).collect()}
    assert got == pytest.approx(want) and len(got) == 90
    assert not any(math.isnan(v) for v in got.values())
