"""Long-run trends towards alert thresholds, and drift between history and live windows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from linkpulse.operators.drift import drift
from linkpulse.operators.maintenance import change_per_day, maintenance_plan
from linkpulse.schema import SILVER_SCHEMA

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _row(hours, device="d", latency=1.0, throughput=None, availability=None, client="c"):
    start = T0 + dt.timedelta(hours=hours)
    return ((start, start + dt.timedelta(minutes=1)), client, device, latency, throughput, availability, 0, 1)


def test_change_per_day_against_all_pairs():
    rng = np.random.default_rng(3)
    hours = rng.permutation(np.flatnonzero(rng.random(24 * 9) < 0.7)) + 17
    levels = rng.normal(size=len(hours)) + hours / 50
    pairs = [(levels[j] - levels[i]) / ((hours[j] - hours[i]) // 24) for i in range(len(hours)) for j in range(len(hours)) if hours[j] > hours[i] and (hours[j] - hours[i]) % 24 == 0]
    assert change_per_day(hours, levels) == pytest.approx(np.median(pairs))
    assert change_per_day(np.arange(24), np.ones(24)) is None


def test_days_left_ignore_the_daily_cycle(spark):
    rules = spark.createDataFrame(
        [("latency", "avg_latency", 100.0, "above"), ("throughput", "avg_throughput", 50.0, "below"), ("gone", "no_such_column", 1.0, "below")],
        "metric string, source_column string, threshold double, direction string",
    )
    cycle = [20 * math.sin(h * math.pi / 12) for h in range(24)]
    rows = [_row(h, "rises", 40 + 2 * (h // 24) + cycle[h % 24], 200.0 - h // 24) for h in range(24 * 5)]
    rows += [_row(h, "beyond", 150.0 - h // 24, 100.0) for h in range(0, 72, 6)]
    rows += [_row(h, "one day") for h in range(24)] + [_row(h, None) for h in (0, 24)]
    rows += [_row(0, "rises", math.nan), _row(1, "rises", math.inf), _row(2, "rises", None)]
    got = {(r["device_id"], r["metric"]): r for r in maintenance_plan(spark.createDataFrame(rows, SILVER_SCHEMA), rules).collect()}
    assert set(got) == {(d, m) for d in ("rises", "beyond") for m in ("latency", "throughput")}
    rising = got["rises", "latency"]
    assert rising["change_per_day"] == pytest.approx(2) and rising["level"] == pytest.approx(48) and rising["days_left"] == pytest.approx(26)
    assert got["rises", "throughput"]["days_left"] == pytest.approx(146)
    assert got["beyond", "latency"]["days_left"] == 0  # beyond it still, though on the way back
    assert got["beyond", "throughput"]["days_left"] is None


def _distances(history, live):
    return {(r["device_id"], r["metric"]): r["distance"] for r in drift(history, live).collect()}


def test_drift_against_plain_shares(spark):
    rng = np.random.default_rng(5)
    sides = [
        [_row(k, f"d{k % 3}" if k % 10 else None, float(rng.integers(-4, 5) + shift), float(k % 4 + 10 * shift), math.nan) for k in range(n)]
        for n, shift in ((400, 0), (150, 1))
    ]
    sides[0] += [_row(0, "only before", 3.0), _row(0, "d1", None), _row(0, "d1", math.inf)]
    history, live = (spark.createDataFrame(side, SILVER_SCHEMA) for side in sides)
    expected = {}
    for device in (None, "d0", "d1", "d2"):
        for metric, at in (("latency", 3), ("throughput", 4)):
            old, new = (np.sort([r[at] for r in side if r[at] is not None and math.isfinite(r[at]) and device in (None, r[2])]) for side in sides)
            every = np.union1d(old, new)
            expected[device, metric] = np.abs(np.searchsorted(old, every, "right") / len(old) - np.searchsorted(new, every, "right") / len(new)).max()
    got = _distances(history, live)
    assert got == pytest.approx(expected)
    assert got["d0", "throughput"] == 1  # no overlap
    assert _distances(live, history) == pytest.approx(got)
    assert _distances(history.union(history), live) == pytest.approx(got)
    assert set(_distances(history, history).values()) == {0}
