"""Clean readings, explained outliers and stored profiles against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.operators.outliers import explained
from linkpulse.operators.sketches import profile_of_days, store_day_profiles
from linkpulse.plans import queries
from linkpulse.schema import OUTLIER_COLUMNS, SILVER_SCHEMA
from linkpulse.session import run_dir
from linkpulse.sources.topic import decode_records
from tests.conftest import assert_same_rows

METRICS = {"availability": "avg_availability", "latency": "avg_latency", "throughput": "avg_throughput"}


def _plain(device):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in (device or "").strip(" "))


def test_clean_readings_equal_a_plain_clean_up(spark, odd):
    rows = decode_records(spark.read.parquet(f"{odd}/kpi_topic.parquet"), keep=["topic_partition", "msg_offset", "broker_ts", "value"]).collect()
    usable = sorted((r for r in rows if r["event_time"] and _plain(r["device_id"])), key=lambda r: (r["broker_ts"], r["topic_partition"], r["msg_offset"]))
    first = {}
    for row in usable:
        first.setdefault(bytes(row["value"]), row)
    spelt = defaultdict(Counter)
    for row in first.values():
        spelt[_plain(row["device_id"])][row["device_id"]] += 1

    def possible(value, most=math.inf):
        return value if value is not None and math.isfinite(value) and 0 <= value <= most else None

    expected = []
    for row in first.values():
        names = spelt[_plain(row["device_id"])]
        name = min(names, key=lambda n: (-names[n], n.encode()))
        metrics = (possible(row["latency_ms"]), possible(row["throughput_mbps"]), possible(row["availability_pct"], 100))
        expected.append((row["topic_partition"], row["msg_offset"], row["event_time"], row["client_id"], name, *metrics, row["is_anomaly"]))
    out = run_dir(spark, "clean")
    assert_same_rows(queries.clean_readings(spark, odd, out=out).collect(), expected)
    report = spark.read.parquet(f"{out}/report").first()
    assert tuple(report) == (len(rows), len(first), len(usable) - len(first), len(rows) - len(usable))
    assert spark.read.parquet(f"{out}/unusable").where("reason is not null").count() == report["unusable"]


def test_outliers_are_explained_by_the_metric_farthest_off(spark, odd):
    silver, flagged = spark.read.parquet(f"{odd}/kpi_windows.parquet"), queries.outlier_job(spark, odd)
    values = defaultdict(list)
    for row in silver.collect():
        for metric, column in METRICS.items():
            if row[column] is not None and math.isfinite(row[column]):
                values[None, metric].append(row[column])
                if row["device_id"] is not None:
                    values[row["device_id"], metric].append(row[column])
    usual = {key: (np.median(x), np.median(np.abs(np.array(x) - np.median(x)))) for key, x in values.items()}
    expected = []
    for row in flagged.where("is_outlier").collect():
        best = None
        for metric, column in METRICS.items():
            key = (row["device_id"], metric)
            typical, spread = usual[key if len(values.get(key, ())) >= 10 else (None, metric)]
            off = abs(row[column] - typical)
            deviation = off / spread if spread else math.inf if off else 0.0
            if best is None or deviation > best[3]:
                best = (metric, row[column], float(typical), float(deviation))
        expected.append((row["client_id"], row["device_id"], row["window_start"], *best))
    assert expected
    assert_same_rows(explained(flagged, silver).collect(), expected)


def test_a_value_that_never_differed_is_infinitely_far_off(spark):
    start = dt.datetime(2026, 11, 1)
    rows = [((start, start), "c", "d", 5.0, 7.0, 99.0 if i else 98.0, 0, 1) for i in range(20)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    flagged = silver.select("client_id", "device_id", F.col("window.start").alias("window_start"), "avg_latency", "avg_throughput", "avg_availability", "n_anomalies", "n_samples", (F.col("avg_availability") < 99).alias("is_outlier"), F.lit(0.9).alias("score")).select(*OUTLIER_COLUMNS)
    assert [tuple(r)[3:] for r in explained(flagged, silver).collect()] == [("availability", 98.0, 99.0, math.inf)]
    assert explained(flagged.where("false"), silver.where("false")).collect() == []


def test_new_days_replace_only_their_own_summaries(spark, odd):
    silver, path = spark.read.parquet(f"{odd}/kpi_windows.parquet"), run_dir(spark, "profiles")
    late = F.to_date("window.start") == F.lit(dt.date(2026, 10, 31))
    store_day_profiles(silver.where(~late | (F.col("n_samples") % 2 == 0)), path)
    before = {f["path"] for f in spark.read.format("binaryFile").load(f"{path}/*/*.parquet").select("path").collect()}
    store_day_profiles(silver, path, days=[dt.date(2026, 10, 31)])
    after = {f["path"] for f in spark.read.format("binaryFile").load(f"{path}/*/*.parquet").select("path").collect()}
    assert before - after and all("day=2026-10-31" in name for name in before ^ after)
    found = {r["column_name"]: r for r in profile_of_days(spark.read.parquet(path)).collect()}
    for row in queries.silver_profile(spark, odd).collect():
        for column in ("table_rows", "n", "mean", "std", "min", "max"):
            assert found[row["column_name"]][column] == pytest.approx(row[column], rel=1e-9)


def test_profile_of_nothing_has_all_columns(spark):
    path = run_dir(spark, "profiles")
    rows = spark.createDataFrame([((dt.datetime(2026, 11, 1),) * 2, "c", "d", None, 1.0, None, None, 1)], SILVER_SCHEMA)
    store_day_profiles(rows, path)
    found = profile_of_days(spark.read.parquet(path)).collect()
    assert [(r["column_name"], r["table_rows"], r["n"], r["mean"], r["std"], r["p50"]) for r in found][:2] == [("avg_latency", 1, 0, None, None, None), ("avg_throughput", 1, 1, 1.0, None, 1.0)]
    assert [r["n"] for r in profile_of_days(spark.read.parquet(path).where("false")).collect()] == [0] * 5
