"""Window rollups, gold summary and rounding rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from linkpulse.functions.rounding import round_half_away, round_half_even
from linkpulse.operators.rollup import client_summary, rollup
from linkpulse.plans import queries
from linkpulse.schema import SILVER_SCHEMA
from tests.conftest import assert_same_rows

READING = (
    "client_id string, device_id string, latency_ms double, throughput_mbps double, "
    "availability_pct double, is_anomaly boolean, event_time timestamp"
)


def _t(minute, second=0):
    return dt.datetime(2026, 11, 2, 10, minute, second)


def test_rollup_means_skip_nulls_and_count_all_rows(spark):
    rows = [
        ("c", "d", 10.0, 100.0, 99.0, False, _t(0, 1)),
        ("c", "d", None, 100.0, 99.0, None, _t(0, 20)),
        ("c", "d", 30.0, 100.0, 99.0, True, _t(0, 59)),
        ("c", "d", 5.0, 1.0, 1.0, None, _t(1, 0)),
        (None, None, 7.0, 7.0, 7.0, None, _t(0, 5)),
        ("c", "d", 8.0, 8.0, 8.0, True, None),
    ]
    out = rollup(spark.createDataFrame(rows, READING)).collect()
    by_key = {(r["window"]["start"], r["client_id"], r["device_id"]): r for r in out}
    first = by_key[(_t(0), "c", "d")]
    assert first["avg_latency"] == 20.0 and first["n_samples"] == 3 and first["n_anomalies"] == 1
    assert first["window"]["end"] == _t(1)
    second = by_key[(_t(1), "c", "d")]
    assert second["n_anomalies"] is None and second["n_samples"] == 1
    assert (_t(0), None, None) in by_key
    assert len(out) == 3


def test_gold_is_unweighted_and_keeps_null_client(spark):
    silver = spark.createDataFrame(
        [
            ((_t(0), _t(1)), "A", "d1", 10.0, 100.0, 99.0, 0, 1),
            ((_t(1), _t(2)), "A", "d1", 30.0, 100.0, 99.0, None, 3),
            ((_t(1), _t(2)), None, "d2", 1.0, None, 99.0, None, 2),
        ],
        SILVER_SCHEMA,
    )
    gold = {r["client_id"]: r for r in client_summary(silver, "2027-01-01 00:00:00").collect()}
    assert gold["A"]["avg_latency"] == 20.0
    assert gold["A"]["total_anomalies"] == 0 and gold["A"]["total_samples"] == 4
    assert gold[None]["total_anomalies"] is None and gold[None]["avg_throughput"] is None
    assert gold["A"]["computed_at"] == dt.datetime(2027, 1, 1)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (0.285,), (0.25,), (0.35,), (20.45,), (-0.125,)], "x double")
    got = df.select(round_half_away(F.col("x"), 2).alias("a"), round_half_even(F.col("x"), 1).alias("e")).collect()
    assert [r["a"] for r in got][:3] == [1.0, 0.13, 0.28]
    assert [r["e"] for r in got][3:6] == [0.2, 0.4, 20.4]
    assert got[6]["a"] == -0.13


def _python_backfill(decoded, window_us):
    groups = defaultdict(list)
    for r in decoded:
        if r["event_time"] is None:
            continue
        micros = (r["event_time"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        start = micros - micros % window_us
        groups[(start, r["client_id"], r["device_id"])].append(r)
    out = []
    for (start, client, device), rs in groups.items():
        def mean(col):
            vals = [x[col] for x in rs if x[col] is not None]
            return sum(vals) / len(vals) if vals else None

        labels = [x["is_anomaly"] for x in rs if x["is_anomaly"] is not None]
        ws = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
        out.append(
            (
                (ws, ws + dt.timedelta(microseconds=window_us)),
                client,
                device,
                mean("latency_ms"),
                mean("throughput_mbps"),
                mean("availability_pct"),
                sum(1 for v in labels if v) if labels else None,
                len(rs),
            )
        )
    return out


def test_backfill_and_day_rollup_match_plain_python(spark, odd):
    decoded = queries.decode_readings(spark, odd).collect()
    assert_same_rows(queries.backfill_silver(spark, odd).collect(), _python_backfill(decoded, 60_000_000))
    assert_same_rows(
        queries.readings_rollup_day(spark, odd).collect(), _python_backfill(decoded, 86_400_000_000)
    )


def test_topic_client_summary_from_windows(spark, odd):
    silver = queries.backfill_silver(spark, odd)
    expected = client_summary(silver).drop("computed_at").collect()
    assert_same_rows(queries.topic_client_summary(spark, odd).collect(), expected)
    got = queries.daily_client_summary(spark, odd).collect()
    total = sum(r["total_samples"] for r in got)
    decoded = queries.decode_readings(spark, odd).where("event_time IS NOT NULL").count()
    assert total == decoded


def test_gold_summary_matches_sql_and_stamps_as_of(spark, sf001):
    from linkpulse.plans.sql import GOLD_ROWS
    from tests.conftest import duck_rows

    gold = queries.gold_summary(spark, sf001, as_of="2026-11-02T06:00:00+00:00")
    rows = gold.collect()
    assert {r["computed_at"] for r in rows} == {dt.datetime(2026, 11, 2, 6, 0)}
    _, expected = duck_rows(sf001, GOLD_ROWS)
    assert_same_rows([tuple(r)[:-1] for r in rows], expected)


def test_throughput_share_of_two_clients(spark):
    from linkpulse.operators.reports import throughput_share

    gold = spark.createDataFrame(
        [("A", 100.0), ("B", 300.0), ("C", None)], "client_id string, avg_throughput double"
    )
    got = {r["client_id"]: r["share_pct"] for r in throughput_share(gold).collect()}
    assert got == {"A": 25.0, "B": 75.0, "C": None}
    zero = spark.createDataFrame([("A", 0.0)], "client_id string, avg_throughput double")
    assert throughput_share(zero).first()["share_pct"] is None


def test_client_parameter_narrows_gold_reports(spark, sf001):
    client = spark.read.parquet(f"{sf001}/kpi_windows.parquet").where("client_id IS NOT NULL").agg(F.min("client_id")).first()[0]
    table = {r["client"]: r for r in queries.client_table(spark, sf001).collect()}
    only = queries.client_table(spark, sf001, client=client).collect()
    assert [r.asDict() for r in only] == [table[client].asDict()]
    share = queries.throughput_share(spark, sf001, client=client).collect()
    assert len(share) == 1 and share[0]["share_pct"] == 100.0
    ranking = queries.availability_ranking(spark, sf001, client=client).collect()
    assert [(r["position"], r["client_id"]) for r in ranking] == [(1, client)]
    overview = queries.overview(spark, sf001, client=client).first()
    assert overview["total_anomalies"] == table[client]["anomalies"]
    # One client: the overview is that client's 2-decimal mean at 1 decimal.
    assert abs(overview["avg_latency"] - table[client]["latency_ms"]) <= 0.05 + 1e-9
