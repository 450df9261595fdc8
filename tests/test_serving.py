"""Publishing serving tables and reading them back, in folders and over JDBC."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from linkpulse.operators.alerts import rules_from_table
from linkpulse.plans import jobs, queries
from linkpulse.session import shared_dir
from linkpulse.sources.serving import FolderTarget, JdbcTarget, publish, read_serving
from tests.conftest import assert_same_rows

TABLES = ["silver_kpis", "gold_resume_client", "ml_anomalies", "ml_predictions"]
ROWS = "client_id string, n bigint"


def _targets(spark):
    folder = FolderTarget(f"{shared_dir(spark)}/test-serving-{uuid.uuid4().hex[:8]}")
    # An embedded, in-memory Derby database lives inside this JVM only.
    derby = JdbcTarget(
        f"jdbc:derby:memory:serving{uuid.uuid4().hex[:8]};create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        string_type="VARCHAR(256)",
    )
    return [folder, derby]


@pytest.mark.parametrize("which", [0, 1])
def test_publish_replaces_rows_and_counts_them(spark, which):
    target = _targets(spark)[which]
    five = spark.createDataFrame([(f"c{i}", i) for i in range(5)], ROWS)
    # Spark's Derby dialect binds null text as CLOB, which a VARCHAR column
    # refuses, so the JDBC case keeps its text non-null.
    three = spark.createDataFrame([("A", 1), ("B", 2), (None if which == 0 else "C", 3)], ROWS)
    first = {r["table_name"]: r["rows_written"] for r in publish(spark, {"t": five}, target).collect()}
    assert first == {"t": 5, "total": 5}
    second = {r["table_name"]: r["rows_written"] for r in publish(spark, {"t": three}, target).collect()}
    assert second == {"t": 3, "total": 3}
    back = read_serving(spark, target, "t")
    assert_same_rows(back.collect(), three.collect())
    only_a = read_serving(spark, target, "t", client="A")
    assert [tuple(r) for r in only_a.collect()] == [("A", 1)]
    plan = only_a._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "client_id" in plan


def test_serving_client_kpis_equals_client_windows(spark, odd):
    first_client = spark.read.parquet(f"{odd}/kpi_windows.parquet").where("client_id IS NOT NULL").agg(F.min("client_id")).first()[0]
    served = queries.serving_client_kpis(spark, odd, client=first_client)
    assert_same_rows(served.collect(), queries.client_windows(spark, odd, first_client).collect())
    assert queries.serving_client_kpis(spark, odd).count() == spark.read.parquet(f"{odd}/kpi_windows.parquet").count()


def test_publish_serving_counts(spark, odd):
    got = {r["table_name"]: r["rows_written"] for r in queries.publish_serving(spark, odd).collect()}
    windows = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    assert got["silver_kpis"] == windows.count() == got["ml_anomalies"]
    assert got["gold_resume_client"] == windows.select("client_id").distinct().count()
    assert got["ml_predictions"] == queries.forecast_linear(spark, odd).count()
    assert got["total"] == sum(v for k, v in got.items() if k != "total")


def test_refresh_is_repeatable(spark, odd):
    as_of = "2026-11-02 06:00:00"
    root = f"{shared_dir(spark)}/test-refresh-{uuid.uuid4().hex[:8]}"
    silver = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    rules = rules_from_table(spark.read.parquet(f"{odd}/alert_rules.parquet"))
    target, seen = FolderTarget(f"{root}/serving"), []
    for _ in range(2):
        counts = jobs.refresh(spark, silver, rules, root, target, as_of).collect()
        rows = {name: read_serving(spark, target, name).collect() for name in TABLES}
        seen.append(({r["table_name"]: r["rows_written"] for r in counts}, rows))
    (a, first), (b, second) = seen
    assert a == b
    for name in TABLES:
        assert_same_rows(first[name], second[name])
    windows = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    assert a["silver_kpis"] == a["ml_anomalies"] == windows.count()
    assert a["ml_predictions"] == 30 * queries.model_alert_counts(spark, odd).count()


def test_jdbc_publish_caps_connections_and_still_counts(spark):
    derby = JdbcTarget(
        f"jdbc:derby:memory:capped{uuid.uuid4().hex[:8]};create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        string_type="VARCHAR(64)",
        write_options={"batchsize": "100"},
        connections=4,
    )
    wide = spark.range(0, 1000, 1, 64).select(F.concat(F.lit("c"), F.col("id")).alias("client_id"), F.col("id").alias("n"))
    got = {r["table_name"]: r["rows_written"] for r in publish(spark, {"t": wide}, derby).collect()}
    assert got == {"t": 1000, "total": 1000}
    assert read_serving(spark, derby, "t").count() == 1000


def test_jdbc_table_is_read_back_in_several_tasks(spark, odd):
    derby = JdbcTarget(
        f"jdbc:derby:memory:split{uuid.uuid4().hex[:8]};create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        string_type="VARCHAR(256)",
    )
    rows = queries.silver_kpis(spark, odd).where("client_id IS NOT NULL AND device_id IS NOT NULL")
    publish(spark, {"silver_kpis": rows}, derby)
    back = read_serving(spark, derby, "silver_kpis", tasks=5)
    filled = back.groupBy(F.spark_partition_id()).count().count()
    assert filled > 1 and back.rdd.getNumPartitions() == 5
    assert back.count() == rows.count()


def test_snapshots_hold_only_the_last_run(spark, odd):
    import os

    root = f"{shared_dir(spark)}/test-snapshots-{uuid.uuid4().hex[:8]}"
    silver = spark.read.parquet(f"{odd}/kpi_windows.parquet")
    rules = rules_from_table(spark.read.parquet(f"{odd}/alert_rules.parquet"))
    half = silver.where(F.col("window.start") < F.lit("2026-10-31 12:00:00").cast("timestamp"))
    folders = []
    for data in (silver, half):
        gold = jobs.gold_job(spark, data, f"{root}/gold")
        flags = jobs.outlier_job(spark, data, f"{root}/outliers")
        forecasts = jobs.forecast_job(spark, data, rules, f"{root}/forecasts")
        assert gold.agg(F.sum("total_samples")).first() == data.agg(F.sum("n_samples")).first()
        assert flags.count() == data.count()
        assert forecasts.select("device_id").distinct().count() <= data.select("device_id").distinct().count()
        folders.append(sorted(os.listdir(root.removeprefix("file:"))))
    assert folders[0] == folders[1]
