"""Streaming Silver: watermark, late rows, restarts; bronze keeps everything."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from linkpulse.plans import queries
from linkpulse.session import shared_dir
from linkpulse.sources.topic import read_topic_stream
from linkpulse.streaming import ingest
from tests.conftest import assert_same_rows


def _payload(ts: str) -> bytes:
    # A made-up reading for the test.
    return json.dumps(
        {"timestamp": ts, "client_id": "c", "equipement_id": "d", "latence_ms": 20.0,
         "debit_mbps": 100.0, "disponibilite_pct": 99.0, "est_anomalie": False}
    ).encode()


def test_four_step_watermark_sequence(spark):
    work = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    landing, sink = f"{work}/landing", ingest.Sink(f"{work}/silver", f"{work}/_checkpoint")
    steps = [
        ["10:00:00", "10:00:59", "10:01:00", "10:03:30"],
        ["10:00:30", "10:01:10"],
        ["10:06:00"],
        [],
    ]
    expected = [
        {(dt.datetime(2026, 11, 2, 10, 0), 2)},
        set(),
        {(dt.datetime(2026, 11, 2, 10, 1), 2), (dt.datetime(2026, 11, 2, 10, 3), 1)},
        set(),
    ]
    seen: set = set()
    offset = 0
    for i, times in enumerate(steps):
        if times:
            rows = []
            for t in times:
                rows.append((offset, 0, "t", dt.datetime(2026, 11, 2, 12, 0), _payload(f"2026-11-02T{t}Z")))
                offset += 1
            spark.createDataFrame(rows, "msg_offset long, topic_partition int, topic string, broker_ts timestamp, value binary") \
                .write.mode("append").parquet(landing)
        stream = ingest.readings_stream(read_topic_stream(spark, "parquet", landing))
        ingest.run_to_end(ingest.start_silver(stream, sink, available_now=True))
        now = {(r["window"]["start"], r["n_samples"]) for r in spark.read.parquet(sink.path).collect()} if os.path.exists(sink.path) else set()
        assert now - seen == expected[i], f"step {i + 1}: {now - seen}"
        seen = now


def test_ingest_silver_equals_batch_on_closed_windows(spark, odd):
    streamed = queries.ingest_silver(spark, odd)
    decoded = queries.decode_readings(spark, odd)
    w = decoded.select(F.max("event_time")).first()[0] - dt.timedelta(minutes=2)
    batch = queries.backfill_silver(spark, odd).where(F.col("window.end") <= F.lit(w))
    assert_same_rows(streamed.collect(), batch.collect())


def test_bronze_keeps_every_record(spark, odd):
    bronze = queries.ingest_bronze(spark, odd)
    assert_same_rows(bronze.collect(), queries.decode_readings(spark, odd).collect())


def test_start_ingest_runs_both_queries(spark, odd):
    rows = {r["query"]: r["rows"] for r in queries.start_ingest(spark, odd).collect()}
    assert rows["bronze"] == queries.decode_readings(spark, odd).count()
    assert 0 < rows["silver"] <= queries.backfill_silver(spark, odd).count()


def test_late_rows_dropped_counts(spark, odd):
    row = queries.late_rows_dropped(spark, odd).first()
    assert row["watermark_run1"] is not None
    assert 0 <= row["rows_dropped"] <= row["rows_run2"]


def test_bronze_restart_has_no_duplicates_or_gaps(spark, odd):
    work = f"{shared_dir(spark)}/test-bronze-{uuid.uuid4().hex[:8]}"
    landing, sink = f"{work}/landing", ingest.Sink(f"{work}/bronze", f"{work}/_checkpoint")
    topic = spark.read.parquet(f"{odd}/kpi_topic.parquet")
    split = F.lit("2026-11-02 03:00:00").cast("timestamp")
    for part in (topic.where(F.col("broker_ts") < split), topic.where(F.col("broker_ts") >= split)):
        part.write.mode("append").parquet(landing)
        stream = ingest.readings_stream(read_topic_stream(spark, "parquet", landing))
        ingest.run_to_end(ingest.start_bronze(stream, sink, available_now=True))
    bronze = spark.read.parquet(sink.path)
    assert bronze.groupBy("topic_partition", "msg_offset").count().where("count > 1").count() == 0
    assert_same_rows(bronze.collect(), queries.decode_readings(spark, odd).collect())


def test_watermark_drops_are_reported(spark):
    work = f"{shared_dir(spark)}/test-drops-{uuid.uuid4().hex[:8]}"
    landing, sink = f"{work}/landing", ingest.Sink(f"{work}/silver", f"{work}/_checkpoint")
    schema = "msg_offset long, topic_partition int, topic string, broker_ts timestamp, value binary"
    broker = dt.datetime(2026, 11, 2, 12, 0)
    dropped = {}
    for i, times in enumerate([["10:00:00", "10:05:00"], ["10:00:30"]]):
        rows = [(10 * i + j, 0, "t", broker, _payload(f"2026-11-02T{t}Z")) for j, t in enumerate(times)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = ingest.readings_stream(read_topic_stream(spark, "parquet", landing))
        ingest.run_to_end(ingest.start_silver(stream, sink, available_now=True), dropped)
    assert sum(dropped.values()) >= 1


def test_drops_of_a_long_run_all_count():
    class Running:
        """A query that drops one row in each batch; like Spark it shows the last 100 batches."""

        batch = 0

        @property
        def recentProgress(self):
            batches = range(max(0, self.batch - 100), self.batch)
            return [{"runId": "r", "batchId": b, "stateOperators": [{"numRowsDroppedByWatermark": 1}]} for b in batches]

    query, dropped = Running(), {}
    for query.batch in range(0, 351, 50):
        ingest.note_dropped(query, dropped)
    assert sum(dropped.values()) == 350


def test_date_partitioned_silver_prunes_folders(spark, odd):
    work = f"{shared_dir(spark)}/test-dated-{uuid.uuid4().hex[:8]}"
    sink = ingest.Sink(f"{work}/silver", f"{work}/_checkpoint", by_date=True)
    stream = ingest.readings_stream(read_topic_stream(spark, "parquet", f"{odd}/kpi_topic.parque[t]"))
    ingest.run_to_end(ingest.start_silver(stream, sink, available_now=True))
    table = spark.read.parquet(sink.path)
    days = [r["date"] for r in table.select("date").distinct().collect()]
    assert days and all(r["date"] == r["window"]["start"].date() for r in table.collect())
    one_day = table.where(F.col("date") == F.lit(min(days)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert_same_rows(
        table.drop("date").collect(), queries.ingest_silver(spark, odd).collect()
    )


def test_processing_time_trigger_and_job_ends_when_either_query_does(spark, odd):
    import threading
    import time

    work = f"{shared_dir(spark)}/test-live-{uuid.uuid4().hex[:8]}"
    bronze = ingest.Sink(f"{work}/bronze", f"{work}/_checkpoints/bronze")
    silver = ingest.Sink(f"{work}/silver", f"{work}/_checkpoints/silver")
    records = read_topic_stream(spark, "parquet", f"{odd}/kpi_topic.parque[t]")
    result: dict = {}

    def run():
        result["queries"] = ingest.start_ingest(spark, records, bronze, silver, trigger="1 second")

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 120
    while len(spark.streams.active) < 2 and time.time() < deadline:
        time.sleep(0.2)
    active = spark.streams.active
    assert len(active) == 2
    for q in active:
        q.processAllAvailable()
    active[0].stop()
    worker.join(timeout=120)
    assert not worker.is_alive()
    assert all(not q.isActive for q in result["queries"])
    assert spark.read.parquet(bronze.path).count() == queries.decode_readings(spark, odd).count()


def test_json_lines_restart_reads_each_file_once(spark, odd):
    from linkpulse.sources.topic import read_json_lines_stream

    work = f"{shared_dir(spark)}/test-json-{uuid.uuid4().hex[:8]}"
    landing, sink = f"{work}/landing", ingest.Sink(f"{work}/readings", f"{work}/_checkpoint")
    topic = spark.read.parquet(f"{odd}/kpi_topic.parquet")
    split = F.lit("2026-11-02 03:00:00").cast("timestamp")
    for part in (topic.where(F.col("broker_ts") < split), topic.where(F.col("broker_ts") >= split)):
        part.select(F.col("value").cast("string").alias("value")).write.mode("append").text(landing)
        ingest.run_to_end(ingest.start_json_files(read_json_lines_stream(spark, landing), sink, available_now=True))
    ingest.run_to_end(ingest.start_json_files(read_json_lines_stream(spark, landing), sink, available_now=True))
    got = spark.read.parquet(sink.path)
    expected = queries.decode_readings(spark, odd).drop("topic_partition", "msg_offset")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_silver_with_rocksdb_state_gives_the_same_windows(spark, odd):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    ingest.use_rocksdb_state(spark)
    try:
        work = f"{shared_dir(spark)}/test-rocks-{uuid.uuid4().hex[:8]}"
        sink = ingest.Sink(f"{work}/silver", f"{work}/_checkpoint")
        stream = ingest.readings_stream(read_topic_stream(spark, "parquet", f"{odd}/kpi_topic.parque[t]"))
        query = ingest.run_to_end(ingest.start_silver(stream, sink, available_now=True))
        metrics = [op["customMetrics"] for p in query.recentProgress for op in p["stateOperators"]]
        assert any(any(name.startswith("rocksdb") for name in m) for m in metrics)
        got = spark.read.parquet(sink.path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    assert_same_rows(got.collect(), queries.ingest_silver(spark, odd).collect())
