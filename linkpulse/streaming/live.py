"""Streaming jobs beside plain ingestion: run reports, outlier flags and silent devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.ids import same_device
from linkpulse.functions.timeutil import duration_micros, utc_date
from linkpulse.operators.gold_totals import add_windows
from linkpulse.operators.isolation_forest import load_forest
from linkpulse.operators.outliers import flag_live
from linkpulse.streaming.ingest import TRIGGER, WATERMARK, WINDOW, Sink, _trigger, _writer, readings_stream, silver_frame, start_bronze

REPORT = "run_hour timestamp, n_records bigint, n_timed bigint, n_late bigint, n_windows bigint, watermark timestamp, n_open bigint"


def start_flagged(spark: SparkSession, readings: DataFrame, model: str, sink: Sink, trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Score each Silver window as it closes, by the forest saved at ``model``, and append it with its flag.

    The forest and its cut stay as they are; restart the query to take up a new one.
    """
    flagged = flag_live(silver_frame(readings), *load_forest(spark, model))
    return _trigger(_writer(flagged, sink, utc_date(F.col("window_start"))), trigger, available_now).start()


def start_gold_totals(readings: DataFrame, totals: str, checkpoint: str, trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Add each batch of closing Silver windows to the totals that gold is made from.

    A batch that is run again after a failure has the same number and replaces its own totals.
    """
    writer = silver_frame(readings).writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(lambda windows, batch: add_windows(windows, totals, f"live-{batch}")), trigger, available_now).start()


def _sums(query: StreamingQuery, found: dict[int, dict]) -> None:
    """Note what each of the latest batches of a query has observed."""
    for progress in query.recentProgress:
        if row := progress.observedMetrics.get("run"):
            found[progress.batchId] = row.asDict()


def ingest_run(spark: SparkSession, records: DataFrame, bronze: Sink, silver: Sink, report: str, hour: dt.datetime) -> None:
    """Read all new ``records`` into both tables, resuming where the last run stopped, and report the run.

    Appends a row to the table ``report``: records read, those with an event
    time, those of them too late for their window, windows appended, and the
    watermark. Late readings are what came in less what Silver took up, then
    or later: open windows are counted from the end of the bronze table, whose
    file statistics spare the rest. This is exact however many batches ran.
    """
    readings = readings_stream(records)
    timed = F.count("event_time").alias("timed")
    read = readings.observe("run", F.count("*").alias("records"), timed, F.max(F.unix_micros("event_time")).alias("latest"))
    windows = silver_frame(readings).observe("run", F.count("*").alias("windows"), F.sum("n_samples").alias("samples"))
    queries = [start_bronze(read, bronze, available_now=True), _trigger(_writer(windows, silver, utc_date(F.col("window.start"))), None, True).start()]
    seen: list[dict[int, dict]] = [{}, {}]
    while any(query.isActive for query in queries):
        for query, found in zip(queries, seen):
            query.awaitTermination(1)
            _sums(query, found)
    for query, found in zip(queries, seen):
        _sums(query, found)
        if query.exception() is not None:
            raise RuntimeError(f"ingestion stream failed: {query.exception()}")
    total = {name: sum(batch[name] or 0 for found in seen for batch in found.values() if name in batch) for name in ("records", "timed", "windows", "samples")}
    latest = [batch["latest"] for batch in seen[0].values() if batch["latest"] is not None]

    before = spark.read.schema(REPORT).parquet(report).orderBy(F.desc("run_hour")).first() if _exists(spark, report) else None
    if before and before["watermark"]:
        latest.append(_micros(before["watermark"]) + duration_micros(WATERMARK))
    watermark, still_open = None, 0
    if latest:
        watermark, width = max(latest) - duration_micros(WATERMARK), duration_micros(WINDOW)
        still_open = spark.read.parquet(bronze.path).where(F.col("event_time") >= F.timestamp_micros(F.lit(watermark // width * width))).count()
    late = (before["n_open"] if before else 0) + total["timed"] - total["samples"] - still_open
    row = spark.range(1).select(
        F.lit(hour).cast("timestamp").alias("run_hour"),
        *[F.lit(n).cast("long").alias(name) for name, n in (("n_records", total["records"]), ("n_timed", total["timed"]), ("n_late", late), ("n_windows", total["windows"]))],
        F.timestamp_micros(F.lit(watermark).cast("long")).alias("watermark"),
        F.lit(still_open).cast("long").alias("n_open"),
    )
    row.write.mode("append").parquet(report)


def _micros(time: dt.datetime) -> int:
    """Microseconds since the epoch of a timestamp that was collected, which comes in local time."""
    return round(time.astimezone(dt.timezone.utc).timestamp() * 1_000_000)


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def silences(records: DataFrame, longest: str = "5 minutes") -> DataFrame:
    """One alarm per silence: a device sent nothing for more than ``longest`` after a record.

    Time is the broker's, as device clocks err. Device ids that differ only
    in the case of A-Z or in spaces around them are one device. A device's
    records make up a session that ends with the silence, so on a stream the
    alarm comes as soon as any device's record shows that the time has
    passed, once, also for devices that stop for good. ``device_id`` and
    ``client_id`` are spelt as in the last record before the silence.
    """
    sent = records.withColumn("_device", same_device(F.col("device_id"))).where("_device != ''").withWatermark("broker_ts", "0 seconds")
    gap = duration_micros(longest)
    sessions = sent.groupBy("_device", F.session_window("broker_ts", f"{gap + 1} microseconds")).agg(
        F.max(F.struct("broker_ts", "topic_partition", "msg_offset", "device_id", "client_id")).alias("last")
    )
    return sessions.select("last.device_id", "last.client_id", F.col("last.broker_ts").alias("last_seen"), F.timestamp_micros(F.unix_micros("last.broker_ts") + gap).alias("alarm_at"))


def start_silences(records: DataFrame, sink: Sink, longest: str = "5 minutes", trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Append an alarm for each silence while the device is still silent; see :func:`silences`."""
    return _trigger(_writer(silences(records, longest), sink, utc_date(F.col("last_seen"))), trigger, available_now).start()
