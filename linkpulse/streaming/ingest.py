"""Bronze and Silver streaming queries over the telemetry topic.

Bronze appends every decoded reading, unfiltered. Silver reads the same
source (not Bronze) and keeps a watermarked one-minute aggregate per client
and device, appending each window once its end is at or behind the
watermark: the latest event time seen across all devices minus 2 minutes.
Readings for windows that already closed are dropped from Silver (Bronze
keeps them); a batch backfill over Bronze recovers them.

Each query has its own checkpoint, so a restart resumes from the saved
offsets, state and watermark with no duplicates or gaps. The number of
state partitions is fixed by a query's first checkpoint; set
``spark.sql.shuffle.partitions`` before the first start. For many keys call
``use_rocksdb_state`` first.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.timeutil import utc_date
from linkpulse.operators.rollup import rollup
from linkpulse.sources.topic import decode_lines, decode_records

_log = logging.getLogger(__name__)

WATERMARK = "2 minutes"
WINDOW = "1 minute"
TRIGGER = "30 seconds"


#: Late rows dropped, by a query's run and batch.
DroppedRows = dict[tuple[str, int], int]


@dataclass(frozen=True)
class Sink:
    """Where a streaming query appends, and its own checkpoint.

    With ``by_date`` the table is partitioned by a ``date`` column (the UTC
    day of the event time for bronze, of the window start for Silver), so
    readers that filter on ``date`` skip whole folders.
    """

    path: str
    checkpoint: str
    fmt: str = "parquet"
    by_date: bool = False


def _writer(df: DataFrame, sink: Sink, day: Column):
    if sink.by_date:
        df = df.withColumn("date", day)
    writer = (
        df.writeStream.format(sink.fmt)
        .outputMode("append")
        .option("path", sink.path)
        .option("checkpointLocation", sink.checkpoint)
    )
    return writer.partitionBy("date") if sink.by_date else writer


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or TRIGGER)


def readings_stream(records: DataFrame) -> DataFrame:
    """Decode a stream of topic records into readings (see ``decode_records``)."""
    return decode_records(records)


def silver_frame(readings: DataFrame, watermark: str = WATERMARK, window: str = WINDOW) -> DataFrame:
    """The watermarked Silver aggregate over a readings stream."""
    timed = readings.where("event_time IS NOT NULL").withWatermark("event_time", watermark)
    return rollup(timed, window)


def start_bronze(
    readings: DataFrame,
    sink: Sink,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append every decoded reading to the bronze table."""
    writer = _writer(readings, sink, utc_date(F.col("event_time")))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger, available_now).start()


def start_silver(
    readings: DataFrame,
    sink: Sink,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    watermark: str = WATERMARK,
    window: str = WINDOW,
    name: str | None = None,
) -> StreamingQuery:
    """Append each one-minute window to Silver once the watermark passes it."""
    writer = _writer(silver_frame(readings, watermark, window), sink, utc_date(F.col("window.start")))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger, available_now).start()


def start_ingest(
    spark: SparkSession,
    records: DataFrame,
    bronze: Sink,
    silver: Sink,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    wait: bool = True,
    dropped: DroppedRows | None = None,
) -> list[StreamingQuery]:
    """Run Bronze and Silver from one topic source as two queries.

    With ``wait`` the call blocks until either query ends, then stops the
    other, so the job ends when either does (a supervisor restarts it from
    the checkpoints); a query that failed re-raises its error. Only these two
    queries are watched, so other streams in the session cannot end the job.
    With ``available_now`` both run to the end of the topic and stop on their
    own. While it waits the job adds up the late rows that Silver drops, in
    ``dropped`` if given, and logs them.
    """
    readings = readings_stream(records)
    queries = [
        start_bronze(readings, bronze, trigger, available_now, name=None),
        start_silver(readings, silver, trigger, available_now, name=None),
    ]
    if not wait:
        return queries
    dropped = {} if dropped is None else dropped
    try:
        if available_now:
            while any(q.isActive for q in queries):
                _wait(queries, dropped)
        else:
            while all(q.isActive for q in queries):
                _wait(queries, dropped)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
            note_dropped(q, dropped)
        _report(dropped)
    failed = [q.exception() for q in queries if q.exception() is not None]
    if failed:
        raise RuntimeError(f"ingestion stream failed: {failed[0]}")
    return queries


def run_to_end(query: StreamingQuery, dropped: DroppedRows | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query, re-raise any failure, report drops.

    The rows that a stateful query (Silver) dropped as late are logged, and
    added to ``dropped`` if given.
    """
    dropped = {} if dropped is None else dropped
    while query.isActive:
        _wait([query], dropped)
    note_dropped(query, dropped)
    _report(dropped)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _wait(queries: list[StreamingQuery], dropped: DroppedRows) -> None:
    for query in queries:
        query.awaitTermination(1)
        note_dropped(query, dropped)


def _report(dropped: DroppedRows) -> None:
    if total := sum(dropped.values()):
        _log.warning("at least %d late rows dropped behind the watermark", total)


def note_dropped(query: StreamingQuery, dropped: DroppedRows) -> None:
    """Note the rows that each of the query's latest batches dropped as late.

    Spark keeps the progress of the last batches only, so a job notes them
    while the query runs. Spark counts rows at the state operator's input,
    after partial aggregation: a lower bound on the readings dropped.
    """
    for progress in query.recentProgress:
        operators = progress["stateOperators"] or []
        if late := sum(int(op["numRowsDroppedByWatermark"]) for op in operators):
            dropped[str(progress["runId"]), int(progress["batchId"])] = late


def start_json_files(
    lines: DataFrame,
    sink: Sink,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append readings decoded from a JSON-lines landing stream.

    ``lines`` is ``sources.read_json_lines_stream``; each line is decoded as
    a topic payload would be, without topic coordinates.
    """
    writer = _writer(decode_lines(lines), sink, utc_date(F.col("event_time")))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger, available_now).start()


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB for queries started next.

    The default store holds every open window's state on the JVM heap; with
    many clients and devices RocksDB keeps it off-heap and on local disk,
    checkpointed with the query. The choice is recorded in a query's first
    checkpoint, so set it before a query's first start.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
