"""Replays a stored topic through the live streaming jobs, a slice of broker time at a time.

Each slice lands as files that the jobs follow as they would the live topic.
This rebuilds tables exactly as live ingestion would have left them, with its
restarts and late readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.timeutil import instant_literal
from linkpulse.session import run_dir
from linkpulse.sources.topic import read_topic_stream
from linkpulse.streaming import ingest

HOUR = 3_600_000_000


def replayed(topic: DataFrame, landing: str, ends: list[dt.datetime | str]) -> Iterator[DataFrame]:
    """Land the records up to each of ``ends`` in turn, then the rest; each time the landing folder as a stream."""
    times = [None, *map(instant_literal, ends), None]
    for start, end in zip(times[:-1], times[1:]):
        part = topic
        if start is not None:
            part = part.where(F.col("broker_ts") >= start)
        if end is not None:
            part = part.where(F.col("broker_ts") < end)
        part.write.mode("append").parquet(landing)
        yield read_topic_stream(topic.sparkSession, "parquet", landing)


def busy_hours(topic: DataFrame) -> list[dt.datetime]:
    """The starts of the UTC hours in which the broker appended records, in order."""
    hour = F.floor(F.unix_micros("broker_ts") / HOUR) * HOUR
    hours = topic.select(hour.alias("us")).distinct().orderBy("us").collect()
    return [dt.datetime.fromtimestamp(row["us"] / 1e6, dt.timezone.utc) for row in hours]


def restarted_silver(spark: SparkSession, topic: DataFrame, split: dt.datetime | str) -> DataFrame:
    """Silver as a stream leaves it that stopped at broker time ``split`` and resumed from its checkpoint."""
    work = run_dir(spark, "restart")
    sink = ingest.Sink(f"{work}/silver", f"{work}/_checkpoint")
    for records in replayed(topic, f"{work}/landing", [split]):
        ingest.run_to_end(ingest.start_silver(ingest.readings_stream(records), sink, available_now=True))
    return spark.read.parquet(sink.path)


def land_json_lines(topic: DataFrame, landing: str) -> None:
    """Write every payload as one line of text, its bytes as they are."""
    topic.select(F.col("value").cast("string").alias("value")).write.mode("append").text(landing)
