"""Readings fit for analysis: without resent copies, misspelt devices and impossible values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.decode import utf8_text
from linkpulse.functions.ids import same_device
from linkpulse.functions.rounding import finite
from linkpulse.schema import READING_COLUMNS
from linkpulse.sources.topic import decode_records

POSITION = ["broker_ts", "topic_partition", "msg_offset"]
READING = ["event_time", "client_id", "device_id", *READING_COLUMNS.values(), "is_anomaly"]


def marked_records(records: DataFrame) -> DataFrame:
    """Decoded records with a ``digest`` of their value and, for those that can't be used, the ``reason`` and ``payload``.

    A record needs an event time and a device.
    """
    known = records.select(*POSITION, "value", F.sha2("value", 256).alias("digest"))
    rows = decode_records(known, keep=[*POSITION, "digest", "value"])
    reason = (
        F.when(F.col("event_time").isNull() & F.col("corrupt_record").isNotNull(), "corrupt")
        .when(F.col("event_time").isNull(), "no time")
        .when(F.coalesce(same_device(F.col("device_id")), F.lit("")) == "", "no device")
    )
    rows = rows.withColumn("reason", reason)
    return rows.select(*POSITION, "digest", *READING, "reason", F.when(F.col("reason").isNotNull(), utf8_text(F.col("value"))).alias("payload"))


def clean_records(rows: DataFrame) -> DataFrame:
    """Usable rows of :func:`marked_records` as clean readings.

    Of records with the same value the first one stays. Ids that name one
    device become its most frequent spelling, ties the smallest. Metrics
    that are NaN, infinite, negative or above 100 % become null.
    """
    first = F.min(F.struct(*POSITION, *READING)).alias("first")
    readings = rows.groupBy("digest").agg(first).select("first.*").withColumn("_device", same_device(F.col("device_id")))
    spelt = readings.groupBy("_device", "device_id").agg(F.count("*").alias("n"))
    spelt = spelt.groupBy("_device").agg(F.min(F.struct((-F.col("n")).alias("n"), "device_id"))["device_id"].alias("_spelt"))
    possible = {}
    for metric, column in READING_COLUMNS.items():
        value = finite(F.col(column))
        possible[column] = F.when((value >= 0) & (value <= (100 if metric == "availability" else float("inf"))), value)
    clean = readings.join(spelt, "_device").withColumns(possible).withColumn("device_id", F.col("_spelt"))
    return clean.select("topic_partition", "msg_offset", *READING)
