"""The telemetry topic as a stream or a batch, and landed JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.decode import decode_payload, utf8_text
from linkpulse.schema import TOPIC_SCHEMA

_RECORD_COLUMNS = ["topic_partition", "msg_offset", "broker_ts", "value"]


def _normalise_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic as a streaming DataFrame.

    With ``fmt="kafka"`` the options are the Kafka source's (servers, topic,
    ``startingOffsets``). Any file format instead follows a folder of landed
    topic records with the fixed topic schema. Either way the result has
    ``topic_partition, msg_offset, broker_ts, value``.

    Landed files are decoded where they are read, one task per file split;
    Kafka's own ``minPartitions`` option splits large topic partitions.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return _normalise_kafka(reader.load())
    return reader.schema(TOPIC_SCHEMA).load(path).select(*_RECORD_COLUMNS)


def read_topic_batch(
    spark: SparkSession,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic's records as a batch DataFrame (Kafka or landed files)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return _normalise_kafka(reader.load())
    return reader.load(path).select(*_RECORD_COLUMNS)


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to readings: UTF-8 payload text, JSON fields, event time."""
    keep = ["topic_partition", "msg_offset"] if keep is None else keep
    text = records.select(*keep, utf8_text(F.col("value")).alias("payload"))
    return decode_payload(text, "payload", keep)


def read_json_lines_stream(spark: SparkSession, folder: str, options: dict[str, str] | None = None) -> DataFrame:
    """Follow a landing folder of JSON-lines files; one row per line.

    Lines end with a line feed only, so a carriage return inside a payload
    never splits it. Each file is read once across restarts.
    """
    opts = {"lineSep": "\n"}
    opts.update(options or {})
    return spark.readStream.options(**opts).text(folder).select(F.col("value").alias("line"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode JSON-lines text into readings (no topic coordinates)."""
    text = lines.select(F.make_valid_utf8(F.col("line")).alias("payload"))
    return decode_payload(text, "payload", [])
