"""Schemas and column names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic records, as a Kafka source or a landed copy of one presents them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Payload field names on the wire, paired with our column names and types.
# The field names are fixed by the devices that publish readings.
WIRE_FIELDS = [
    ("timestamp", "ts_text", T.StringType()),
    ("client_id", "client_id", T.StringType()),
    ("equipement_id", "device_id", T.StringType()),
    ("latence_ms", "latency_ms", T.DoubleType()),
    ("debit_mbps", "throughput_mbps", T.DoubleType()),
    ("disponibilite_pct", "availability_pct", T.DoubleType()),
    ("est_anomalie", "is_anomaly", T.BooleanType()),
]

CORRUPT_FIELD = "_corrupt_record"

# The JSON schema used to parse a payload: every field nullable, plus the
# column Spark fills with the raw text when a record does not parse cleanly.
WIRE_SCHEMA = T.StructType(
    [T.StructField(wire, dtype, True) for wire, _, dtype in WIRE_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)

METRIC_COLUMNS = ["avg_latency", "avg_throughput", "avg_availability"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType(
                [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
            ),
        ),
        T.StructField("client_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("avg_latency", T.DoubleType()),
        T.StructField("avg_throughput", T.DoubleType()),
        T.StructField("avg_availability", T.DoubleType()),
        T.StructField("n_anomalies", T.LongType()),
        T.StructField("n_samples", T.LongType()),
    ]
)

# Forecast metric name -> Silver column it is fitted on. Alert rules use the
# same metric names.
FORECAST_METRICS = {
    "latency": "avg_latency",
    "throughput": "avg_throughput",
    "availability": "avg_availability",
}

# Forecast metric name -> the column of single readings it averages.
READING_COLUMNS = {
    "latency": "latency_ms",
    "throughput": "throughput_mbps",
    "availability": "availability_pct",
}

FORECAST_COLUMNS = [
    "client_id",
    "device_id",
    "forecast_ts",
    "latency_pred",
    "latency_alert",
    "throughput_pred",
    "throughput_alert",
    "availability_pred",
    "availability_alert",
    "any_alert",
]

OUTLIER_COLUMNS = [
    "client_id",
    "device_id",
    "window_start",
    "avg_latency",
    "avg_throughput",
    "avg_availability",
    "n_anomalies",
    "n_samples",
    "is_outlier",
    "score",
]

SERVING_SILVER_COLUMNS = [
    "window_start",
    "client_id",
    "device_id",
    "avg_latency",
    "avg_throughput",
    "avg_availability",
    "n_anomalies",
    "n_samples",
]
