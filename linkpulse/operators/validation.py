"""Validation of topic records and reconciliation of stream against backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.decode import decode_payload, utf8_text
from linkpulse.functions.timeutil import duration_micros, instant_literal


def undecodable_messages(records: DataFrame) -> DataFrame:
    """Records whose payload failed to decode or whose time could not be read.

    ``reason`` is ``corrupt`` when the payload (or a field of it) did not
    decode, else ``bad_time`` when the event time is missing or unreadable.
    """
    text = records.select("topic_partition", "msg_offset", "broker_ts", utf8_text(F.col("value")).alias("payload"))
    decoded = decode_payload(text, "payload", ["topic_partition", "msg_offset", "broker_ts", "payload"])
    reason = F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt")).when(
        F.col("event_time").isNull(), F.lit("bad_time")
    )
    return decoded.select("topic_partition", "msg_offset", "broker_ts", reason.alias("reason"), "payload").where(
        F.col("reason").isNotNull()
    )


def late_rows(
    readings: DataFrame,
    split: dt.datetime | str,
    watermark: str = "2 minutes",
    window: str = "1 minute",
) -> DataFrame:
    """What a Silver stream restarted at broker time ``split`` drops as late.

    ``readings`` are decoded topic records keeping ``broker_ts``. The first
    run (records before ``split``) sets the watermark W1, its largest event
    time minus ``watermark``; in the second run a reading whose window ends
    at or before W1 is dropped. One row: ``watermark_run1, rows_run2,
    rows_dropped``.

    One pass over the readings: they are first reduced to one row per window
    end (at most one per minute of the topic's time span), holding the first
    run's latest event time and the second run's count; W1 and the drop count
    are then read off that small table.
    """
    split_ts = instant_literal(split)
    delay_us = duration_micros(watermark)
    win_us = duration_micros(window)
    ev = F.unix_micros("event_time")
    run1 = F.col("broker_ts") < split_ts
    per_end = (
        readings.where(F.col("event_time").isNotNull())
        .groupBy((ev - F.pmod(ev, F.lit(win_us)) + F.lit(win_us)).alias("_end"))
        .agg(F.max(F.when(run1, ev)).alias("_max1"), F.count_if(~run1).alias("_n2"))
    )
    w1_us = F.max("_max1").over(Window.partitionBy()) - F.lit(delay_us)
    marked = per_end.withColumn("_w1", w1_us)
    return marked.agg(
        F.timestamp_micros(F.max("_w1")).alias("watermark_run1"),
        F.coalesce(F.sum("_n2"), F.lit(0)).cast("long").alias("rows_run2"),
        F.coalesce(F.sum(F.when(F.col("_end") <= F.col("_w1"), F.col("_n2"))), F.lit(0)).cast("long").alias(
            "rows_dropped"
        ),
    )


def window_gaps(backfill: DataFrame, streamed: DataFrame, closed_before: DataFrame | None = None) -> DataFrame:
    """Windows whose streamed row lost readings, with how many it lost.

    Compares on (window, client_id, device_id) with nulls matching nulls.
    ``closed_before`` is a one-column, one-row frame holding the final
    watermark: backfill windows ending after it are not expected in the
    stream and are left out.
    """
    keys = ["window", "client_id", "device_id"]
    b = backfill.select(*keys, F.col("n_samples").alias("n_backfill"))
    s = streamed.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("n_samples").alias("_n_stream"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(s, cond, "left")
    if closed_before is not None:
        wm = closed_before.scalar()
        joined = joined.where(F.col("window.end") <= wm)
    n_stream = F.coalesce(F.col("_n_stream"), F.lit(0)).cast("long")
    return joined.select(
        *keys, "n_backfill", n_stream.alias("n_stream"), (F.col("n_backfill") - n_stream).alias("n_lost")
    ).where(F.col("n_lost") != 0)
