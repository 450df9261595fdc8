"""Percentiles from stored summaries of values, which can be merged without the values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite
from linkpulse.functions.timeutil import duration_micros, utc_date
from linkpulse.operators.reports import PROFILE_COLUMNS
from linkpulse.schema import READING_COLUMNS

#: Size of a sketch. Ranks are then off by less than 0.1 % of all values, and small groups are exact.
SKETCH = 8192
PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_sketches(readings: DataFrame) -> DataFrame:
    """A quantile sketch of the finite values of each client, metric and UTC hour of event time.

    Values are summarised before they are shuffled, so a client with a large
    share of all readings sends one sketch per hour and task.
    """
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), finite(F.col(c)).alias("value")) for m, c in READING_COLUMNS.items()]))
    hour = duration_micros("1 hour")
    start = F.timestamp_micros(F.floor(F.unix_micros("event_time") / hour) * hour)
    rows = readings.where("event_time is not null").select("client_id", start.alias("hour_start"), values).where("value is not null")
    return rows.groupBy("client_id", "metric", "hour_start").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"))


def percentiles(sketches: DataFrame) -> DataFrame:
    """Percentiles per client, metric and hour, and over all hours, with ``hour_start`` null, from merged sketches."""
    whole = sketches.groupBy("client_id", "metric").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    rows = sketches.unionByName(whole.withColumn("hour_start", F.lit(None).cast("timestamp")))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return rows.select("client_id", "metric", "hour_start", "n", *found)


def store_day_profiles(silver: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Store a summary of each Silver column and UTC day of window start in the table ``path``.

    With ``days`` only those are read and replaced, such as the ones that new
    or late windows belong to; the other days' summaries stay.
    """
    day = utc_date(F.col("window.start"))
    if days is not None:
        silver = silver.where(day.isin(days))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in PROFILE_COLUMNS]))
    summary = silver.select(day.alias("day"), values).groupBy("day", "column_name").agg(
        F.count("*").alias("table_rows"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double(finite(F.col("value")), F.lit(SKETCH)).alias("sketch"),
    )
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def profile_of_days(days: DataFrame) -> DataFrame:
    """The profile of Silver from its days' summaries: exact but for the quartiles, which are off by 0.1 % of all ranks at most."""
    column = Window.partitionBy("column_name")
    mean = F.sum(F.col("mean") * F.col("n")).over(column) / F.sum("n").over(column)
    merged = days.withColumn("whole", F.when(F.sum("n").over(column) > 0, mean)).groupBy("column_name").agg(
        F.sum("table_rows").alias("table_rows"),
        F.sum("n").alias("n"),
        F.first("whole").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("whole")) ** 2).alias("squares"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"),
    )
    names = days.sparkSession.createDataFrame(list(enumerate(PROFILE_COLUMNS)), "place int, column_name string")
    found = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))]
    return names.join(merged, "column_name", "left").orderBy("place").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("table_rows", "n")],
        "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"),
        "min",
        *found,
        "max",
    )
