"""Dashboard reports over Silver and gold: filters, tables, rankings, profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite, round_half_even
from linkpulse.operators.ordering import with_position
from linkpulse.operators.quantiles import exact_quantiles
from linkpulse.operators.rollup import flatten_window
from linkpulse.schema import FORECAST_METRICS

# Report labels of the overview's client table, by gold column.
CLIENT_TABLE_LABELS = {
    "client_id": "client",
    "avg_latency": "latency_ms",
    "avg_throughput": "throughput_mbps",
    "avg_availability": "availability_pct",
    "total_anomalies": "anomalies",
    "total_samples": "samples",
}

PROFILE_COLUMNS = ["avg_latency", "avg_throughput", "avg_availability", "n_anomalies", "n_samples"]


def for_client(df: DataFrame, client: str | Column | None = None) -> DataFrame:
    """Rows whose ``client_id`` equals ``client`` exactly; all rows when None.

    Case, spaces and accents matter; a null ``client_id`` never matches. The
    equality reaches the Parquet scan as a pushed filter.
    """
    if client is None:
        return df
    value = client if isinstance(client, Column) else F.lit(client)
    return df.where(F.col("client_id") == value)


def first_client(silver: DataFrame) -> Column:
    """The smallest non-null client id (code point order), as a scalar subquery."""
    return silver.select(F.min("client_id")).scalar()


def client_windows(silver: DataFrame, client: str | Column) -> DataFrame:
    """Serving-shape Silver rows of one client, repeats kept."""
    return for_client(flatten_window(silver), client)


def client_table(gold: DataFrame) -> DataFrame:
    """The overview's client table: six gold columns under report labels."""
    return gold.select(*[F.col(c).alias(label) for c, label in CLIENT_TABLE_LABELS.items()])


def overview(gold: DataFrame) -> DataFrame:
    """One row: mean of the clients' rounded means at 1 decimal, total anomalies."""
    return gold.agg(
        round_half_even(F.avg("avg_latency"), 1).alias("avg_latency"),
        round_half_even(F.avg("avg_throughput"), 1).alias("avg_throughput"),
        round_half_even(F.avg("avg_availability"), 1).alias("avg_availability"),
        F.coalesce(F.sum("total_anomalies"), F.lit(0)).cast("long").alias("total_anomalies"),
    )


def throughput_share(gold: DataFrame) -> DataFrame:
    """Each client's percentage of the summed mean throughput.

    The total is a scalar subquery, computed once and inlined; no join. A
    share is null when its own value is null or the total is 0 or null.
    """
    total = gold.select(F.sum("avg_throughput")).scalar()
    return gold.select(
        "client_id",
        F.try_divide(F.col("avg_throughput") * F.lit(100.0), total).alias("share_pct"),
    )


def availability_ranking(gold: DataFrame) -> DataFrame:
    """Clients by rounded mean availability, worst first; ties by client id."""
    ranked = with_position(
        gold.select("client_id", "avg_availability"),
        [F.col("avg_availability").asc_nulls_last(), F.col("client_id").asc_nulls_last()],
    )
    return ranked


def device_stats(silver: DataFrame) -> DataFrame:
    """Per device: means of window means at 1 decimal (halves to even), anomalies.

    A device's rows under all its clients are pooled; null devices are left
    out; the anomaly total is 0 when every count is null.
    """
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            round_half_even(F.avg("avg_latency"), 1).alias("avg_latency"),
            round_half_even(F.avg("avg_throughput"), 1).alias("avg_throughput"),
            round_half_even(F.avg("avg_availability"), 1).alias("avg_availability"),
            F.coalesce(F.sum("n_anomalies"), F.lit(0)).cast("long").alias("n_anomalies"),
        )
    )


def metric_series(silver: DataFrame, metric: str = "latency") -> DataFrame:
    """One metric per device in time order, numbered per device.

    ``seq`` numbers each device's rows by window start, ties by value with
    nulls last. The numbering is a window partitioned by device, so each
    device's rows are numbered in their own task; rows come out ordered by
    device, then ``seq``.
    """
    column = {"latency": "avg_latency", "throughput": "avg_throughput", "availability": "avg_availability"}[metric]
    rows = silver.where(F.col("device_id").isNotNull()).select(
        "device_id", F.col("window.start").alias("window_start"), F.col(column).alias("value")
    )
    order = [F.col("window_start"), F.col("value").asc_nulls_last()]
    w = Window.partitionBy("device_id").orderBy(*order)
    # Range-partitioning on the device serves both the per-device numbering
    # and the final device order: one shuffle, no global sort afterwards.
    ranged = rows.repartitionByRange("device_id").sortWithinPartitions("device_id", *order)
    return ranged.select("device_id", F.row_number().over(w).cast("int").alias("seq"), "window_start", "value")


def chart_series(silver: DataFrame, points: int = 400) -> DataFrame:
    """Every device's history cut down to at most ``points`` per metric, with all peaks and dips.

    The time from a device's first value to a minute after its last one is cut
    into ``points / 2`` equal slices. Of each slice the smallest and the largest
    value stay, each where it first occurs. Values that are null, NaN or
    infinite don't count.
    """
    metrics = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), finite(F.col(c)).alias("value")) for m, c in FORECAST_METRICS.items()]))
    rows = silver.where("device_id is not null").select("device_id", F.unix_micros("window.start").alias("_us"), metrics).where("value is not null")
    key = ["device_id", "metric"]
    spans = rows.groupBy(*key).agg(F.min("_us").alias("_first"), (F.max("_us") - F.min("_us") + 60_000_000).alias("_span"))
    slice_ = F.expr(f"(_us - _first) * {points // 2} div _span")
    low, high = F.min(F.struct("value", "_us")), F.max(F.struct("value", (-F.col("_us")).alias("_back")))
    ends = rows.join(spans, key).groupBy(*key, slice_.alias("_slice")).agg(low.alias("low"), high.alias("high"))
    both = F.array_distinct(F.array("low", F.struct(F.col("high.value").alias("value"), (-F.col("high._back")).alias("_us"))))
    return ends.select(*key, F.inline(both)).select(*key, F.timestamp_micros("_us").alias("window_start"), "value")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Sorted distinct non-null values of ``key`` (byte order), numbered from 1."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    return with_position(keys, [F.col(key).asc()])


def preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` serving-shape rows in a fixed order, numbered.

    Order: window start, client, device, samples, the three means, anomalies,
    nulls last. A top-n (``TakeOrderedAndProject``), not a full sort.
    """
    order = [
        F.col(c).asc_nulls_last()
        for c in [
            "window_start",
            "client_id",
            "device_id",
            "n_samples",
            "avg_latency",
            "avg_throughput",
            "avg_availability",
            "n_anomalies",
        ]
    ]
    top = flatten_window(silver).orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one task is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *top.columns)


def _unpivot(silver: DataFrame, columns: list[str]) -> DataFrame:
    return silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_c")
    ).select("_c.column_name", "_c.value")


def _profile_base(silver: DataFrame, columns: list[str], table_rows: int) -> DataFrame:
    spark = silver.sparkSession
    long = _unpivot(silver, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    return (
        names.join(stats, "column_name", "left")
        .withColumn("table_rows", F.lit(table_rows).cast("long"))
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("std", F.when(F.col("n") >= 2, F.col("std")))
    ), long


def profile(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: rows, count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between neighbouring ranks and are exact,
    computed by ``exact_quantiles`` without gathering a column in one task.
    ``sketches.profile_of_days`` gives approximate ones from stored summaries.
    """
    columns = columns or PROFILE_COLUMNS
    table_rows = silver.count()
    base, long = _profile_base(silver, columns, table_rows)
    q = (
        exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
        .groupBy("column_name")
        .agg(*[F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(name) for i, name in enumerate(["p25", "p50", "p75"])])
    )
    return (
        base.join(q, "column_name", "left")
        .orderBy("_ord")
        .select("column_name", "table_rows", "n", "mean", "std", "min", "p25", "p50", "p75", "max")
    )
