"""Whether new windows still look like the history that a model was fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite
from linkpulse.operators.ordering import sorted_rows
from linkpulse.schema import FORECAST_METRICS


def drift(history: DataFrame, live: DataFrame, metrics: dict[str, str] | None = None) -> DataFrame:
    """Distance between two tables' distributions of each metric, per device and over all rows (``device_id`` null).

    ``distance`` is the largest difference between the shares of both sides'
    values up to any one number (Kolmogorov and Smirnov): 0 if the
    distributions are equal, 1 if they don't overlap. Null, NaN and infinite
    values are skipped. A row appears if both sides have a value.

    Equal values are counted first and then sorted by range over the cluster.
    Each range takes up the counts where the one before it ended, so no task
    holds all values of a metric or of a busy device.
    """
    metrics = metrics or FORECAST_METRICS
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), finite(F.col(c)).alias("value")) for m, c in metrics.items()]))
    sides = [side.select("device_id", F.lit(old).alias("old"), F.lit(1 - old).alias("new"), values) for side, old in ((history, 1), (live, 0))]
    everyone = F.lit(None).cast("string")
    devices = F.explode(F.when(F.col("device_id").isNull(), F.array(everyone)).otherwise(F.array(everyone, "device_id")))
    rows = sides[0].unionByName(sides[1]).where("value IS NOT NULL").withColumn("device_id", devices)
    # Null fields of a struct are equal in joins, so the rows over all devices are a series like any other.
    counted = rows.groupBy(F.struct("metric", "device_id").alias("series"), "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    ranges = sorted_rows(counted, [F.col("series"), F.col("value")]).drop("_mid")

    series = Window.partitionBy("series")
    before = series.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("series", "_pid").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new"))
    starts = starts.select(
        "series",
        "_pid",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_old", "_new")],
        F.sum("_old").over(series).alias("n_history"),
        F.sum("_new").over(series).alias("n_live"),
    ).where("n_history > 0 AND n_live > 0")
    so_far = Window.partitionBy("series", "_pid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [(F.col(f"_{c}_before") + F.sum(c).over(so_far)) / F.col(n) for c, n in (("old", "n_history"), ("new", "n_live"))]
    apart = ranges.join(starts, ["series", "_pid"]).select("series", "n_history", "n_live", F.abs(shares[0] - shares[1]).alias("apart"))
    found = apart.groupBy("series", "n_history", "n_live").agg(F.max("apart").alias("distance"))
    return found.select("series.device_id", "series.metric", "n_history", "n_live", "distance")
