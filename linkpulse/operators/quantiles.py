"""Exact quantiles of columns of any size, however many values are equal.

Equal values are counted first, so a value that most rows share is one row.
The distinct values are sorted by range over the cluster; sums of counts for
each range tell which ranges hold the wanted ranks, and only those are ranked.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.ordering import sorted_rows


def exact_quantiles(df: DataFrame, value: str | Column, qs: list[float], by: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles of the non-null values, per group.

    Returns ``by..., q_index, q, quantile`` with one row per group and
    quantile; groups with no values are absent. The rank of quantile q among
    n sorted values is q * (n - 1): the 0.25 quantile of 1, 2, 3, 4 is 1.75.
    """
    by = list(by or [])
    value = F.col(value) if isinstance(value, str) else value
    counts = df.select(*by, value.cast("double").alias("_v")).where("_v IS NOT NULL").groupBy(*by, "_v").agg(F.count("*").alias("_n"))
    rows = sorted_rows(counts, [*(F.col(c) for c in by), F.col("_v")])

    # One row per group and range: how many values lie in it and before it.
    group = Window.partitionBy(*by)
    ranges = rows.groupBy(*by, "_pid").agg(F.sum("_n").alias("_here"))
    ranges = ranges.withColumns({"_below": F.sum("_here").over(group.orderBy("_pid")) - F.col("_here"), "_all": F.sum("_here").over(group)})
    wanted = F.array(*(F.struct(F.lit(i).alias("q_index"), F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("_all") - 1)).alias("_pos")) for i, q in enumerate(qs)))

    def holds(low: Column, high: Column, position: Column) -> Column:
        return (F.floor(position) < high) & (F.ceil(position) >= low)

    held = F.filter(wanted, lambda w: holds(F.col("_below"), F.col("_below") + F.col("_here"), w["_pos"]))
    ranges = ranges.select(*(F.col(c).alias(f"_key_{c}") for c in by), F.col("_pid").alias("_range"), "_below", held.alias("_wanted")).where(F.size("_wanted") > 0)

    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in by], F.col("_pid") == F.col("_range"))
    end = F.col("_below") + F.sum("_n").over(Window.partitionBy(*by, "_pid").orderBy("_v"))
    ranked = rows.join(ranges, same).withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_n"))
    found = ranked.select(*by, "_v", "_start", "_end", F.inline("_wanted")).where(holds(F.col("_start"), F.col("_end"), F.col("_pos")))
    low, high = (F.max(F.when((k >= F.col("_start")) & (k < F.col("_end")), F.col("_v"))) for k in (F.floor("_pos"), F.ceil("_pos")))
    picked = found.groupBy(*by, "q_index", "q", "_pos").agg(low.alias("_low"), high.alias("_high"))
    quantile = F.col("_low") + (F.col("_pos") - F.floor("_pos")) * (F.col("_high") - F.col("_low"))
    return picked.select(*by, "q_index", "q", quantile.alias("quantile"))


def exact_quantile_value(df: DataFrame, value: str | Column, q: float) -> float | None:
    """One exact quantile of a column as a Python float (None with no values)."""
    rows = exact_quantiles(df, value, [q]).collect()
    return rows[0]["quantile"] if rows else None
