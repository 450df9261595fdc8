"""Outlier tables and the outlier page's reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.rounding import finite, round_half_even
from linkpulse.operators.isolation_forest import Forest, fit_isolation_forest, flag_outliers, score_outliers
from linkpulse.operators.ordering import with_position
from linkpulse.operators.quantiles import exact_quantile_value, exact_quantiles
from linkpulse.operators.rollup import flatten_window
from linkpulse.schema import FORECAST_METRICS, METRIC_COLUMNS, OUTLIER_COLUMNS


def scored_windows(silver: DataFrame, trees: int = 100, sample: int = 256, seed: int = 42) -> DataFrame:
    """Serving-shape Silver rows with an isolation-forest ``score`` column.

    One forest is fitted on all rows with three finite means; the label is
    not a feature and features are not scaled.
    """
    rows = flatten_window(silver)
    key_cols = [c for c in rows.columns]
    forest = fit_isolation_forest(rows, METRIC_COLUMNS, trees, sample, seed, key_cols=key_cols)
    return score_outliers(rows, forest, METRIC_COLUMNS)


def fit_for_live(silver: DataFrame, work: str, contamination: float = 0.05, trees: int = 100, sample: int = 256, seed: int = 42) -> tuple[Forest | None, float | None]:
    """The forest of :func:`scored_windows` and the score above which it flags a share of ``silver``.

    Scores are written to ``work`` once, for the exact cut. With fewer than
    two usable rows there is no forest.
    """
    rows = flatten_window(silver)
    forest = fit_isolation_forest(rows, METRIC_COLUMNS, trees, sample, seed, key_cols=rows.columns)
    if forest is None or forest.psi < 2:
        return None, None
    score_outliers(rows, forest, METRIC_COLUMNS).select("score").write.parquet(work)
    return forest, exact_quantile_value(silver.sparkSession.read.parquet(work), "score", 1.0 - contamination)


def flag_live(windows: DataFrame, forest: Forest | None, cut: float | None) -> DataFrame:
    """Serving-shape windows with ``score`` and ``is_outlier``, by a forest and cut that stay as they are.

    Works on batches and streams alike. Windows with a mean that is null,
    NaN or infinite have no score and aren't flagged.
    """
    scored = score_outliers(flatten_window(windows), forest, METRIC_COLUMNS)
    above = F.lit(False) if cut is None else F.coalesce(F.col("score") > F.lit(cut), F.lit(False))
    return scored.withColumn("is_outlier", above)


def outlier_table(scored: DataFrame, contamination: float = 0.05, approx_accuracy: int | None = None) -> DataFrame:
    """Flag the most isolated share of scored rows and project the outlier table."""
    return flag_outliers(scored, contamination, approx_accuracy).select(*OUTLIER_COLUMNS)


def standin_scores(silver: DataFrame) -> DataFrame:
    """Serving-shape Silver rows scored by mean latency, a simple stand-in score."""
    return flatten_window(silver).withColumn("score", F.col("avg_latency"))


def explained(outliers: DataFrame, silver: DataFrame, least: int = 10) -> DataFrame:
    """Why each flagged window is one: the metric that is farthest from the device's usual values.

    Usual is the median of the device's finite values, and distances are
    measured in the median distance from it. Devices with fewer than
    ``least`` values, and windows without a device, go by all of Silver. A
    value that differs where none ever did is infinitely far off.
    """
    metrics = {m: FORECAST_METRICS[m] for m in sorted(FORECAST_METRICS)}
    rows = silver.select("device_id", *[finite(F.col(c)).alias(m) for m, c in metrics.items()])

    def medians(values: dict[str, Column]) -> dict[str, float]:
        long = rows.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values.items()])))
        return {r["metric"]: r["quantile"] for r in exact_quantiles(long, "value", [0.5], by=["metric"]).collect()}

    typical = medians({m: F.col(m) for m in metrics})
    spread = medians({m: F.abs(F.col(m) - F.lit(typical.get(m))) for m in metrics})
    named = rows.where("device_id is not null")
    usual = named.groupBy("device_id").agg(*[F.when(F.count(m) >= least, F.median(m)).alias(f"_{m}_typical") for m in metrics])
    apart = [F.median(F.abs(F.col(m) - F.col(f"_{m}_typical"))).alias(f"_{m}_spread") for m in metrics]
    usual = usual.join(named.join(usual, "device_id").groupBy("device_id").agg(*apart), "device_id")

    found = []
    for place, (m, column) in enumerate(metrics.items()):
        middle, wide = (F.coalesce(f"_{m}_{name}", F.lit(every.get(m))) for name, every in (("typical", typical), ("spread", spread)))
        off = F.abs(F.col(column) - middle)
        deviation = F.when(wide > 0, off / wide).when(off == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))
        found.append(F.struct(deviation.alias("deviation"), F.lit(-place).alias("place"), F.lit(m).alias("cause"), F.col(column).alias("value"), middle.alias("typical")))
    flagged = outliers.where("is_outlier").join(usual, "device_id", "left").withColumn("_most", F.greatest(*found))
    return flagged.select("client_id", "device_id", "window_start", "_most.cause", "_most.value", "_most.typical", "_most.deviation")


def outlier_rate(outliers: DataFrame) -> DataFrame:
    """One row: flagged rows, all rows and the flagged percentage (0 if none)."""
    return outliers.agg(
        F.count_if(F.col("is_outlier")).alias("n_flagged"), F.count(F.lit(1)).alias("n_windows")
    ).select(
        F.coalesce(F.col("n_flagged"), F.lit(0)).cast("long").alias("n_flagged"),
        "n_windows",
        F.coalesce(F.try_divide(F.col("n_flagged") * F.lit(100.0), F.col("n_windows")), F.lit(0.0)).alias("rate_pct"),
    )


def outliers_by_device(outliers: DataFrame) -> DataFrame:
    """Flagged rows per device, ascending, ties by device id; numbered."""
    counts = (
        outliers.where(F.col("is_outlier") & F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_flagged"))
    )
    ranked = with_position(counts, [F.col("n_flagged").asc(), F.col("device_id").asc()])
    return ranked.select("position", "device_id", "n_flagged")


def outlier_details(outliers: DataFrame) -> DataFrame:
    """Flagged rows: ids, the three means at 1 decimal, the labelled anomalies."""
    return outliers.where(F.col("is_outlier")).select(
        "client_id",
        "device_id",
        *[round_half_even(F.col(c), 1).alias(c) for c in METRIC_COLUMNS],
        "n_anomalies",
    )


def outlier_points(outliers: DataFrame) -> DataFrame:
    """Latency against throughput with the flag, for every row."""
    return outliers.select("avg_latency", "avg_throughput", "is_outlier")

