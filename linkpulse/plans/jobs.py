"""Batch jobs: gold, outliers, forecasts, publishing and the hourly refresh.

Each job reads Silver, writes its snapshot (replacing the previous one) and
returns the snapshot read back, so callers see exactly what was written and
the lineage is cut at the write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.alerts import AlertRule
from linkpulse.operators.cleaning import clean_records, marked_records
from linkpulse.operators.gold_totals import gold_from_totals
from linkpulse.operators.health import assert_fresh, health_check
from linkpulse.operators.isolation_forest import save_forest
from linkpulse.operators.merge import merge_windows
from linkpulse.operators.outliers import fit_for_live, outlier_table, scored_windows
from linkpulse.operators.rollup import client_summary, flatten_window
from linkpulse.operators.trend_seasonal import model_forecast
from linkpulse.session import run_dir
from linkpulse.sources.serving import FolderTarget, JdbcTarget, publish
from linkpulse.sources.tables import replace_table, write_snapshot


def gold_job(spark: SparkSession, silver: DataFrame, path: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rebuild the per-client gold snapshot from Silver."""
    write_snapshot(client_summary(silver, as_of), path)
    return spark.read.parquet(path)


def outlier_job(
    spark: SparkSession,
    silver: DataFrame,
    path: str,
    contamination: float = 0.05,
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Fit the forest on Silver, score every window, flag and write the snapshot.

    Scores are written once to a table beside the snapshot and read back
    before the cut is computed, so the scoring UDF runs once and a lost
    executor re-reads the scores instead of re-scoring. The next run replaces
    that table too.
    """
    scores_path = f"{path.rstrip('/')}_scores"
    write_snapshot(scored_windows(silver, trees, sample, seed), scores_path)
    scored = spark.read.parquet(scores_path)
    write_snapshot(outlier_table(scored, contamination, approx_accuracy), path)
    return spark.read.parquet(path)


def forecast_job(spark: SparkSession, silver: DataFrame, rules: list[AlertRule], path: str) -> DataFrame:
    """Forecast every eligible device 30 minutes ahead, alert, write the snapshot."""
    write_snapshot(model_forecast(silver, rules), path)
    return spark.read.parquet(path)


def merge_silver(spark: SparkSession, silver: DataFrame, rebuilt: DataFrame, path: str) -> DataFrame:
    """Replace the Silver table at ``path`` with its windows and the ``rebuilt`` ones merged; ``silver`` may be that table."""
    replace_table(merge_windows(silver, rebuilt), path)
    return spark.read.parquet(path)


def clean_readings(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Replace the tables of clean readings, of unusable records with their reason, and of the counts of both, under ``root``.

    The topic is decoded once. ``records`` in the report adds up ``kept``,
    ``resent`` and ``unusable`` ones.
    """
    root, decoded = root.rstrip("/"), run_dir(spark, "decoded")
    marked_records(records).write.parquet(decoded)
    rows = spark.read.parquet(decoded)
    write_snapshot(rows.where("reason is not null").select("topic_partition", "msg_offset", "broker_ts", "payload", "reason"), f"{root}/unusable")
    replace_table(clean_records(rows.where("reason is null")), f"{root}/readings")
    clean = spark.read.parquet(f"{root}/readings")
    counts = rows.agg(F.count("*").alias("records"), F.count("reason").alias("unusable")).crossJoin(clean.agg(F.count("*").alias("kept")))
    write_snapshot(counts.select("records", "kept", (F.col("records") - F.col("unusable") - F.col("kept")).alias("resent"), "unusable"), f"{root}/report")
    return clean


def save_live_model(spark: SparkSession, silver: DataFrame, path: str) -> None:
    """Fit the isolation forest on Silver and save it with its cut, for ``streaming.start_flagged``."""
    save_forest(spark, *fit_for_live(silver, f"{path.rstrip('/')}_scores-{uuid.uuid4().hex[:12]}"), path)


def update_gold(spark: SparkSession, totals: str, path: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Replace the gold snapshot by the totals that ``operators.gold_totals`` keeps, without reading Silver."""
    write_snapshot(gold_from_totals(spark, totals, as_of), path)
    return spark.read.parquet(path)


def publish_serving(
    spark: SparkSession,
    silver: DataFrame,
    gold: DataFrame,
    outliers: DataFrame,
    forecasts: DataFrame,
    target: JdbcTarget | FolderTarget,
) -> DataFrame:
    """Replace the four serving tables; rows written per table and in total."""
    tables = {
        "silver_kpis": flatten_window(silver),
        "gold_resume_client": gold,
        "ml_anomalies": outliers,
        "ml_predictions": forecasts,
    }
    return publish(spark, tables, target)


def check_health(listing: DataFrame, as_of: dt.datetime | str | None = None) -> list[dict]:
    """The health-check job: checks Silver and gold and fails unless both are fresh."""
    return assert_fresh(health_check(listing, as_of))


def refresh(
    spark: SparkSession,
    silver: DataFrame,
    rules: list[AlertRule],
    snapshot_root: str,
    target: JdbcTarget | FolderTarget,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """The hourly refresh: gold, outliers and forecasts, then publish all four.

    ``silver`` is one DataFrame, so every step reads the same file listing.
    The three rebuilds are independent and run as concurrent Spark jobs (one
    driver thread each), so a long tail in one does not idle the cluster.
    All three snapshots are written before any serving table is replaced;
    the serving tables are then filled from the snapshots, not recomputed.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    root = snapshot_root.rstrip("/")
    with ThreadPoolExecutor(max_workers=3) as pool:
        gold_f = pool.submit(gold_job, spark, silver, f"{root}/gold/client_summary", as_of)
        outliers_f = pool.submit(outlier_job, spark, silver, f"{root}/ml/outliers")
        forecasts_f = pool.submit(forecast_job, spark, silver, rules, f"{root}/ml/forecasts")
        gold, outliers, forecasts = gold_f.result(), outliers_f.result(), forecasts_f.result()
    return publish_serving(spark, silver, gold, outliers, forecasts, target)
