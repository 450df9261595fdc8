"""Isolation forest invariants and the exact distributed quantile."""

from __future__ import annotations

import datetime as dt
import math
import random

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.operators.outliers import outlier_rate, outlier_table, scored_windows
from linkpulse.operators.quantiles import exact_quantiles
from linkpulse.plans import queries
from linkpulse.schema import SILVER_SCHEMA


def _windows(spark, triples, seed=7):
    start = dt.datetime(2026, 11, 1)
    data = []
    for i, (lat, thr, av) in enumerate(triples):
        ws = start + dt.timedelta(minutes=i)
        data.append(((ws, ws + dt.timedelta(minutes=1)), "c", f"d{i % 5}", lat, thr, av, 0, 20))
    return spark.createDataFrame(data, SILVER_SCHEMA)


def _planted(seed=11):
    rng = random.Random(seed)
    normal = [(rng.gauss(30, 4), rng.gauss(120, 15), rng.gauss(99, 0.3)) for _ in range(950)]
    odd = [(rng.gauss(400, 60), rng.gauss(12, 3), rng.gauss(70, 5)) for _ in range(50)]
    return normal + odd


def test_planted_outliers_are_flagged(spark):
    silver = _windows(spark, _planted())
    flags = outlier_table(scored_windows(silver)).collect()
    flagged = [r for r in flags if r["is_outlier"]]
    assert 0 < len(flagged) <= 50
    assert sum(1 for r in flagged if r["avg_latency"] >= 150) >= 0.9 * len(flagged)
    scores = sorted((r["score"] for r in flags), reverse=True)
    assert all(0 < s <= 1 for s in scores)
    assert min(r["score"] for r in flagged) > max(r["score"] for r in flags if not r["is_outlier"])


def test_same_rows_under_repartitioning(spark):
    silver = _windows(spark, _planted())
    a = {(r["window_start"], r["device_id"]): (r["score"], r["is_outlier"]) for r in outlier_table(scored_windows(silver)).collect()}
    moved = silver.repartition(5, "device_id").orderBy(F.rand(3))
    b = {(r["window_start"], r["device_id"]): (r["score"], r["is_outlier"]) for r in outlier_table(scored_windows(moved)).collect()}
    assert a == b


def test_identical_rows_flag_nothing(spark):
    silver = _windows(spark, [(20.0, 100.0, 99.0)] * 300)
    rate = outlier_rate(outlier_table(scored_windows(silver))).first()
    assert rate["n_flagged"] == 0 and rate["n_windows"] == 300


def test_null_features_get_no_score(spark):
    triples = _planted()[:200] + [(None, 1.0, 1.0)]
    out = outlier_table(scored_windows(_windows(spark, triples))).collect()
    nulls = [r for r in out if r["avg_latency"] is None]
    assert nulls and nulls[0]["score"] is None and nulls[0]["is_outlier"] is False


@pytest.mark.parametrize("odd", [[(math.inf, 1.0, 1.0)], [(math.nan, 1.0, 1.0), (1.0, -math.inf, math.nan), (1.0, 1.0, math.inf)]])
def test_means_that_are_not_finite_change_no_other_score(spark, odd):
    triples = _planted()[:200]
    plain = {r["window_start"]: r["score"] for r in scored_windows(_windows(spark, triples)).collect()}
    out = outlier_table(scored_windows(_windows(spark, triples + odd))).collect()
    assert {r["window_start"]: r["score"] for r in out if r["window_start"] in plain} == plain
    others = [r for r in out if r["window_start"] not in plain]
    assert len(others) == len(odd) and all(r["score"] is None and r["is_outlier"] is False for r in others)


def test_empty_input_rate_is_zero(spark):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    rate = outlier_rate(outlier_table(scored_windows(empty))).first()
    assert (rate["n_flagged"], rate["n_windows"], rate["rate_pct"]) == (0, 0, 0.0)


def test_model_outlier_reports(spark, sf001):
    rate = queries.model_outlier_rate(spark, sf001).first()
    details = queries.model_outlier_details(spark, sf001).collect()
    assert rate["n_windows"] == spark.read.parquet(f"{sf001}/kpi_windows.parquet").count()
    assert len(details) == rate["n_flagged"]
    assert all(r["avg_latency"] is not None for r in details)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=5000), np.full(300, 1.5), [np.nan] * 0])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)] + [(None, 0)], "v double, g int")
    got = exact_quantiles(df, "v", [q]).first()["quantile"]
    assert got == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)
    grouped = {r["g"]: r["quantile"] for r in exact_quantiles(df, "v", [q], by=["g"]).collect()}
    for g in range(3):
        vals = values[np.arange(len(values)) % 3 == g]
        assert grouped[g] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    got = [r["quantile"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75]).orderBy("q_index").collect()]
    assert got == [1.75, 2.5, 3.25]


def test_approximate_cut_is_within_tolerance(spark, sf001):
    exact = queries.outlier_flags_standin(spark, sf001)
    approx = queries.outlier_flags_approx(spark, sf001)
    n = exact.where("score IS NOT NULL").count()
    diff = abs(exact.where("is_outlier").count() - approx.where("is_outlier").count())
    assert diff <= 0.001 * n + 1


def test_vectorised_scores_equal_a_tree_walk(spark):
    from linkpulse.operators.isolation_forest import average_path, fit_isolation_forest, score_outliers

    silver = _windows(spark, _planted(5))
    rows = silver.select("window", *["avg_latency", "avg_throughput", "avg_availability"])
    features = ["avg_latency", "avg_throughput", "avg_availability"]
    forest = fit_isolation_forest(rows, features, trees=20, sample=64, seed=9, key_cols=["window", *features])
    scored = score_outliers(rows, forest, features).collect()

    def path(tree, x):
        node, depth = 0, 0
        while forest.feature[tree, node] >= 0:
            f = forest.feature[tree, node]
            node = forest.left[tree, node] if x[f] < forest.threshold[tree, node] else forest.right[tree, node]
            depth += 1
        return forest.leaf_value[tree, node], depth

    c = float(average_path(forest.psi))
    for r in scored[:200]:
        x = [r[f] for f in features]
        walks = [path(t, x) for t in range(forest.trees)]
        assert all(d <= forest.max_depth for _, d in walks)
        expected = 2.0 ** (-np.mean([v for v, _ in walks]) / c)
        assert r["score"] == pytest.approx(expected, rel=1e-12)


def test_approximate_profile_stays_within_rank_tolerance(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/kpi_windows.parquet").toPandas()
    exact = {r["column_name"]: r for r in queries.silver_profile(spark, sf001).collect()}
    for r in queries.silver_profile_approx(spark, sf001).collect():
        values = np.sort(silver[r["column_name"]].dropna().to_numpy(dtype=float))
        n = len(values)
        assert r["n"] == exact[r["column_name"]]["n"] == n
        assert r["min"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["max"]
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            # A tied value covers the ranks from count(< v) to count(<= v).
            low = np.searchsorted(values, r[col], side="left")
            high = np.searchsorted(values, r[col], side="right")
            assert low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1
        for col in ["mean", "std", "min", "max", "table_rows"]:
            assert r[col] == pytest.approx(exact[r["column_name"]][col], rel=1e-9)


def test_quantiles_of_mostly_equal_values(spark):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(20_000) < 0.9, 0.0, rng.integers(-5, 50, 20_000).astype(float))
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(8)
    qs = [0.0, 0.02, 0.25, 0.5, 0.95, 0.999, 1.0]
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, "v", qs).collect()}
    assert got == {q: pytest.approx(float(np.quantile(values, q)), abs=1e-12) for q in qs}


def test_equal_values_are_one_row_when_ranked(spark):
    from linkpulse.operators import quantiles

    seen = []

    def watching(df, order, sort=quantiles.sorted_rows):
        rows = sort(df, order)
        seen.append(rows.count())
        return rows

    df = spark.range(50_000).select((F.col("id") % 7).cast("double").alias("v"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "sorted_rows", watching)
        assert exact_quantiles(df, "v", [0.5]).first()["quantile"] == 3.0
    assert seen == [7]


def test_few_rows_reach_the_sort_of_the_forest_sample(spark):
    from linkpulse.operators.isolation_forest import smallest_hashes

    rows = spark.range(200_000).select(F.xxhash64("id").alias("_h"), F.col("id").alias("x"))
    assert [tuple(r) for r in smallest_hashes(rows, 500, ["x"]).collect()] == [tuple(r) for r in rows.orderBy("_h", "x").limit(500).collect()]
    bound = re.search(r"<= (-\d+)", smallest_hashes(rows, 500, ["x"])._jdf.queryExecution().optimizedPlan().toString())
    assert rows.where(F.col("_h") <= int(bound[1])).count() < 2000
