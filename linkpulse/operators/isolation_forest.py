"""Distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fit, score and flag Silver windows by their three metric means.

- **Sample.** Each row gets a hash of its content and the seed. The pool is
  the ``trees * sample`` rows with the smallest hashes, a top-k that Spark
  computes per partition and merges, so the draw does not depend on row
  order or partitioning. The pool's size is fixed by the parameters (25,600
  rows by default) whatever the data size, so it is brought to the driver
  and broadcast. Each tree takes ``psi = min(sample, n)`` pool rows by a
  second, per-tree hash.
- **Grow.** Trees are grown in parallel, a slice of tree numbers per task
  (``mapInPandas`` over ``range(trees)``), each from its psi rows sorted by
  hash, with a generator seeded by (seed, tree): split a random non-constant
  feature at a uniform point of its range, up to depth ceil(log2 psi).
- **Score.** Only the nodes come back to the driver: at most
  ``trees * (2 * sample - 1)`` rows whatever the data size. They are
  broadcast to a vectorised ``pandas_udf`` that walks all trees for a batch
  of rows at once: score = 2^(-E[h] / c(psi)).
- **Flag.** Scores strictly above the exact (1 - contamination) quantile, from
  ``exact_quantiles``; ``percentile_approx`` when an approximate cut will do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.operators.forecast import reduce_and
from linkpulse.operators.quantiles import exact_quantile_value
from linkpulse.session import ship_package

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"
)


def average_path(n: int | np.ndarray) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


@dataclass
class Forest:
    """Fitted trees as flat arrays, indexed [tree, node]."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray  # depth + c(leaf size) at leaves
    psi: int
    max_depth: int

    @property
    def trees(self) -> int:
        return self.feature.shape[0]


_MASK64 = (1 << 64) - 1


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a fixed, well-spread 64-bit integer hash."""
    z = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        z = (z + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(_MASK64)
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(_MASK64)
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & np.uint64(_MASK64)
    return z ^ (z >> np.uint64(31))


def tree_sample(pool_hash: np.ndarray, tree: int, seed: int, psi: int) -> np.ndarray:
    """Indices of the psi pool rows tree ``tree`` is grown from, in hash order.

    The order is fixed by the rows' content hashes alone: (per-tree hash,
    content hash), so neither row order nor partitioning changes it.
    """
    salt = np.uint64((seed * 1_000_003 + tree * 7_919 + 1) & _MASK64)
    key = _mix64(pool_hash.astype(np.int64).view(np.uint64) ^ salt)
    order = np.lexsort((pool_hash, key))
    return order[:psi]


def grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns its node rows."""
    rng = np.random.default_rng([seed, tree])
    rows: list[tuple] = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if depth >= max_depth or len(idx) <= 1 or len(usable) == 0:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = int(usable[rng.integers(len(usable))])
        split = rng.uniform(lo[f], hi[f])
        if split <= lo[f]:
            split = 0.5 * (lo[f] + hi[f])
        go_left = sub[:, f] < split
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        rows.append((tree, node, f, float(split), left_id, right_id, len(idx), depth))
        stack.append((right_id, idx[~go_left], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    return rows


def _grow_trees(pool, seed: int, psi: int, max_depth: int):
    def grow(batches):
        x_all, h_all = pool.value
        for batch in batches:
            rows = []
            for tree in batch["id"].tolist():
                pick = tree_sample(h_all, int(tree), seed, psi)
                rows += grow_tree(x_all[pick], int(tree), seed, max_depth)
            yield pd.DataFrame(
                rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"]
            )

    return grow


def _row_hash(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def all_finite(features: list[str]) -> Column:
    """Whether no feature is null, NaN or infinite."""
    return reduce_and([F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False)) for c in features])


def smallest_hashes(hashed: DataFrame, k: int, ties: list[str]) -> DataFrame:
    """The ``k`` rows with the smallest ``_h``.

    Hashes are spread evenly, so a bound on them leaves about twice as many
    rows as needed to sort, however large the table is. If it leaves too few,
    the bound is widened.
    """
    total, low, span = hashed.count(), -(1 << 63), 1 << 64
    part = 2 * k / max(1, total)
    while part < 1:
        near = hashed.where(F.col("_h") <= F.lit(low + int(span * part)))
        if near.count() >= k:
            return near.orderBy("_h", *ties).limit(k)
        part *= 4
    return hashed.orderBy("_h", *ties).limit(k)


def fit_isolation_forest(
    df: DataFrame,
    features: list[str],
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
    key_cols: list[str] | None = None,
) -> Forest | None:
    """Fit one forest on the rows whose features are all finite numbers.

    ``key_cols`` (default: the features) feed the sampling hash; pass all
    columns of a row so equal-featured rows at different times are drawn
    independently. Returns None with no usable rows.
    """
    ship_package(df.sparkSession)
    key_cols = key_cols or features
    usable = df.where(all_finite(features))
    hashed = usable.select(*features, _row_hash(seed, list(dict.fromkeys(key_cols + features))).alias("_h"))
    pool_size = trees * sample
    pool = smallest_hashes(hashed, pool_size, features).toArrow()
    if pool.num_rows == 0:
        return None
    x_pool = np.column_stack([pool.column(c).to_numpy().astype(float) for c in features])
    h_pool = pool.column("_h").to_numpy().astype(np.int64)
    psi = min(sample, pool.num_rows)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((x_pool, h_pool))
    slices = max(1, min(trees, spark.sparkContext.defaultParallelism))
    nodes = (
        spark.range(0, trees, 1, slices)
        .mapInPandas(_grow_trees(shared, seed, psi, max_depth), NODE_SCHEMA)
        .toArrow()
        .to_pandas()
    )
    return _to_forest(nodes, trees, psi, max_depth)


def _to_forest(nodes: pd.DataFrame, trees: int, psi: int, max_depth: int) -> Forest:
    width = int(nodes["node"].max()) + 1 if len(nodes) else 1
    feature = np.full((trees, width), -1, dtype=np.int64)
    threshold = np.zeros((trees, width))
    left = np.zeros((trees, width), dtype=np.int64)
    right = np.zeros((trees, width), dtype=np.int64)
    leaf_value = np.zeros((trees, width))
    t = nodes["tree"].to_numpy(dtype=np.int64)
    i = nodes["node"].to_numpy(dtype=np.int64)
    feature[t, i] = nodes["feature"].to_numpy(dtype=np.int64)
    threshold[t, i] = nodes["threshold"].to_numpy(dtype=float)
    left[t, i] = np.maximum(nodes["left"].to_numpy(dtype=np.int64), 0)
    right[t, i] = np.maximum(nodes["right"].to_numpy(dtype=np.int64), 0)
    leaf_value[t, i] = nodes["depth"].to_numpy(dtype=float) + average_path(nodes["size"].to_numpy(dtype=float))
    return Forest(feature, threshold, left, right, leaf_value, psi, max_depth)


FOREST_SCHEMA = "trees binary, shape array<int>, psi int, max_depth int, cut double"
_ARRAYS = ["feature", "threshold", "left", "right", "leaf_value"]


def save_forest(spark: SparkSession, forest: Forest | None, cut: float | None, path: str) -> None:
    """Write a fitted forest and the score from which it flags, as a table of one row."""
    row = (None, None, None, None, cut)
    if forest is not None:
        trees = np.stack([getattr(forest, name).astype("<f8") for name in _ARRAYS])
        row = (trees.tobytes(), list(trees.shape), forest.psi, forest.max_depth, cut)
    spark.createDataFrame([row], FOREST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str) -> tuple[Forest | None, float | None]:
    """The forest and cut that :func:`save_forest` wrote."""
    row = spark.read.schema(FOREST_SCHEMA).parquet(path).first()
    if row["trees"] is None:
        return None, row["cut"]
    feature, threshold, left, right, leaf_value = np.frombuffer(row["trees"], "<f8").reshape(row["shape"])
    whole = (x.astype(np.int64) for x in (feature, left, right))
    return Forest(next(whole), threshold.copy(), next(whole), next(whole), leaf_value.copy(), row["psi"], row["max_depth"]), row["cut"]


def score_matrix(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Anomaly scores of the rows of ``x`` (n x features), all trees at once."""
    n, n_feat = x.shape
    trees, width = forest.feature.shape
    feature = forest.feature.ravel()
    threshold = forest.threshold.ravel()
    left, right = forest.left.ravel(), forest.right.ravel()
    base = (np.arange(trees, dtype=np.int64) * width)[None, :]
    node = np.broadcast_to(base, (n, trees)).copy()
    x_flat = x.ravel()
    row_base = (np.arange(n, dtype=np.int64) * n_feat)[:, None]
    for _ in range(forest.max_depth + 1):
        feat = feature.take(node)
        inner = feat >= 0
        if not inner.any():
            break
        value = x_flat.take(row_base + np.maximum(feat, 0))
        child = np.where(value < threshold.take(node), left.take(node), right.take(node)) + base
        node = np.where(inner, child, node)
    mean_path = forest.leaf_value.ravel().take(node).mean(axis=1)
    c = float(average_path(forest.psi))
    if c <= 0:
        return np.ones(n)
    return np.power(2.0, -mean_path / c)


def score_outliers(df: DataFrame, forest: Forest | None, features: list[str], name: str = "score") -> DataFrame:
    """Add the anomaly score, null for rows with a feature that is null, NaN or infinite."""
    if forest is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        ok = np.isfinite(x).all(axis=1)
        out = np.full(len(x), np.nan)
        if ok.any():
            out[ok] = score_matrix(shared.value, x[ok])
        return pd.Series(out)

    return df.withColumn(name, F.when(all_finite(features), score(*[F.col(c) for c in features])))


def flag_outliers(scored: DataFrame, contamination: float = 0.05, approx_accuracy: int | None = None) -> DataFrame:
    """``is_outlier``: score strictly above the (1 - contamination) quantile.

    The cut is exact (linear interpolation between neighbouring ranks) unless
    ``approx_accuracy`` is given, in which case ``percentile_approx`` picks a
    value whose rank is within n / accuracy. A null score is never flagged.
    """
    q = 1.0 - contamination
    if approx_accuracy:
        cut = scored.select(F.percentile_approx("score", q, approx_accuracy)).first()[0]
    else:
        cut = exact_quantile_value(scored, "score", q)
    flag = F.lit(False) if cut is None else F.coalesce(F.col("score") > F.lit(float(cut)), F.lit(False))
    return scored.withColumn("is_outlier", flag)
