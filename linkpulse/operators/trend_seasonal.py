"""Trend-and-seasonality forecasts, one model per device and metric.

The model follows Taylor and Letham, "Forecasting at Scale" (The American
Statistician, 2018): y(t) = g(t) + s(t) + noise, with

- g: a piecewise-linear trend, k t + m + sum_j delta_j (t - s_j)+, with up to
  25 changepoints s_j placed over the first 80 % of the history;
- s: Fourier seasonality, daily (order 4) once the history spans 2 days of
  sub-daily data, weekly (order 3) once it spans 2 weeks, yearly (order 10)
  once it spans 2 years;
- priors k, m ~ N(0, 5), delta ~ Laplace(0, 0.05), seasonal betas ~ N(0, 10)
  and noise sd ~ half-N(0, 0.5); time scaled to [0, 1] and values by their
  largest magnitude.

The MAP estimate is found by majorise-minimise: with the noise fixed the
problem is ridge regression plus an L1 penalty on the changepoint deltas,
which is majorised by a quadratic and solved exactly; the noise variance is
then updated in closed form, with a floor. Only point forecasts are made.

A fit needs no more of a history than sums of products, and sums of parts of a
history add up. So no task holds a device's whole history:

1. counts and extremes per device, metric and day, added up before the shuffle;
   from the counts follows which value of which part each changepoint lies at;
2. sums of products for each part of 30 days, cut at the changepoints. They
   leave the changepoints' own columns out: behind its changepoint such a column
   is the time less a constant, so its sums follow from those of the time;
3. one small system of equations per device and metric.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.alerts import AlertRule, threshold_alerts
from linkpulse.operators.forecast import HORIZON, MIN_POINTS, STEP
from linkpulse.functions.rounding import finite
from linkpulse.functions.timeutil import duration_micros
from linkpulse.schema import FORECAST_COLUMNS, FORECAST_METRICS
from linkpulse.session import ship_package

DAY = 86_400.0
# Model settings (defaults of the published model).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
TREND_PRIOR_SD = 5.0
SIGMA_PRIOR_SD = 0.5
#: Least noise variance on the scaled values. Below it, rounding decides where a curve through few points goes.
LEAST_VARIANCE = 1e-6
# (name, period in days, Fourier order, history span in days that enables it)
SEASONALITIES = [("yearly", 365.25, 10, 730.0), ("weekly", 7.0, 3, 14.0), ("daily", 1.0, 4, 2.0)]

#: Days of one device that meet in one task.
PART_DAYS = 30

_FACTS = "device_id string, metric string, last_us long, n long, start double, span double, scale double, gap double, constant double"
_PLAN_SCHEMA = f"{_FACTS}, part long, passed int, cuts array<long>"
_SUMS_SCHEMA = f"{_FACTS}, client_id string, part long, passed int, knot double, first double, last double, sums array<double>"
_FIT_SCHEMA = f"{_FACTS}, client_id string, knots array<double>, theta array<double>"


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * np.pi * k * t_days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


def _changepoint_ranks(n: int) -> np.ndarray:
    """Positions of the changepoints among ``n`` values in time order."""
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    count = min(N_CHANGEPOINTS, hist - 1)
    if count <= 0:
        return np.empty(0, dtype=int)
    return np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]


def _seasons(span: float, gap: float) -> list[tuple[float, int]]:
    """Period and order of each seasonality, for a history's span and smallest gap in seconds."""
    return [(period, order) for _, period, order, days in SEASONALITIES if span >= days * DAY and gap < period * DAY]


def _design(t: np.ndarray, secs: np.ndarray, cps: np.ndarray, seasons: list[tuple[float, int]]) -> np.ndarray:
    parts = [t[:, None], np.ones((len(t), 1))]
    if len(cps):
        parts.append(np.maximum(t[:, None] - cps[None, :], 0.0))
    t_days = secs / DAY
    for period, order in seasons:
        parts.append(_fourier(t_days, period, order))
    return np.hstack(parts)


@dataclass
class SeriesFit:
    """A fitted series: parameters on the scaled problem and its scaling."""

    theta: np.ndarray
    sigma2: float
    start: float
    span: float
    scale: float
    changepoints: np.ndarray
    seasons: list[tuple[float, int]]

    def design(self, secs: np.ndarray) -> np.ndarray:
        t = (secs - self.start) / self.span
        return _design(t, secs.astype(float), self.changepoints, self.seasons)

    def predict(self, secs: np.ndarray) -> np.ndarray:
        return (self.design(secs) @ self.theta) * self.scale


def neg_log_posterior(theta: np.ndarray, sigma2: float, x: np.ndarray, ys: np.ndarray, n_cp: int) -> float:
    """The MAP objective on the scaled problem, up to a constant.

    Gaussian likelihood with variance ``sigma2``; N(0, 5) on the slope and
    offset; Laplace(0, 0.05) on the changepoint deltas; N(0, 10) on the
    seasonal terms; half-N(0, 0.5) on the noise sd.
    """
    resid = ys - x @ theta
    n = len(ys)
    k, m = theta[0], theta[1]
    deltas = theta[2 : 2 + n_cp]
    betas = theta[2 + n_cp :]
    return float(
        resid @ resid / (2.0 * sigma2)
        + 0.5 * n * np.log(sigma2)
        + (k * k + m * m) / (2.0 * TREND_PRIOR_SD**2)
        + np.sum(np.abs(deltas)) / CHANGEPOINT_PRIOR
        + betas @ betas / (2.0 * SEASONALITY_PRIOR**2)
        + sigma2 / (2.0 * SIGMA_PRIOR_SD**2)
    )


def _sums(t: np.ndarray, secs: np.ndarray, ys: np.ndarray, cuts: np.ndarray, seasons: list[tuple[float, int]]) -> list[np.ndarray]:
    """Sums of products of time, one, seasonal terms and value, for each stretch between ``cuts``."""
    rows = np.column_stack([_design(t, secs, np.empty(0), seasons), ys])
    return [stretch.T @ stretch for stretch in np.split(rows, cuts)]


def _with_changepoints(sums: list[tuple[int, np.ndarray]], knots: np.ndarray) -> np.ndarray:
    """Sums of products of all columns and the value, from those of stretches behind so many changepoints."""
    n_cp, width = len(knots), len(sums[0][1])
    total = np.zeros((width + n_cp, width + n_cp))
    for passed, products in sums:
        lift = np.zeros((width + n_cp, width))
        lift[0, 0] = lift[1, 1] = 1.0
        lift[2 : 2 + passed, 0] = 1.0
        lift[2 : 2 + passed, 1] = -knots[:passed]
        lift[2 + n_cp :, 2:] = np.eye(width - 2)
        total += lift @ products @ lift.T
    return total


def _maximise(total: np.ndarray, n: int, n_cp: int, first: float, last: float, iters: int) -> tuple[np.ndarray, float]:
    """Parameters and noise variance at the posterior's maximum, from the sums of products."""
    xtx, xty, yty = total[:-1, :-1], total[:-1, -1], total[-1, -1]
    p = len(xty)
    base_prec = np.full(p, 1.0 / SEASONALITY_PRIOR**2)
    base_prec[0] = base_prec[1] = 1.0 / TREND_PRIOR_SD**2
    l1 = 1.0 / CHANGEPOINT_PRIOR
    # Start from the line through the first and last points.
    theta = np.zeros(p)
    theta[0] = last - first
    theta[1] = first
    # Deltas start at the prior scale so the L1 majoriser does not pin them at 0.
    theta[2 : 2 + n_cp] = CHANGEPOINT_PRIOR
    sigma2 = max((yty - 2.0 * theta @ xty + theta @ xtx @ theta) / n, LEAST_VARIANCE)
    eps = 1e-10
    # d/dsigma of rss/(2 s^2) + n log s + s^2/(2 * 0.5^2) = 0 is a quadratic in s^2.
    k = 1.0 / (2.0 * SIGMA_PRIOR_SD**2)
    for _ in range(iters):
        prec = base_prec.copy()
        if n_cp:
            prec[2 : 2 + n_cp] = l1 / np.maximum(np.abs(theta[2 : 2 + n_cp]), eps)
        new = np.linalg.solve(xtx / sigma2 + np.diag(prec), xty / sigma2)
        rss = max(yty - 2.0 * new @ xty + new @ xtx @ new, 0.0)
        sigma2 = max((-n + np.sqrt(n * n + 8.0 * k * rss)) / (4.0 * k), LEAST_VARIANCE)
        done = np.max(np.abs(new - theta)) < 1e-9 * (1.0 + np.max(np.abs(theta)))
        theta = new
        if done:
            break
    return theta, sigma2


def fit_series(secs: np.ndarray, y: np.ndarray, iters: int = 200) -> SeriesFit | float:
    """MAP fit of one series (times in epoch seconds, at least two values).

    Returns the fit, or a plain number when the series needs no model: a
    constant series forecasts that constant, a series observed at one time
    only forecasts its mean.
    """
    order = np.lexsort((y, secs))
    secs, y = secs[order].astype(float), y[order].astype(float)
    if np.all(y == y[0]):
        return float(y[0])
    start, span = secs[0], secs[-1] - secs[0]
    if span <= 0:
        return float(y.mean())
    scale = float(np.max(np.abs(y)))
    gaps = np.diff(secs)
    seasons = _seasons(span, gaps[gaps > 0].min())
    t, ys = (secs - start) / span, y / scale
    ranks = _changepoint_ranks(len(t))
    total = _with_changepoints(list(enumerate(_sums(t, secs, ys, ranks, seasons))), t[ranks])
    theta, sigma2 = _maximise(total, len(t), len(ranks), ys[0], ys[-1], iters)
    return SeriesFit(theta, sigma2, start, span, scale, t[ranks], seasons)


def fit_predict(secs: np.ndarray, y: np.ndarray, future_secs: np.ndarray, iters: int = 200) -> np.ndarray:
    """Fit one series (times in epoch seconds) and predict at ``future_secs``."""
    fit = fit_series(secs, y, iters)
    if isinstance(fit, float):
        return np.full(len(future_secs), fit)
    return fit.predict(np.asarray(future_secs, dtype=float))


def _rows(silver: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """The columns that the model reads; values that aren't finite are null."""
    values = [finite(F.col(column).cast("double")).alias(metric) for metric, column in metrics.items()]
    rows = silver.where(F.col("device_id").isNotNull()).select("device_id", "client_id", F.unix_micros("window.start").alias("us"), *values)
    return rows.withColumn("part", F.floor(F.col("us") / F.lit(PART_DAYS * DAY * 1e6)))


def _long(rows: DataFrame, metrics: dict[str, str]) -> DataFrame:
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    return rows.select("device_id", "part", "us", values)


def _days(rows: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Counts and extremes per device, metric and day."""
    timed = F.when(F.col("value").isNotNull(), F.col("us"))
    return (
        _long(rows, metrics)
        .groupBy("device_id", "metric", "part", F.floor(F.col("us") / F.lit(DAY * 1e6)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("us").alias("last_us"),
            F.count("value").alias("n"),
            (F.min(timed) / 1e6).alias("start"),
            (F.max(timed) / 1e6).alias("end"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("total"),
        )
    )


def _planner(min_points: int):
    columns = [c.split()[0] for c in _PLAN_SCHEMA.split(", ")]

    def plan(days: pd.DataFrame) -> pd.DataFrame:
        """One row per part of a series: facts on the whole, and where in the part changepoints lie."""
        days = days.sort_values("day")
        seen = days[days["n"] > 0]
        n = int(seen["n"].sum())
        if n < 2 or days["n_rows"].sum() < min_points:
            return pd.DataFrame(columns=columns)
        start, end = seen["start"].to_numpy(), seen["end"].to_numpy()
        # Two times in one day are less than a day apart, which is all that a seasonality asks.
        gaps = np.concatenate([end - start, start[1:] - end[:-1]])
        low, high, span = seen["low"].min(), seen["high"].max(), end[-1] - start[0]
        constant = low if low == high else seen["total"].sum() / n if span <= 0 else None
        parts = days.groupby("part")["n"].sum()
        behind = parts.cumsum().to_numpy()
        ranks = _changepoint_ranks(n)
        holder = np.searchsorted(behind, ranks, side="right")
        out = pd.DataFrame({"part": parts.index, "passed": np.searchsorted(holder, np.arange(len(parts)))})
        out["cuts"] = [ranks[holder == i] - (behind[i] - parts.iloc[i]) for i in range(len(parts))]
        out = out.assign(device_id=days["device_id"].iloc[0], metric=days["metric"].iloc[0], last_us=days["last_us"].max(), n=n)
        out = out.assign(start=start[0], span=span, scale=max(abs(low), abs(high)), gap=min(gaps[gaps > 0], default=np.inf))
        return out.assign(constant=pd.Series([constant] * len(out), dtype=float))[columns]

    return plan


def _owner(pdf: pd.DataFrame):
    """Client on the earliest row; ties to the smallest id, nulls last."""
    first = pdf[pdf["us"] == pdf["us"].min()]["client_id"]
    named = sorted(c.encode("utf-8") for c in first if c is not None and c == c)
    return named[0].decode("utf-8") if named else None


def _part_sums(rows: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
    """Sums of products for one part of a device's history, a row per metric and stretch."""
    columns = [c.split()[0] for c in _SUMS_SCHEMA.split(", ")]
    out = []
    if len(plan):
        owner = _owner(rows)
    for series in plan.to_dict("records"):
        series |= {"client_id": owner, "knot": None, "first": None, "last": None, "sums": []}
        values = rows[["us", series["metric"]]].dropna().sort_values(["us", series["metric"]]).to_numpy(dtype=float)
        if not np.isnan(series["constant"]) or not len(values):
            out.append(series)
            continue
        secs, ys = values[:, 0] / 1e6, values[:, 1] / series["scale"]
        t = (secs - series["start"]) / series["span"]
        cuts = np.asarray(series["cuts"], dtype=int)
        sums = _sums(t, secs, ys, cuts, _seasons(series["span"], series["gap"]))
        for i, (knot, products) in enumerate(zip([None, *t[cuts]], sums)):
            more = {"passed": series["passed"] + i, "knot": knot, "first": ys[0], "last": ys[-1], "sums": products.ravel()}
            out.append(series | more)
    return pd.DataFrame(out, columns=columns)


def _fit_sums(sums: pd.DataFrame) -> pd.DataFrame:
    """The fit of one series from the sums of its parts."""
    sums = sums.sort_values(["part", "passed"])
    fit = sums.iloc[[0]].assign(knots=[np.empty(0)], theta=[np.empty(0)])
    if np.isnan(fit["constant"].iloc[0]):
        sums = sums[sums["first"].notna()]
        knots = sums["knot"].dropna().to_numpy()
        width = int(np.sqrt(len(sums["sums"].iloc[0])))
        total = _with_changepoints([(p, s.reshape(width, width)) for p, s in zip(sums["passed"], sums["sums"])], knots)
        theta, _ = _maximise(total, int(fit["n"].iloc[0]), len(knots), sums["first"].iloc[0], sums["last"].iloc[-1], 200)
        fit = fit.assign(knots=[knots], theta=[theta])
    return fit[[c.split()[0] for c in _FIT_SCHEMA.split(", ")]]


def series_fits(rows: DataFrame, metrics: dict[str, str], min_points: int = 0) -> DataFrame:
    """One fit per device and metric with at least two finite values, and the device's first client and last start."""
    ship_package(rows.sparkSession)
    plan = _days(rows, metrics).groupBy("device_id", "metric").applyInPandas(_planner(min_points), _PLAN_SCHEMA)
    by = ["device_id", "part"]
    sums = rows.groupBy(*by).cogroup(plan.groupBy(*by)).applyInPandas(_part_sums, _SUMS_SCHEMA)
    # A fit costs far more than its few bytes suggest: with a stated number, small partitions aren't merged into one.
    spread = sums.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "device_id", "metric")
    return spread.groupBy("device_id", "metric").applyInPandas(_fit_sums, _FIT_SCHEMA)


def _predicted(us: Column) -> Column:
    """Values that the fit in this row gives for an array of times."""

    @F.pandas_udf("array<double>")
    def predict(fits: pd.DataFrame, times: pd.Series) -> pd.Series:
        out = []
        for fit, at in zip(fits.to_dict("records"), times):
            if not np.isnan(fit["constant"]):
                out.append(np.full(len(at), fit["constant"]))
                continue
            seasons = _seasons(fit["span"], fit["gap"])
            model = SeriesFit(fit["theta"], np.nan, fit["start"], fit["span"], fit["scale"], fit["knots"], seasons)
            out.append(model.predict(at / 1e6))
        return pd.Series(out)

    return predict(F.struct("constant", "start", "span", "scale", "gap", "knots", "theta"), us)


def _forecasts(silver: DataFrame, periods: int, step_us: int, metrics: dict[str, str], min_points: int) -> DataFrame:
    """Per device and metric, the predictions for the minutes after the device's last window."""
    future = F.transform(F.sequence(F.lit(1), F.lit(periods)), lambda k: F.col("last_us") + k * F.lit(step_us))
    fits = series_fits(_rows(silver, metrics), metrics, min_points)
    return fits.select("device_id", "client_id", "last_us", "metric", _predicted(future).alias("preds"))


def forecast_long(
    silver: DataFrame,
    periods: int = HORIZON,
    step: str = STEP,
    metrics: dict[str, str] | None = None,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Model forecasts in long form: ``device_id, metric, forecast_ts, pred``.

    Eligible devices have at least ``min_points`` rows; a metric needs at
    least two finite values, and others don't count.
    """
    step_us = duration_micros(step)
    found = _forecasts(silver, periods, step_us, metrics or FORECAST_METRICS, min_points)
    rows = found.select("device_id", "metric", "last_us", F.posexplode("preds").alias("k", "pred"))
    at = F.timestamp_micros(F.col("last_us") + (F.col("k") + 1) * F.lit(step_us))
    return rows.select("device_id", "metric", at.alias("forecast_ts"), "pred")


def model_forecast(
    silver: DataFrame,
    rules: list[AlertRule],
    periods: int = HORIZON,
    step: str = STEP,
    metrics: dict[str, str] | None = None,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """The forecast job's table: aligned model forecasts, owner and alerts.

    A device lacking any metric gets no rows; the others are reported under
    the client of the device's earliest row.
    """
    metrics = metrics or FORECAST_METRICS
    step_us = duration_micros(step)
    preds = [F.first(F.when(F.col("metric") == m, F.col("preds")), ignorenulls=True).alias(f"{m}_pred") for m in metrics]
    devices = (
        _forecasts(silver, periods, step_us, metrics, min_points)
        .groupBy("device_id")
        .agg(F.first("client_id").alias("client_id"), F.first("last_us").alias("last_us"), *preds)
        .dropna(subset=[f"{m}_pred" for m in metrics])
    )
    steps = devices.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    wide = steps.select(
        "client_id",
        "device_id",
        F.timestamp_micros(F.col("last_us") + F.col("k") * F.lit(step_us)).alias("forecast_ts"),
        *[F.element_at(f"{m}_pred", F.col("k")).alias(f"{m}_pred") for m in metrics],
    )
    return threshold_alerts(wide, rules).select(*FORECAST_COLUMNS)


def model_backtest(silver: DataFrame, holdout: str = "30 minutes", metrics: dict[str, str] | None = None) -> DataFrame:
    """Held-out accuracy of the trend-and-seasonality model, per device and metric.

    The same split as the straight-line backtest: each device's rows within
    ``holdout`` of its last window start are held out, the model is fitted
    on the earlier finite values (at least two) and evaluated at the
    held-out times.
    """
    metrics = metrics or FORECAST_METRICS
    rows = _rows(silver, metrics)
    ends = rows.groupBy("device_id").agg((F.max("us") - F.lit(duration_micros(holdout))).alias("cut"))
    rows = rows.join(ends, "device_id")
    fits = series_fits(rows.where("us <= cut").drop("cut"), metrics)
    held = _long(rows.where("us > cut"), metrics).where("value IS NOT NULL").drop("part")
    error = F.element_at(_predicted(F.array("us")), 1) - F.col("value")
    return (
        held.join(fits, ["device_id", "metric"])
        .select("device_id", "metric", "n", error.alias("error"))
        .groupBy("device_id", "metric")
        .agg(
            F.first("n").alias("n_train"),
            F.count(F.lit(1)).alias("n_holdout"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("error").alias("bias"),
        )
    )
