"""Forecasts and backtests over many series at once.

Input is a long table ``(series key, ds, y)``.  Repeated ``(key, ds)`` rows are
first reduced to one value per week (a grouped aggregate), so every series
holds at most one row per period before any per-series work; that bounds the
size of a series group by its number of periods, whatever the raw row count.

Baselines and their backtests are window functions over ``pos`` (the 0-based
position in ds order) and need no Python.  Recurrences (Holt, Holt-Winters,
Kalman) and refitted models run per series in ``applyInPandas`` with NumPy;
scale comes from the number of series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, DS, Y, POS, N = "series_key", "ds", "y", "pos", "n"


def weekly_values(df: DataFrame, key: str = KEY, ds: str = DS, y: str = Y,
                  extra_first: Sequence[str] = (), drop_empty: bool = True) -> DataFrame:
    """One value per (key, ds): the mean of non-null ``y`` over repeated rows.

    ``extra_first`` columns are carried from one row of the week, the first that
    Spark reads.  With ``drop_empty`` weeks whose values are all null are dropped.
    """
    if extra_first:
        first = F.min(F.struct("_row", *extra_first))
        out = df.withColumn("_row", F.monotonically_increasing_id()).groupBy(key, ds).agg(F.avg(y).alias(y), first.alias("first")).select(key, ds, y, *[f"first.{c}" for c in extra_first])
    else:
        out = df.groupBy(key, ds).agg(F.avg(y).alias(y))
    if drop_empty:
        out = out.filter(F.col(y).isNotNull())
    return out


def with_positions(df: DataFrame, key: str = KEY, ds: str = DS) -> DataFrame:
    """Add ``pos`` (0-based in ds order) and ``n`` (series length)."""
    w = Window.partitionBy(key).orderBy(ds)
    return (df.withColumn(POS, F.row_number().over(w) - 1)
            .withColumn(N, F.count(F.lit(1)).over(Window.partitionBy(key))))


def baseline_forecasts(series: DataFrame, h: int = 4, ma_len: int = 14,
                       key: str = KEY, y: str = Y) -> DataFrame:
    """Naive, mean and moving-average forecasts of the next ``h`` steps.

    naive replays the last ``h`` values in order; mean is the series mean;
    moving_average replays the last ``h`` values of the ``ma_len``-row
    trailing mean.  Series shorter than ``h`` give nothing; the moving
    average needs ``ma_len + h - 1`` values.
    """
    w = Window.partitionBy(key).orderBy(POS)
    ma_w = w.rowsBetween(1 - ma_len, 0)
    df = (series.withColumn("_ma", F.when(F.count(y).over(ma_w) == ma_len, F.avg(y).over(ma_w)))
          .withColumn("_mean", F.avg(y).over(Window.partitionBy(key))))
    tail = df.filter((F.col(N) >= h) & (F.col(POS) >= F.col(N) - h))
    step = (F.col(POS) - (F.col(N) - h) + 1).cast("int")
    rows = F.array(
        F.struct(F.lit("naive").alias("method"), F.col(y).alias("yhat")),
        F.struct(F.lit("mean").alias("method"), F.col("_mean").alias("yhat")),
        F.struct(F.lit("moving_average").alias("method"),
                 F.when(F.col(N) >= ma_len + h - 1, F.col("_ma")).alias("yhat")))
    out = tail.select(key, step.alias("step"), F.inline(rows))
    return out.filter(F.col("yhat").isNotNull()).select(key, "method", "step", "yhat")


def ses_levels_closed_form(series: DataFrame, alpha: float, key: str = KEY, y: str = Y) -> DataFrame:
    """Final level of simple exponential smoothing per series, as one aggregate.

    ``level_0 = s[0]``, ``level_t = a s[t] + (1-a) level_(t-1)`` unrolls to
    ``(1-a)^(n-1) s[0] + sum_{t>=1} a (1-a)^(n-1-t) s[t]``: a weighted sum that
    Spark computes with partial aggregation, with no per-series loop.
    """
    a = float(alpha)
    age = (F.col(N) - 1 - F.col(POS)).cast("double")
    weight = F.when(F.col(POS) == 0, F.pow(F.lit(1.0 - a), age)) \
        .otherwise(F.lit(a) * F.pow(F.lit(1.0 - a), age))
    return series.groupBy(key).agg(F.sum(weight * F.col(y)).alias("level"))


def holt_final_state(series: DataFrame, alpha: float, beta: float, key: str = KEY,
                     y: str = Y) -> DataFrame:
    """Holt linear-trend state after the last value, per series (JVM-side).

    ``level_1 = s[1]``, ``trend_1 = s[1] - s[0]``; then
    ``level_t = a s[t] + (1-a)(level + trend)`` and
    ``trend_t = b (level_t - level_(t-1)) + (1-b) trend``.  The values of a
    series (one per period) are folded with the ``aggregate`` higher-order
    function over the ds-sorted array.
    """
    a, b = float(alpha), float(beta)
    arr = F.array_sort(F.collect_list(F.struct(F.col(DS).alias("d"), F.col(y).alias("v"))))
    grouped = series.groupBy(key).agg(arr.alias("_a")).filter(F.size("_a") >= 2)
    init = F.struct(F.col("_a")[1]["v"].alias("l"),
                    (F.col("_a")[1]["v"] - F.col("_a")[0]["v"]).alias("t"))

    def step(acc, x):
        lvl = F.lit(a) * x["v"] + F.lit(1 - a) * (acc["l"] + acc["t"])
        return F.struct(lvl.alias("l"), (F.lit(b) * (lvl - acc["l"]) + F.lit(1 - b) * acc["t"]).alias("t"))

    state = F.aggregate(F.slice("_a", 3, F.greatest(F.size("_a") - 2, F.lit(1))), init, step)
    state = F.when(F.size("_a") == 2, init).otherwise(state)
    return grouped.select(key, state["l"].alias("level"), state["t"].alias("trend"))


def flat_steps(df: DataFrame, value: str, h: int, key: str = KEY) -> DataFrame:
    """Repeat a per-series value for steps 1..h."""
    return df.select(key, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"),
                     F.col(value).alias("yhat"))


# ---------------------------------------------------------------- backtests

def naive_fold_errors(series: DataFrame, first_origin: int = 52, h: int = 4, key: str = KEY,
                      y: str = Y) -> DataFrame:
    """Errors of the naive (replay last ``h``) forecast over expanding origins.

    Origins ``L = first_origin .. n - h - 1``.  Position ``p = L + j - 1`` is
    forecast by ``s[p - h]`` whatever the origin, so every (origin, step) row
    comes from one lag and a per-row explode of the ``h`` steps.
    Returns ``(key, origin_pos, origin_ds, step, ds, actual, yhat)``.
    """
    w = Window.partitionBy(key).orderBy(POS)
    lagged = series.withColumn("_yhat", F.lag(y, h).over(w)) \
        .withColumn("_ds_lags", F.array(*[F.lag(DS, k).over(w) for k in range(h)]))
    rows = lagged.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    origin = F.col(POS) - F.col("step") + 1
    rows = rows.filter((origin >= first_origin) & (origin <= F.col(N) - h - 1))
    return rows.select(key, origin.alias("origin_pos"),
                       F.element_at("_ds_lags", F.col("step")).alias("origin_ds"),
                       F.col("step").cast("int").alias("step"), DS,
                       F.col(y).alias("actual"), F.col("_yhat").alias("yhat"))


def fold_summary(errors: DataFrame, key: str = KEY) -> DataFrame:
    """``n_folds`` and mean per-fold SSE per series."""
    sq = (F.col("actual") - F.col("yhat")) ** 2
    folds = errors.groupBy(key, "origin_pos").agg(F.sum(sq).alias("_sse"))
    return folds.groupBy(key).agg(F.count(F.lit(1)).alias("n_folds"), F.avg("_sse").alias("mean_sse"))


def strided_mean_backtest(series: DataFrame, first_origin: int = 52, h: int = 4,
                          key: str = KEY, y: str = Y) -> DataFrame:
    """Mean forecast over strided origins ``L = first, first + h, ... <= n - h``.

    The stride equals the horizon, so each position belongs to at most one
    fold; the forecast is the expanding mean of the rows before the origin.
    """
    w = Window.partitionBy(key).orderBy(POS)
    prior_mean = F.avg(y).over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = series.withColumn("_prior", prior_mean)
    origin = F.lit(first_origin) + F.floor((F.col(POS) - first_origin) / h).cast("int") * h
    df = df.withColumn("_L", origin).filter((F.col(POS) >= first_origin) & (F.col("_L") <= F.col(N) - h))
    fw = Window.partitionBy(key, "_L").orderBy(POS)
    fold = Window.partitionBy(key, "_L")
    df = (df.withColumn("origin_ds", F.first(DS).over(fw))
          .withColumn("yhat", F.first("_prior").over(fw)))
    sq = (F.col(y) - F.col("yhat")) ** 2
    return df.select(key, "origin_ds", DS, F.col(y).alias("actual"), "yhat",
                     F.avg(sq).over(fold).alias("fold_mse"))


# ---------------------------------------------------------------- per-series NumPy

def _frame(rows: list[tuple], columns: dict[str, str]) -> pd.DataFrame:
    """Typed pandas frame (also when empty, so Arrow sees the right types)."""
    return pd.DataFrame(rows, columns=list(columns)).astype(columns)


def _ols_min_norm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


def regression_backtest(series: DataFrame, features: Sequence[str], first_origin: int = 52,
                        h: int = 4, key: str = KEY, y: str = Y) -> DataFrame:
    """Expanding-origin backtest refitting least squares ``y ~ 1 + features`` per fold.

    Runs per series in ``applyInPandas`` (one group holds one series' periods).
    A singular fit takes the minimum-norm solution.
    """
    feats = list(features)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DS)
        s = pdf[y].to_numpy(float)
        x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(float) for f in feats])
        n = len(s)
        sses = []
        for L in range(first_origin, n - h):
            coef = _ols_min_norm(x[:L], s[:L])
            err = s[L:L + h] - x[L:L + h] @ coef
            sses.append(float(np.sum(err ** 2)))
        cols = {key: "object", "n_folds": "int64", "mean_sse": "float64"}
        if not sses:
            return _frame([], cols)
        return _frame([(pdf[key].iloc[0], len(sses), float(np.mean(sses)))], cols)

    return series.select(key, DS, y, *feats).groupBy(key).applyInPandas(
        per_series, f"{key} string, n_folds long, mean_sse double")


def ses_grid_search(series: DataFrame, alphas: Sequence[float], first_origin: int = 52,
                    h: int = 4, key: str = KEY, y: str = Y) -> DataFrame:
    """Choose the SES constant per series by root mean fold SSE over expanding origins.

    Levels for all candidate constants are computed together as one NumPy
    recurrence over the series; the smallest constant wins ties.
    """
    alphas_arr = np.asarray(list(alphas), dtype=float)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf.sort_values(DS)[y].to_numpy(float)
        n = len(s)
        origins = list(range(first_origin, n - h))
        cols = {key: "object", "best_alpha": "float64", "best_score": "float64", "n_folds": "int64"}
        if not origins:
            return _frame([], cols)
        levels = np.empty((n, len(alphas_arr)))
        levels[0] = s[0]
        for t in range(1, n):
            levels[t] = alphas_arr * s[t] + (1 - alphas_arr) * levels[t - 1]
        sse = np.zeros(len(alphas_arr))
        for L in origins:
            sse += ((s[L:L + h, None] - levels[L - 1][None, :]) ** 2).sum(axis=0)
        score = np.sqrt(sse / len(origins))
        best = int(np.argmin(score))
        return _frame([(pdf[key].iloc[0], float(alphas_arr[best]), float(score[best]), len(origins))],
                      cols)

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, best_alpha double, best_score double, n_folds long")


def holt_grid_search(series: DataFrame, alphas: Sequence[float], betas: Sequence[float],
                     first_origin: int = 52, h: int = 4, key: str = KEY, y: str = Y) -> DataFrame:
    """Choose Holt constants per series by root mean fold SSE over expanding origins.

    Ties go to the smaller alpha, then the smaller beta.  Each fold refits the
    recurrence on ``s[0..L-1]``; since the recurrence only moves forward, the
    state after ``L - 1`` values is the fold's fitted state.
    """
    grid = [(float(a), float(b)) for a in sorted(alphas) for b in sorted(betas)]
    ga = np.array([g[0] for g in grid])
    gb = np.array([g[1] for g in grid])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf.sort_values(DS)[y].to_numpy(float)
        n = len(s)
        origins = list(range(first_origin, n - h))
        cols = {key: "object", "alpha": "float64", "beta": "float64", "score": "float64"}
        if not origins or n < 2:
            return _frame([], cols)
        level = np.full(len(grid), s[1])
        trend = np.full(len(grid), s[1] - s[0])
        states = {2: (level.copy(), trend.copy())}
        for t in range(2, n):
            new_level = ga * s[t] + (1 - ga) * (level + trend)
            trend = gb * (new_level - level) + (1 - gb) * trend
            level = new_level
            states[t + 1] = (level.copy(), trend.copy())
        steps = np.arange(1, h + 1)[:, None]
        sse = np.zeros(len(grid))
        for L in origins:
            lv, tr = states[L]
            yhat = lv[None, :] + steps * tr[None, :]
            sse += ((s[L:L + h, None] - yhat) ** 2).sum(axis=0)
        score = np.sqrt(sse / len(origins))
        best = int(np.argmin(score))
        return _frame([(pdf[key].iloc[0], ga[best], gb[best], float(score[best]))], cols)

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, alpha double, beta double, score double")


def kalman_estimates(values: np.ndarray, q: float, r: float, x0: float, p0: float) -> np.ndarray:
    """Scalar Kalman filter; estimate 0 is ``x0`` and the first value is skipped."""
    out = np.empty(len(values))
    if len(values) == 0:
        return out
    x, p = x0, p0
    out[0] = x
    for t in range(1, len(values)):
        k = (p + q) / (p + q + r)
        x = x + k * (values[t] - x)
        p = (1 - k) * (p + q)
        out[t] = x
    return out


def kalman_filter(series: DataFrame, q: float = 1.0, r: float = 100.0, x0: float = 0.0,
                  p0: float = 1.0, key: str = KEY, y: str = Y) -> DataFrame:
    """Kalman estimate at every position of every series (``applyInPandas``)."""

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DS)
        est = kalman_estimates(pdf[y].to_numpy(float), q, r, x0, p0)
        return pd.DataFrame({key: pdf[key].to_numpy(), DS: pdf[DS].to_numpy(), "xhat": est})

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, {DS} timestamp_ntz, xhat double")


def holt_winters_fit(s: np.ndarray, season: int, h: int,
                     grid: Sequence[tuple[float, float, float]]) -> tuple:
    """Additive-trend, multiplicative-season smoothing with the best grid constants.

    Initial level is the mean of the first season, the initial trend the mean
    per-period change between the first two seasons, and seasonal indices the
    first season's ratios to its mean.  Constants minimise the in-sample
    one-step squared error.  Needs positive values and two full seasons.
    """
    n = len(s)
    if n < 2 * season or np.any(s <= 0):
        return None
    a = np.array([g[0] for g in grid])
    b = np.array([g[1] for g in grid])
    g = np.array([g[2] for g in grid])
    lvl = np.full(len(grid), s[:season].mean())
    trd = np.full(len(grid), (s[season:2 * season].mean() - s[:season].mean()) / season)
    sea = np.tile(s[:season] / s[:season].mean(), (len(grid), 1))
    sse = np.zeros(len(grid))
    # All grid points advance together: one pass over the series.
    for t in range(n):
        i = t % season
        pred = (lvl + trd) * sea[:, i]
        sse += (s[t] - pred) ** 2
        new_lvl = a * s[t] / sea[:, i] + (1 - a) * (lvl + trd)
        trd = b * (new_lvl - lvl) + (1 - b) * trd
        sea[:, i] = g * s[t] / new_lvl + (1 - g) * sea[:, i]
        lvl = new_lvl
    k = int(np.argmin(sse))
    fc = [(lvl[k] + j * trd[k]) * sea[k, (n + j - 1) % season] for j in range(1, h + 1)]
    return float(sse[k]), float(a[k]), float(b[k]), float(g[k]), fc


def holt_winters(series: DataFrame, season: int = 12, h: int = 4,
                 grid: Sequence[tuple[float, float, float]] | None = None,
                 key: str = KEY, y: str = Y) -> DataFrame:
    """Holt-Winters forecasts per series with the fitted constants (``applyInPandas``)."""
    if grid is None:
        vals = (0.1, 0.3, 0.5, 0.7, 0.9)
        grid = [(a, b, g) for a in vals for b in (0.01, 0.1, 0.3) for g in (0.05, 0.1, 0.3, 0.5)]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf.sort_values(DS)[y].to_numpy(float)
        fit = holt_winters_fit(s, season, h, grid)
        cols = {key: "object", "step": "int32", "yhat": "float64", "alpha": "float64",
                "beta": "float64", "gamma": "float64", "sse": "float64"}
        if fit is None:
            return _frame([], cols)
        sse, a, b, g, fc = fit
        return _frame([(pdf[key].iloc[0], j + 1, fc[j], a, b, g, sse) for j in range(h)], cols)

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, step int, yhat double, alpha double, beta double, "
                    f"gamma double, sse double")


def trend_season_ridge() -> Callable:
    """Default model factory: ridge regression on piecewise trend and yearly Fourier terms.

    The factory returns an object with ``fit(ds, y)`` and ``predict(ds)``; it
    is created fresh on the executor for each fold.
    """
    class TrendSeasonRidge:
        def __init__(self, changepoints: int = 5, order: int = 3, ridge: float = 1.0):
            self.k, self.order, self.ridge = changepoints, order, ridge

        def _design(self, t: np.ndarray) -> np.ndarray:
            cols = [np.ones_like(t), t]
            cols += [np.maximum(0.0, t - c) for c in self.cps]
            for k in range(1, self.order + 1):
                ang = 2 * np.pi * k * self.days / 365.25
                cols += [np.sin(ang), np.cos(ang)]
            return np.column_stack(cols)

        def fit(self, ds: np.ndarray, y: np.ndarray):
            self.t0 = ds.min()
            t = (ds - self.t0) / np.timedelta64(1, "D")
            self.scale = max(float(t.max()), 1.0)
            t = t / self.scale
            self.cps = np.quantile(t, np.linspace(0, 0.8, self.k + 2)[1:-1]) if len(t) > 2 else []
            self.days = (ds - np.datetime64("1970-01-01")) / np.timedelta64(1, "D")
            x = self._design(t)
            pen = self.ridge * np.eye(x.shape[1])
            pen[0, 0] = 0.0
            self.coef = np.linalg.solve(x.T @ x + pen, x.T @ y)
            return self

        def predict(self, ds: np.ndarray) -> np.ndarray:
            t = ((ds - self.t0) / np.timedelta64(1, "D")) / self.scale
            self.days = (ds - np.datetime64("1970-01-01")) / np.timedelta64(1, "D")
            return self._design(t) @ self.coef

    return TrendSeasonRidge


def _levels(s: np.ndarray, alpha: float) -> np.ndarray:
    level = s.copy()
    for t in range(1, len(s)):
        level[t] = alpha * s[t] + (1 - alpha) * level[t - 1]
    return level


def _holt_states(s: np.ndarray, alpha: float, beta: float) -> np.ndarray:
    """Level and trend after each value; none after the first."""
    out = np.full((len(s), 2), np.nan)
    if len(s) > 1:
        out[1] = s[1], s[1] - s[0]
    for t in range(2, len(s)):
        level = alpha * s[t] + (1 - alpha) * out[t - 1].sum()
        out[t] = level, beta * (level - out[t - 1, 0]) + (1 - beta) * out[t - 1, 1]
    return out


def standard_methods(ma_len: int = 14, alpha: float = 0.1, beta: float = 0.01) -> dict[str, Callable]:
    """Methods for :func:`best_method`, each reading a series once for all its origins.

    A method takes the values, the origins and the horizon and returns one
    row of forecasts per origin, made from the values before it; NaN where it has none.
    """
    def replayed(values, origins, h):
        at = origins[:, None] - h + np.arange(h)
        return np.where(at >= 0, values[np.maximum(at, 0)], np.nan)

    def mean(s, origins, h):
        return np.repeat((np.cumsum(s)[origins - 1] / origins)[:, None], h, axis=1)

    def moving_average(s, origins, h):
        sums = np.cumsum(np.append(0.0, s))
        means = np.full(len(s), np.nan)
        if len(s) >= ma_len:
            means[ma_len - 1:] = (sums[ma_len:] - sums[:-ma_len]) / ma_len
        return replayed(means, origins, h)

    def ses(s, origins, h):
        return np.repeat(_levels(s, alpha)[origins - 1][:, None], h, axis=1)

    def holt(s, origins, h):
        state = _holt_states(s, alpha, beta)[origins - 1]
        return state[:, :1] + state[:, 1:] * np.arange(1, h + 1)

    return {"naive": replayed, "mean": mean, "moving_average": moving_average, "ses": ses, "holt": holt}


def refitted(forecast: Callable) -> Callable:
    """A method for :func:`best_method` from ``forecast(values, h)``, which is called afresh for each origin."""
    def method(s, origins, h):
        return np.array([np.asarray(forecast(s[:L], h), dtype=float) for L in origins]).reshape(len(origins), h)
    return method


def best_method(series: DataFrame, methods: dict[str, Callable], first_origin: int = 52, h: int = 4, period_days: int = 7,
                key: str = KEY, y: str = Y) -> DataFrame:
    """Forecast each series by the method with the lowest mean squared-error sum over expanding origins.

    ``methods`` are tried in order; scores within a relative 1e-9 tie and the
    earlier wins.  Origins are ``first_origin .. n - h - 1``.  A method that lacks a forecast at any
    origin or for the end is left out.  Without an origin the first method is taken, with a null score;
    series under ``h`` values give nothing.  Returns ``(key, step, ds, method, score, yhat)``.
    """
    columns = {key: "object", "step": "int32", DS: "datetime64[us]", "method": "object", "score": "float64", "yhat": "float64"}

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DS)
        s, n = pdf[y].to_numpy(float), len(pdf)
        if n < h:
            return _frame([], columns)
        origins = np.arange(first_origin, n - h)
        actual = s[origins[:, None] + np.arange(h)] if len(origins) else np.zeros((0, h))
        found = []
        for name, method in methods.items():
            yhat = method(s, np.append(origins, n), h)
            score = float(np.mean(((actual - yhat[:-1]) ** 2).sum(axis=1))) if len(origins) else None
            if np.isfinite(yhat[-1]).all() and (score is None or np.isfinite(score)):
                found.append((name, score, yhat[-1]))
            if score is None and found:
                break
        if not found:
            return _frame([], columns)
        least = min(score for _, score, _ in found) if len(origins) else None
        name, score, yhat = next(f for f in found if least is None or f[1] <= least * (1 + 1e-9))
        last = pdf[DS].to_numpy("datetime64[us]")[-1]
        return _frame([(pdf[key].iloc[0], j + 1, last + np.timedelta64((j + 1) * period_days, "D"), name, score, yhat[j]) for j in range(h)], columns)

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, step int, {DS} timestamp_ntz, method string, score double, yhat double")


def model_builder_backtest(series: DataFrame, model_builder: Callable | None = None,
                           first_origin: int = 52, h: int = 4, skip: int = 4,
                           key: str = KEY, y: str = Y) -> DataFrame:
    """Strided-origin backtest with a fresh caller-supplied model per fold and series.

    ``model_builder()`` must return an object with ``fit(ds, y)`` and
    ``predict(ds)`` over NumPy arrays; it is pickled to the executors.
    Origins are ``L = first_origin, first_origin + skip, ... <= n - h``.
    """
    builder = model_builder or trend_season_ridge()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DS)
        ds = pdf[DS].to_numpy("datetime64[us]")
        s = pdf[y].to_numpy(float)
        n = len(s)
        rows = []
        for L in range(first_origin, n - h + 1, skip):
            model = builder().fit(ds[:L], s[:L])
            pred = np.asarray(model.predict(ds[L:L + h]), dtype=float)
            mse = float(np.mean((s[L:L + h] - pred) ** 2))
            for j in range(h):
                rows.append((pdf[key].iloc[0], ds[L], ds[L + j], s[L + j], pred[j], mse))
        return _frame(rows, {key: "object", "origin_ds": "datetime64[us]", DS: "datetime64[us]",
                             "actual": "float64", "yhat": "float64", "fold_mse": "float64"})

    return series.select(key, DS, y).groupBy(key).applyInPandas(
        per_series, f"{key} string, origin_ds timestamp_ntz, {DS} timestamp_ntz, actual double, "
                    f"yhat double, fold_mse double")
