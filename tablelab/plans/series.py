"""Jobs over weekly series (``series_points``): features, forecasts and backtests.

Forecasting jobs first reduce repeated ``(series_key, ds)`` rows to the mean of
their non-null ``y`` and drop weeks without a value; the remaining values in
ds order form the series ``s[0..N-1]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import (fourier_terms, micros_between, month_start,
                                        piecewise_trend as trend_expr, timestamp_text,
                                        whole_weeks_since)
from tablelab.operators import forecast as fc
from tablelab.operators import summaries as sm
from tablelab.operators import windows as wn
from tablelab.session import new_work_dir
from tablelab.sources.tables import read_table

KEY, DS, Y = "series_key", "ds", "y"
EPOCH = "2023-01-02"


def _points(spark, base, cols=None):
    return read_table(spark, base, "series_points", cols)


def _series(spark, base, extra=()):
    """Deduplicated weekly values with positions."""
    df = fc.weekly_values(_points(spark, base, [KEY, DS, Y, *extra]), extra_first=extra)
    return fc.with_positions(df)


def _weekly_rows(spark, base):
    """One row per (series_key, ds) with the mean of non-null y (null if none)."""
    return fc.weekly_values(_points(spark, base, [KEY, DS, Y]), drop_empty=False)


# ---------------------------------------------------------------- features

def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Previous one to three weekly values per series (missing weeks not filled)."""
    return wn.lag_columns(_weekly_rows(spark, base), [KEY], [DS], Y, 3)


LAG_FEATURES_SQL = """
WITH w AS (SELECT series_key, ds, avg(y) AS y FROM series_points GROUP BY 1, 2)
SELECT series_key, ds, y,
  lag(y, 1) OVER s AS lagged_y_1, lag(y, 2) OVER s AS lagged_y_2, lag(y, 3) OVER s AS lagged_y_3
FROM w WINDOW s AS (PARTITION BY series_key ORDER BY ds)
"""


def rolling_features(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 4-row mean (complete windows only) and expanding mean per series."""
    df = wn.rolling_mean(_weekly_rows(spark, base), [KEY], [DS], Y, 4, "windowed_y_4")
    df = wn.expanding_mean(df, [KEY], [DS], Y, "windowed_y_all")
    return df.select(KEY, DS, "windowed_y_4", "windowed_y_all")


ROLLING_FEATURES_SQL = """
WITH w AS (SELECT series_key, ds, avg(y) AS y FROM series_points GROUP BY 1, 2)
SELECT series_key, ds,
  CASE WHEN count(y) OVER r4 = 4 THEN avg(y) OVER r4 END AS windowed_y_4,
  avg(y) OVER ra AS windowed_y_all
FROM w WINDOW r4 AS (PARTITION BY series_key ORDER BY ds ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
             ra AS (PARTITION BY series_key ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def lag_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Lags 1..3 and the current value per series row, nulls as 0."""
    df = wn.lag_columns(_weekly_rows(spark, base), [KEY], [DS], Y, 3)
    return df.select(KEY, DS, *[F.coalesce(F.col(f"lagged_y_{i}"), F.lit(0.0)).alias(f"c{i - 1}")
                                for i in (1, 2, 3)],
                     F.coalesce(F.col(Y), F.lit(0.0)).alias("c3"))


def undifference(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild levels from first differences seeded with each series' first value."""
    df = _weekly_rows(spark, base).filter(F.col(Y).isNotNull())
    w = Window.partitionBy(KEY).orderBy(DS)
    diffs = df.withColumn("_d", F.col(Y) - F.lag(Y).over(w)) \
        .withColumn("_seed", F.first(Y).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return wn.undifference(diffs, [KEY], [DS], "_d", "_seed", "level").select(KEY, DS, "level")


def consecutive_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run ids of consecutive weekly observations, numbering continued across series."""
    df = _points(spark, base, [KEY, DS]).distinct().withColumn("_w", whole_weeks_since(EPOCH, DS))
    return wn.consecutive_runs(df, KEY, DS, "_w", "run").select(KEY, DS, "run")


CONSECUTIVE_RUNS_SQL = """
WITH d AS (SELECT DISTINCT series_key, ds, floor(date_diff('day', DATE '2023-01-02', ds) / 7) AS w
           FROM series_points),
f AS (SELECT *, CASE WHEN lag(w) OVER (PARTITION BY series_key ORDER BY ds) = w - 1 THEN 0 ELSE 1 END AS brk FROM d)
SELECT series_key, ds, sum(brk) OVER (ORDER BY series_key, ds ROWS UNBOUNDED PRECEDING)::BIGINT AS run FROM f
"""


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Mondays between each series' first and last week that have no row."""
    df = _points(spark, base, [KEY, DS])
    spans = df.groupBy(KEY).agg(F.min(DS).alias("_a"), F.max(DS).alias("_b"))
    spine = spans.select(KEY, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias(DS))
    return spine.join(df.select(KEY, DS).distinct(), [KEY, DS], "left_anti")


MISSING_PERIODS_SQL = """
WITH s AS (SELECT series_key, min(ds) AS a, max(ds) AS b FROM series_points GROUP BY 1),
g AS (SELECT series_key, unnest(generate_series(a, b, INTERVAL 7 DAY)) AS ds FROM s)
SELECT series_key, ds FROM g WHERE (series_key, ds) NOT IN (SELECT series_key, ds FROM series_points)
"""


def fourier_features(spark: SparkSession, base: str, period: float = 365.25,
                     order: int = 3) -> DataFrame:
    """Yearly Fourier terms of each distinct series timestamp."""
    df = _points(spark, base, [KEY, DS]).distinct()
    days = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), DS) / 86_400_000_000.0
    return df.select(KEY, DS, *fourier_terms(days, period, order))


def piecewise_trend(spark: SparkSession, base: str, change_points=(26, 52, 78),
                    slopes=(1.0, -2.0, 1.0)) -> DataFrame:
    """Piecewise-linear trend in whole weeks since the epoch with fixed change points."""
    df = _points(spark, base, [KEY, DS]).distinct()
    x = whole_weeks_since(EPOCH, DS)
    return df.select(KEY, DS, trend_expr(x, change_points, slopes).alias("trend"))


def assign_intervals(spark: SparkSession, base: str, step: int = 13) -> DataFrame:
    """Half-open 13-week interval ``[lo, hi)`` of each row, counted from the epoch."""
    df = _points(spark, base, [KEY, DS])
    w = whole_weeks_since(EPOCH, DS)
    lo = (F.floor(w / step) * step).cast("long")
    return df.select(KEY, DS, lo.alias("lo"), (lo + step).alias("hi"))


def group_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of weekly demand on price per region (repeats count)."""
    return sm.ols_by_group(_points(spark, base, ["region", Y, "price"]), ["region"], Y, "price")


def period_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """min, quartiles, max and n of weekly demand per month and region."""
    df = _points(spark, base, [DS, "region", Y]).withColumn("month", month_start(DS))
    return sm.five_numbers(df, ["month", "region"], Y).select(
        "month", "region", "min", "q1", "median", "q3", "max", "n")


# ---------------------------------------------------------------- forecasts

def forecast_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Naive, mean and 14-week moving-average forecasts for the next four weeks."""
    return fc.baseline_forecasts(_series(spark, base), h=4, ma_len=14)


def forecast_ses(spark: SparkSession, base: str, alpha: float = 0.1, h: int = 4) -> DataFrame:
    """Simple exponential smoothing (alpha 0.1) forecast for four weeks per series."""
    return fc.flat_steps(fc.ses_levels_closed_form(_series(spark, base), alpha), "level", h)


def forecast_holt(spark: SparkSession, base: str, alpha: float = 0.1, beta: float = 0.01,
                  h: int = 4) -> DataFrame:
    """Holt linear-trend forecast (alpha 0.1, beta 0.01) for four weeks per series."""
    state = fc.holt_final_state(_series(spark, base), alpha, beta)
    steps = state.select(KEY, "level", "trend", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    return steps.select(KEY, "step", (F.col("level") + F.col("step") * F.col("trend")).alias("yhat"))


def forecast_holt_winters(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal (period 12, multiplicative) forecast with fitted constants per series."""
    return fc.holt_winters(_series(spark, base), season=12, h=4)


def kalman_filter(spark: SparkSession, base: str) -> DataFrame:
    """Scalar Kalman estimates (Q 1, R 100, x0 0, P0 1) along each series."""
    return fc.kalman_filter(_series(spark, base), q=1.0, r=100.0, x0=0.0, p0=1.0)


# ---------------------------------------------------------------- backtests

def _naive_errors(spark, base):
    return fc.naive_fold_errors(_series(spark, base), first_origin=52, h=4)


def backtest_expanding(spark: SparkSession, base: str) -> DataFrame:
    """Mean four-week SSE of the naive forecast over expanding origins per series."""
    return fc.fold_summary(_naive_errors(spark, base))


BACKTEST_EXPANDING_SQL = """
WITH w AS (SELECT series_key, ds, avg(y) AS y FROM series_points GROUP BY 1, 2 HAVING count(y) > 0),
p AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY ds) - 1 AS pos,
             count(*) OVER (PARTITION BY series_key) AS n,
             lag(y, 4) OVER (PARTITION BY series_key ORDER BY ds) AS yhat FROM w),
f AS (SELECT p.series_key, o.pos AS origin, sum((p.y - p.yhat) ^ 2) AS sse
      FROM p JOIN p o ON o.series_key = p.series_key AND p.pos BETWEEN o.pos AND o.pos + 3
      WHERE o.pos >= 52 AND o.pos <= o.n - 5 GROUP BY 1, 2)
SELECT series_key, count(*) AS n_folds, avg(sse) AS mean_sse FROM f GROUP BY 1
"""


def error_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Absolute naive-forecast error per series, fold origin and step."""
    e = _naive_errors(spark, base)
    return e.select(KEY, "origin_ds", "step", DS, F.abs(F.col("actual") - F.col("yhat")).alias("abs_error"))


def forecast_vintages(spark: SparkSession, base: str) -> DataFrame:
    """For each forecast date, the actual and every fold's forecast in origin order."""
    e = _naive_errors(spark, base)
    return e.groupBy(KEY, DS).agg(
        F.first("actual").alias("actual"),
        F.transform(F.array_sort(F.collect_list(F.struct("origin_pos", "yhat"))), lambda s: s["yhat"])
        .alias("forecasts"))


def rmse_by_category(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of naive backtest residuals per region and pooled over all regions."""
    e = _naive_errors(spark, base)
    regions = _points(spark, base, [KEY, "region"]).groupBy(KEY).agg(F.min("region").alias("region"))
    res = e.join(regions, KEY).withColumn("_e", F.col("actual") - F.col("yhat")).filter(F.col("_e").isNotNull())
    out = res.rollup("region").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("_e") ** 2)).alias("rmse"))
    return out.select(F.coalesce("region", F.lit("all")).alias("region"), "n", "rmse")


def backtest_strided(spark: SparkSession, base: str) -> DataFrame:
    """Mean forecast over origins 52, 56, ...: fold MSE and predictions by date."""
    return fc.strided_mean_backtest(_series(spark, base), first_origin=52, h=4)


def fitted_vs_actual(spark: SparkSession, base: str, h: int = 4) -> DataFrame:
    """Actuals beside in-sample and out-of-sample mean forecasts per series."""
    s = _series(spark, base)
    train = F.col("pos") < F.col("n") - h
    mean = F.avg(F.when(train, F.col(Y))).over(Window.partitionBy(KEY))
    s = s.withColumn("_m", mean)
    return s.select(KEY, DS, F.col(Y).alias("actual"), F.when(train, F.col("_m")).alias("fitted"),
                    F.when(~train, F.col("_m")).alias("forecast"))


def forecast_best_method(spark: SparkSession, base: str, extra_methods: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """The next four weeks of every series by whichever method did best in a backtest on it.

    ``extra_methods`` join the contest after the standard ones, by name.  The forecast table
    is written to ``out_dir`` or a fresh shared folder and returned as read back.
    """
    table = fc.best_method(_series(spark, base), fc.standard_methods() | (extra_methods or {}))
    target = out_dir or new_work_dir(spark, "forecast")
    table.write.parquet(target)
    return spark.read.schema(table.schema).parquet(target)


def backtest_regression(spark: SparkSession, base: str) -> DataFrame:
    """Expanding-origin backtest of least squares of demand on price and promotion."""
    return fc.regression_backtest(_series(spark, base, extra=("price", "promo")), ["price", "promo"])


def forecast_backtest_search(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the SES constant (0.1..0.9) with the lowest root mean backtest SSE."""
    alphas = [round(0.1 * i, 1) for i in range(1, 10)]
    return fc.ses_grid_search(_series(spark, base), alphas)


def backtest_grid_search_holt(spark: SparkSession, base: str) -> DataFrame:
    """Per series, Holt constants from a grid chosen by root mean backtest SSE."""
    return fc.holt_grid_search(_series(spark, base), [0.1, 0.3, 0.5], [0.01, 0.1])


def backtest_model_builder(spark: SparkSession, base: str) -> DataFrame:
    """Strided backtest refitting the default trend-and-season ridge model per fold."""
    return fc.model_builder_backtest(_series(spark, base))


def key_uniqueness_series(spark: SparkSession, base: str) -> DataFrame:
    """Repeated (series_key, ds) keys with their row counts."""
    df = _points(spark, base, [KEY, DS]).filter(F.col(KEY).isNotNull() & F.col(DS).isNotNull())
    return df.groupBy(KEY, DS).agg(F.count(F.lit(1)).alias("rows")).filter("rows >= 2") \
        .select(F.concat_ws("|", KEY, timestamp_text(DS)).alias("key_text"), "rows")


# DuckDB statements of the results above, used as tests of the jobs.
_WEEKLY = "(SELECT series_key, ds, avg(y) AS y FROM series_points GROUP BY 1, 2)"
_SERIES = ("(SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY ds) - 1 AS pos, "
           "count(*) OVER (PARTITION BY series_key) AS n FROM (SELECT series_key, ds, avg(y) AS y "
           "FROM series_points GROUP BY 1, 2 HAVING count(y) > 0))")

LAG_MATRIX_SQL = f"""
SELECT series_key, ds, coalesce(lag(y, 1) OVER w, 0) AS c0, coalesce(lag(y, 2) OVER w, 0) AS c1,
       coalesce(lag(y, 3) OVER w, 0) AS c2, coalesce(y, 0) AS c3
FROM {_WEEKLY} WINDOW w AS (PARTITION BY series_key ORDER BY ds)
"""

UNDIFFERENCE_SQL = f"""
SELECT series_key, ds, sum(y - coalesce(lag_y, 0)) OVER (PARTITION BY series_key ORDER BY ds
         ROWS UNBOUNDED PRECEDING) AS level
FROM (SELECT *, lag(y) OVER (PARTITION BY series_key ORDER BY ds) AS lag_y FROM {_WEEKLY} WHERE y IS NOT NULL)
"""

ASSIGN_INTERVALS_SQL = """
SELECT series_key, ds, (13 * floor(floor(date_diff('microsecond', TIMESTAMP '2023-01-02', ds) / 86400000000.0) / 7 / 13))::BIGINT AS lo,
       (13 * floor(floor(date_diff('microsecond', TIMESTAMP '2023-01-02', ds) / 86400000000.0) / 7 / 13) + 13)::BIGINT AS hi
FROM series_points
"""

PIECEWISE_TREND_SQL = """
WITH d AS (SELECT DISTINCT series_key, ds,
             floor(floor(date_diff('microsecond', TIMESTAMP '2023-01-02', ds) / 86400000000.0) / 7) AS x
           FROM series_points)
SELECT series_key, ds, greatest(x - 26, 0) - 2 * greatest(x - 52, 0) + greatest(x - 78, 0) AS trend FROM d
"""

GROUP_REGRESSION_SQL = """
SELECT region, regr_slope(y, price) AS slope, regr_intercept(y, price) AS intercept, count(*) AS n
FROM series_points WHERE y IS NOT NULL GROUP BY 1
"""

PERIOD_BOX_STATS_SQL = """
SELECT date_trunc('month', ds)::DATE AS month, region, min(y) AS min, quantile_cont(y, 0.25) AS q1,
       quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3, max(y) AS max, count(*) AS n
FROM series_points WHERE y IS NOT NULL GROUP BY 1, 2
"""

FITTED_VS_ACTUAL_SQL = f"""
SELECT series_key, ds, y AS actual,
       CASE WHEN pos < n - 4 THEN avg(CASE WHEN pos < n - 4 THEN y END) OVER (PARTITION BY series_key) END AS fitted,
       CASE WHEN pos >= n - 4 THEN avg(CASE WHEN pos < n - 4 THEN y END) OVER (PARTITION BY series_key) END AS forecast
FROM {_SERIES}
"""

ERROR_BY_HORIZON_SQL = f"""
WITH s AS (SELECT *, lag(y, 4) OVER (PARTITION BY series_key ORDER BY pos) AS yhat FROM {_SERIES})
SELECT o.series_key, o.ds AS origin_ds, (s.pos - o.pos + 1)::INT AS step, s.ds, abs(s.y - s.yhat) AS abs_error
FROM s JOIN s o ON o.series_key = s.series_key AND s.pos BETWEEN o.pos AND o.pos + 3
WHERE o.pos >= 52 AND o.pos <= o.n - 5
"""

RMSE_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT *, lag(y, 4) OVER (PARTITION BY series_key ORDER BY pos) AS yhat FROM {_SERIES}),
e AS (SELECT s.series_key, s.y - s.yhat AS err FROM s JOIN s o
        ON o.series_key = s.series_key AND s.pos BETWEEN o.pos AND o.pos + 3
      WHERE o.pos >= 52 AND o.pos <= o.n - 5 AND s.y - s.yhat IS NOT NULL),
r AS (SELECT series_key, min(region) AS region FROM series_points GROUP BY 1)
SELECT coalesce(region, 'all') AS region, count(*) AS n, sqrt(avg(err * err)) AS rmse
FROM e JOIN r USING (series_key) GROUP BY ROLLUP (region)
"""

_POSITIONED = """
WITH w AS (SELECT series_key, ds, avg(y) AS y FROM series_points GROUP BY 1, 2 HAVING count(y) > 0),
p AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY ds) - 1 AS pos,
             count(*) OVER (PARTITION BY series_key) AS n FROM w)"""

FORECAST_BASELINES_SQL = _POSITIONED + """,
t AS (SELECT *, CASE WHEN count(*) OVER m = 14 THEN avg(y) OVER m END AS ma FROM p
      WINDOW m AS (PARTITION BY series_key ORDER BY pos ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
a AS (SELECT series_key, avg(y) AS mean FROM p WHERE n >= 4 GROUP BY 1)
SELECT series_key, 'naive' AS method, (pos - n + 5)::INT AS step, y AS yhat FROM t WHERE n >= 4 AND pos >= n - 4
UNION ALL
SELECT series_key, 'mean', step, mean FROM a, (SELECT unnest([1, 2, 3, 4]) AS step)
UNION ALL
SELECT series_key, 'moving_average', (pos - n + 5)::INT, ma FROM t WHERE n >= 17 AND pos >= n - 4
"""

FORECAST_VINTAGES_SQL = _POSITIONED + """,
f AS (SELECT p.series_key, p.ds, p.y AS actual, o.pos AS origin,
             (SELECT q.y FROM p q WHERE q.series_key = p.series_key AND q.pos = p.pos - 4) AS yhat
      FROM p JOIN p o ON o.series_key = p.series_key AND p.pos BETWEEN o.pos AND o.pos + 3
      WHERE o.pos >= 52 AND o.pos <= o.n - 5)
SELECT series_key, ds, any_value(actual) AS actual, list(yhat ORDER BY origin) AS forecasts FROM f GROUP BY 1, 2
"""

BACKTEST_STRIDED_SQL = _POSITIONED + """,
o AS (SELECT series_key, pos AS origin, ds AS origin_ds FROM p WHERE pos >= 52 AND (pos - 52) % 4 = 0 AND pos <= n - 4),
m AS (SELECT o.series_key, o.origin, o.origin_ds, avg(p.y) AS yhat
      FROM o JOIN p ON p.series_key = o.series_key AND p.pos < o.origin GROUP BY ALL),
f AS (SELECT m.series_key, m.origin_ds, p.ds, p.y AS actual, m.yhat
      FROM m JOIN p ON p.series_key = m.series_key AND p.pos BETWEEN m.origin AND m.origin + 3)
SELECT *, avg((actual - yhat) ^ 2) OVER (PARTITION BY series_key, origin_ds) AS fold_mse FROM f
"""

FOURIER_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT series_key, ds, epoch_us(ds) / 86400000000.0 AS t FROM series_points)
SELECT series_key, ds, {terms} FROM t
""".format(terms=", ".join(f"sin(2 * pi() * {k} * t / 365.25) AS sin_{k}, cos(2 * pi() * {k} * t / 365.25) AS cos_{k}"
                           for k in (1, 2, 3)))

# The smoothers and the filter below follow their recurrences row by row.
_RECURSIVE = _POSITIONED.replace("WITH", "WITH RECURSIVE", 1)
_STEPS = "(SELECT unnest([1, 2, 3, 4])::INT AS step)"

FORECAST_SES_SQL = _RECURSIVE + f""",
r AS (SELECT series_key, pos, y AS level FROM p WHERE pos = 0
      UNION ALL
      SELECT r.series_key, p.pos, 0.1 * p.y + 0.9 * r.level FROM r JOIN p ON p.series_key = r.series_key
      AND p.pos = r.pos + 1)
SELECT r.series_key, s.step, r.level AS yhat
FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos AND r.pos = p.n - 1, {_STEPS} s
"""

FORECAST_HOLT_SQL = _RECURSIVE + f""",
r AS (SELECT b.series_key, 1 AS pos, b.y AS level, b.y - a.y AS trend
      FROM p b JOIN p a ON a.series_key = b.series_key AND a.pos = 0 WHERE b.pos = 1
      UNION ALL
      SELECT r.series_key, p.pos, 0.1 * p.y + 0.9 * (r.level + r.trend),
             0.01 * (0.1 * p.y + 0.9 * (r.level + r.trend) - r.level) + 0.99 * r.trend
      FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos + 1)
SELECT r.series_key, s.step, r.level + s.step * r.trend AS yhat
FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos AND r.pos = p.n - 1, {_STEPS} s
"""

KALMAN_FILTER_SQL = _RECURSIVE + """,
r AS (SELECT series_key, 0 AS pos, 0.0::DOUBLE AS x, 1.0::DOUBLE AS pv FROM p WHERE pos = 0
      UNION ALL
      SELECT r.series_key, p.pos, r.x + (r.pv + 1) / (r.pv + 1 + 100) * (p.y - r.x),
             (1 - (r.pv + 1) / (r.pv + 1 + 100)) * (r.pv + 1)
      FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos + 1)
SELECT r.series_key, p.ds, r.x AS xhat FROM r JOIN p USING (series_key, pos)
"""

# Fold at origin L forecasts from the smoothing state after s[L-1].
_FOLD_SCORES = """,
f AS (SELECT r.series_key, {params}, r.pos + 1 AS origin, {forecast} AS yhat, j.step
      FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos, {steps} j
      WHERE r.pos + 1 >= 52 AND r.pos + 1 <= p.n - 5),
e AS (SELECT f.series_key, {params_f}, f.origin, sum((p.y - f.yhat) ^ 2) AS sse
      FROM f JOIN p ON p.series_key = f.series_key AND p.pos = f.origin + f.step - 1 GROUP BY ALL),
s AS (SELECT series_key, {params_e}, sqrt(avg(sse)) AS score, count(*) AS n_folds FROM e GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY score, {params_e}) AS rk FROM s)
"""

FORECAST_BACKTEST_SEARCH_SQL = _RECURSIVE + """,
a AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS alpha),
r AS (SELECT p.series_key, a.alpha, p.pos, p.y AS level FROM p, a WHERE p.pos = 0
      UNION ALL
      SELECT r.series_key, r.alpha, p.pos, r.alpha * p.y + (1 - r.alpha) * r.level
      FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos + 1)""" + _FOLD_SCORES.format(
    params="r.alpha", forecast="r.level", steps=_STEPS, params_f="f.alpha", params_e="alpha") + """
SELECT series_key, alpha AS best_alpha, score AS best_score, n_folds FROM b WHERE rk = 1
"""

BACKTEST_GRID_SEARCH_HOLT_SQL = _RECURSIVE + """,
g AS (SELECT a.alpha, b.beta FROM (SELECT unnest([0.1, 0.3, 0.5])::DOUBLE AS alpha) a,
                                  (SELECT unnest([0.01, 0.1])::DOUBLE AS beta) b),
r AS (SELECT q.series_key, g.alpha, g.beta, 1 AS pos, q.y AS level, q.y - o.y AS trend
      FROM p q JOIN p o ON o.series_key = q.series_key AND o.pos = 0, g WHERE q.pos = 1
      UNION ALL
      SELECT r.series_key, r.alpha, r.beta, p.pos, r.alpha * p.y + (1 - r.alpha) * (r.level + r.trend),
             r.beta * (r.alpha * p.y + (1 - r.alpha) * (r.level + r.trend) - r.level) + (1 - r.beta) * r.trend
      FROM r JOIN p ON p.series_key = r.series_key AND p.pos = r.pos + 1)""" + _FOLD_SCORES.format(
    params="r.alpha, r.beta", forecast="r.level + j.step * r.trend", steps=_STEPS, params_f="f.alpha, f.beta",
    params_e="alpha, beta") + """
SELECT series_key, alpha, beta, score FROM b WHERE rk = 1
"""
