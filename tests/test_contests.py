"""The forecasting contest, model cross-validation and small cases that once went wrong, against plain loops."""
import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablelab.operators import forecast as fc
from tablelab.operators import summaries as sm
from tablelab.operators import text as tx
from tablelab.plans import modeling, series

WEEK = dt.timedelta(days=7)


def ses(s, h):
    level = s[0]
    for v in s[1:]:
        level = 0.1 * v + 0.9 * level
    return [level] * h


def holt(s, h):
    level, trend = s[1], s[1] - s[0]
    for v in s[2:]:
        new = 0.1 * v + 0.9 * (level + trend)
        level, trend = new, 0.01 * (new - level) + 0.99 * trend
    return [level + j * trend for j in range(1, h + 1)]


METHODS = {"naive": lambda s, h: s[-h:], "mean": lambda s, h: [np.mean(s)] * h,
           "moving_average": lambda s, h: [np.mean(s[len(s) - h + j - 13:len(s) - h + j + 1]) for j in range(h)], "ses": ses, "holt": holt}


def contest(s, methods, h=4):
    scores = {name: np.mean([np.sum((s[L:L + h] - np.array(f(s[:L], h))) ** 2) for L in range(52, len(s) - h)]) for name, f in methods.items()}
    name = next(n for n in methods if scores[n] <= min(scores.values()) * (1 + 1e-9))
    return name, scores[name], methods[name](s, h)


def test_the_best_method_forecasts_each_series(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = pd.read_parquet(f"{base}/series_points.parquet")
    weekly = rows.groupby(["series_key", "ds"])["y"].mean().dropna().reset_index()
    got = {(r.series_key, r.step): r for r in series.forecast_best_method(spark, base).collect()}
    chosen = set()
    for key, g in weekly.groupby("series_key"):
        s = g.sort_values("ds")["y"].to_numpy()
        if len(s) >= 57:
            name, score, yhat = contest(s, METHODS)
            for j in range(4):
                r = got.pop((key, j + 1))
                assert (r.method, r.score, r.yhat) == (name, pytest.approx(score), pytest.approx(yhat[j]))
                assert r.ds == g["ds"].max() + (j + 1) * WEEK
            chosen.add(name)
        elif len(s) >= 4:
            assert all(got.pop((key, j + 1))[3:5] == ("naive", None) for j in range(4))
    assert not got and len(chosen) > 1


def test_a_method_of_ones_own_can_win(spark):
    start = dt.datetime(2023, 1, 2)
    rows = [("rising", start + i * WEEK, float(i * i)) for i in range(60)] + [("short", start + i * WEEK, 1.0) for i in range(3)]
    rows += [("equal", start + i * WEEK, 5.0) for i in range(60)]
    df = fc.with_positions(spark.createDataFrame(rows, "series_key string, ds timestamp_ntz, y double"))

    def squares(s, h):
        return [(len(s) + j) ** 2 for j in range(h)]

    got = fc.best_method(df, fc.standard_methods() | {"squares": fc.refitted(squares)}).collect()
    assert {(r.series_key, r.method) for r in got} == {("rising", "squares"), ("equal", "naive")}
    assert [r.yhat for r in got if r.series_key == "rising"] == [3600.0, 3721.0, 3844.0, 3969.0]


def test_model_errors_match_a_fit_per_fold(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = modeling.cross_validate_model(spark, base).collect()
    other = modeling.cross_validate_model(spark, base, model=LinearRegression(regParam=0.0)).collect()
    for a, b in zip(got, other):
        assert (a.fold, a.n) == (b.fold, b.n)
        assert [a.sse, a.baseline_sse, a.mean_sse, a.sd_sse] == pytest.approx([b.sse, b.baseline_sse, b.mean_sse, b.sd_sse], rel=1e-6)
    rows = pd.read_parquet(f"{base}/measurements.parquet")[["stem_len", "stem_wid", "leaf_len", "leaf_wid"]].dropna().to_numpy()
    x = np.column_stack([np.ones(len(rows)), rows[:, :3]])
    whole = np.sum((rows[:, 3] - x @ np.linalg.lstsq(x, rows[:, 3], rcond=None)[0]) ** 2)
    assert whole <= sum(r.sse for r in got) <= 1.25 * whole
    assert max(r.n for r in got) - min(r.n for r in got) <= 1 and sum(r.n for r in got) == len(rows)


def test_equal_scores_have_no_density_and_leave_others_theirs(spark):
    rows = [("flat", 0.5)] * 3 + [("one", 0.2)] + [("wide", v / 10) for v in range(10)]
    got = sm.kernel_density(spark.createDataFrame(rows, "m string, s double"), ["m"], "s", 0.0, 1.0, 11).collect()
    assert {r.m for r in got if r.density is None} == {"flat", "one"}
    assert len([r for r in got if r.m == "wide" and r.density > 0]) == 11


def test_a_bare_link_word_stays(spark):
    df = spark.createDataFrame([("x y http https://a.b/c word http",)], "body string")
    assert df.select(tx.clean_text(F.col("body"))).first()[0] == "http word http"


def test_repeated_weeks_take_both_features_from_their_first_row(spark):
    day = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("a", day, 1.0, 9.0, 0.0), ("a", day, 3.0, 2.0, 1.0)], "series_key string, ds timestamp_ntz, y double, price double, promo double")
    assert fc.weekly_values(df.coalesce(1), extra_first=("price", "promo")).collect() == [("a", day, 2.0, 9.0, 0.0)]
