"""Forecast and backtest jobs against straightforward per-series loops in pandas."""
import numpy as np
import pandas as pd
import pytest

from tablelab.plans import series

H, FIRST = 4, 52


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def weekly(base):
    pdf = pd.read_parquet(f"{base}/series_points.parquet")
    w = pdf.groupby(["series_key", "ds"])["y"].mean().dropna().reset_index()
    return {k: g.sort_values("ds") for k, g in w.groupby("series_key")}


def _rows(df, key_cols):
    return {tuple(r[c] for c in key_cols): r for r in df.collect()}


def test_baselines(spark, base, weekly):
    got = _rows(series.forecast_baselines(spark, base), ["series_key", "method", "step"])
    n_expected = 0
    for key, g in weekly.items():
        s = g["y"].to_numpy()
        n = len(s)
        if n < H:
            continue
        for j in range(1, H + 1):
            assert got[(key, "naive", j)]["yhat"] == pytest.approx(s[n - 5 + j])
            assert got[(key, "mean", j)]["yhat"] == pytest.approx(s.mean())
            n_expected += 2
            if n >= 17:
                p = n - 5 + j
                assert got[(key, "moving_average", j)]["yhat"] == pytest.approx(s[p - 13:p + 1].mean())
                n_expected += 1
    assert len(got) == n_expected


def test_ses_and_holt(spark, base, weekly):
    ses = _rows(series.forecast_ses(spark, base), ["series_key", "step"])
    holt = _rows(series.forecast_holt(spark, base), ["series_key", "step"])
    for key, g in weekly.items():
        s = g["y"].to_numpy()
        level = s[0]
        for v in s[1:]:
            level = 0.1 * v + 0.9 * level
        assert ses[(key, 1)]["yhat"] == pytest.approx(level)
        if len(s) >= 2:
            lv, tr = s[1], s[1] - s[0]
            for v in s[2:]:
                new = 0.1 * v + 0.9 * (lv + tr)
                tr = 0.01 * (new - lv) + 0.99 * tr
                lv = new
            for j in range(1, H + 1):
                assert holt[(key, j)]["yhat"] == pytest.approx(lv + j * tr)


def test_kalman(spark, base, weekly):
    got = _rows(series.kalman_filter(spark, base), ["series_key", "ds"])
    for key, g in weekly.items():
        s = g["y"].to_numpy()
        x, p, out = 0.0, 1.0, [0.0]
        for v in s[1:]:
            k = (p + 1.0) / (p + 1.0 + 100.0)
            x = x + k * (v - x)
            p = (1 - k) * (p + 1.0)
            out.append(x)
        for ds, est in zip(g["ds"], out):
            assert got[(key, ds.to_pydatetime())]["xhat"] == pytest.approx(est)


def test_expanding_backtest_family(spark, base, weekly):
    summary = _rows(series.backtest_expanding(spark, base), ["series_key"])
    horizon = _rows(series.error_by_horizon(spark, base), ["series_key", "origin_ds", "step"])
    vintages = _rows(series.forecast_vintages(spark, base), ["series_key", "ds"])
    n_rows = 0
    for key, g in weekly.items():
        s, ds = g["y"].to_numpy(), list(g["ds"])
        sses, forecasts = [], {}
        for L in range(FIRST, len(s) - H):
            yhat = s[L - H:L]
            sses.append(float(((s[L:L + H] - yhat) ** 2).sum()))
            for j in range(H):
                row = horizon[(key, ds[L].to_pydatetime(), j + 1)]
                assert row["ds"] == ds[L + j].to_pydatetime()
                assert row["abs_error"] == pytest.approx(abs(s[L + j] - yhat[j]))
                forecasts.setdefault(L + j, []).append(yhat[j])
                n_rows += 1
        if sses:
            assert summary[(key,)]["n_folds"] == len(sses)
            assert summary[(key,)]["mean_sse"] == pytest.approx(np.mean(sses))
        for pos, vals in forecasts.items():
            row = vintages[(key, ds[pos].to_pydatetime())]
            assert row["actual"] == pytest.approx(s[pos]) and row["forecasts"] == pytest.approx(vals)
    assert len(horizon) == n_rows


def test_strided_backtest(spark, base, weekly):
    got = _rows(series.backtest_strided(spark, base), ["series_key", "origin_ds", "ds"])
    n_rows = 0
    for key, g in weekly.items():
        s, ds = g["y"].to_numpy(), list(g["ds"])
        L = FIRST
        while L <= len(s) - H:
            yhat = s[:L].mean()
            mse = float(((s[L:L + H] - yhat) ** 2).mean())
            for j in range(H):
                row = got[(key, ds[L].to_pydatetime(), ds[L + j].to_pydatetime())]
                assert row["yhat"] == pytest.approx(yhat) and row["fold_mse"] == pytest.approx(mse)
                n_rows += 1
            L += H
    assert len(got) == n_rows


def test_ses_search(spark, base, weekly):
    got = _rows(series.forecast_backtest_search(spark, base), ["series_key"])
    for key, g in weekly.items():
        s = g["y"].to_numpy()
        origins = list(range(FIRST, len(s) - H))
        if not origins:
            assert (key,) not in got
            continue
        best = None
        for a in [round(0.1 * i, 1) for i in range(1, 10)]:
            total = 0.0
            for L in origins:
                level = s[0]
                for v in s[1:L]:
                    level = a * v + (1 - a) * level
                total += float(((s[L:L + H] - level) ** 2).sum())
            score = np.sqrt(total / len(origins))
            if best is None or score < best[1] - 1e-12:
                best = (a, score)
        assert got[(key,)]["best_alpha"] == pytest.approx(best[0])
        assert got[(key,)]["best_score"] == pytest.approx(best[1])
