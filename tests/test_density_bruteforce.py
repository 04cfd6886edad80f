"""Kernel density jobs against the exact Gaussian-kernel sum computed in NumPy.

The jobs pre-aggregate scores into fine cells, so they are held to a bound:
within 2% relative or 0.01 absolute of the exact density at every grid point.
"""
import numpy as np
import pandas as pd
import pytest

from tablelab.plans import scoring

GRID = np.round(np.arange(101) * 0.01, 10)


def _exact(values):
    v = np.asarray(values, dtype=float)
    h = len(v) ** -0.2 * v.std(ddof=1)
    z = (GRID[:, None] - v[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))


def _check(got, want):
    for x, d in zip(GRID, want):
        assert abs(got[round(x, 2)] - d) <= max(0.02 * abs(d), 0.01), (x, got[round(x, 2)], d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_density_within_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pdf = pd.read_parquet(f"{base}/model_scores.parquet")
    rows = scoring.density(spark, base).collect()
    models = pdf["model_name"].unique()
    assert len(rows) == 101 * len(models)
    for model in models:
        got = {round(r["x"], 2): r["density"] for r in rows if r["model_name"] == model}
        _check(got, _exact(pdf.loc[pdf["model_name"] == model, "score"].dropna()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_distribution_within_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pdf = pd.read_parquet(f"{base}/model_scores.parquet").dropna(subset=["score", "label"])
    rows = scoring.score_distribution(spark, base).collect()
    groups = pdf.groupby(["model_name", "label"])["score"]
    assert len(rows) == 101 * groups.ngroups
    for (model, label), values in groups:
        got = {round(r["x"], 2): r["density"] for r in rows if r["model_name"] == model and r["label"] == label}
        _check(got, _exact(values))
