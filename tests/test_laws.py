"""Laws of jobs whose exact output is open: encodings, histograms, explanations, seasonal forecasts."""
import math

import numpy as np
import pandas as pd
import pytest

from tablelab.plans import accounts, comments, features, modeling, series, user_events

FEATURES = ["stem_len", "stem_wid", "leaf_len", "leaf_wid"]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_feature_union_stages_side_by_side(spark, base):
    raw = pd.read_parquet(f"{base}/measurements.parquet").set_index("row_id")
    got = features.feature_union(spark, base).toPandas().set_index("row_id")
    assert sorted(got.index) == sorted(raw.index)
    for f in FEATURES:
        z, mm = got[f"z_{f}"].dropna(), got[f"mm_{f}"].dropna()
        assert abs(z.mean()) < 1e-9
        assert min(abs(z.std(ddof=0) - 1), abs(z.std(ddof=1) - 1)) < 1e-9
        assert mm.min() == pytest.approx(0.0) and mm.max() == pytest.approx(1.0)
    sites = [c for c in got.columns if c.startswith("site_")]
    known = raw["site"].notna()
    assert (got.loc[known[known].index, sites].sum(axis=1) == 1).all()


def test_reduce_cardinality_caps_levels(spark, base):
    raw = pd.read_parquet(f"{base}/user_accounts.parquet").set_index("user_id")
    got = accounts.reduce_cardinality(spark, base).toPandas().set_index("user_id")
    assert got["country"].nunique(dropna=False) <= 10
    assert (got["plan"].fillna("") == raw.loc[got.index, "plan"].fillna("")).all()
    kept = got["country"] != "other"
    assert (got.loc[kept, "country"].fillna("") == raw.loc[got.index[kept], "country"].fillna("")).all()


def test_reduce_cardinality_keeps_top_levels_and_bins_numbers(spark):
    from tablelab.operators.features import reduce_cardinality

    # Made-up column: 15 text levels where level i occurs i + 1 times, and 15 numbers.
    rows = [(f"l{i:02d}", float(i)) for i in range(15) for _ in range(i + 1)]
    df = spark.createDataFrame(rows, "t string, x double")
    text = {r["t"] for r in reduce_cardinality(df, "t", 10).collect()}
    assert text == {f"l{i:02d}" for i in range(6, 15)} | {"other"}
    bins = sorted({r["x"] for r in reduce_cardinality(df, "x", 5).collect()})
    assert bins == pytest.approx([0.0, 2.8, 5.6, 8.4, 11.2])


def test_nice_histogram_counts_every_purchase(spark, base):
    ev = pd.read_parquet(f"{base}/app_events.parquet").drop_duplicates("event_id")
    purchases = ev[(ev["event_name"].str.strip().str.lower() == "purchase") & ev["value"].notna()]
    bins = user_events.nice_histogram(spark, base).toPandas().sort_values("bin")
    assert bins["n"].sum() == len(purchases)
    assert (bins["hi"].to_numpy()[:-1] == bins["lo"].to_numpy()[1:]).all()
    assert bins["lo"].iloc[0] <= purchases["value"].min() and purchases["value"].max() <= bins["hi"].iloc[-1]


def test_local_explanations_cover_every_complete_row(spark, base):
    raw = pd.read_parquet(f"{base}/measurements.parquet").dropna(subset=FEATURES + ["kind"])
    got = modeling.local_explanations(spark, base).toPandas()
    assert len(got) == len(raw) * len(FEATURES)
    assert not got.duplicated(["row_id", "feature"]).any()
    assert set(got["row_id"]) == set(raw["row_id"]) and set(got["feature"]) == set(FEATURES)
    assert np.isfinite(got["effect"]).all()


def test_holt_winters_forecasts_four_steps(spark, base):
    got = series.forecast_holt_winters(spark, base).toPandas()
    assert len(got) > 0
    for _, g in got.groupby("series_key"):
        assert sorted(g["step"]) == [1, 2, 3, 4]
        assert g[["alpha", "beta", "gamma", "sse"]].nunique().max() == 1
    assert got[["alpha", "beta", "gamma"]].apply(lambda c: c.between(0, 1)).all().all()
    assert np.isfinite(got["yhat"]).all() and (got["sse"] >= 0).all()


def test_model_builder_uses_the_strided_folds(spark, base):
    got = series.backtest_model_builder(spark, base).toPandas()
    ref = series.backtest_strided(spark, base).toPandas()
    keys = ["series_key", "origin_ds", "ds"]
    assert sorted(map(tuple, got[keys].to_numpy())) == sorted(map(tuple, ref[keys].to_numpy()))
    for _, fold in got.groupby(["series_key", "origin_ds"]):
        mse = ((fold["actual"] - fold["yhat"]) ** 2).mean()
        assert fold["fold_mse"].iloc[0] == pytest.approx(mse) and fold["fold_mse"].nunique() == 1


def test_topic_documents_rank_by_weight(spark, base):
    docs = comments.topic_documents(spark, base).toPandas()
    english = pd.read_parquet(f"{base}/comments.parquet")
    english = set(english.loc[english["lang"] == "en", "comment_id"])
    assert set(docs["comment_id"]) <= english
    for _, g in docs.groupby("topic"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert list(g["weight"]) == sorted(g["weight"], reverse=True)
        assert all(0 <= w <= 1 + 1e-9 and not math.isnan(w) for w in g["weight"])
