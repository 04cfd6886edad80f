"""Model fitting, selection and explanation jobs against NumPy versions and their laws."""
import numpy as np
import pandas as pd
import pytest

from tablelab.operators import models
from tablelab.operators.text import STOP_WORDS
from tablelab.plans import comments, files, modeling, series

FEATURES = ["stem_len", "stem_wid", "leaf_len", "leaf_wid"]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def complete(base):
    """Measurement rows with kind and every feature present (not null, not NaN)."""
    pdf = pd.read_parquet(f"{base}/measurements.parquet")
    return pdf.dropna(subset=FEATURES + ["kind"]).sort_values("row_id").reset_index(drop=True)


def test_holdout_error_matches_least_squares(spark, base):
    pdf = pd.read_parquet(f"{base}/measurements.parquet").dropna(subset=FEATURES).sort_values("row_id")
    cut = int(np.floor(0.7 * len(pdf)))
    x = np.column_stack([np.ones(len(pdf)), pdf[["stem_len", "stem_wid", "leaf_len"]].to_numpy()])
    y = pdf["leaf_wid"].to_numpy()
    coef, *_ = np.linalg.lstsq(x[:cut], y[:cut], rcond=None)
    sq = (y[cut:] - x[cut:] @ coef) ** 2
    got = modeling.holdout_error(spark, base).first()
    assert got["sse"] == pytest.approx(sq.sum(), rel=1e-6)
    assert got["sd"] == pytest.approx(sq.std(), rel=1e-6)


def test_pca_projection_matches_eigenvectors(spark, base, complete):
    x = complete[FEATURES].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = z @ top
    got = modeling.pca_projection(spark, base).toPandas().sort_values("row_id").reset_index(drop=True)
    assert got["row_id"].tolist() == complete["row_id"].tolist()
    for j, name in enumerate(["pca1", "pca2"]):
        sign = np.sign(np.dot(got[name], want[:, j]))
        assert np.allclose(got[name], sign * want[:, j], atol=1e-6)
    assert got["pca1"].var() >= got["pca2"].var()
    assert abs(np.corrcoef(got["pca1"], got["pca2"])[0, 1]) < 1e-6


def _digamma_int(n):
    """Digamma at positive integers: -Euler gamma + harmonic number of n - 1."""
    n = np.asarray(n, dtype=np.int64)
    harmonic = np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, n.max() + 1))])
    return -0.5772156649015329 + harmonic[n - 1]


def _knn_mi(x, labels, k=3):
    """Nearest-neighbour estimate of I(x; label) in nats for a continuous x and discrete labels."""
    # A tiny fixed jitter breaks ties between equal measurements, as the estimator expects.
    x = x + 1e-10 * max(1.0, np.abs(x).mean()) * np.random.default_rng(0).standard_normal(len(x))
    radius = np.zeros(len(x))
    class_n = np.zeros(len(x), dtype=np.int64)
    for lab in np.unique(labels):
        idx = np.flatnonzero(labels == lab)
        d = np.abs(x[idx][:, None] - x[idx][None, :])
        np.fill_diagonal(d, np.inf)
        radius[idx] = np.nextafter(np.sort(d, axis=1)[:, k - 1], 0)
        class_n[idx] = len(idx)
    m = (np.abs(x[:, None] - x[None, :]) <= radius[:, None]).sum(axis=1)
    mi = _digamma_int(len(x)) + _digamma_int(k) - _digamma_int(class_n).mean() - _digamma_int(m).mean()
    return max(0.0, float(mi))


def test_mutual_information_near_neighbour_estimate(spark, base, complete):
    got = {r["feature"]: r for r in modeling.mutual_information(spark, base).collect()}
    labels = complete["kind"].to_numpy()
    for f in FEATURES:
        assert got[f]["mi"] == pytest.approx(_knn_mi(complete[f].to_numpy(), labels), abs=0.05), f
    assert got["stem_wid"]["mi"] < 0.02
    ranks = sorted(got.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == [1, 2, 3, 4]
    assert all(a["mi"] >= b["mi"] for a, b in zip(ranks, ranks[1:]))


def test_tree_rules_counts_add_up(spark, base, complete):
    nodes = {r["node_id"]: r for r in modeling.tree_rules(spark, base).collect()}
    root = min(nodes.values(), key=lambda r: r["depth"])
    totals = complete["kind"].value_counts()
    assert [root[f"n{c}"] for c in range(3)] == [int(totals.get(c, 0)) for c in range(3)]
    assert max(r["depth"] for r in nodes.values()) <= 3
    for node in nodes.values():
        kids = [r for r in nodes.values() if r["depth"] == node["depth"] + 1
                and r["node_id"] in _children(node["node_id"], nodes)]
        if node["feature"] is None:
            assert node["threshold"] is None and not kids
        else:
            assert len(kids) == 2
            for c in range(3):
                assert sum(k[f"n{c}"] for k in kids) == node[f"n{c}"]


def _children(node_id, nodes):
    """Ids of the two nodes directly below ``node_id`` (pre-order numbering)."""
    ids = sorted(nodes)
    depth = nodes[node_id]["depth"]
    below = []
    for i in ids[ids.index(node_id) + 1:]:
        if nodes[i]["depth"] <= depth:
            break
        if nodes[i]["depth"] == depth + 1:
            below.append(i)
    return below


def test_feature_importance_ranks_uninformative_last(spark, base):
    rows = sorted(modeling.feature_importance(spark, base).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]
    assert all(r["importance"] >= 0 for r in rows)
    assert rows[-1]["feature"] == "stem_wid"


def test_learning_curve_validates_well(spark, base):
    rows = sorted(modeling.learning_curve(spark, base).collect(), key=lambda r: r["size_share"])
    assert [r["size_share"] for r in rows] == pytest.approx([0.1, 0.325, 0.55, 0.775, 1.0])
    assert all(r["valid_auc"] > 0.9 for r in rows)
    assert [r["n_train"] for r in rows] == sorted(r["n_train"] for r in rows)


def test_compare_datasets_prefers_all_features(spark, base):
    got = {r["dataset"]: r for r in modeling.compare_datasets(spark, base).collect()}
    assert set(got) == {"all", "no_leaf"}
    assert got["all"]["auc"] > got["no_leaf"]["auc"]


def test_recursive_elimination_keeps_a_leaf_measure(spark, base):
    rows = modeling.recursive_elimination(spark, base).collect()
    assert sorted(r["feature"] for r in rows) == sorted(FEATURES)
    kept = {r["feature"] for r in rows if r["rank"] == 1}
    assert kept & {"leaf_len", "leaf_wid"}
    assert rows[0]["best_auc"] >= rows[0]["original_auc"] - 0.01


def test_topic_terms_come_from_cleaned_text(spark, base):
    terms = comments.topic_terms(spark, base).collect()
    assert len(terms) == 100 and {r["rank"] for r in terms} == set(range(1, 11))
    words = {w for r in comments.clean_text(spark, base).collect() for w in r["clean"].split()}
    assert all(r["term"] in words and r["term"] not in STOP_WORDS for r in terms)
    for t in {r["topic"] for r in terms}:
        ws = [r["weight"] for r in sorted((r for r in terms if r["topic"] == t), key=lambda r: r["rank"])]
        assert ws == sorted(ws, reverse=True)


def test_batch_score_covers_every_file(spark, base):
    media = pd.read_parquet(f"{base}/media_files.parquet")
    got = files.batch_score_files(spark, base).toPandas()
    assert sorted(got["file_id"]) == sorted(media["file_id"])
    names = dict(zip(media["file_id"], media["file_name"]))
    assert all(got["id"] == [names[f].rsplit(".", 1)[0] if "." in names[f] else names[f] for f in got["file_id"]])
    assert got["confidence"].between(0.5, 1.0).all()


def test_regression_backtest_matches_least_squares(spark, base):
    pdf = pd.read_parquet(f"{base}/series_points.parquet")
    weekly = pdf.groupby(["series_key", "ds"]).agg(y=("y", "mean"), price=("price", "min"), promo=("promo", "min"))
    weekly = weekly.dropna(subset=["y"]).reset_index()
    got = {r["series_key"]: r for r in series.backtest_regression(spark, base).collect()}
    expected = 0
    for key, g in weekly.groupby("series_key"):
        g = g.sort_values("ds")
        x = np.column_stack([np.ones(len(g)), g["price"], g["promo"]])
        y = g["y"].to_numpy()
        sses = []
        for origin in range(52, len(g) - 4):
            coef, *_ = np.linalg.lstsq(x[:origin], y[:origin], rcond=None)
            sses.append(float(((y[origin:origin + 4] - x[origin:origin + 4] @ coef) ** 2).sum()))
        if sses:
            expected += 1
            assert got[key]["n_folds"] == len(sses)
            assert got[key]["mean_sse"] == pytest.approx(np.mean(sses), rel=1e-6)
    assert len(got) == expected


def _two_classes(spark, n=600):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2)).round(2)
    y = (x[:, 0] + rng.normal(size=n) > 0).astype(float)
    return spark.createDataFrame([(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "row_id long, a double, b double, label double")


def test_forest_cells_hold_the_output_for_every_row(spark):
    from pyspark.ml.classification import RandomForestClassifier

    df = models.assemble(_two_classes(spark), ["a", "b"])
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(df)
    splits, cells = models.forest_cells(spark, model, ["a", "b"])
    for r in models.positive_probability(model.transform(df)).collect():
        assert cells[np.searchsorted(splits[0], r["a"]), np.searchsorted(splits[1], r["b"])] == r["p1"]


def test_explanations_shuffle_one_row_per_explained_row(spark):
    edges = np.array([[-4.0, -1.0, 0.0, 1.0, 4.0]] * 2)
    out = models.lime_effects(_two_classes(spark), "row_id", ["a", "b"], edges, [np.array([0.0]), np.array([])],
                              np.array([[0.0], [1.0]]), 32, 1, 1.0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" not in plan and plan.count("Generate") == 1
    got = out.toPandas().pivot(index="row_id", columns="feature", values="effect")
    assert len(got) == 600 and (got["a"].abs().mean() > 2 * got["b"].abs().mean())


def test_models_of_several_splits_are_scored_together(spark):
    from pyspark.sql import functions as F

    df = _two_classes(spark).withColumn("fold", (F.col("row_id") % 3).cast("int"))
    parts = [F.when(F.col("fold") == f, 1).when(F.col("row_id") < 400, 0) for f in range(3)]
    got = models.fitted_aucs(df, parts, ["a", "b"], "label")
    for f, aucs in enumerate(got):
        alone = models.fit_auc(df.filter((F.col("fold") != f) & (F.col("row_id") < 400)), df.filter(F.col("fold") == f), ["a", "b"], "label")
        assert aucs == pytest.approx(alone[1:], abs=1e-12)
    assert models.fitted_aucs(df, parts, ["a", "b"], "label", splits=[1]) == [(None, pytest.approx(v, abs=1e-12)) for _, v in got]
