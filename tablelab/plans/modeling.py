"""Model fitting, selection and explanation jobs over labelled measurements.

Features are ``stem_len, stem_wid, leaf_len, leaf_wid``; the class is ``kind``
(0, 1 or 2).  Binary jobs predict ``kind = 2``.  Fits are MLlib estimators;
AUCs are exact (Mann-Whitney from counts per distinct score).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import SEEDED_U_SQL, nan_to_null, seeded_u
from tablelab.operators import models as md
from tablelab.operators.ordering import global_rank, grouped_cumsum
from tablelab.session import stored
from tablelab.sources.tables import read_table

FEATURES = ["stem_len", "stem_wid", "leaf_len", "leaf_wid"]
SEED = 42


def _labelled(spark, base):
    """Complete rows with the class and the binary target ``label = (kind == 2)``."""
    df = read_table(spark, base, "measurements", ["row_id", *FEATURES, "kind"])
    return md.complete_rows(df, FEATURES, "kind").withColumn("label", (F.col("kind") == 2).cast("double"))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Rank measurement features by random-forest split importance for ``kind``."""
    from pyspark.ml.classification import RandomForestClassifier

    df = md.assemble(_labelled(spark, base).withColumn("kind_d", F.col("kind").cast("double")), FEATURES)
    model = RandomForestClassifier(labelCol="kind_d", featuresCol="features", numTrees=50, maxDepth=5,
                                   seed=SEED).fit(df)
    imp = model.featureImportances.toArray()
    order = np.argsort(-imp, kind="stable")
    rows = [(FEATURES[i], float(imp[i]), int(r + 1)) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def mutual_information(spark: SparkSession, base: str) -> DataFrame:
    """Mutual information (nats) between each feature and ``kind``, ranked.

    The nearest-neighbour estimate with three neighbours; one row per
    feature, so the ranking is a sort of four values.
    """
    mi = md.knn_mutual_information(_labelled(spark, base), FEATURES, "kind", "row_id", k=3, seed=SEED)
    rows = sorted(((r["feature"], float(r["mi"])) for r in mi.collect()), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, mi double, rank int")


def _cv_auc(folded: DataFrame, features, k: int = 5) -> float:
    held_out = [(F.col("fold") == f).cast("int") for f in range(k)]
    return float(np.mean([auc for _, auc in md.fitted_aucs(folded, held_out, features, "label", splits=[1])]))


def recursive_elimination(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Drop the weakest feature one at a time; choose the count by 5-fold stratified AUC.

    Importance is the magnitude of the standardised logistic coefficient.
    The folded input is stored once, since every fit re-reads it.
    """
    folded = stored(md.stratified_folds(_labelled(spark, base), "label", "row_id", k, SEED)
                    .select(*FEATURES, "label", "fold"), "folds")
    remaining = list(FEATURES)
    eliminated = []
    scores = {}
    while remaining:
        scores[tuple(remaining)] = _cv_auc(folded, remaining, k)
        if len(remaining) == 1:
            break
        model = md.logistic(remaining, "label", maxIter=50).fit(folded)
        coef = np.abs(model.stages[-1].coefficients.toArray())
        weakest = remaining[int(np.argmin(coef))]
        eliminated.append(weakest)
        remaining = [f for f in remaining if f != weakest]
    original = scores[tuple(FEATURES)]
    best_set = max(scores, key=lambda s: (round(scores[s], 12), -len(s)))
    best = scores[best_set]
    order = eliminated + [f for f in remaining if f not in eliminated]
    ranks = {}
    for f in FEATURES:
        if f in best_set:
            ranks[f] = 1
        else:
            ranks[f] = len(FEATURES) - len(best_set) - order.index(f) + 1
    rows = [(f, int(ranks[f]), best, original) for f in FEATURES]
    return spark.createDataFrame(rows, "feature string, rank int, best_auc double, original_auc double")


def learning_curve(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Mean train and validation AUC at five training sizes from 10 to 100 percent.

    The rows of every training set are numbered in one seeded random order: a
    row's number among those outside fold f is its position less the rows of f
    up to it.  Smaller sizes are thus exact and part of the larger ones.
    """
    folds = range(k)
    folded = md.stratified_folds(_labelled(spark, base), "label", "row_id", k, SEED) \
        .withColumn("_u", seeded_u(f"{SEED}:size", "row_id")) \
        .withColumns({f"_in{f}": (F.col("fold") != f).cast("long") for f in folds})
    folded = grouped_cumsum(folded, [], ["_u", "row_id"], [f"_in{f}" for f in folds], [f"_n{f}" for f in folds])
    folded = stored(folded.select(*FEATURES, "label", "fold", *[f"_{c}{f}" for c in ("in", "n") for f in folds]), "folds")
    sizes = folded.agg(*[F.coalesce(F.sum(f"_in{f}"), F.lit(0)) for f in folds]).first()
    out = []
    for share in (0.1, 0.325, 0.55, 0.775, 1.0):
        parts = [F.when(F.col("fold") == f, 1).when(F.col(f"_n{f}") <= round(share * sizes[f]), 0) for f in folds]
        pairs = md.fitted_aucs(folded, parts, FEATURES, "label")
        tr_aucs, va_aucs = [p[0] for p in pairs], [p[1] for p in pairs]
        n_train = np.mean([round(share * n) for n in sizes])
        out.append((share, int(round(n_train)), float(np.mean(tr_aucs)), float(np.mean(va_aucs))))
    return spark.createDataFrame(out, "size_share double, n_train long, train_auc double, valid_auc double")


def compare_datasets(spark: SparkSession, base: str, train_share: float = 0.7) -> DataFrame:
    """Test AUC of a classifier fitted on each feature set after a seeded 70/30 split."""
    df = md.seeded_split(_labelled(spark, base), "row_id", train_share, SEED)
    train, test = df.filter("is_train"), df.filter(~F.col("is_train"))
    rows = []
    for name, feats in (("all", FEATURES), ("no_leaf", ["stem_len", "stem_wid"])):
        _, _, auc = md.fit_auc(train, test, feats, "label")
        rows.append((name, test.count(), auc))
    return spark.createDataFrame(rows, "dataset string, n_test long, auc double")


def tree_rules(spark: SparkSession, base: str, max_depth: int = 3) -> DataFrame:
    """Nodes of a depth-3 decision tree for ``kind`` with splits and class counts.

    Class counts per node come from one conditional aggregate over the
    training rows, routing each row down the tree's split conditions.
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    rows = _labelled(spark, base).withColumn("kind_d", F.col("kind").cast("double"))
    model = DecisionTreeClassifier(labelCol="kind_d", featuresCol="features", maxDepth=max_depth,
                                   seed=SEED).fit(md.assemble(rows, FEATURES))
    nodes = md.tree_nodes(model.toDebugString, FEATURES)
    paths = md.node_paths(nodes)
    aggs = []
    for n in nodes:
        cond = F.lit(True)
        for feat, thr, side in paths[n["node_id"]]:
            cond = cond & ((F.col(feat) <= thr) if side == "left" else (F.col(feat) > thr))
        aggs += [F.count_if(cond & (F.col("kind") == c)).alias(f"n{n['node_id']}_{c}") for c in (0, 1, 2)]
    counts = rows.agg(*aggs).first()
    out = [(n["node_id"], n["depth"], n["feature"], n["threshold"],
            counts[f"n{n['node_id']}_0"], counts[f"n{n['node_id']}_1"], counts[f"n{n['node_id']}_2"])
           for n in nodes]
    return spark.createDataFrame(out, "node_id int, depth int, feature string, threshold double, "
                                      "n0 long, n1 long, n2 long")


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Standardised features projected on the first two principal components."""
    df = read_table(spark, base, "measurements", ["row_id", *FEATURES, "kind"])
    df = md.complete_rows(df, FEATURES, "kind")
    return md.principal_components(df, FEATURES, k=2).select("row_id", "kind", "pca1", "pca2")


def holdout_error(spark: SparkSession, base: str, train_share: float = 0.7) -> DataFrame:
    """Least squares of leaf width on the other measures: test SSE and deviation of squared errors.

    Train is the first ``floor(0.7 N)`` complete rows in row-id order; the fit
    is a moment-matrix solve (one aggregate), the errors one more aggregate.
    """
    df = md.complete_rows(read_table(spark, base, "measurements", ["row_id", *FEATURES]), FEATURES)
    n = df.count()
    cut = int(np.floor(train_share * n))
    ranked = global_rank(df, ["row_id"], rank_col="_p")
    feats = ["stem_len", "stem_wid", "leaf_len"]
    coef = md.least_squares(ranked.filter(F.col("_p") < cut), feats, "leaf_wid")
    sq = (F.col("leaf_wid") - md.linear_prediction(coef, feats)) ** 2
    return ranked.filter(F.col("_p") >= cut).agg(F.sum(sq).alias("sse"), F.stddev_pop(sq).alias("sd"))


def cross_validate(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five-fold squared error of predicting leaf width with the other folds' mean.

    Folds are contiguous blocks of a seeded random order (near-equal sizes).
    Each fold's SSE follows from per-fold count, sum and sum of squares, so
    the whole job is one rank and one small aggregate.
    """
    df = read_table(spark, base, "measurements", ["row_id", "leaf_wid"]) \
        .filter(nan_to_null("leaf_wid").isNotNull())
    n = df.count()
    ranked = global_rank(df.withColumn("_u", seeded_u(SEED, "row_id")), ["_u", "row_id"], rank_col="_p")
    folds = ranked.withColumn("fold", F.floor(F.col("_p") * k / F.lit(n)).cast("int"))
    per = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("c"), F.sum("leaf_wid").alias("s"),
                                    F.sum(F.col("leaf_wid") ** 2).alias("q")).collect()
    tot_c = sum(r["c"] for r in per)
    tot_s = sum(r["s"] for r in per)
    rows = []
    for r in sorted(per, key=lambda r: r["fold"]):
        m = (tot_s - r["s"]) / (tot_c - r["c"])
        rows.append((int(r["fold"]), float(r["q"] - 2 * m * r["s"] + r["c"] * m * m)))
    sse = np.array([s for _, s in rows])
    return spark.createDataFrame([(f, s, float(sse.mean()), float(sse.std())) for f, s in rows],
                                 "fold int, sse double, mean_sse double, sd_sse double")


def cross_validate_model(spark: SparkSession, base: str, k: int = 5, model=None) -> DataFrame:
    """Squared error of a regression of leaf width per held-out fold, beside that of the training mean.

    The default is least squares, fitted for all folds from one scan of their moments; ``model`` may be any
    regression estimator of ``pyspark.ml``.  Rows are dealt to folds in a seeded random order.
    """
    features, target = ["stem_len", "stem_wid", "leaf_len"], "leaf_wid"
    df = md.complete_rows(read_table(spark, base, "measurements", ["row_id", *features, target]), [*features, target])
    n = df.count()
    ranked = global_rank(df.withColumn("_u", seeded_u(SEED, "row_id")), ["_u", "row_id"], rank_col="_p")
    folds = ranked.withColumn("fold", F.floor(F.col("_p") * k / F.lit(n)).cast("int"))
    errors = md.fold_errors(folds, features, target) if model is None else md.fitted_fold_errors(folds, features, target, model)
    sse = np.array([e for _, _, e, _ in errors])
    return spark.createDataFrame([(*e, float(sse.mean()), float(sse.std())) for e in errors],
                                 "fold int, n long, sse double, baseline_sse double, mean_sse double, sd_sse double")


def local_explanations(spark: SparkSession, base: str, samples: int = 64) -> DataFrame:
    """Signed local effect of each feature on a random forest's prediction, for every row.

    Perturbations follow the LIME recipe for tabular data: each perturbed
    feature is drawn from the quartile bins of the training data and coded 1
    when it falls in the explained row's own bin.  The forest is evaluated once
    in each cell between its split points, where its output is constant, and
    every perturbation takes its cell's; a kernel-weighted ridge fit per
    explained row gives the effects.
    """
    from pyspark.ml.classification import RandomForestClassifier

    rows = _labelled(spark, base)
    model = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=5,
                                   seed=SEED).fit(md.assemble(rows, FEATURES))
    # Approximate quartiles keep a bounded sketch per feature, whatever the row count.
    qs = rows.agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 10000).alias(f) for f in FEATURES]).first()
    stats = rows.agg(*[F.min(f).alias(f"lo_{f}") for f in FEATURES],
                     *[F.max(f).alias(f"hi_{f}") for f in FEATURES]).first()

    edges = np.array([[stats[f"lo_{f}"], *qs[f], stats[f"hi_{f}"]] for f in FEATURES], dtype=float)
    splits, cells = md.forest_cells(spark, model, FEATURES)
    return md.lime_effects(rows.filter(F.col("row_id").isNotNull()), "row_id", FEATURES, edges, splits, cells, samples, SEED,
                           0.75 * np.sqrt(len(FEATURES)))


CROSS_VALIDATE_SQL = """
WITH r AS (SELECT leaf_wid AS y, row_number() OVER (ORDER BY {u}, row_id) - 1 AS p, count(*) OVER () AS n
           FROM measurements WHERE leaf_wid IS NOT NULL AND NOT isnan(leaf_wid)),
f AS (SELECT y, floor(p * 5 / n)::INT AS fold FROM r),
g AS (SELECT fold, count(*) AS c, sum(y) AS s FROM f GROUP BY 1),
o AS (SELECT fold, (sum(s) OVER () - s) / (sum(c) OVER () - c) AS m FROM g),
e AS (SELECT f.fold, sum((f.y - o.m) ^ 2) AS sse FROM f JOIN o USING (fold) GROUP BY 1)
SELECT fold, sse, avg(sse) OVER () AS mean_sse, stddev_pop(sse) OVER () AS sd_sse FROM e
""".format(u=SEEDED_U_SQL.format(seed=SEED, key="row_id"))
