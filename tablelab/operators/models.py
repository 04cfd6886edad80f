"""Model fitting, selection and explanation on labelled feature tables.

Fits use MLlib estimators (distributed); evaluation uses the exact AUC of
:func:`tablelab.operators.evaluation.auc_from_counts`.  Closed-form fits (least
squares, principal components) reduce the data to a small moment matrix in
one aggregate and solve it on the driver: only ``k x k`` numbers move.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablelab.functions.columns import nan_to_null, seeded_u
from tablelab.operators.evaluation import auc_from_counts
from tablelab.operators.ordering import rank_within


def complete_rows(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Rows whose features are neither null nor NaN (and whose label is present)."""
    out = df
    for f in features:
        out = out.filter(nan_to_null(f).isNotNull())
    if label:
        out = out.filter(F.col(label).isNotNull())
    return out


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def positive_probability(df: DataFrame, prob_col: str = "probability", out: str = "p1") -> DataFrame:
    """Probability of class 1 from an MLlib probability vector."""
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(out, vector_to_array(prob_col)[1])


def exact_auc(df: DataFrame, label: str, score: str, keys: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per key group (ties 1/2)."""
    parts = auc_from_counts(df, list(keys), label, score)
    return parts.select(*keys, F.try_divide(F.col("_won"), F.col("_pos").cast("double") * F.col("_neg")).alias("auc"))


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int,
                     fold_col: str = "fold") -> DataFrame:
    """Seeded stratified folds: rows ranked at random inside their class, dealt in turn."""
    tagged = df.withColumn("_u", seeded_u(seed, key))
    ranked = rank_within(tagged, [label], ["_u", key], rank_col="_r")
    return ranked.withColumn(fold_col, (F.col("_r") % k).cast("int")).drop("_u", "_r")


def seeded_split(df: DataFrame, key: str, share: float, seed: int, col: str = "is_train") -> DataFrame:
    """Seeded random split: ``share`` of the rows (in expectation) get ``col`` true."""
    return df.withColumn(col, seeded_u(seed, key) < share)


def logistic(features: Sequence[str], label: str = "label", **params):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, **params)])


def fit_auc(train: DataFrame, test: DataFrame, features: Sequence[str], label: str) -> tuple:
    """Fit a standardised logistic regression; return (model, train auc, test auc).

    A light ridge penalty keeps the fit finite (and quick to converge) when
    the classes are separable.
    """
    model = logistic(features, label, maxIter=50, regParam=0.01).fit(train)
    both = train.withColumn("_split", F.lit(0)).unionByName(test.withColumn("_split", F.lit(1)))
    scored = positive_probability(model.transform(both))
    aucs = {r["_split"]: r["auc"] for r in exact_auc(scored, label, "p1", ["_split"]).collect()}
    return model, aucs.get(0), aucs.get(1)


#: Models fitted at the same time (separate Spark jobs submitted from threads,
#: as ``CrossValidator(parallelism=...)`` does).
PARALLEL_FITS = 5


def fitted_aucs(df: DataFrame, parts: Sequence[Column], features: Sequence[str], label: str,
                splits: Sequence[int] = (0, 1)) -> list[tuple]:
    """``(train auc, test auc)`` of the model of :func:`fit_auc` for each of several splits of the same rows.

    Each column of ``parts`` is 0 for the rows to fit on, 1 for those to test on
    and null for the others.  One sort of all models' scores gives all areas.
    Those of parts outside ``splits`` are None.
    """
    rows = df.select(*features, label, *[p.alias(f"_part{i}") for i, p in enumerate(parts)])

    def fit(i):
        return logistic(features, label, maxIter=50, regParam=0.01).fit(rows.filter(F.col(f"_part{i}") == 0))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        models = list(pool.map(fit, range(len(parts))))
    scored = [positive_probability(model.transform(rows.filter(F.col(f"_part{i}").isin(*splits))))
              .select(F.lit(i).alias("_model"), F.col(f"_part{i}").alias("_split"), label, "p1") for i, model in enumerate(models)]
    long = reduce(DataFrame.unionAll, scored)
    aucs = {(r["_model"], r["_split"]): r["auc"] for r in exact_auc(long, label, "p1", ["_model", "_split"]).collect()}
    return [(aucs.get((i, 0)), aucs.get((i, 1))) for i in range(len(parts))]


# ---------------------------------------------------------------- closed forms

def moment_matrix(df: DataFrame, features: Sequence[str], target: str | None = None) -> tuple:
    """``X'X`` (with intercept) and ``X'y`` from one aggregate."""
    cols = ["_one", *features] + ([target] if target else [])
    src = df.withColumn("_one", F.lit(1.0))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"m_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = src.agg(*aggs).first()
    m = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            m[i, j] = m[j, i] = row[f"m_{i}_{j}"] or 0.0
    if target:
        return m[:-1, :-1], m[:-1, -1]
    return m, None


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """OLS coefficients ``[intercept, b1, ...]`` (minimum-norm when singular)."""
    xtx, xty = moment_matrix(df, features, target)
    return np.linalg.pinv(xtx) @ xty


def fold_errors(folds: DataFrame, features: Sequence[str], target: str) -> list[tuple[int, int, float, float]]:
    """``(fold, rows, model's error, mean's error)`` of least squares fitted on all folds but one, from a single scan.

    Squared errors need only each fold's moments: those of the other folds are the
    total less its own.  Values are centred on their means, so that sums keep their digits.
    """
    columns = [*features, target]
    centre = folds.agg(*[F.avg(c).alias(c) for c in columns]).first()
    terms = [F.lit(1.0), *(F.col(c) - F.lit(centre[c]) for c in columns)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    rows = folds.groupBy("fold").agg(*[F.sum(terms[i] * terms[j]).alias(f"m{i}_{j}") for i, j in pairs]).orderBy("fold").collect()
    own = np.zeros((len(rows), len(terms), len(terms)))
    for k, row in enumerate(rows):
        for i, j in pairs:
            own[k, i, j] = own[k, j, i] = row[f"m{i}_{j}"]
    out = []
    for row, m, rest in zip(rows, own, own.sum(axis=0) - own):
        def error(size, m=m, rest=rest):
            coef = np.append(np.linalg.pinv(rest[:size, :size]) @ rest[:size, -1], -1.0)
            at = [*range(size), len(terms) - 1]
            return float(coef @ m[np.ix_(at, at)] @ coef)
        out.append((row["fold"], int(round(m[0, 0])), error(len(terms) - 1), error(1)))
    return out


def fitted_fold_errors(folds: DataFrame, features: Sequence[str], target: str, model) -> list[tuple[int, int, float, float]]:
    """The same as :func:`fold_errors` for any regression estimator of ``pyspark.ml``, fitted afresh for each fold."""
    rows, out = assemble(folds, features), []
    for (fold,) in folds.select("fold").distinct().orderBy("fold").collect():
        rest = rows.where(F.col("fold") != fold)
        mean = rest.agg(F.avg(target)).first()[0]
        fitted = model.copy({model.featuresCol: "features", model.labelCol: target, model.predictionCol: "predicted"}).fit(rest)
        n, error, base = fitted.transform(rows.where(F.col("fold") == fold)).agg(
            F.count("fold"), F.sum((F.col(target) - F.col("predicted")) ** 2), F.sum((F.col(target) - F.lit(mean)) ** 2)).first()
        out.append((fold, n, error, base))
    return out


def linear_prediction(coef: np.ndarray, features: Sequence[str]):
    expr = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], features):
        expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def principal_components(df: DataFrame, features: Sequence[str], k: int = 2) -> DataFrame:
    """Project rows on the first ``k`` principal components of standardised features.

    Means, population deviations and the covariance matrix come from one
    aggregate; the ``p x p`` eigen-decomposition runs on the driver and the
    projection is a native column expression.  Each component's sign is fixed
    so that its largest loading is positive.
    """
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                   *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    z = df.select("*", *[((F.col(f) - stats[f"m_{f}"]) / (stats[f"s_{f}"] or 1.0)).alias(f"_z_{f}")
                         for f in features])
    zc = [f"_z_{f}" for f in features]
    cov = z.agg(*[F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(zc)
                  for j, b in enumerate(zc) if j >= i]).first()
    p = len(zc)
    c = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            c[i, j] = c[j, i] = cov[f"c_{i}_{j}"]
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for n, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = F.lit(0.0)
        for w, col in zip(v, zc):
            expr = expr + F.lit(float(w)) * F.col(col)
        comps.append(expr.alias(f"pca{n}"))
    return z.select(*[c_ for c_ in df.columns], *comps)


# ---------------------------------------------------------------- tree rules

_SPLIT = re.compile(r"If \(feature (\d+) <= ([-0-9.eE]+)\)")


def tree_nodes(debug_string: str, features: Sequence[str]) -> list[dict]:
    """Nodes of a fitted MLlib tree in pre-order, parsed from ``toDebugString``.

    Each node has ``node_id``, ``depth``, ``parent``, ``side`` (left/right of the
    parent) and, for split nodes, ``feature`` and ``threshold`` (rows with
    ``feature <= threshold`` go left).
    """
    lines = iter([ln.strip() for ln in debug_string.splitlines()[1:] if ln.strip()])
    nodes: list[dict] = []

    def parse(depth: int, parent: int | None, side: str | None) -> None:
        text = next(lines)
        node = {"node_id": len(nodes), "depth": depth, "parent": parent, "side": side,
                "feature": None, "threshold": None}
        nodes.append(node)
        if text.startswith("Predict"):
            return
        m = _SPLIT.match(text)
        node["feature"] = features[int(m.group(1))]
        node["threshold"] = float(m.group(2))
        parse(depth + 1, node["node_id"], "left")
        next(lines)  # the matching "Else (...)" line
        parse(depth + 1, node["node_id"], "right")

    parse(0, None, None)
    return nodes


def node_paths(nodes: list[dict]) -> dict[int, list[tuple[str, float, str]]]:
    """Conditions (feature, threshold, side) from the root to each node."""
    by_id = {n["node_id"]: n for n in nodes}
    paths = {}
    for n in nodes:
        conds = []
        cur = n
        while cur["parent"] is not None:
            par = by_id[cur["parent"]]
            conds.append((par["feature"], par["threshold"], cur["side"]))
            cur = par
        paths[n["node_id"]] = list(reversed(conds))
    return paths


# ---------------------------------------------------------------- mutual information

#: Digamma at 1..5 (-Euler gamma plus the harmonic numbers 0, 1, 3/2, 11/6, 25/12).
_DIGAMMA_SMALL = [-0.5772156649015329, 0.4227843350984671, 0.9227843350984671, 1.2561176684318005,
                  1.5061176684318005]


def digamma_int(n) -> F.Column:
    """Digamma of a positive integer column: exact below 6, asymptotic series above."""
    n = F.col(n) if isinstance(n, str) else n
    x = n.cast("double")
    series = (F.log(x) - 1 / (2 * x) - 1 / (12 * x ** 2) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6))
    out = series
    for i in range(len(_DIGAMMA_SMALL), 0, -1):
        out = F.when(n == i, F.lit(_DIGAMMA_SMALL[i - 1])).otherwise(out)
    return out


def knn_mutual_information(df: DataFrame, features: Sequence[str], label: str, key: str, k: int = 3,
                           seed: int = 42) -> DataFrame:
    """Mutual information (nats) between each continuous feature and a class, by nearest neighbours.

    The estimator for a continuous variable and a discrete one: for each row,
    ``r`` is the distance to its ``k``-th nearest row of the same class and
    ``m`` the number of rows of any class strictly closer than ``r`` (itself
    included); ``MI = psi(N) + mean psi(k) - mean psi(N_class) - mean psi(m)``.
    Features are scaled to unit deviation and get a seeded jitter of 1e-10
    so that repeated values have an order.

    Everything runs distributed: the ``k`` neighbours on each side come from
    exact global positions in (feature, class, value) order (a bounded list of
    ``2k`` candidates per row, with no window over a whole class), and ``m``
    from a running count over the values merged with each row's interval
    ends, per feature.
    """
    from tablelab.functions.columns import seeded_normal
    from tablelab.operators.ordering import global_rank, grouped_cumsum
    from tablelab.session import checkpointed

    features = list(features)
    stats = df.agg(*[F.stddev_pop(f).alias(f"sd_{f}") for f in features],
                   *[F.avg(F.abs(f)).alias(f"abs_{f}") for f in features]).first()
    parts = []
    for f in features:
        sd = float(stats[f"sd_{f}"] or 0.0) or 1.0
        noise = 1e-10 * max(1.0, float(stats[f"abs_{f}"] or 0.0) / sd)
        parts.append(F.struct(F.lit(f).alias("feature"),
                              (F.col(f) / sd + noise * seeded_normal(seed, key, F.lit(f))).alias("v")))
    long = df.select(key, label, F.explode(F.array(*parts)).alias("_f")).select(key, label, "_f.feature", "_f.v")

    ranked = global_rank(long, ["feature", label, "v", key], rank_col="_p")
    shifts = [s for s in range(-k, k + 1) if s]
    probes = ranked.select(key, "feature", label, "v", "_p",
                           F.explode(F.array(*[F.lit(s) for s in shifts])).alias("_s"))
    others = ranked.select((F.col("_p")).alias("_q"), F.col("feature").alias("_of"), F.col(label).alias("_ol"),
                           F.col("v").alias("_ov"))
    cands = (probes.join(others, F.col("_p") + F.col("_s") == F.col("_q"))
             .filter((F.col("_of") == F.col("feature")) & (F.col("_ol") == F.col(label)))
             .groupBy(key, "feature", label, "v")
             .agg(F.array_sort(F.collect_list(F.struct(F.abs(F.col("_ov") - F.col("v")).alias("d"),
                                                       F.col("_ov").alias("ov")))).alias("_c")))
    # k-th nearest (fewer when the class is smaller); its value bounds one side exactly.
    nb = F.element_at("_c", F.least(F.lit(k), F.size("_c")))
    rows = cands.select(key, "feature", label, "v", F.least(F.lit(k), F.size("_c")).alias("_k"),
                        nb["d"].alias("_r"), nb["ov"].alias("_ov"))
    rows = rows.withColumn("_lo", F.when(F.col("_ov") < F.col("v"), F.col("_ov")).otherwise(F.col("v") - F.col("_r"))) \
        .withColumn("_hi", F.when(F.col("_ov") > F.col("v"), F.col("_ov")).otherwise(F.col("v") + F.col("_r")))
    # Both interval ends and the final join read these rows: compute them once.
    rows = checkpointed(rows)

    # Count of values strictly inside (lo, hi): an upper end sorts before equal
    # values (counts v < hi), a lower end after them (counts v <= lo).
    stream = (long.select("feature", F.col("v").alias("_x"), F.lit(1).alias("_t"), F.col(key).alias("_id"),
                          F.lit(1).alias("_w"))
              .unionByName(rows.select("feature", F.col("_hi").alias("_x"), F.lit(0).alias("_t"),
                                       F.col(key).alias("_id"), F.lit(0).alias("_w")))
              .unionByName(rows.select("feature", F.col("_lo").alias("_x"), F.lit(2).alias("_t"),
                                       F.col(key).alias("_id"), F.lit(0).alias("_w"))))
    counted = grouped_cumsum(stream, ["feature"], ["_x", "_t", "_id"], ["_w"], ["_below"])
    ends = counted.filter(F.col("_t") != 1).groupBy("feature", F.col("_id").alias(key)).agg(
        F.max(F.when(F.col("_t") == 0, F.col("_below"))).alias("_at_hi"),
        F.max(F.when(F.col("_t") == 2, F.col("_below"))).alias("_at_lo"))
    class_n = long.groupBy("feature", label).agg(F.count(F.lit(1)).alias("_nc"))
    per_row = rows.join(ends, ["feature", key]).join(class_n, ["feature", label]) \
        .withColumn("_m", F.col("_at_hi") - F.col("_at_lo"))
    est = per_row.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(digamma_int("_k")).alias("_pk"),
        F.avg(digamma_int("_nc")).alias("_pc"), F.avg(digamma_int("_m")).alias("_pm"))
    mi = digamma_int("_n") + F.col("_pk") - F.col("_pc") - F.col("_pm")
    return est.select("feature", F.greatest(mi, F.lit(0.0)).alias("mi"))


# ---------------------------------------------------------------- local explanations

def forest_cells(spark: SparkSession, model, features: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Split points per feature of a fitted forest, and its probability of class 1 in each cell between them.

    A forest gives one value to all rows of a cell.  The number of cells depends
    on the bins and features of the model only, so it suits a few features.
    """
    found = [n for tree in model.trees for n in tree_nodes(tree.toDebugString, features)]
    splits = [np.unique([n["threshold"] for n in found if n["feature"] == f]).astype(float) for f in features]
    shape = tuple(len(x) + 1 for x in splits)
    # A split point lies in the cell below it.
    inside = [F.element_at(F.array(*[F.lit(float(v)) for v in [*x, np.inf]]),
                           (F.floor(F.col("id") / int(np.prod(shape[i + 1:]))) % shape[i] + 1).cast("int")).alias(f)
              for i, (f, x) in enumerate(zip(features, splits))]
    cells = spark.range(int(np.prod(shape))).select("id", *inside)
    found = positive_probability(model.transform(assemble(cells, features))).select("id", "p1").toArrow()
    p1 = np.empty(len(found))
    p1[found["id"].to_numpy()] = found["p1"].to_numpy()
    return splits, p1.reshape(shape)


def lime_effects(rows: DataFrame, key: str, features: Sequence[str], edges: np.ndarray, splits: Sequence[np.ndarray],
                 cells: np.ndarray, samples: int, seed: int, kernel_width: float, ridge: float = 1.0) -> DataFrame:
    """Weighted ridge fit of a forest's output on perturbations of each row: ``(key, feature, effect)``.

    ``edges`` has the five ends of the quartile bins per feature, ``splits`` and
    ``cells`` are those of :func:`forest_cells`.  The first sample is the row
    itself.  In the others a feature is drawn from a random bin, by the uniforms
    of :func:`tablelab.functions.columns.seeded_u`.  A fit sees whether a value
    shares the row's bin, and weighs samples by an exponential kernel of the
    distance to the row.  It needs only sums of products: perturbations never
    leave the task that makes them, and many small systems are solved together.
    """
    n = len(features) + 1
    tails = [b":%d" % s for s in range(1, samples)]
    penalty = ridge * np.diag([0.0, *[1.0] * (n - 1)])
    shared = rows.sparkSession.sparkContext.broadcast((splits, cells))

    def uniform(name, ids):
        heads = [f"{name}:{i}".encode() for i in ids]
        digests = b"".join([md5(h + t, usedforsecurity=False).digest() for h in heads for t in tails])
        bits = np.frombuffer(digests, dtype=">u8")[::2] >> np.uint64(12)
        return bits.astype(float).reshape(len(ids), samples - 1) / 2.0 ** 52

    def sums(batches):
        splits, cells = shared.value
        for b in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            ids = b.column(key).to_pylist()
            x, at = np.ones((len(ids), samples, n)), []
            for i, f in enumerate(features):
                own = b.column(f).to_numpy()[:, None]
                u, into = uniform(f"{seed}:{f}", ids), (uniform(f"{seed}:{f}:bin", ids) * 4).astype(int)
                low, high = edges[i][into], edges[i][into + 1]
                values = np.hstack([own, low + u * (high - low)])
                inner = edges[i][1:-1]
                x[:, :, i + 1] = np.searchsorted(inner, values) == np.searchsorted(inner, own)
                at.append(np.searchsorted(splits[i], values))
            weighted = x * np.exp(-(n - x.sum(axis=2)) / kernel_width ** 2)[:, :, None]
            moments = np.concatenate([weighted.transpose(0, 2, 1) @ x, weighted.transpose(0, 2, 1) @ cells[tuple(at)][:, :, None]], axis=2)
            columns = [pa.array(np.ascontiguousarray(m)) for m in moments.reshape(len(ids), -1).T]
            yield pa.RecordBatch.from_arrays([b.column(key), *columns], names)

    moments = [f"_m{i}" for i in range(n * (n + 1))]
    names = [key, *moments]
    # Small files hold many rows of few columns: spread the work evenly.
    spread = rows.select(key, *features).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), key)
    found = spread.mapInArrow(sums, StructType([rows.schema[key], *[StructField(m, DoubleType()) for m in moments]]))
    # Rows that repeat a key are explained together.
    found = found.groupBy(key).agg(*[F.sum(m).alias(m) for m in moments])

    def solve(batches):
        for b in batches:
            m = np.column_stack([b.column(c).to_numpy() for c in moments]).reshape(-1, n, n + 1)
            effects = np.linalg.solve(m[:, :, :n] + penalty, m[:, :, n:])[:, 1:, 0]
            yield pa.RecordBatch.from_arrays([b.column(key), *[pa.array(np.ascontiguousarray(e)) for e in effects.T]], [key, *features])

    effects = found.mapInArrow(solve, StructType([rows.schema[key], *[StructField(f, DoubleType()) for f in features]]))
    return effects.select(key, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("effect")) for f in features])))
