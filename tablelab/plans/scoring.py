"""Jobs over scored rows of binary classifiers (``model_scores``).

Each job compares predicted probabilities with observed outcomes per model:
curves, decile tables, threshold metrics, calibration and score densities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import elapsed_days
from tablelab.operators import evaluation as ev
from tablelab.operators import summaries as sm
from tablelab.operators.ordering import global_rank
from tablelab.session import checkpointed
from tablelab.sources.tables import read_table

MODEL = "model_name"


def _scored(spark, base, cols=("row_id", MODEL, "score", "label")):
    return ev.scored_rows(read_table(spark, base, "model_scores", list(cols)))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """False and true positive rates at every distinct score, per model."""
    return ev.roc_points(_scored(spark, base, (MODEL, "score", "label")), [MODEL])


ROC_CURVE_SQL = """
WITH c AS (SELECT model_name, score AS threshold, count(*) FILTER (WHERE label = 0) AS n0,
                  count(*) FILTER (WHERE label = 1) AS n1
           FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2)
SELECT model_name, threshold,
  sum(n0) OVER (PARTITION BY model_name ORDER BY threshold DESC) / sum(n0) OVER (PARTITION BY model_name) AS fpr,
  sum(n1) OVER (PARTITION BY model_name ORDER BY threshold DESC) / sum(n1) OVER (PARTITION BY model_name) AS tpr
FROM c
"""

DECILE_MEASURES = ["min_score", "max_score", "share", "cum_share", "share0", "cum_share0",
                   "share1", "cum_share1", "ks", "rate", "lift_index"]


def score_decile_report(spark: SparkSession, base: str) -> DataFrame:
    """Decile table per model: score range, counts, shares, KS, rate and lift index."""
    table = ev.decile_table(_scored(spark, base), [MODEL], tiebreak="row_id")
    table = ev.round_report(table, DECILE_MEASURES)
    return table.select(MODEL, "decile", "min_score", "max_score", "n", "share", "cum_share",
                        "n0", "share0", "cum_share0", "n1", "share1", "cum_share1", "ks", "rate",
                        "lift_index")


SCORE_DECILE_REPORT_SQL = """
WITH r AS (SELECT model_name, score, label,
             row_number() OVER (PARTITION BY model_name ORDER BY score DESC, row_id) - 1 AS p,
             count(*) OVER (PARTITION BY model_name) AS nn
           FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL),
d AS (SELECT *, CASE WHEN nn <= 1 THEN 1 ELSE greatest(1, (10 * p + nn - 2) // (nn - 1)) END AS decile FROM r),
g AS (SELECT model_name, decile::INT AS decile, min(score) AS min_score, max(score) AS max_score,
             count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
      FROM d GROUP BY 1, 2),
m AS (SELECT *,
        n / sum(n) OVER w AS share, sum(n) OVER c / sum(n) OVER w AS cum_share,
        n0 / nullif(sum(n0) OVER w, 0) AS share0, sum(n0) OVER c / nullif(sum(n0) OVER w, 0) AS cum_share0,
        n1 / nullif(sum(n1) OVER w, 0) AS share1, sum(n1) OVER c / nullif(sum(n1) OVER w, 0) AS cum_share1,
        n1 / n AS rate, sum(n1) OVER w / sum(n) OVER w AS base
      FROM g WINDOW w AS (PARTITION BY model_name),
                    c AS (PARTITION BY model_name ORDER BY decile ROWS UNBOUNDED PRECEDING))
SELECT model_name, decile, round(min_score, 2) AS min_score, round(max_score, 2) AS max_score, n,
  round(share, 2) AS share, round(cum_share, 2) AS cum_share, n0, round(share0, 2) AS share0,
  round(cum_share0, 2) AS cum_share0, n1, round(share1, 2) AS share1, round(cum_share1, 2) AS cum_share1,
  round(cum_share1 - cum_share0, 2) AS ks, round(rate, 2) AS rate, round(100 * rate / nullif(base, 0), 2) AS lift_index
FROM m
"""


def gains_lift_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative gain and lift of the positive class at x = 0, 0.1, ..., 1 per model.

    A model with fewer than ten rows lacks some deciles; the gain reached before them holds there.
    """
    table = ev.decile_table(_scored(spark, base), [MODEL], tiebreak="row_id")
    gains = table.groupBy(MODEL).agg(F.array(
        F.lit(0.0), *[F.round(F.max(F.when(F.col("decile") <= k, F.col("cum_share1"))), 2) for k in range(1, 11)]).alias("g"))
    out = gains.select(MODEL, F.posexplode("g").alias("k", "gain")).withColumn("x", F.col("k") / 10.0)
    return out.select(MODEL, "x", "gain",
                      F.when(F.col("x") > 0, F.col("gain") / F.col("x")).alias("lift"))


def calibration(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Mean score and observed positive rate in equal-width score bins per model."""
    df = _scored(spark, base, (MODEL, "score", "label"))
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(MODEL, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))


CALIBRATION_SQL = """
SELECT model_name, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(label::DOUBLE) AS positive_rate
FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2
"""


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.1 .. 1.0 (strict ``>``) per model."""
    thresholds = [round(0.1 * i, 1) for i in range(1, 11)]
    return ev.threshold_metrics(_scored(spark, base, (MODEL, "score", "label")), [MODEL], thresholds)


THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT unnest(range(1, 11)) / 10.0 AS threshold),
c AS (SELECT model_name, t.threshold::DOUBLE AS threshold,
        count(*) FILTER (WHERE score > t.threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score > t.threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE score <= t.threshold AND label = 1) AS fn
      FROM model_scores, t WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2),
p AS (SELECT model_name, threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p
"""


def classification_report(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class and model at ``score > threshold``."""
    cells = ev.confusion_counts(_scored(spark, base, (MODEL, "score", "label")), [MODEL], threshold)
    agg = cells.groupBy(MODEL).agg(*[
        F.sum(F.when((F.col("true_class") == t) & (F.col("pred_class") == p), F.col("n"))).alias(f"c{t}{p}")
        for t in (0, 1) for p in (0, 1)])
    rows = []
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        prec = F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0))
        rec = F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("class"), prec.alias("precision"), rec.alias("recall"),
                             (tp + fn).alias("support")))
    long = agg.select(MODEL, F.inline(F.array(*rows)))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return long.select(MODEL, "class", "precision", "recall", f1.alias("f1"), "support")


def confusion_matrix(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """True by predicted counts per model with shares by true and by predicted class."""
    cells = ev.confusion_counts(_scored(spark, base, (MODEL, "score", "label")), [MODEL], threshold)
    by_true = F.sum("n").over(Window.partitionBy(MODEL, "true_class"))
    by_pred = F.sum("n").over(Window.partitionBy(MODEL, "pred_class"))
    return cells.select(MODEL, "true_class", "pred_class", "n",
                        F.try_divide(F.col("n").cast("double"), by_true).alias("by_true"),
                        F.try_divide(F.col("n").cast("double"), by_pred).alias("by_pred"))


CONFUSION_MATRIX_SQL = """
WITH cls AS (SELECT unnest([0, 1]) AS c),
m AS (SELECT DISTINCT model_name FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL),
grid AS (SELECT model_name, a.c AS true_class, b.c AS pred_class FROM m, cls a, cls b),
obs AS (SELECT model_name, label AS true_class, (score > 0.5)::INT AS pred_class, count(*) AS n
        FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT grid.*, coalesce(obs.n, 0) AS n FROM grid LEFT JOIN obs USING (model_name, true_class, pred_class))
SELECT model_name, true_class::INT AS true_class, pred_class::INT AS pred_class, n,
  n / nullif(sum(n) OVER (PARTITION BY model_name, true_class), 0) AS by_true,
  n / nullif(sum(n) OVER (PARTITION BY model_name, pred_class), 0) AS by_pred
FROM j
"""


def group_means(spark: SparkSession, base: str) -> DataFrame:
    """Per model: rows, mean score and positive rate."""
    df = read_table(spark, base, "model_scores", [MODEL, "score", "label"])
    return df.groupBy(MODEL).agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                                 F.avg(F.col("label").cast("double")).alias("positive_rate"))


GROUP_MEANS_SQL = """
SELECT model_name, count(*) AS n, avg(score) AS mean_score, avg(label::DOUBLE) AS positive_rate
FROM model_scores GROUP BY 1
"""


def histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width score bins over [0, 1] per model, empty bins included."""
    df = read_table(spark, base, "model_scores", [MODEL, "score"])
    return sm.fixed_histogram(df, MODEL, "score", 0.0, 1.0, 10)


def density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of the score per model on the grid 0, 0.01, ..., 1."""
    df = read_table(spark, base, "model_scores", [MODEL, "score"])
    return sm.kernel_density(df, [MODEL], "score", 0.0, 1.0, 101)


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of the score for each true class and model."""
    df = _scored(spark, base, (MODEL, "score", "label"))
    return sm.kernel_density(df, [MODEL, "label"], "score", 0.0, 1.0, 101) \
        .select(MODEL, F.col("label").cast("int").alias("label"), "x", "density")


def error_profile(spark: SparkSession, base: str, model: str = "churn_v1",
                  threshold: float = 0.5) -> DataFrame:
    """Mean z-scored features of false positives, false negatives and correct rows.

    Features are the score and the account tenure in whole days at scoring
    time; z-scores use the mean and population deviation over all joined rows.
    """
    scores = _scored(spark, base, (MODEL, "user_id", "scored_at", "score", "label")) \
        .filter(F.col(MODEL) == model)
    users = read_table(spark, base, "user_accounts", ["user_id", "signup_ts"])
    df = scores.join(users, "user_id").withColumn(
        "tenure_days", elapsed_days("signup_ts", "scored_at").cast("double"))
    pred = F.col("score") > threshold
    tag = (F.when(pred & (F.col("label") == 0), "FP")
           .when(~pred & (F.col("label") == 1), "FN").otherwise("C"))
    feats = ["score", "tenure_days"]
    # The mean z-score of a tag is (tag mean - overall mean) / overall deviation,
    # so one rollup (per tag plus the overall row) holds everything needed.
    stats = df.withColumn("tag", tag).rollup("tag").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("tag").alias("_all"),
        *[F.avg(f).alias(f"_m_{f}") for f in feats], *[F.stddev_pop(f).alias(f"_s_{f}") for f in feats])
    whole = Window.partitionBy()
    overall = {f"{k}_{f}": F.max(F.when(F.col("_all") == 1, F.col(f"_{k}_{f}"))).over(whole)
               for f in feats for k in ("m", "s")}
    return stats.select("tag", "n", "_all", *[f"_m_{f}" for f in feats],
                        *[c.alias(name) for name, c in overall.items()]) \
        .filter(F.col("_all") == 0) \
        .select("tag", "n", *[F.try_divide(F.col(f"_m_{f}") - F.col(f"m_{f}"), F.col(f"s_{f}")).alias(f"{f}_z")
                              for f in feats])


def chronological_split(spark: SparkSession, base: str, val_share: float = 0.15,
                        test_share: float = 0.15) -> DataFrame:
    """Split scored rows in time order into train, validation and test parts.

    Positions come from the exact distributed rank on (scored_at, row_id);
    only the row count (one number) is fetched to size the parts.
    """
    df = read_table(spark, base, "model_scores", ["row_id", "scored_at"])
    n = df.count()
    n_val, n_test = int(n * val_share), int(n * test_share)
    n_train = n - n_val - n_test
    ranked = global_rank(df, ["scored_at", "row_id"], rank_col="_p")
    part = (F.when(F.col("_p") < n_train, "train")
            .when(F.col("_p") < n_train + n_val, "validation").otherwise("test"))
    return ranked.select("row_id", part.alias("part_name"))


def sort_table(spark: SparkSession, base: str) -> DataFrame:
    """All scored rows sorted by model name descending, then row id, with position."""
    df = read_table(spark, base, "model_scores", ["row_id", MODEL])
    ranked = global_rank(df, [F.desc(MODEL), F.asc("row_id")], rank_col="pos")
    return ranked.select("pos", "row_id", MODEL)


SORT_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY model_name DESC, row_id) - 1 AS pos, row_id, model_name FROM model_scores
"""


def score_stability(spark: SparkSession, base: str, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability of each model's scores from one scoring Monday to the next.

    Scores fall in ``bins`` equal-width bins over [0, 1]; for consecutive
    scoring dates, ``psi = sum((p - q) * ln(p / q))`` over bins, with each
    share floored at ``floor`` so that empty bins stay finite.  Every
    (model, date, bin) cell exists through an explicit bin spine, so a bin
    empty on one date still counts.
    """
    df = read_table(spark, base, "model_scores", [MODEL, "scored_at", "score"]).filter(F.col("score").isNotNull())
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    # One scan: the (model, date, bin) counts are small and every later step reads them.
    counts = checkpointed(df.groupBy(MODEL, "scored_at", b.alias("bin")).agg(F.count(F.lit(1)).alias("c")))
    dates = counts.groupBy(MODEL, "scored_at").agg(F.sum("c").alias("n"))
    spine = dates.select(MODEL, "scored_at", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = spine.join(counts, [MODEL, "scored_at", "bin"], "left") \
        .withColumn("p", F.greatest(F.coalesce("c", F.lit(0)) / F.col("n"), F.lit(floor)))
    order = dates.withColumn("prev_scored_at", F.lag("scored_at").over(
        Window.partitionBy(MODEL).orderBy("scored_at"))).filter(F.col("prev_scored_at").isNotNull())
    prev = shares.select(MODEL, F.col("scored_at").alias("prev_scored_at"), "bin", F.col("p").alias("q"))
    pairs = order.join(shares.drop("n"), [MODEL, "scored_at"]).join(prev, [MODEL, "prev_scored_at", "bin"])
    return pairs.groupBy(MODEL, "scored_at", "prev_scored_at", "n").agg(
        F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"))


HISTOGRAM_SQL = """
WITH m AS (SELECT model_name, count(*) AS total FROM model_scores WHERE score IS NOT NULL GROUP BY 1),
e AS (SELECT unnest(range(10))::INT AS bin),
s AS (SELECT model_name, score, (SELECT max(bin) FROM e WHERE bin / 10 <= score) AS bin
      FROM model_scores WHERE score IS NOT NULL AND score BETWEEN 0 AND 1),
b AS (SELECT model_name, bin, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT model_name, total, bin FROM m, e)
SELECT g.model_name, g.bin, g.bin / 10 AS lo, (g.bin + 1) / 10 AS hi, coalesce(b.n, 0) AS n,
       coalesce(b.n, 0) / g.total AS prop
FROM g LEFT JOIN b USING (model_name, bin)
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY scored_at, row_id) - 1 AS p, count(*) OVER () AS n
           FROM model_scores)
SELECT row_id, CASE WHEN p < n - 2 * floor(n * 0.15) THEN 'train'
                    WHEN p < n - floor(n * 0.15) THEN 'validation' ELSE 'test' END AS part_name FROM r
"""

CLASSIFICATION_REPORT_SQL = """
WITH s AS (SELECT model_name, label, (score > 0.5)::INT AS pred FROM model_scores
           WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT model_name, unnest([0, 1]) AS class FROM (SELECT DISTINCT model_name FROM s)),
t AS (SELECT c.model_name, c.class,
        count(*) FILTER (WHERE s.pred = c.class AND s.label = c.class) AS tp,
        count(*) FILTER (WHERE s.pred = c.class AND s.label <> c.class) AS fp,
        count(*) FILTER (WHERE s.pred <> c.class AND s.label = c.class) AS fn
      FROM c JOIN s USING (model_name) GROUP BY 1, 2),
p AS (SELECT model_name, class::INT AS class, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall, tp + fn AS support FROM t)
SELECT model_name, class, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support FROM p
"""

GAINS_LIFT_CURVE_SQL = f"""
WITH t AS ({SCORE_DECILE_REPORT_SQL})
SELECT model_name, round(decile / 10.0, 1) AS x, cum_share1 AS gain, cum_share1 / (decile / 10.0) AS lift FROM t
UNION ALL
SELECT DISTINCT model_name, 0.0, 0.0, NULL FROM t
"""

ERROR_PROFILE_SQL = """
WITH j AS (SELECT s.score, s.label,
                  floor(date_diff('microsecond', u.signup_ts, s.scored_at) / 86400000000.0) AS tenure_days
           FROM model_scores s JOIN user_accounts u USING (user_id)
           WHERE s.model_name = 'churn_v1' AND s.score IS NOT NULL AND s.label IS NOT NULL),
z AS (SELECT CASE WHEN score > 0.5 AND label = 0 THEN 'FP' WHEN score <= 0.5 AND label = 1 THEN 'FN'
                  ELSE 'C' END AS tag,
             (score - avg(score) OVER ()) / stddev_pop(score) OVER () AS score_z,
             (tenure_days - avg(tenure_days) OVER ()) / stddev_pop(tenure_days) OVER () AS tenure_days_z FROM j)
SELECT tag, count(*) AS n, avg(score_z) AS score_z, avg(tenure_days_z) AS tenure_days_z FROM z GROUP BY 1
"""

SCORE_STABILITY_SQL = """
WITH s AS (SELECT model_name, scored_at, least(floor(score * 10), 9)::INT AS bin FROM model_scores
           WHERE score IS NOT NULL),
d AS (SELECT model_name, scored_at, count(*) AS n FROM s GROUP BY 1, 2),
c AS (SELECT model_name, scored_at, bin, count(*) AS c FROM s GROUP BY 1, 2, 3),
sh AS (SELECT d.model_name, d.scored_at, b.bin, greatest(coalesce(c.c, 0) / d.n, 1e-4) AS p
       FROM d CROSS JOIN (SELECT unnest(range(10))::INT AS bin) b LEFT JOIN c USING (model_name, scored_at, bin)),
o AS (SELECT model_name, scored_at, n,
             lag(scored_at) OVER (PARTITION BY model_name ORDER BY scored_at) AS prev_scored_at
      FROM d)
SELECT o.model_name, o.scored_at, o.prev_scored_at, o.n, sum((a.p - b.p) * ln(a.p / b.p)) AS psi
FROM o JOIN sh a ON a.model_name = o.model_name AND a.scored_at = o.scored_at
JOIN sh b ON b.model_name = o.model_name AND b.scored_at = o.prev_scored_at AND b.bin = a.bin
WHERE o.prev_scored_at IS NOT NULL GROUP BY 1, 2, 3, 4
"""
