"""Feature tables, encodings and seeded samples built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import SEEDED_U_SQL, nan_to_null, normalized_name, seeded_normal
from tablelab.operators import features as ft
from tablelab.operators import sampling as sp
from tablelab.operators import summaries as sm
from tablelab.operators.events import drop_redelivered
from tablelab.session import new_work_dir
from tablelab.sources.tables import read_table

FEATURES = ["stem_len", "stem_wid", "leaf_len", "leaf_wid"]
SEED = 42


def dense_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary mapping each distinct comment language to a 0-based code."""
    return ft.dense_codes(read_table(spark, base, "comments", ["lang"]), "lang", "code")


DENSE_IDS_SQL = """
SELECT lang, (row_number() OVER (ORDER BY lang) - 1)::BIGINT AS code
FROM (SELECT DISTINCT lang FROM comments WHERE lang IS NOT NULL)
"""


def sparse_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate matrix of summed ratings by dense user and item codes."""
    df = read_table(spark, base, "item_relevance", ["user_id", "item_id", "rating"])
    return ft.sparse_crosstab(df, "user_id", "item_id", "rating")


SPARSE_CROSSTAB_SQL = """
WITH r AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS row
           FROM (SELECT DISTINCT user_id FROM item_relevance)),
c AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS col
      FROM (SELECT DISTINCT item_id FROM item_relevance))
SELECT r.row::BIGINT AS row, c.col::BIGINT AS col, sum(rating) AS value
FROM item_relevance JOIN r USING (user_id) JOIN c USING (item_id) GROUP BY 1, 2
"""


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One per-user feature row from event, score and comment tables.

    Each source is aggregated per user on its own, the partial tables are
    stacked by name, and one more aggregate merges them: a single shuffle on
    the user key instead of a chain of outer joins.
    """
    events = drop_redelivered(read_table(spark, base, "app_events", ["event_id", "user_id", "event_name"]))
    ev = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(normalized_name("event_name") == "purchase").alias("n_purchases"))
    sc = read_table(spark, base, "model_scores", ["user_id", "score"]).filter(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.sum("score").alias("_ssum"), F.count("score").alias("_sn"))
    cm = read_table(spark, base, "comments", ["user_id"]).filter(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_comments"))
    stacked = ev.unionByName(sc, allowMissingColumns=True).unionByName(cm, allowMissingColumns=True)
    return stacked.groupBy("user_id").agg(
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
        F.coalesce(F.sum("n_purchases"), F.lit(0)).alias("n_purchases"),
        F.try_divide(F.sum("_ssum"), F.sum("_sn")).alias("mean_score"),
        F.coalesce(F.sum("n_comments"), F.lit(0)).alias("n_comments"))


FEATURE_MATRIX_SQL = """
WITH u AS (SELECT user_id FROM app_events WHERE user_id IS NOT NULL UNION
           SELECT user_id FROM model_scores WHERE user_id IS NOT NULL UNION
           SELECT user_id FROM comments WHERE user_id IS NOT NULL),
e AS (SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE lower(trim(event_name)) = 'purchase') AS n_purchases
      FROM (SELECT DISTINCT ON (event_id) * FROM app_events) WHERE user_id IS NOT NULL GROUP BY 1),
s AS (SELECT user_id, avg(score) AS mean_score FROM model_scores GROUP BY 1),
c AS (SELECT user_id, count(*) AS n_comments FROM comments GROUP BY 1)
SELECT u.user_id, coalesce(n_events, 0) AS n_events, coalesce(n_purchases, 0) AS n_purchases, mean_score,
       coalesce(n_comments, 0) AS n_comments
FROM u LEFT JOIN e USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN c USING (user_id)
"""


def feature_union(spark: SparkSession, base: str) -> DataFrame:
    """Standardised, min-max scaled and site-indicator features side by side per row.

    Each stage is fitted once (one aggregate for means, deviations and bounds;
    one distinct pass for site levels) and applied in a single projection, so
    rows keep their identity without any join.
    """
    df = read_table(spark, base, "measurements", ["row_id", "site", *FEATURES])
    clean = df.select("row_id", "site", *[nan_to_null(f).alias(f) for f in FEATURES])
    stats = clean.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES],
                      *[F.min(f).alias(f"lo_{f}") for f in FEATURES],
                      *[F.max(f).alias(f"hi_{f}") for f in FEATURES]).first()
    z = [F.try_divide(F.col(f) - F.lit(stats[f"m_{f}"]), F.lit(stats[f"s_{f}"])).alias(f"z_{f}")
         for f in FEATURES]
    mm = [F.try_divide(F.col(f) - F.lit(stats[f"lo_{f}"]), F.lit(stats[f"hi_{f}"] - stats[f"lo_{f}"]))
          .alias(f"mm_{f}") for f in FEATURES]
    sites = ft.OneHotEncoder("site").fit(clean)
    return clean.select("row_id", *z, *mm, *sites.indicator_columns())


def scaled_group_means(spark: SparkSession, base: str) -> DataFrame:
    """Per class, the mean of each feature after zero-filling and min-max scaling."""
    df = read_table(spark, base, "measurements", ["kind", *FEATURES])
    return sm.min_max_scaled_means(df, "kind", FEATURES)


SCALED_GROUP_MEANS_SQL = """
WITH f AS (SELECT kind, {fill} FROM measurements),
b AS (SELECT {bounds} FROM f)
SELECT kind, {means} FROM f, b WHERE kind IS NOT NULL GROUP BY kind
""".format(
    fill=", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}" for c in FEATURES),
    bounds=", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in FEATURES),
    means=", ".join(f"avg(coalesce(({c} - lo_{c}) / nullif(hi_{c} - lo_{c}, 0), 0)) AS {c}" for c in FEATURES))


def block_labels(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """Labels 1..7 in row-id blocks; block 1 takes the remainder rows."""
    df = read_table(spark, base, "measurements", ["row_id"])
    return ft.block_labels(df, ["row_id"], n).select("row_id", "block")


BLOCK_LABELS_SQL = """
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS p, count(*) OVER () AS n FROM measurements)
SELECT row_id, (CASE WHEN p < n - 6 * (n // 7) THEN 1
                     ELSE 2 + (p - (n - 6 * (n // 7))) // greatest(n // 7, 1) END)::INT AS block FROM r
"""


def gaussian_column(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """One seeded standard normal draw per measurement row."""
    df = read_table(spark, base, "measurements", ["row_id"])
    return df.select("row_id", seeded_normal(seed, "row_id").alias("z"))


def sequence_tensor(spark: SparkSession, base: str) -> DataFrame:
    """Each row's features as a one-step sequence ``[[f1, f2, f3, f4]]`` (missing as 0)."""
    df = read_table(spark, base, "measurements", ["row_id", "kind", *FEATURES])
    step = F.array(*[F.coalesce(nan_to_null(f), F.lit(0.0)) for f in FEATURES])
    return df.select("row_id", F.array(step).alias("seq"), F.col("kind").alias("label"))


def sample_exact(spark: SparkSession, base: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A seeded uniform sample of exactly min(n, rows) comments."""
    df = read_table(spark, base, "comments", ["comment_id", "body"])
    return sp.sample_exact(df, ["comment_id"], n, seed)


def shuffle_rows(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Every comment once, at its position in a seeded random permutation."""
    df = read_table(spark, base, "comments", ["comment_id"])
    return sp.shuffle_rows(df, ["comment_id"], seed).select("comment_id", "pos")


def holdout_split(spark: SparkSession, base: str, n: int = 2000, seed: int = SEED,
                  out_dir: str | None = None) -> DataFrame:
    """Move a seeded random set of min(n, rows) files into validation; the rest train.

    The train and validation file lists are written as one table partitioned
    by ``split`` (one folder per list) and the flags are returned.
    """
    files = read_table(spark, base, "media_files", ["file_id", "folder", "file_name"])
    flagged = sp.holdout_flags(files, ["file_id"], n, seed)
    target = out_dir or new_work_dir(spark, "holdout_split")
    (flagged.withColumn("split", F.when(F.col("is_valid"), "validation").otherwise("train"))
     .select("file_id", "folder", "file_name", "split")
     .write.mode("errorifexists").partitionBy("split").parquet(target))
    return spark.read.parquet(target).select(
        "file_id", (F.col("split") == "validation").alias("is_valid"))

GAUSSIAN_COLUMN_SQL = "SELECT row_id, sqrt(-2 * ln(1 - {ua})) * cos(2 * pi() * {ub}) AS z FROM measurements".format(
    ua=SEEDED_U_SQL.format(seed=f"{SEED}:a", key="row_id"), ub=SEEDED_U_SQL.format(seed=f"{SEED}:b", key="row_id"))

SEQUENCE_TENSOR_SQL = "SELECT row_id, [[{steps}]] AS seq, kind AS label FROM measurements".format(
    steps=", ".join(f"coalesce(CASE WHEN isnan({f}) THEN NULL ELSE {f} END, 0.0)" for f in FEATURES))

SAMPLE_EXACT_SQL = "SELECT comment_id, body FROM comments ORDER BY {u}, comment_id LIMIT 1000".format(
    u=SEEDED_U_SQL.format(seed=SEED, key="comment_id"))

SHUFFLE_ROWS_SQL = "SELECT comment_id, row_number() OVER (ORDER BY {u}, comment_id) - 1 AS pos FROM comments".format(
    u=SEEDED_U_SQL.format(seed=SEED, key="comment_id"))

HOLDOUT_SPLIT_SQL = """
SELECT file_id, file_id IN (SELECT file_id FROM media_files ORDER BY {u}, file_id LIMIT 2000) AS is_valid
FROM media_files
""".format(u=SEEDED_U_SQL.format(seed=SEED, key="file_id"))
