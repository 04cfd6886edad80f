"""Profiling, data-contract and relational jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import profile as pf
from tablelab.operators import relational as rel
from tablelab.sources.tables import MissingColumnsError, missing_columns, read_table

FEATURES = ["stem_len", "stem_wid", "leaf_len", "leaf_wid"]


def missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of missing values in every column of the event log."""
    return pf.missing_counts(read_table(spark, base, "app_events"))


MISSING_COUNTS_SQL = """
SELECT column_name, missing, missing / total AS share FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE event_id IS NULL) AS event_id,
    count(*) FILTER (WHERE user_id IS NULL) AS user_id,
    count(*) FILTER (WHERE event_ts IS NULL) AS event_ts,
    count(*) FILTER (WHERE received_ts IS NULL) AS received_ts,
    count(*) FILTER (WHERE event_name IS NULL) AS event_name,
    count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS value,
    count(*) FILTER (WHERE device IS NULL) AS device,
    count(*) FILTER (WHERE props IS NULL) AS props
  FROM app_events) UNPIVOT (missing FOR column_name IN
    (event_id, user_id, event_ts, received_ts, event_name, value, device, props))
"""


def constant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the account table that hold exactly one distinct non-null value."""
    return pf.constant_columns(read_table(spark, base, "user_accounts"))


def key_uniqueness(spark: SparkSession, base: str, required: tuple = ()) -> DataFrame:
    """Repeated values of candidate keys (event id; series key and week).

    Checks named in ``required`` fail the run when they find a repeated key.
    """
    events = read_table(spark, base, "app_events", ["event_id"])
    points = read_table(spark, base, "series_points", ["series_key", "ds"])
    return pf.key_uniqueness({"app_events.event_id": (events, ["event_id"]),
                              "series_points.series_key,ds": (points, ["series_key", "ds"])},
                             required=required)


KEY_UNIQUENESS_SQL = """
SELECT 'app_events.event_id' AS check_name, event_id::VARCHAR AS key_text, count(*) AS rows
FROM app_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
UNION ALL
SELECT 'series_points.series_key,ds', series_key || '|' || strftime(ds, '%Y-%m-%d %H:%M:%S'), count(*)
FROM series_points WHERE series_key IS NOT NULL AND ds IS NOT NULL GROUP BY series_key, ds HAVING count(*) >= 2
"""


def top_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of measurement columns ranked by absolute Pearson correlation."""
    df = read_table(spark, base, "measurements", FEATURES + ["kind"])
    return pf.pair_correlations(df, FEATURES + ["kind"])


def category_jaccard(spark: SparkSession, base: str) -> DataFrame:
    """Jaccard overlap between each plan level and each segment level of accounts."""
    return pf.level_jaccard(read_table(spark, base, "user_accounts", ["plan", "segment"]), "plan", "segment")


CATEGORY_JACCARD_SQL = """
WITH b AS (SELECT plan, segment, count(*) AS both_n FROM user_accounts
           WHERE plan IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2),
p AS (SELECT plan, count(*) AS np FROM user_accounts WHERE plan IS NOT NULL GROUP BY 1),
s AS (SELECT segment, count(*) AS ns FROM user_accounts WHERE segment IS NOT NULL GROUP BY 1)
SELECT plan, segment, both_n / (np + ns - both_n) AS jaccard FROM b JOIN p USING (plan) JOIN s USING (segment)
"""


def profile_by_target(spark: SparkSession, base: str) -> DataFrame:
    """Per class: five-number summaries of each measure and counts of each site."""
    df = read_table(spark, base, "measurements", FEATURES + ["site", "kind"])
    return pf.profile_by_target(df, "kind", FEATURES, ["site"], max_levels=100).select(
        "kind", "feature", "stat", "level", "value")


def unparseable_integers(spark: SparkSession, base: str) -> DataFrame:
    """Typed width values that do not parse as integers."""
    df = read_table(spark, base, "media_files", ["file_id", "width_text"])
    return pf.unparseable_integers(df, "width_text")


UNPARSEABLE_INTEGERS_SQL = """
SELECT file_id, width_text FROM media_files
WHERE width_text IS NOT NULL AND NOT regexp_full_match(width_text, '\\s*[+-]?[0-9]+\\s*')
"""


REQUIRED_COLUMNS = {
    "app_events": ["user_id", "event_ts", "event_name", "value"],
    "user_accounts": ["user_id", "signup_ts", "end_ts"],
}


def required_columns_report(spark: SparkSession, base: str, required=None) -> DataFrame:
    """One row per required column that a table lacks (exact, case-sensitive names).

    Only schemas are read; no data is scanned.
    """
    required = required or REQUIRED_COLUMNS
    tables = {name: read_table(spark, base, name) for name in required}
    missing = missing_columns(tables, required)
    return spark.createDataFrame(missing, "table_name string, column_name string")


def required_columns_check(spark: SparkSession, base: str, required=None) -> DataFrame:
    """Validate required columns, raising :class:`MissingColumnsError` naming each one."""
    report = required_columns_report(spark, base, required)
    missing = [tuple(r) for r in report.collect()]
    if missing:
        raise MissingColumnsError(missing)
    return report


def join_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of scores -> accounts -> comments as each join becomes inner."""
    scores = read_table(spark, base, "model_scores", ["user_id"])
    users = read_table(spark, base, "user_accounts", ["user_id"])
    comments = read_table(spark, base, "comments", ["user_id"])
    return rel.join_audit(scores, [(users, "user_id"), (comments, "user_id")], "user_id")


JOIN_AUDIT_SQL = """
SELECT 0 AS i, count(*) AS rows FROM model_scores m LEFT JOIN user_accounts u ON u.user_id = m.user_id
  LEFT JOIN comments c ON c.user_id = m.user_id
UNION ALL
SELECT 1, count(*) FROM model_scores m JOIN user_accounts u ON u.user_id = m.user_id
  LEFT JOIN comments c ON c.user_id = m.user_id
UNION ALL
SELECT 2, count(*) FROM model_scores m JOIN user_accounts u ON u.user_id = m.user_id
  JOIN comments c ON c.user_id = m.user_id
"""


def merge_all(spark: SparkSession, base: str) -> DataFrame:
    """Accounts left-joined with per-user score and comment summaries."""
    users = read_table(spark, base, "user_accounts", ["user_id", "plan"])
    scores = read_table(spark, base, "model_scores", ["user_id", "score"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean_score"))
    comments = read_table(spark, base, "comments", ["user_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_comments"))
    return rel.merge_all([users, scores, comments], ["user_id"], "left")


MERGE_ALL_SQL = """
SELECT u.user_id, u.plan, s.n_scores, s.mean_score, c.n_comments FROM user_accounts u
LEFT JOIN (SELECT user_id, count(*) AS n_scores, avg(score) AS mean_score FROM model_scores GROUP BY 1) s
  USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n_comments FROM comments GROUP BY 1) c USING (user_id)
"""


def zip_columns(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows and measurement rows side by side by position in row-id order."""
    left = read_table(spark, base, "model_scores", ["row_id", "score"]) \
        .withColumnRenamed("row_id", "left_row_id")
    right = read_table(spark, base, "measurements", ["row_id", "leaf_len"]) \
        .withColumnRenamed("row_id", "right_row_id")
    out = rel.zip_by_position(left, right, ["left_row_id"], ["right_row_id"])
    return out.select("pos", "left_row_id", "score", "right_row_id", "leaf_len")


ZIP_COLUMNS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id AS left_row_id, score FROM model_scores),
r AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id AS right_row_id, leaf_len FROM measurements)
SELECT coalesce(l.pos, r.pos) AS pos, left_row_id, score, right_row_id, leaf_len FROM l FULL JOIN r USING (pos)
"""


def select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Accounts projected to user_id, plan and segment."""
    return rel.select_columns(read_table(spark, base, "user_accounts"), ["user_id", "plan", "segment"])


def drop_if_present(spark: SparkSession, base: str) -> DataFrame:
    """Accounts without referrer and country (the absent end_ts is ignored)."""
    return rel.drop_if_present(read_table(spark, base, "user_accounts"), ["referrer", "country", "end_ts"])


def union_tables(spark: SparkSession, base: str) -> DataFrame:
    """Ratings and recommender scores stacked by column name with their source."""
    ratings = read_table(spark, base, "item_relevance", ["user_id", "item_id", "rating"]) \
        .withColumn("source", F.lit("item_relevance"))
    scores = read_table(spark, base, "item_scores", ["user_id", "item_id", "score"]) \
        .withColumn("source", F.lit("item_scores"))
    out = rel.union_by_name(ratings, scores)
    return out.select("user_id", "item_id", "rating", "score", "source")


UNION_TABLES_SQL = """
SELECT user_id, item_id, rating, NULL::DOUBLE AS score, 'item_relevance' AS source FROM item_relevance
UNION ALL
SELECT user_id, item_id, NULL::DOUBLE, score, 'item_scores' FROM item_scores
"""


def rows_at_positions(spark: SparkSession, base: str,
                      positions=(0, 10, 100, 1000, 10000, 100000)) -> DataFrame:
    """Comments at given 0-based positions in (posted_ts, comment_id) order."""
    df = read_table(spark, base, "comments", ["comment_id", "posted_ts"])
    return rel.rows_at_positions(df, ["posted_ts", "comment_id"], positions).select("pos", "comment_id")


ROWS_AT_POSITIONS_SQL = """
SELECT pos, comment_id FROM (
  SELECT row_number() OVER (ORDER BY posted_ts, comment_id) - 1 AS pos, comment_id FROM comments)
WHERE pos IN (0, 10, 100, 1000, 10000, 100000)
"""


def set_jaccard(spark: SparkSession, base: str) -> DataFrame:
    """Jaccard similarity of the item sets each user rated and was scored on."""
    rated = read_table(spark, base, "item_relevance", ["user_id", "item_id"])
    scored = read_table(spark, base, "item_scores", ["user_id", "item_id"])
    return rel.set_jaccard(rated, scored, "user_id", "item_id")


SET_JACCARD_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id FROM item_relevance),
b AS (SELECT DISTINCT user_id, item_id FROM item_scores),
j AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, a.item_id IS NOT NULL AND b.item_id IS NOT NULL AS both_sides
      FROM a FULL JOIN b USING (user_id, item_id))
SELECT user_id, count(*) FILTER (WHERE both_sides) / count(*) AS jaccard FROM j GROUP BY 1
"""

CONSTANT_COLUMNS_SQL = """
SELECT column_name, value FROM (
  SELECT 'user_id' AS column_name, min(user_id) = max(user_id) AS one, min(user_id)::VARCHAR AS value
  FROM user_accounts
  UNION ALL SELECT 'signup_ts', min(signup_ts) = max(signup_ts), strftime(min(signup_ts), '%Y-%m-%d %H:%M:%S')
  FROM user_accounts
  UNION ALL SELECT 'cancel_ts', min(cancel_ts) = max(cancel_ts), strftime(min(cancel_ts), '%Y-%m-%d %H:%M:%S')
  FROM user_accounts
  UNION ALL SELECT 'segment', min(segment) = max(segment), min(segment) FROM user_accounts
  UNION ALL SELECT 'plan', min(plan) = max(plan), min(plan) FROM user_accounts
  UNION ALL SELECT 'referrer', min(referrer) = max(referrer), min(referrer) FROM user_accounts
  UNION ALL SELECT 'country', min(country) = max(country), min(country) FROM user_accounts)
WHERE one
"""

TOP_CORRELATIONS_SQL = """
WITH m AS (SELECT stem_len, stem_wid, leaf_len, leaf_wid, kind::DOUBLE AS kind FROM measurements),
c AS ({pairs})
SELECT var1, var2, corr, abs(corr) AS abs FROM c
WHERE corr IS NOT NULL AND NOT isnan(corr) AND abs(corr) < 1 - 1e-12
""".format(pairs=" UNION ALL ".join(
    f"SELECT '{a}' AS var1, '{b}' AS var2, "
    f"corr({b}, {a}) FILTER (WHERE NOT isnan({a}) AND NOT isnan({b})) AS corr FROM m"
    for i, a in enumerate(FEATURES + ["kind"]) for b in (FEATURES + ["kind"])[i + 1:]))

SELECT_COLUMNS_SQL = "SELECT user_id, plan, segment FROM user_accounts"

DROP_IF_PRESENT_SQL = "SELECT user_id, signup_ts, cancel_ts, segment, plan FROM user_accounts"

PROFILE_BY_TARGET_SQL = """
WITH r AS (SELECT * FROM measurements WHERE kind IS NOT NULL),
l AS (UNPIVOT (SELECT kind, stem_len, stem_wid, leaf_len, leaf_wid FROM r)
      ON stem_len, stem_wid, leaf_len, leaf_wid INTO NAME feature VALUE value),
q AS (SELECT kind, feature, min(value) AS "min", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, max(value) AS "max" FROM l WHERE NOT isnan(value) GROUP BY 1, 2)
SELECT kind, feature, stat, NULL::VARCHAR AS level, value
FROM (UNPIVOT q ON "min", q1, median, q3, "max" INTO NAME stat VALUE value)
UNION ALL
SELECT kind, 'site', 'count', site, count(*)::DOUBLE FROM r
WHERE (SELECT count(DISTINCT site) FROM r) <= 100 GROUP BY kind, site
"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT r.table_name, r.column_name FROM (VALUES {pairs}) r(table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = r.table_name AND c.column_name = r.column_name)
""".format(pairs=", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols))
