"""Recommender evaluation jobs: recommender scores (``item_scores``) against ratings (``item_relevance``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators import recommend as rc
from tablelab.sources.tables import read_table

#: Ratings at or above this mark an item relevant.
RELEVANT_RATING = 3.0


def _labelled(spark, base):
    truth = read_table(spark, base, "item_relevance", ["user_id", "item_id", "rating"])
    scores = read_table(spark, base, "item_scores", ["user_id", "item_id", "score"])
    relevant = rc.relevant_pairs(truth, "user_id", "item_id", "rating", RELEVANT_RATING)
    return rc.label_scores(scores, relevant, "user_id", "item_id")


def user_auc(spark: SparkSession, base: str) -> DataFrame:
    """Ranking AUC per user of recommender scores against rated relevance."""
    return rc.user_auc(_labelled(spark, base), "user_id")


USER_AUC_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id FROM item_relevance WHERE rating >= 3),
l AS (SELECT s.user_id, s.score, (r.item_id IS NOT NULL)::INT AS rel FROM item_scores s
      LEFT JOIN r USING (user_id, item_id)),
u AS (SELECT DISTINCT user_id FROM item_scores),
p AS (SELECT a.user_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS won,
             count(*) AS pairs
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.rel = 1 AND b.rel = 0
      WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY 1),
c AS (SELECT user_id, count(*) FILTER (WHERE rel = 1 AND score IS NOT NULL) AS npos,
             count(*) FILTER (WHERE rel = 0 AND score IS NOT NULL) AS nneg FROM l GROUP BY 1)
SELECT u.user_id, CASE WHEN coalesce(npos, 0) = 0 THEN 0.5 WHEN nneg = 0 THEN NULL ELSE won / pairs END AS auc
FROM u LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id)
"""


def pooled_auc(spark: SparkSession, base: str) -> DataFrame:
    """One AUC of recommender scores against relevance over all scored cells."""
    return rc.pooled_auc(_labelled(spark, base))


def precision_at_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Share of predicted positives in each user's top ten that are relevant."""
    return rc.precision_recall_at_k(_labelled(spark, base), "user_id", "item_id", k).select("user_id", "precision")


def recall_at_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Share of relevant items in each user's top ten that are also predicted positive."""
    return rc.precision_recall_at_k(_labelled(spark, base), "user_id", "item_id", k).select("user_id", "recall")


_TOP_K_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id FROM item_relevance WHERE rating >= 3),
t AS (SELECT s.user_id, coalesce(s.score > 0, false) AS pp, r.item_id IS NOT NULL AS rel,
             row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC NULLS LAST, s.item_id) AS rk
      FROM item_scores s LEFT JOIN r USING (user_id, item_id)),
a AS (SELECT user_id, count(*) FILTER (WHERE pp AND rel) AS tp, count(*) FILTER (WHERE pp) AS npp,
             count(*) FILTER (WHERE rel) AS nrel FROM t WHERE rk <= 10 GROUP BY 1)
"""

PRECISION_AT_K_SQL = _TOP_K_SQL + "SELECT user_id, tp / nullif(npp, 0) AS precision FROM a"
RECALL_AT_K_SQL = _TOP_K_SQL + "SELECT user_id, tp / nullif(nrel, 0) AS recall FROM a"

POOLED_AUC_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id FROM item_relevance WHERE rating >= 3),
l AS (SELECT s.score, (r.item_id IS NOT NULL)::INT AS rel FROM item_scores s LEFT JOIN r USING (user_id, item_id)
      WHERE s.score IS NOT NULL),
c AS (SELECT score, count(*) FILTER (WHERE rel = 0) AS n0, count(*) FILTER (WHERE rel = 1) AS n1 FROM l GROUP BY 1),
w AS (SELECT n1 * (coalesce(sum(n0) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                   + 0.5 * n0) AS won, n0, n1 FROM c)
SELECT sum(won) / (sum(n1) * sum(n0)) AS auc FROM w
"""
