"""Recommender metrics of scored (user, item) cells against observed relevance.

Relevance is a ``(user, item)`` set; scores are a ``(user, item, score)``
table.  Metrics are computed from counts per distinct score and per-user
top-k windows, so no user x item grid is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.evaluation import auc_from_counts


def relevant_pairs(truth: DataFrame, user: str, item: str, rating: str, threshold: float) -> DataFrame:
    """Distinct (user, item) pairs with any rating at or above ``threshold``."""
    return truth.filter(F.col(rating) >= threshold).select(user, item).distinct() \
        .withColumn("relevant", F.lit(1))


def label_scores(scores: DataFrame, relevant: DataFrame, user: str, item: str) -> DataFrame:
    """Scores with a 0/1 ``relevant`` column (left join on the pair)."""
    return scores.join(relevant, [user, item], "left") \
        .withColumn("relevant", F.coalesce("relevant", F.lit(0)))


def user_auc(labelled: DataFrame, user: str, score: str = "score") -> DataFrame:
    """AUC per user over scored items: 0.5 with no relevant item, null with only relevant."""
    users = labelled.select(user).distinct()
    parts = auc_from_counts(labelled.filter(F.col(score).isNotNull()), [user], "relevant", score)
    out = users.join(parts, user, "left")
    pos, neg = F.coalesce("_pos", F.lit(0)), F.coalesce("_neg", F.lit(0))
    auc = F.when(pos == 0, F.lit(0.5)).when(neg == 0, F.lit(None)) \
        .otherwise(F.col("_won") / (pos.cast("double") * neg))
    return out.select(user, auc.cast("double").alias("auc"))


def pooled_auc(labelled: DataFrame, score: str = "score") -> DataFrame:
    """One AUC over all scored cells (ties count 1/2), from counts per distinct score."""
    parts = auc_from_counts(labelled.filter(F.col(score).isNotNull()), [], "relevant", score)
    return parts.select(F.try_divide(F.col("_won"), F.col("_pos").cast("double") * F.col("_neg")).alias("auc"))


def top_k(labelled: DataFrame, user: str, item: str, k: int, score: str = "score") -> DataFrame:
    """Each user's first ``k`` items by score descending, then item ascending, nulls last.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a user with very many items ships only ``k`` rows per task.
    """
    w = Window.partitionBy(user).orderBy(F.desc_nulls_last(score), F.asc(item))
    return labelled.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def precision_recall_at_k(labelled: DataFrame, user: str, item: str, k: int,
                          score: str = "score") -> DataFrame:
    """Within the top k: predicted positives are ``score > 0`` (sigmoid above 0.5).

    precision = relevant predicted positives / predicted positives;
    recall = predicted-positive relevant items / relevant items (both within
    the top k); null on an empty denominator.
    """
    top = top_k(labelled, user, item, k, score)
    pred = F.coalesce(F.col(score) > 0, F.lit(False))
    rel = F.col("relevant") == 1
    agg = top.groupBy(user).agg(F.count_if(pred & rel).alias("_tp"), F.count_if(pred).alias("_pp"),
                                F.count_if(rel).alias("_rel"))
    return agg.select(user, F.try_divide(F.col("_tp").cast("double"), F.nullif("_pp", F.lit(0))).alias("precision"),
                      F.try_divide(F.col("_tp").cast("double"), F.nullif("_rel", F.lit(0))).alias("recall"))
