"""Metrics of scored tables ``(group..., label, score)``.

Metric operators take scores rather than models, so they work with any
model.  Curves are built from counts per distinct score: rows are reduced to
``(group, score) -> (n0, n1)`` first, and running sums over those counts use
the exact distributed running sums of :mod:`tablelab.operators.ordering`, so
no group's scores are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tablelab.operators.ordering import differ, grouped_cumsum, rank_within


def scored_rows(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with both a score and a label."""
    return df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())


def roc_points(df: DataFrame, keys: Sequence[str], label: str = "label",
               score: str = "score") -> DataFrame:
    """False and true positive rates at every distinct score threshold ``t``.

    A row is called positive when ``score >= t``; tied scores form one point.
    Counts per (group, score) are accumulated in descending score order with
    :func:`grouped_cumsum`, so a model with very many distinct scores is not
    held by one task.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1"))
    run = grouped_cumsum(counts, keys, [F.desc("threshold")], ["_n0", "_n1"], ["_c0", "_c1"])
    totals = run.groupBy(*keys).agg(F.sum("_n0").alias("_t0"), F.sum("_n1").alias("_t1"))
    out = run.join(totals, keys) if keys else run.crossJoin(F.broadcast(totals))
    return out.select(*keys, "threshold",
                      F.try_divide(F.col("_c0").cast("double"), F.col("_t0")).alias("fpr"),
                      F.try_divide(F.col("_c1").cast("double"), F.col("_t1")).alias("tpr"))


def auc_from_counts(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Mann-Whitney AUC per group: P(positive outscores negative), ties 1/2.

    ``label`` is 0/1 (or boolean).  Rows are reduced to counts per distinct
    score and sorted once over all partitions.  Each batch of sorted counts
    gives one row per group, with the pairs won inside the batch; the
    negatives of earlier batches are added to these few rows.
    """
    keys = list(keys)
    lab = F.col(label).cast("int")
    counts = df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.sum(F.when(lab == 0, 1).otherwise(0)).alias("_n0"),
        F.sum(F.when(lab == 1, 1).otherwise(0)).alias("_n1"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = (counts.repartitionByRange(n, *keys, "_s").sortWithinPartitions(*keys, "_s")
            .select(*keys, "_n0", "_n1", F.spark_partition_id().alias("_part")))
    schema = StructType([*[rows.schema[k] for k in keys], StructField("_part", IntegerType()), StructField("_batch", LongType()),
                         StructField("_neg", LongType()), StructField("_pos", LongType()), StructField("_won", DoubleType())])

    def run(batches):
        for i, b in enumerate(b for b in batches if b.num_rows):
            new = np.zeros(b.num_rows, dtype=bool)
            new[0] = True
            for k in keys:
                new[1:] |= differ(b.column(k).slice(1), b.column(k).slice(0, b.num_rows - 1))
            starts = np.flatnonzero(new)
            n0, n1 = b.column("_n0").to_numpy(), b.column("_n1").to_numpy()
            below = np.cumsum(n0) - n0
            below = below - below[starts][np.cumsum(new) - 1]
            yield pa.RecordBatch.from_arrays(
                [*[b.column(k).take(pa.array(starts)) for k in keys], b.column("_part").take(pa.array(starts)),
                 pa.array(np.full(len(starts), i)), pa.array(np.add.reduceat(n0, starts)), pa.array(np.add.reduceat(n1, starts)),
                 pa.array(np.add.reduceat(n1 * (below + 0.5 * n0), starts))], schema.names)

    before = Window.partitionBy(*keys).orderBy("_part", "_batch").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.mapInArrow(run, schema).withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)).cast("double"))
    return pieces.groupBy(*keys).agg(
        F.sum(F.col("_won") + F.col("_pos") * F.col("_below")).alias("_won"), F.sum("_neg").alias("_neg"), F.sum("_pos").alias("_pos"))


def threshold_metrics(df: DataFrame, keys: Sequence[str], thresholds: Sequence[float],
                      label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall and F1 per group at each threshold (``score > t``).

    One aggregate computes all thresholds' counts together; an empty
    denominator gives 0.
    """
    keys = list(keys)
    s, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((s > t) & (y == 1)).alias(f"tp{i}"),
                 F.count_if((s > t) & (y == 0)).alias(f"fp{i}"),
                 F.count_if((s <= t) & (y == 1)).alias(f"fn{i}")]
    agg = df.groupBy(*keys).agg(*aggs)
    structs = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                        F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
               for i, t in enumerate(thresholds)]
    long = agg.select(*keys, F.inline(F.array(*structs)))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = long.select(*keys, "threshold", p.alias("precision"), r.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def confusion_counts(df: DataFrame, keys: Sequence[str], threshold: float = 0.5,
                     label: str = "label", score: str = "score") -> DataFrame:
    """All four (true, predicted) cells per group, zeros included."""
    keys = list(keys)
    pred = (F.col(score) > threshold).cast("int")
    y = F.col(label).cast("int")
    agg = df.groupBy(*keys).agg(*[
        F.count_if((y == t) & (pred == p)).alias(f"c{t}{p}") for t in (0, 1) for p in (0, 1)])
    cells = F.array(*[F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("pred_class"),
                               F.col(f"c{t}{p}").alias("n")) for t in (0, 1) for p in (0, 1)])
    return agg.select(*keys, F.inline(cells))


def decile_table(df: DataFrame, keys: Sequence[str], tiebreak: str, label: str = "label",
                 score: str = "score", groups: int = 10) -> DataFrame:
    """Positional decile table by descending score, per group.

    Rows are ranked inside each group by (score desc, ``tiebreak`` asc) with the
    exact distributed rank, so a group holding most rows is never funnelled
    through one task.  Decile ``d`` is the smallest with ``p <= (N-1) d / 10``.
    Measures are computed unrounded; :func:`round_report` rounds them.
    """
    keys = list(keys)
    ranked = rank_within(df, keys, [F.desc(score), F.asc(tiebreak)], rank_col="_p", size_col="_N")
    p, n = F.col("_p"), F.col("_N")
    dec = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.expr(f"({groups} * _p + _N - 2) div (_N - 1)"))).cast("int")
    per = ranked.withColumn("decile", dec).groupBy(*keys, "decile").agg(
        F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    tot = Window.partitionBy(*keys)
    run = Window.partitionBy(*keys).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    out = per.select(
        *keys, "decile", "min_score", "max_score", "n", "n0", "n1",
        (F.col("n") / F.sum("n").over(tot)).alias("share"),
        (F.sum("n").over(run) / F.sum("n").over(tot)).alias("cum_share"),
        F.try_divide(F.col("n0").cast("double"), F.sum("n0").over(tot)).alias("share0"),
        F.try_divide(F.sum("n0").over(run).cast("double"), F.sum("n0").over(tot)).alias("cum_share0"),
        F.try_divide(F.col("n1").cast("double"), F.sum("n1").over(tot)).alias("share1"),
        F.try_divide(F.sum("n1").over(run).cast("double"), F.sum("n1").over(tot)).alias("cum_share1"),
        (F.col("n1") / F.col("n")).alias("rate"),
        (F.sum("n1").over(tot) / F.sum("n").over(tot)).alias("_base"))
    return (out.withColumn("ks", F.col("cum_share1") - F.col("cum_share0"))
            .withColumn("lift_index", F.try_divide(100.0 * F.col("rate"), F.col("_base")))
            .drop("_base"))


def round_report(df: DataFrame, columns: Sequence[str], places: int = 2) -> DataFrame:
    """Round the named double columns (half away from zero)."""
    return df.select(*[F.round(c, places).alias(c) if c in columns else F.col(c) for c in df.columns])
