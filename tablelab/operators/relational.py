"""Joins, unions and projections over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.ordering import global_rank


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``columns``; if any is absent, an empty table with those names.

    The empty fallback keeps the present columns' types and types absent ones
    as strings; it is planned as an empty local relation, so nothing is read.
    """
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df.select(*columns)
    spark = df.sparkSession
    types = dict(df.dtypes)
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([], schema)


def drop_if_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns that exist; ignore the others."""
    return df.drop(*[c for c in columns if c in df.columns])


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union-all aligned by column name; absent columns become null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def merge_all(tables: Sequence[DataFrame], on: Sequence[str], how: str = "left") -> DataFrame:
    """Left-deep equi-join of several tables on the same keys.

    Null keys match each other (null-safe equality).  For right and outer
    joins the key columns are coalesced from both sides.
    """
    out = tables[0]
    for t in tables[1:]:
        cond = [out[k].eqNullSafe(t[k]) for k in on]
        joined = out.join(t, cond, how)
        keys = [F.coalesce(out[k], t[k]).alias(k) if how in ("right", "outer", "full") else out[k]
                for k in on]
        others = [out[c] for c in out.columns if c not in on] + [t[c] for c in t.columns if c not in on]
        out = joined.select(*keys, *others)
    return out


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Put two tables side by side by row position; the shorter side is padded with nulls.

    Positions come from the exact distributed rank of each side, then a full
    outer equi-join on position.
    """
    lr = global_rank(left, left_order, rank_col=pos_col)
    rr = global_rank(right, right_order, rank_col=pos_col)
    return lr.join(rr, pos_col, "full")


def join_audit(base: DataFrame, steps: Sequence[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Row counts of a join chain when the first ``i`` joins are inner and the rest left.

    Every step joins on ``key`` of the base table.  Instead of materialising the
    multiplied rows, each table is reduced to its row count per key, and the
    chain's row count is ``sum(n_base * prod(f_i(n_i)))`` with ``f = n`` for an
    inner join and ``max(n, 1)`` for a left join: one row per key, no fan-out.
    """
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n0"))
    for i, (t, k) in enumerate(steps, start=1):
        ci = t.groupBy(F.col(k).alias(key)).agg(F.count(F.lit(1)).alias(f"_n{i}"))
        counts = counts.join(ci, counts[key].eqNullSafe(ci[key]) & counts[key].isNotNull(), "left") \
            .drop(ci[key])
    m = len(steps)
    aggs = []
    for i in range(m + 1):
        prod = F.col("_n0").cast("long")
        for s in range(1, m + 1):
            n = F.coalesce(F.col(f"_n{s}"), F.lit(0)).cast("long")
            prod = prod * (n if s <= i else F.greatest(n, F.lit(1)))
        aggs.append(F.sum(prod).alias(f"v{i}"))
    row = counts.agg(*aggs)
    return row.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"),
                                                  F.coalesce(F.col(f"v{i}"), F.lit(0)).alias("rows"))
                                         for i in range(m + 1)])))


def set_jaccard(a: DataFrame, b: DataFrame, key: str, item: str) -> DataFrame:
    """Jaccard similarity of the item sets of each key in two tables.

    Computed from counts, not collected sets: distinct (key, item) pairs are
    tagged with their side, ``|A and B|`` is the number of items on both sides
    and ``|A or B|`` the number of distinct items, so no key's set is ever
    held in one row.
    """
    sa = a.select(key, item).distinct().withColumn("_a", F.lit(1))
    sb = b.select(key, item).distinct().withColumn("_b", F.lit(1))
    both = sa.join(sb, [key, item], "full")
    return both.groupBy(key).agg(
        F.try_divide(F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).cast("double"),
                     F.count(F.lit(1))).alias("jaccard"))


def rows_at_positions(df: DataFrame, order_by: Sequence[str], positions: Sequence[int],
                      pos_col: str = "pos") -> DataFrame:
    """Rows at the given 0-based positions of an ordered table (past the end: none)."""
    ranked = global_rank(df, order_by, rank_col=pos_col)
    return ranked.filter(F.col(pos_col).isin([int(p) for p in positions]))
