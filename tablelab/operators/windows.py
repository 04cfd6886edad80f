"""Per-entity ordered operators: gaps, runs, lags and rolling means.

Entities of unbounded size (a user's events: one user may hold a tenth of
the log) are ordered with the exact global helpers of
:mod:`tablelab.operators.ordering`, so no task holds a whole entity.
Windows partitioned by the entity are used only where an entity is bounded
by construction, such as a series reduced to one row per week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import seconds_between
from tablelab.operators.ordering import PLACE, attach_neighbours, in_order, running_sums, with_neighbours


def _w(keys: Sequence[str], order_by: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order_by)


def gap_to_next(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                ts_col: str, out_col: str = "duration") -> DataFrame:
    """Seconds from each row to the next row of the same entity; null on the last.

    Entities can be very large (one user may hold a tenth of the events), so
    the next row comes from :func:`with_neighbours` rather than a window
    partitioned by the entity.
    """
    out = with_neighbours(df, keys, order_by, [ts_col], prev_prefix=None, next_prefix="_nx_")
    return out.withColumn(out_col, seconds_between(F.col(ts_col), F.col(f"_nx_{ts_col}"))) \
        .drop(f"_nx_{ts_col}", "_nx_exists")


def gap_to_previous(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    ts_col: str, out_col: str = "time_diff") -> DataFrame:
    """Seconds since the previous row of the same entity; null on the first."""
    out = with_neighbours(df, keys, order_by, [ts_col], prev_prefix="_pv_")
    return out.withColumn(out_col, seconds_between(F.col(f"_pv_{ts_col}"), F.col(ts_col))) \
        .drop(f"_pv_{ts_col}", "_pv_exists")


def collapse_repeats(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     value_col: str) -> DataFrame:
    """Keep the first row of each run of equal values per entity.

    A null value always starts a run of its own.
    """
    out = with_neighbours(df, keys, order_by, [value_col], prev_prefix="_pv_")
    prv = F.col(f"_pv_{value_col}")
    keep = ~F.col("_pv_exists") | F.col(value_col).isNull() | prv.isNull() | (F.col(value_col) != prv)
    return out.filter(keep).drop(f"_pv_{value_col}", "_pv_exists")


def lag_columns(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str,
                lags: int, name: str = "lagged_{col}_{i}") -> DataFrame:
    """``lagged_{col}_{i}`` for i in 1..lags, computed in one projection."""
    w = _w(keys, order_by)
    return df.select("*", *[F.lag(value_col, i).over(w).alias(name.format(col=value_col, i=i))
                            for i in range(1, lags + 1)])


def rolling_mean(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str,
                 length: int, out_col: str) -> DataFrame:
    """Mean of the current and ``length - 1`` previous rows; null unless all are present."""
    w = _w(keys, order_by).rowsBetween(1 - length, 0)
    full = F.count(value_col).over(w) == length
    return df.withColumn(out_col, F.when(full, F.avg(value_col).over(w)))


def expanding_mean(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str,
                   out_col: str) -> DataFrame:
    """Mean of non-null values of all rows up to and including the current."""
    w = _w(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out_col, F.avg(value_col).over(w))


def undifference(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], diff_col: str,
                 seed_col: str, out_col: str = "level") -> DataFrame:
    """Rebuild levels: replace the first difference by the seed, then running sum."""
    w = _w(keys, order_by)
    step = F.when(F.row_number().over(w) == 1, F.col(seed_col)).otherwise(F.col(diff_col))
    tmp = df.withColumn("_step", step)
    return tmp.withColumn(out_col, F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .drop("_step")


def consecutive_runs(df: DataFrame, key: str, order_col: str, index_col: str,
                     out_col: str = "run") -> DataFrame:
    """Number runs of consecutive integers per entity, ids continuing across entities.

    A run breaks when the entity changes or ``index_col`` is not the previous
    value + 1.  Breaks are found and counted along one global sort.
    """
    rows = attach_neighbours(in_order(df, [key, order_col]), [key], [index_col], prev_prefix="_pv_")
    prev = F.col(f"_pv_{index_col}")
    rows = rows.withColumn("_brk", F.when(prev.isNull() | (F.col(index_col) != prev + 1), 1).otherwise(0))
    return running_sums(rows, [], ["_brk"], [out_col]).drop("_brk", f"_pv_{index_col}", "_pv_exists", *PLACE)


def adjacent_groups(df: DataFrame, order_by: Sequence[str], value_col: str,
                    out_col: str = "group") -> DataFrame:
    """Number groups of adjacent equal values in a global order, from 1."""
    rows = attach_neighbours(in_order(df, order_by), [], [value_col], prev_prefix="_pv_")
    same = F.col("_pv_exists") & F.col(value_col).eqNullSafe(F.col(f"_pv_{value_col}"))
    rows = rows.withColumn("_chg", F.when(same, 0).otherwise(1))
    return running_sums(rows, [], ["_chg"], [out_col]).drop("_chg", f"_pv_{value_col}", "_pv_exists", *PLACE)
