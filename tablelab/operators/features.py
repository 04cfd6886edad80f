"""Feature encoding: indicators, dense codes, reduced cardinality, fitted stages.

Stages with learned state follow the ``fit`` / ``transform`` shape of
``pyspark.ml``: ``fit`` runs one small aggregate and keeps only bounded
metadata (levels, bounds), ``transform`` is a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.ordering import global_rank


class OneHotModel:
    """Fitted indicator encoder: ``{column}_{level}`` columns, 1 on an exact match."""

    def __init__(self, column: str, levels: Sequence[str]):
        self.column = column
        self.levels = list(levels)

    def indicator_columns(self) -> list[Column]:
        c = F.col(self.column)
        return [F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{self.column}_{lv}")
                for lv in self.levels]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Kept columns plus the indicators; null and unseen values give all zeros."""
        return df.select(*keep, *self.indicator_columns())

    def save(self, spark, path: str) -> None:
        """Store the fitted levels as a small table so later tables get the same columns."""
        rows = [(self.column, i, lv) for i, lv in enumerate(self.levels)]
        spark.createDataFrame(rows, "column string, idx int, level string") \
            .coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "OneHotModel":
        rows = spark.read.parquet(path).orderBy("idx").collect()
        return cls(rows[0]["column"], [r["level"] for r in rows])


class OneHotEncoder:
    """Learns the distinct non-null levels of a column; each becomes a column of the result."""

    def __init__(self, column: str, order: Sequence[str] | None = None):
        self.column, self.order = column, order

    def fit(self, df: DataFrame) -> OneHotModel:
        levels = df.select(self.column).filter(F.col(self.column).isNotNull()).distinct().collect()
        found = sorted(r[0] for r in levels)
        if self.order:
            found = [lv for lv in self.order if lv in found] + [lv for lv in found if lv not in self.order]
        return OneHotModel(self.column, found)


def undummy(df: DataFrame, columns: Sequence[str], out_col: str = "top") -> DataFrame:
    """Name of the largest of ``columns`` per row; ties go to the earlier column."""
    best = F.greatest(*[F.col(c) for c in columns])
    pick = F.lit(None).cast("string")
    for c in reversed(columns):
        pick = F.when(F.col(c) == best, F.lit(c)).otherwise(pick)
    return df.withColumn(out_col, pick)


def dense_codes(df: DataFrame, column: str, code_col: str = "code") -> DataFrame:
    """Dictionary of distinct non-null values to 0-based codes in ascending order.

    The dictionary stays a table; codes come from the exact distributed rank.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_rank(values, [column], rank_col=code_col)


def sparse_crosstab(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Coordinate matrix of ``value`` by the dense codes of two columns; cells add up.

    Values are summed per ``(row, col)`` first, so the code joins see one row
    per non-empty cell.
    """
    cells = df.groupBy(row, col).agg(F.sum(value).alias("value"))
    rows = dense_codes(df, row, "row")
    cols = dense_codes(df, col, "col")
    return cells.join(rows, row).join(cols, col).select("row", "col", "value")


def reduce_cardinality(df: DataFrame, column: str, n: int, out_col: str | None = None,
                       other: str = "other") -> DataFrame:
    """At most ``n`` levels: unchanged when already small enough.

    Text columns keep their ``n - 1`` most frequent levels and relabel the rest
    ``other``; numeric columns become ``n`` equal-width bins (lower edges).
    Only the distinct count and the kept levels or bounds reach the driver.
    """
    out_col = out_col or column
    distinct = df.agg(F.count_distinct(column).alias("d")).first()["d"]
    if distinct <= n:
        return df.withColumn(out_col, F.col(column))
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        top = (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
               .orderBy(F.desc("_c"), F.asc(column)).limit(n - 1).collect())
        keep = [r[0] for r in top]
        return df.withColumn(out_col, F.when(F.col(column).isin(keep), F.col(column)).otherwise(F.lit(other)))
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    width = (float(hi) - float(lo)) / n or 1.0
    b = F.least(F.floor((F.col(column) - F.lit(float(lo))) / width), F.lit(n - 1))
    return df.withColumn(out_col, F.lit(float(lo)) + b * F.lit(width))


def block_labels(df: DataFrame, order_by: Sequence[str], n: int, out_col: str = "block") -> DataFrame:
    """Labels 1..n in position blocks of ``N // n`` rows; block 1 takes the remainder.

    Only the row count reaches the driver; positions come from the exact
    distributed rank.
    """
    total = df.count()
    b = total // n
    first = total - (n - 1) * b
    ranked = global_rank(df, order_by, rank_col="_p")
    label = F.when(F.col("_p") < first, F.lit(1)).otherwise(
        F.lit(2) + ((F.col("_p") - first) / F.lit(max(b, 1))).cast("int"))
    return ranked.withColumn(out_col, label.cast("int")).drop("_p")
