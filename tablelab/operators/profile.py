"""Data profiling and data contracts: missing values, constants, keys, correlations.

Profiles of many columns are computed in a single aggregate pass (one
conditional aggregate per column) and then unpivoted to long form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from tablelab.functions.columns import nan_to_null, timestamp_text


class DuplicateKeyError(ValueError):
    """Raised when a required uniqueness check finds repeated keys."""


def _stack(row_df: DataFrame, names: Sequence[str], value_cols: Sequence[Sequence[str]],
           out: Sequence[str]) -> DataFrame:
    """Unpivot one wide row into one row per name."""
    structs = [F.struct(F.lit(n).alias(out[0]), *[F.col(c).alias(o) for c, o in zip(cols, out[1:])])
               for n, cols in zip(names, value_cols)]
    return row_df.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Count and share of null (or NaN, for floating columns) values per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        cond = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f"_m{i}"))
    row = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    long = _stack(row, names, [[f"_m{i}", "_rows"] for i in range(len(names))],
                  ["column_name", "missing", "_rows"])
    return long.select("column_name", "missing", (F.col("missing") / F.col("_rows")).alias("share"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct non-null value, and that value as text.

    ``min == max`` over non-null values is the same test as one distinct value,
    with no distinct-count shuffle.
    """
    aggs = []
    texts = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            as_text = timestamp_text(c)
        else:
            as_text = c.cast("string")
        texts.append(as_text)
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                 F.min(as_text).alias(f"_t{i}")]
    row = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    structs = [F.struct(F.lit(n).alias("column_name"),
                        ((F.col(f"_lo{i}") == F.col(f"_hi{i}"))).alias("_const"),
                        F.col(f"_t{i}").alias("value")) for i, n in enumerate(names)]
    long = row.select(F.inline(F.array(*structs)))
    return long.filter(F.coalesce("_const", F.lit(False))).select("column_name", "value")


def assert_no_constant_columns(df: DataFrame) -> None:
    """Raise ``ValueError`` when any column is constant."""
    rows = constant_columns(df).collect()
    if rows:
        raise ValueError("constant columns: " + ", ".join(r["column_name"] for r in rows))


def repeated_keys(df: DataFrame, key_cols: Sequence[str], check_name: str) -> DataFrame:
    """Key values with two or more rows; keys with a null part are skipped."""
    keyed = df.select(*key_cols)
    for k in key_cols:
        keyed = keyed.filter(F.col(k).isNotNull())
    parts = []
    for field in keyed.schema.fields:
        c = F.col(field.name)
        parts.append(timestamp_text(c) if isinstance(field.dataType, (TimestampType, TimestampNTZType))
                     else c.cast("string"))
    counts = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("rows")).filter("rows >= 2")
    return counts.select(F.lit(check_name).alias("check_name"),
                         F.concat_ws("|", *parts).alias("key_text"), "rows")


def key_uniqueness(checks: Mapping[str, tuple[DataFrame, Sequence[str]]],
                   required: Sequence[str] = ()) -> DataFrame:
    """Union of :func:`repeated_keys` over named checks.

    Checks listed in ``required`` fail the run with :class:`DuplicateKeyError`
    when they find a repeated key (one small ``limit(1)`` probe each).
    """
    out = None
    for name, (df, cols) in checks.items():
        rep = repeated_keys(df, cols, name)
        if name in required and rep.limit(1).count() > 0:
            raise DuplicateKeyError(f"check {name} found repeated keys")
        out = rep if out is None else out.unionByName(rep)
    return out


def is_unique(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Whether non-null keys identify rows uniquely."""
    return repeated_keys(df, key_cols, "check").limit(1).count() == 0


def pair_correlations(df: DataFrame, columns: Sequence[str], drop_unit: float = 1e-12) -> DataFrame:
    """Pearson correlation of every column pair over pairwise-complete rows.

    One aggregate computes ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` for all
    pairs (NaN counts as missing); constant columns give null and are dropped,
    as are pairs with ``|corr| >= 1 - drop_unit``.
    """
    cols = list(columns)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_sxy(b, a).alias(f"_xy{k}"), F.regr_sxx(b, a).alias(f"_xx{k}"),
                 F.regr_syy(b, a).alias(f"_yy{k}")]
    row = clean.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                        F.try_divide(F.col(f"_xy{k}"), F.sqrt(F.col(f"_xx{k}") * F.col(f"_yy{k}")))
                        .alias("corr")) for k, (a, b) in enumerate(pairs)]
    long = row.select(F.inline(F.array(*structs)))
    long = long.withColumn("abs", F.abs("corr"))
    return long.filter(F.col("corr").isNotNull() & ~F.isnan("corr") & (F.col("abs") < 1 - drop_unit)) \
        .orderBy(F.desc("abs"))


def level_jaccard(df: DataFrame, a: str, b: str) -> DataFrame:
    """Jaccard overlap of each co-occurring (a level, b level) pair.

    ``either = rows with a + rows with b - rows with both``; marginals count
    rows where the other column is null.  One grouped count over (a, b),
    nulls included, is the only pass over the rows; the marginals are window
    sums over that small table, and only pairs seen together give rows, so
    no cross product of levels is built.
    """
    from pyspark.sql import Window

    pairs = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_both"))
    na = F.sum("_both").over(Window.partitionBy(a))
    nb = F.sum("_both").over(Window.partitionBy(b))
    out = pairs.select(a, b, "_both", na.alias("_na"), nb.alias("_nb")) \
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    return out.select(a, b, (F.col("_both") / (F.col("_na") + F.col("_nb") - F.col("_both"))).alias("jaccard"))


def unparseable_integers(df: DataFrame, text_col: str) -> DataFrame:
    """Rows whose non-null text is not an optionally signed run of ASCII digits.

    Surrounding white space is allowed; any length of digits counts, so the
    test is a pattern, not a cast (which would reject very long numbers).
    """
    ok = F.col(text_col).rlike(r"^\s*[+-]?[0-9]+\s*$")
    return df.filter(F.col(text_col).isNotNull() & ~ok)


def profile_by_target(df: DataFrame, target: str, numeric: Sequence[str], text: Sequence[str],
                      max_levels: int = 100) -> DataFrame:
    """Per target level: five-number summaries of numeric columns, level counts of text columns.

    Text columns with more than ``max_levels`` distinct values are skipped
    (their distinct count is one small aggregate).
    """
    from tablelab.operators.summaries import five_numbers

    rows = df.filter(F.col(target).isNotNull())
    long = rows.select(target, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in numeric])).alias("_f")).select(target, "_f.feature", "_f.value")
    stats = five_numbers(long, [target, "feature"], "value")
    names = ["min", "q1", "median", "q3", "max"]
    num = stats.select(target, "feature", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.lit(None).cast("string").alias("level"),
                 F.col(s).alias("value")) for s in names])))
    out = num
    if text:
        counts = rows.agg(*[F.count_distinct(c).alias(c) for c in text]).first()
        for c in text:
            if counts[c] is None or counts[c] > max_levels:
                continue
            lv = rows.groupBy(target, F.col(c).cast("string").alias("level")).agg(
                F.count(F.lit(1)).cast("double").alias("value"))
            out = out.unionByName(lv.select(target, F.lit(c).alias("feature"), F.lit("count").alias("stat"),
                                            "level", "value"))
    return out
