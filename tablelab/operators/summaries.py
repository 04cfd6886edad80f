"""Grouped summaries, distributions and time profiles.

Every summary is a hash aggregate (with map-side partial aggregation) over the
grouping keys; shares use totals that come from the aggregated rows, never a
second scan of the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import iso_weekday
from tablelab.operators.quantiles import exact_quantiles


def with_grand_total(agg: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Attach the sum of ``value_col`` over all rows of an aggregated table.

    The total is a one-row table, broadcast to the aggregated rows.
    """
    total = agg.agg(F.sum(value_col).alias(out_col))
    return agg.crossJoin(F.broadcast(total))


def group_sum(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
              count_col: str | None = "n") -> DataFrame:
    """Row count and sums of ``value_cols`` per key (null keys form a group)."""
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [F.sum(c).alias(f"{c}_sum") for c in value_cols]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def level_counts(df: DataFrame, level: Column | str, name: str) -> DataFrame:
    """Rows per level and each level's share of all rows, most frequent first."""
    lvl = F.col(level) if isinstance(level, str) else level
    agg = df.groupBy(lvl.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    out = with_grand_total(agg, "n", "_total")
    return (out.select(name, "n", (F.col("n") / F.col("_total")).alias("share"))
            .orderBy(F.desc("n"), F.asc_nulls_last(name)))


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Two-way counts with shares by row, by column and of the total."""
    agg = df.groupBy(row, column).agg(F.count(F.lit(1)).alias("n"))
    by_row = F.sum("n").over(Window.partitionBy(row))
    by_col = F.sum("n").over(Window.partitionBy(column))
    out = with_grand_total(agg, "n", "_total")
    return out.select(row, column, "n",
                      (F.col("n") / by_row).alias("row_share"),
                      (F.col("n") / by_col).alias("col_share"),
                      (F.col("n") / F.col("_total")).alias("total_share"))


def min_max_scaled_means(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Fill null/NaN with 0, min-max scale over the whole table, mean per group.

    A constant column scales to 0.  Rows with a null group are dropped after
    scaling, so they still shape the scale.
    """
    filled = df.select(group, *[F.when(F.col(f).isNull() | F.isnan(f), 0.0)
                                .otherwise(F.col(f)).alias(f) for f in features])
    bounds = filled.agg(*[F.min(f).alias(f"_lo_{f}") for f in features],
                        *[F.max(f).alias(f"_hi_{f}") for f in features])
    scaled = filled.crossJoin(F.broadcast(bounds)).select(
        group, *[F.coalesce(F.try_divide(F.col(f) - F.col(f"_lo_{f}"),
                                         F.col(f"_hi_{f}") - F.col(f"_lo_{f}")), F.lit(0.0)).alias(f)
                 for f in features])
    return scaled.filter(F.col(group).isNotNull()).groupBy(group).agg(
        *[F.avg(f).alias(f) for f in features])


def box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR, and outlier counts per group.

    After the quartiles (one row per group), a single aggregate over the
    values finds both whiskers and the outliers: each whisker is the most
    extreme value inside its fence (``q1 - 1.5 iqr`` or ``q3 + 1.5 iqr``), so
    the values outside the whiskers are exactly those outside the fences.
    """
    keys = list(keys)
    q = exact_quantiles(df, keys, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col(value_col)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = df.filter(v.isNotNull()).join(q, keys)
    return joined.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in ("q1", "median", "q3", "iqr")],
        F.min(F.when(v >= lo_fence, v)).alias("lo_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("hi_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("outliers"))


def five_numbers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """min, q1, median, q3, max and n per group (quartiles interpolated)."""
    return exact_quantiles(df, keys, value_col,
                           {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0})


def fixed_histogram(df: DataFrame, group: str, value_col: str, lo: float, hi: float,
                    bins: int) -> DataFrame:
    """Equal-width bins over ``[lo, hi]`` shared by all groups; empty bins kept.

    Bin ``b`` holds ``edge(b) <= v < edge(b + 1)`` with ``edge(b) = lo + (hi - lo) * b / bins``
    (the upper edge belongs to the last bin).  The bin is first estimated by
    multiplication, then moved by one where floating point put a value on the
    wrong side of an exact edge.  ``prop`` divides by the group's non-null rows.
    """
    v = F.col(value_col)

    def edge(b):
        return F.lit(float(lo)) + F.lit(float(hi - lo)) * b / F.lit(float(bins))

    guess = F.floor((v - F.lit(float(lo))) * F.lit(bins / (hi - lo))).cast("int")
    fixed = (guess + F.when(edge(guess + 1) <= v, 1).otherwise(0)
             - F.when(edge(guess) > v, 1).otherwise(0))
    b = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    vals = df.filter(v.isNotNull() & (v >= lo) & (v <= hi))
    counts = vals.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    sizes = df.filter(v.isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    spine = sizes.select(group, "_size", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (spine.join(counts, [group, "bin"], "left")
            .select(group, "bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce("n", F.lit(0)).alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("_size")).alias("prop")))


def nice_step(span: float, max_bins: int = 10) -> float:
    """Smallest step in {1, 2, 2.5, 5} x 10^k covering ``span`` in at most ``max_bins``."""
    if span <= 0 or not math.isfinite(span):
        return 1.0
    k = math.floor(math.log10(span / max_bins))
    for exp in (k - 1, k, k + 1):
        for m in (1.0, 2.0, 2.5, 5.0):
            step = m * 10.0 ** exp
            if math.ceil(span / step) <= max_bins:
                return step
    return 10.0 ** (k + 2)


def nice_histogram(df: DataFrame, value_col: str, bin_mult: int = 1, max_ticks: int = 10) -> DataFrame:
    """Histogram whose edges sit on round axis ticks, each tick split ``bin_mult`` ways.

    Only the minimum and maximum (two numbers) reach the driver to choose the
    step; the counts are one grouped aggregate.
    """
    v = F.col(value_col)
    vals = df.filter(v.isNotNull())
    row = vals.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if row is None or row["lo"] is None:
        return vals.sparkSession.createDataFrame(
            [], "bin int, lo double, hi double, n long")
    tick = nice_step(float(row["hi"]) - float(row["lo"]), max_ticks)
    start = math.floor(float(row["lo"]) / tick) * tick
    width = tick / bin_mult
    nbins = max(1, math.ceil((float(row["hi"]) - start) / width + 1e-12))
    if start + nbins * width <= float(row["hi"]):
        nbins += 1
    b = F.least(F.floor((v - F.lit(start)) / F.lit(width)), F.lit(nbins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = vals.sparkSession.range(nbins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(start) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def kernel_density(df: DataFrame, keys: Sequence[str], value_col: str, grid_lo: float,
                   grid_hi: float, grid_points: int, resolution: float = 1e-4) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, Scott-style bandwidth.

    ``h = n^(-1/5) * sample standard deviation``.  Values are first collapsed
    to counts per ``resolution``-wide cell (a pre-aggregation that bounds the
    work per group whatever its size; the error is far below the bandwidth),
    then each cell is expanded over the grid inside its row, with no join.
    """
    keys = list(keys)
    v = F.col(value_col)
    vals = df.filter(v.isNotNull())
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.stddev_samp(v).alias("_sd"))
    # Equal values have no spread to take a width from: their density is null.
    stats = stats.withColumn("_h", F.nullif(F.pow(F.col("_n").cast("double"), F.lit(-0.2)) * F.col("_sd"), F.lit(0.0)))
    cells = vals.groupBy(*keys, (F.rint(v / resolution) * resolution).alias("_c")).agg(
        F.count(F.lit(1)).alias("_w"))
    step = (grid_hi - grid_lo) / (grid_points - 1)
    expanded = (cells.join(stats, keys)
                .select(*keys, "_c", "_w", "_n", "_h",
                        F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("_i")))
    x = F.round(F.lit(grid_lo) + F.col("_i") * F.lit(step), 10)
    z = (x - F.col("_c")) / F.col("_h")
    kern = F.col("_w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (expanded.groupBy(*keys, x.alias("x"))
            .agg((F.sum(kern) / (F.first("_n") * F.first("_h"))).alias("density")))


def ols_by_group(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with n."""
    return df.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).groupBy(*keys).agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("n"))


def time_unit_profile(df: DataFrame, ts_col: str, value_col: str | None = None) -> DataFrame:
    """Counts (and mean value) by ISO weekday and hour of ``ts_col``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value_col:
        aggs.append(F.avg(value_col).alias("mean_value"))
    return df.filter(F.col(ts_col).isNotNull()).groupBy(
        iso_weekday(ts_col).alias("weekday"), F.hour(ts_col).cast("int").alias("hour")).agg(*aggs)


def kaplan_meier(df: DataFrame, group: str, time_col: str, event_col: str) -> DataFrame:
    """Product-limit survival per group with right censoring.

    Rows are first reduced to ``(group, time)`` counts; at-risk counts are a
    reverse running sum over those counts, so window work is bounded by the
    number of distinct times, not rows.
    """
    counts = df.filter(F.col(group).isNotNull()).groupBy(group, time_col).agg(
        F.count(F.lit(1)).alias("_all"), F.sum(F.col(event_col).cast("long")).alias("events"))
    rev = Window.partitionBy(group).orderBy(F.desc(time_col)).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(group).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("_all").over(rev)).filter(F.col("events") > 0)
    ratio = 1.0 - F.col("events") / F.col("at_risk")
    out = (at_risk.withColumn("_log", F.when(ratio > 0, F.log(ratio)))
           .withColumn("_dead", F.sum(F.when(ratio <= 0, 1).otherwise(0)).over(fwd))
           .withColumn("_cum", F.sum(F.coalesce("_log", F.lit(0.0))).over(fwd)))
    survival = F.when(F.col("_dead") > 0, F.lit(0.0)).otherwise(F.exp("_cum"))
    return out.select(group, time_col, "at_risk", "events", survival.alias("survival"))
