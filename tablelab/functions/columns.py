"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from native Spark SQL
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000.0


def col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def normalized_name(c: str | Column) -> Column:
    """Trim outer white space and lower-case a label (null stays null)."""
    return F.lower(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    """Map NaN to null so that NaN and null are one missing value."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds (with fractions) from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def elapsed_days(start: str | Column, ts: str | Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``ts``; negative before start.

    ``datediff`` counts calendar-date changes instead, which is not the same:
    23:00 to 01:00 next day is one date change but zero whole days.
    """
    return F.floor(micros_between(start, ts) / F.lit(MICROS_PER_DAY)).cast("long")


def nth_day(start: str | Column, ts: str | Column) -> Column:
    """Day number since ``start``; events before the start land on day 0; null stays null."""
    d = elapsed_days(start, ts)
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0).cast("long")))


def nth_week(start: str | Column, ts: str | Column) -> Column:
    """Week number: ``day // 7 + 1``, or 0 when ``ts`` precedes ``start``."""
    d = elapsed_days(start, ts)
    return F.when(d < 0, F.lit(0).cast("long")).otherwise(F.floor(d / 7).cast("long") + 1)


def whole_weeks_since(epoch: str, ts: str | Column) -> Column:
    """Whole weeks from a fixed epoch date (``'YYYY-MM-DD'``) to ``ts``."""
    start = F.lit(epoch).cast("timestamp_ntz")
    return F.floor(elapsed_days(start, ts) / 7).cast("long")


def week_start(ts: str | Column) -> Column:
    """Monday that starts the week of ``ts``, as a date."""
    return F.date_trunc("week", col(ts)).cast("date")


def month_start(ts: str | Column) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.date_trunc("month", col(ts)).cast("date")


def iso_weekday(ts: str | Column) -> Column:
    """Weekday with 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(col(ts)) + 5) % 7 + 1).cast("int")


def seeded_u(seed: int | str, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the row key.

    It is the first 13 hex digits (52 bits) of ``md5('seed:key')`` divided by
    2^52, so it does not depend on partitioning, task order or retries, and the
    same seed always gives the same value for the same key.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(2 ** 52))


#: The same uniform as :func:`seeded_u` for one key, in DuckDB SQL; used by the
#: statements that check seeded jobs. Fill in ``seed`` and ``key``.
SEEDED_U_SQL = "(('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0)"


def seeded_normal(seed: int | str, *keys: str | Column) -> Column:
    """Standard normal draw per row by the Box-Muller transform of two seeded uniforms."""
    u1 = seeded_u(f"{seed}:a", *keys)
    u2 = seeded_u(f"{seed}:b", *keys)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * math.pi * u2)


def round_half_even(x: str | Column, multiple: float = 1.0) -> Column:
    """Nearest multiple of ``multiple``, halves going to the even multiple."""
    return F.rint(col(x) / F.lit(float(multiple))) * F.lit(float(multiple))


def round_nice(x: str | Column) -> Column:
    """Round to a round figure at the value's leading power of ten.

    ``m = 10 ** max(1, floor(log10(|x|)))`` and the result is ``rint(x / m) * m``:
    21449 -> 20000, 9650 -> 10000, 7 -> 10.  Zero stays zero.
    """
    x = col(x)
    exponent = F.greatest(F.lit(1.0), F.floor(F.log10(F.abs(x))))
    m = F.pow(F.lit(10.0), exponent)
    return F.when(x == 0, F.lit(0.0)).otherwise(F.rint(x / m) * m)


def bin_floor(x: str | Column, width: float) -> Column:
    """Lower edge of the fixed-width bin holding ``x``."""
    return F.floor(col(x) / F.lit(float(width))) * F.lit(float(width))


def fourier_terms(days: Column, period: float, order: int) -> list[Column]:
    """``sin_k`` and ``cos_k`` of ``2*pi*k*days/period`` for k in 1..order."""
    out = []
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * days
        out.append(F.sin(angle).alias(f"sin_{k}"))
        out.append(F.cos(angle).alias(f"cos_{k}"))
    return out


def piecewise_trend(x: str | Column, change_points: Iterable[float],
                    slopes: Iterable[float]) -> Column:
    """``sum(a_k * max(0, x - c_k))`` over the change points ``c_k``."""
    x = col(x).cast("double")
    total = F.lit(0.0)
    for c, a in zip(change_points, slopes):
        total = total + F.lit(float(a)) * F.greatest(x - F.lit(float(c)), F.lit(0.0))
    return total


def safe_share(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_share(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is zero."""
    return F.coalesce(safe_share(num, den), F.lit(0.0))


def timestamp_text(c: str | Column) -> Column:
    """Timestamp as ``'YYYY-MM-DD HH:MM:SS'`` text."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")
