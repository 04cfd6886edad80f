"""User-event analytics: cleaning the event log and per-user day layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import normalized_name, nth_day, nth_week


def drop_redelivered(events: DataFrame, key: str = "event_id", whole_row_copies: bool = True) -> DataFrame:
    """Keep one row per event id.

    Redelivered events repeat the whole row, so a ``distinct`` over the
    projected columns keeps exactly one row per id.  It runs as a hash
    aggregate with a map-side partial step (copies in one partition collapse
    before the shuffle).  ``dropDuplicates`` on the id alone needs a
    sort-based aggregate once string columns ride along, so it is used only
    when copies may differ (``whole_row_copies=False``).
    """
    if whole_row_copies:
        return events.distinct()
    return events.dropDuplicates([key])


def clean_events(events: DataFrame, name_col: str = "event_name",
                 require: Sequence[str] = ("user_id", "event_ts")) -> DataFrame:
    """Deduplicate, normalise event names and drop rows missing ``require``."""
    out = drop_redelivered(events)
    for c in require:
        out = out.filter(F.col(c).isNotNull())
    if name_col in out.columns:
        out = out.withColumn(name_col, normalized_name(name_col))
    return out


def with_day_and_week(events: DataFrame, users: DataFrame, user_col: str = "user_id",
                      start_col: str = "signup_ts", ts_col: str = "event_ts",
                      day_col: str = "day", week_col: str | None = "week") -> DataFrame:
    """Join events to each user's start time and add day and week numbers.

    ``day`` counts whole 24-hour spans since the start (earlier events on
    day 0); ``week`` is ``day // 7 + 1``, or 0 before the start.  The join is
    an equi-join on the user key: adaptive execution broadcasts the user table
    when its measured size is small and splits skewed user partitions
    otherwise.
    """
    starts = users.select(user_col, start_col)
    out = events.join(starts, user_col, "inner").withColumn(day_col, nth_day(start_col, ts_col))
    if week_col:
        out = out.withColumn(week_col, nth_week(start_col, ts_col))
    return out


def daily_layout(events_with_day: DataFrame, users: DataFrame, days: Sequence[int],
                 user_col: str = "user_id", day_col: str = "day",
                 count_name: str | None = "count", value_col: str | None = "value",
                 value_name: str | None = "value") -> DataFrame:
    """Wide per-user table: ``day_{i}_{count_name}`` and ``day_{i}_{value_name}``.

    One row per row of ``users``.  A day with no event is null (not 0); a day
    with events but no values has a null sum.  The per-user aggregate is one
    hash aggregate with partial aggregation, so a very active user is reduced
    map-side before the shuffle.
    """
    days = list(days)
    d = F.col(day_col)
    aggs: list[Column] = []
    if count_name:
        aggs += [F.sum(F.when(d == i, F.lit(1).cast("long"))).alias(f"day_{i}_{count_name}")
                 for i in days]
    if value_col and value_name:
        aggs += [F.sum(F.when(d == i, F.col(value_col))).cast("double").alias(f"day_{i}_{value_name}")
                 for i in days]
    in_range = events_with_day.filter(d.between(min(days), max(days)))
    per_user = in_range.groupBy(user_col).agg(*aggs)
    return users.select(user_col).join(per_user, user_col, "left")


def filter_week_window(events: DataFrame, users: DataFrame, n1: int, n2: int,
                       user_col: str = "user_id", start_col: str = "signup_ts",
                       ts_col: str = "event_ts") -> DataFrame:
    """Keep events with ``start + n1 weeks <= ts < start + n2 weeks``.

    Adds ``filter_start`` and ``filter_end``; repeated rows are kept.
    """
    joined = events.join(users.select(user_col, start_col), user_col, "inner")
    lo = F.col(start_col) + F.make_dt_interval(F.lit(7 * n1))
    hi = F.col(start_col) + F.make_dt_interval(F.lit(7 * n2))
    return (joined.withColumn("filter_start", lo).withColumn("filter_end", hi)
            .filter((F.col(ts_col) >= F.col("filter_start")) & (F.col(ts_col) < F.col("filter_end"))))


def filter_users(events: DataFrame, predicate: Column, user_col: str = "user_id") -> DataFrame:
    """All rows of every user with at least one row passing ``predicate``.

    A left-semi join against the distinct qualifying users: the semi side is
    deduplicated by a partial aggregate before its shuffle.
    """
    keep = events.filter(predicate).select(user_col).distinct()
    return events.filter(F.col(user_col).isNotNull()).join(keep, user_col, "left_semi")
