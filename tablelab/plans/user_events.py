"""Jobs over the event log (``app_events``) and user lifespans (``user_accounts``).

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a DataFrame.  Jobs that publish a table also take an
output folder; without one they write below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import (bin_floor, iso_weekday, month_start, normalized_name,
                                        round_half_even, round_nice, seeded_u, week_start)
from tablelab.operators import events as ev
from tablelab.operators import summaries as sm
from tablelab.operators import windows as wn
from tablelab.operators.ordering import grouped_cumsum
from tablelab.session import checkpointed, new_work_dir
from tablelab.sources.tables import read_table, require_columns

EVENT_NAMES = ["view", "search", "login", "add_to_cart", "purchase", "share", "logout",
               "cancel", "renew", "support_call"]


def _events(spark, base, cols=None):
    return read_table(spark, base, "app_events", cols)


def _accounts(spark, base, cols=None):
    return read_table(spark, base, "user_accounts", cols)


def _clean(spark, base, cols):
    """Deduplicated events with user and event time present."""
    return ev.clean_events(_events(spark, base, cols), name_col="event_name")


# ---------------------------------------------------------------- day layouts

def _first_days(events, users, days, value_col=None):
    """Events on the given days after signup, one row per event id, with ``day``.

    Days are attached and events outside them dropped before copies are
    removed: a redelivered copy repeats the whole row and so falls on the
    same day, and the de-duplication shuffle then carries only the events
    the layout uses instead of the whole log.
    """
    present = events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    dated = ev.with_day_and_week(present, users.select("user_id", "signup_ts"), week_col=None) \
        .filter(F.col("day").between(min(days), max(days)))
    return ev.drop_redelivered(dated.select("event_id", "user_id", "day", *([value_col] if value_col else [])))


def user_event_features(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-user event counts and value sums on each of the first seven days after signup.

    One row per account; cells with no event are null.  The result is written
    as a parquet table (``out_dir`` or a fresh folder in the shared folder) and
    returned as read back from it.
    """
    events = _events(spark, base)
    users = _accounts(spark, base)
    require_columns({"app_events": events, "user_accounts": users},
                    {"app_events": ["event_id", "user_id", "event_ts", "value"],
                     "user_accounts": ["user_id", "signup_ts"]})
    dated = _first_days(events.select("event_id", "user_id", "event_ts", "value"), users, range(7), "value")
    table = ev.daily_layout(dated, users.select("user_id"), range(7), count_name="count", value_col="value",
                            value_name="value")
    target = out_dir or new_work_dir(spark, "user_event_features")
    table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


USER_EVENT_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, value FROM app_events
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT e.user_id, e.value,
             greatest(floor(date_diff('microsecond', u.signup_ts, e.event_ts) / 86400000000.0), 0) AS day
      FROM e JOIN user_accounts u USING (user_id))
SELECT u.user_id,
 {counts},
 {values}
FROM user_accounts u LEFT JOIN d USING (user_id)
GROUP BY u.user_id
""".format(
    counts=",\n ".join(f"sum(CASE WHEN day = {i} THEN 1 END)::BIGINT AS day_{i}_count" for i in range(7)),
    values=",\n ".join(f"sum(CASE WHEN day = {i} THEN value END)::DOUBLE AS day_{i}_value" for i in range(7)))


def daily_event_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per user, sum of event values on each of days 0..13 after signup (wide)."""
    users = _accounts(spark, base, ["user_id", "signup_ts"])
    dated = _first_days(_events(spark, base, ["event_id", "user_id", "event_ts", "value"]), users, range(14), "value")
    return ev.daily_layout(dated, users, range(14), count_name=None, value_col="value",
                           value_name="value")


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user, number of events on each of days 0..13 after signup (wide; null when none)."""
    users = _accounts(spark, base, ["user_id", "signup_ts"])
    dated = _first_days(_events(spark, base, ["event_id", "user_id", "event_ts"]), users, range(14))
    return ev.daily_layout(dated, users, range(14), count_name="count", value_col=None, value_name=None)


DAILY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts FROM app_events
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT e.user_id,
             greatest(floor(date_diff('microsecond', u.signup_ts, e.event_ts) / 86400000000.0), 0) AS day
      FROM e JOIN user_accounts u USING (user_id))
SELECT u.user_id, {counts}
FROM user_accounts u LEFT JOIN d USING (user_id)
GROUP BY u.user_id
""".format(counts=", ".join(f"sum(CASE WHEN day = {i} THEN 1 END)::BIGINT AS day_{i}_count" for i in range(14)))


def nth_day_week(spark: SparkSession, base: str) -> DataFrame:
    """Day and week number of each event since the user's signup (repeats kept)."""
    events = _events(spark, base, ["event_id", "user_id", "event_ts"]).filter(F.col("event_ts").isNotNull())
    users = _accounts(spark, base, ["user_id", "signup_ts"])
    out = ev.with_day_and_week(events, users)
    return out.select("event_id", "user_id", "day", "week")


def filter_week_window(spark: SparkSession, base: str, n1: int = 1, n2: int = 3) -> DataFrame:
    """Each user's events from week ``n1`` to before week ``n2`` after signup."""
    events = _events(spark, base, ["event_id", "user_id", "event_ts"])
    users = _accounts(spark, base, ["user_id", "signup_ts"])
    out = ev.filter_week_window(events, users, n1, n2)
    return out.select("event_id", "user_id", "event_ts", "filter_start", "filter_end")


def filter_users(spark: SparkSession, base: str) -> DataFrame:
    """All rows of users with at least one purchase (repeats kept)."""
    events = _events(spark, base, ["event_id", "user_id", "event_name"])
    return ev.filter_users(events, normalized_name("event_name") == "purchase") \
        .select("event_id", "user_id", "event_name")


# ---------------------------------------------------------------- sequences

def collapse_repeats(spark: SparkSession, base: str) -> DataFrame:
    """First event of each run of equal event names per user."""
    clean = _clean(spark, base, ["event_id", "user_id", "event_ts", "event_name"])
    return wn.collapse_repeats(clean, ["user_id"], ["event_ts", "event_id"], "event_name") \
        .select("event_id", "user_id", "event_ts", "event_name")


def event_duration(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from each event to the same user's next event."""
    clean = _clean(spark, base, ["event_id", "user_id", "event_ts"])
    return wn.gap_to_next(clean, ["user_id"], ["event_ts", "event_id"], "event_ts", "duration") \
        .select("event_id", "user_id", "event_ts", "duration")


def time_since_previous(spark: SparkSession, base: str) -> DataFrame:
    """Seconds since the same user's previous event."""
    clean = _clean(spark, base, ["event_id", "user_id", "event_ts"])
    return wn.gap_to_previous(clean, ["user_id"], ["event_ts", "event_id"], "event_ts", "time_diff") \
        .select("event_id", "user_id", "time_diff")


def transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of adjacent event-name pairs within each user's event sequence."""
    clean = _clean(spark, base, ["event_id", "user_id", "event_ts", "event_name"]) \
        .filter(F.col("event_name").isNotNull())
    pairs = wn.with_neighbours(clean, ["user_id"], ["event_ts", "event_id"], ["event_name"],
                               prev_prefix=None, next_prefix="next_")
    return pairs.filter(F.col("next_event_name").isNotNull()).groupBy(
        F.col("event_name").alias("src"), F.col("next_event_name").alias("dst")).agg(F.count(F.lit(1)).alias("n"))


def transition_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """For each event name, its outgoing total and each successor's share."""
    counts = transition_counts(spark, base)
    total = F.sum("n").over(Window.partitionBy("src"))
    return counts.select("src", "dst", "n", total.alias("total"),
                         (F.col("n") / total).alias("share"))


def cancel_after_event(spark: SparkSession, base: str) -> DataFrame:
    """Per support-call week: later cancellations per calling user 1..4 weeks on.

    Triggers are distinct (week, user) pairs; cancellations are counted per
    (user, date).  Both sides are aggregated before the equi-join on
    (user, date), so a very active user adds one row per distinct date.
    """
    clean = _clean(spark, base, ["event_id", "user_id", "event_ts", "event_name"])
    triggers = clean.filter(F.col("event_name") == "support_call") \
        .select(week_start("event_ts").alias("week_start"), "user_id").distinct()
    cancels = clean.filter(F.col("event_name") == "cancel") \
        .groupBy("user_id", F.to_date("event_ts").alias("date")).agg(F.count(F.lit(1)).alias("c"))
    probes = triggers.select("week_start", "user_id",
                             F.explode(F.sequence(F.lit(1), F.lit(4))).alias("k")) \
        .withColumn("date", F.date_add("week_start", F.col("k") * 7))
    hits = probes.join(cancels, ["user_id", "date"], "left")
    # Each (week, user, k) probe matches at most one aggregated cancel row, so
    # the users of a week are its probes with k = 1.
    users = F.count_if(F.col("k") == 1)
    return hits.groupBy("week_start").agg(
        users.alias("users"),
        *[(F.coalesce(F.sum(F.when(F.col("k") == k, F.col("c"))), F.lit(0)) / users)
          .cast("double").alias(f"{k}_week_later") for k in range(1, 5)])


# ---------------------------------------------------------------- summaries

def group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Events and value sum per user (null user a group of its own)."""
    clean = ev.drop_redelivered(_events(spark, base, ["event_id", "user_id", "value"]))
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"),
                                        F.sum("value").alias("value_sum"))


def level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per normalised event name and each level's share, most frequent first."""
    return sm.level_counts(_events(spark, base, ["event_name"]), normalized_name("event_name"),
                           "event_name")


def interaction_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean event value by device and normalised event name."""
    df = _events(spark, base, ["device", "event_name", "value"]) \
        .filter(F.col("value").isNotNull() & F.col("event_name").isNotNull())
    return df.groupBy("device", normalized_name("event_name").alias("event_name")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n"))


def count_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Per user, one count column per event name, 0 where absent."""
    df = _events(spark, base, ["user_id", "event_name"]) \
        .filter(F.col("user_id").isNotNull() & F.col("event_name").isNotNull())
    name = normalized_name("event_name")
    return df.groupBy("user_id").agg(*[F.count_if(name == n).alias(f"n_{n}") for n in EVENT_NAMES])


def _purchases(spark, base, cols=("user_id", "event_ts", "value", "device")):
    """Purchase events, one row per event id, with the named columns."""
    df = ev.drop_redelivered(_events(spark, base, ["event_id", "event_name", *cols]))
    return df.filter(normalized_name("event_name") == "purchase")


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per device: purchase-value quartiles, whiskers within 1.5 IQR and outliers."""
    df = _purchases(spark, base, ["value", "device"]).filter(F.col("value").isNotNull())
    return sm.box_stats(df, ["device"], "value").select(
        "device", "q1", "median", "q3", "lo_whisker", "hi_whisker", "outliers")


def time_unit_profile(spark: SparkSession, base: str) -> DataFrame:
    """Event counts and mean value by ISO weekday and hour of event time."""
    df = ev.drop_redelivered(_events(spark, base, ["event_id", "event_ts", "value"]))
    return sm.time_unit_profile(df, "event_ts", "value")


def period_unit_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Event counts by calendar month and ISO weekday."""
    df = ev.drop_redelivered(_events(spark, base, ["event_id", "event_ts"])) \
        .filter(F.col("event_ts").isNotNull())
    return df.groupBy(month_start("event_ts").alias("month"), iso_weekday("event_ts").alias("weekday")) \
        .agg(F.count(F.lit(1)).alias("n"))


def resample(spark: SparkSession, base: str) -> DataFrame:
    """Weekly purchase count and mean value per device over each device's span.

    Weeks inside a device's span with no purchase are filled from a spine of
    Mondays (``sequence`` per device), then left-joined to the weekly counts.
    """
    df = _purchases(spark, base, ["event_ts", "value", "device"]).filter(F.col("event_ts").isNotNull())
    weekly = df.groupBy("device", week_start("event_ts").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))
    spans = weekly.groupBy("device").agg(F.min("week").alias("_a"), F.max("week").alias("_b"))
    spine = spans.select("device", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return spine.join(weekly, ["device", "week"], "left").select(
        "device", "week", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("mean_value", F.lit(0.0)).alias("mean_value"))


def user_period_matrix(spark: SparkSession, base: str, first_month: str = "2023-01",
                       last_month: str = "2024-12") -> DataFrame:
    """User by calendar-month matrix of purchase counts, one column per month.

    The month columns are an explicit list (``first_month`` .. ``last_month``),
    so the schema does not depend on the data; empty cells are null.
    """
    df = _purchases(spark, base, ["user_id", "event_ts"]) \
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    y0, m0 = map(int, first_month.split("-"))
    y1, m1 = map(int, last_month.split("-"))
    months = []
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        months.append((y, m))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    key = F.date_format("event_ts", "yyyy_MM")
    return df.groupBy("user_id").agg(*[
        F.sum(F.when(key == f"{y:04d}_{m:02d}", F.lit(1).cast("long"))).alias(f"m_{y:04d}_{m:02d}")
        for y, m in months])


def top_levels(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Keep the ``n`` most frequent event names; relabel the rest (nulls too) 'other'.

    The level ranking is a grouped count followed by a top-n; the kept levels
    (at most ``n`` rows) are broadcast back to the rows.
    """
    df = _events(spark, base, ["event_id", "event_name"]).withColumn("_name", normalized_name("event_name"))
    top = (df.filter(F.col("_name").isNotNull()).groupBy("_name").agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.desc("_c"), F.asc("_name")).limit(n).select("_name", F.lit(True).alias("_keep")))
    out = df.join(F.broadcast(top), "_name", "left")
    return out.select("event_id", F.when(F.col("_keep"), F.col("_name")).otherwise(F.lit("other"))
                      .alias("event_name"))


def filter_top(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Rows of the ``n`` most active users (row counts, ties by user id)."""
    df = _events(spark, base, ["event_id", "user_id"])
    top = (df.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.desc("_c"), F.asc("user_id")).limit(n).select("user_id"))
    return df.join(F.broadcast(top), "user_id", "left_semi").select("event_id", "user_id")


def attach_column(spark: SparkSession, base: str) -> DataFrame:
    """Derive the event hour as a grouping column and count rows per hour."""
    df = _events(spark, base, ["event_ts"]).withColumn("event_hour", F.hour("event_ts").cast("int"))
    return df.groupBy("event_hour").agg(F.count(F.lit(1)).alias("n"))


def dummies(spark: SparkSession, base: str, levels=("android", "desktop", "ios", "web")) -> DataFrame:
    """Replace the device column by one 0/1 indicator column per device level."""
    df = _events(spark, base, ["event_id", "user_id", "device"])
    return df.select("event_id", "user_id",
                     *[F.col("device").eqNullSafe(lv).cast("int").alias(lv) for lv in levels])


def undummy(spark: SparkSession, base: str, names=("view", "search", "purchase")) -> DataFrame:
    """Name of the largest of per-user counts; ties go to the earlier name."""
    df = _events(spark, base, ["user_id", "event_name"]).filter(F.col("user_id").isNotNull())
    name = normalized_name("event_name")
    counts = df.groupBy("user_id").agg(*[F.count_if(name == n).alias(n) for n in names])
    best = F.greatest(*[F.col(n) for n in names])
    pick = None
    for n in reversed(names):
        pick = F.when(F.col(n) == best, F.lit(n)) if pick is None else \
            F.when(F.col(n) == best, F.lit(n)).otherwise(pick)
    return counts.select("user_id", pick.alias("top"))


def weighted_draws(spark: SparkSession, base: str, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """One event name per account drawn from the observed event-name distribution.

    The counts per distinct name are checkpointed (the event log is scanned
    once) and turned into intervals ``[F_prev, F)`` that tile ``[0, 1)``
    exactly: both ends come from the same integer running sums.  Instead of
    a range join, each interval is expanded to the uniform buckets it
    overlaps, and every account joins on its bucket plus the interval test,
    which exactly one interval passes.  The small side holds at most
    ``names + buckets`` rows.
    """
    names = _events(spark, base, ["event_name"]).select(normalized_name("event_name").alias("draw")) \
        .filter(F.col("draw").isNotNull()).groupBy("draw").agg(F.count(F.lit(1)).alias("_c"))
    names = checkpointed(names)
    running = grouped_cumsum(names, [], ["draw"], ["_c"], ["_cum"])
    cdf = sm.with_grand_total(running, "_c", "_t") \
        .withColumn("_hi", F.col("_cum") / F.col("_t")) \
        .withColumn("_lo", (F.col("_cum") - F.col("_c")) / F.col("_t"))
    spans = cdf.select("draw", "_lo", "_hi", F.explode(F.sequence(
        F.floor(F.col("_lo") * buckets).cast("int"),
        F.least(F.floor(F.col("_hi") * buckets).cast("int"), F.lit(buckets - 1)))).alias("_sb"))
    users = _accounts(spark, base, ["user_id"]).withColumn("_u", seeded_u(seed, "user_id")) \
        .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    inside = (F.col("_b") == F.col("_sb")) & (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    return users.join(spans, inside, "left").select("user_id", "draw")


# ---------------------------------------------------------------- scalar columns

def round_to_multiple(spark: SparkSession, base: str, multiple: float = 5.0) -> DataFrame:
    """Round event values to the nearest multiple, halves to even."""
    df = _events(spark, base, ["event_id", "value"]).filter(F.col("value").isNotNull())
    return df.select("event_id", "value", round_half_even("value", multiple).alias("rounded"))


def round_nice_values(spark: SparkSession, base: str) -> DataFrame:
    """Round purchase values to a round figure at their leading power of ten."""
    df = _events(spark, base, ["event_id", "event_name", "value"]) \
        .filter(F.col("value").isNotNull() & (normalized_name("event_name") == "purchase"))
    return df.select("event_id", "value", round_nice("value").alias("rounded"))


def bin_by_width(spark: SparkSession, base: str, width: float = 25.0) -> DataFrame:
    """Fixed-width bin of each event value."""
    df = _events(spark, base, ["event_id", "value"]).filter(F.col("value").isNotNull())
    lo = bin_floor("value", width)
    return df.select("event_id", lo.alias("bin_lo"), (lo + F.lit(width)).alias("bin_hi"))


def mass_below(spark: SparkSession, base: str, thresholds=(10.0, 50.0, 100.0, 500.0)) -> DataFrame:
    """Sum of values strictly below each threshold, in one aggregate."""
    df = _events(spark, base, ["value"]).filter(F.col("value").isNotNull())
    row = df.agg(*[F.coalesce(F.sum(F.when(F.col("value") < t, F.col("value"))), F.lit(0.0))
                   .alias(f"t{i}") for i, t in enumerate(thresholds)])
    stack = ", ".join(f"{float(t)}D, t{i}" for i, t in enumerate(thresholds))
    return row.selectExpr(f"stack({len(thresholds)}, {stack}) AS (threshold, mass)")


def trim_quantiles(spark: SparkSession, base: str, p: float = 0.05) -> DataFrame:
    """Rows whose value lies within the ``p`` and ``1 - p`` quantiles."""
    from tablelab.operators.quantiles import exact_quantiles

    df = _events(spark, base)
    keyed = df.withColumn("_k", F.lit(0))
    bounds = exact_quantiles(keyed, ["_k"], "value", {"_lo": p, "_hi": 1.0 - p}).select("_k", "_lo", "_hi")
    return (keyed.join(F.broadcast(bounds), "_k")
            .filter((F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi")))
            .drop("_k", "_lo", "_hi"))


def nice_histogram(spark: SparkSession, base: str, bin_mult: int = 2) -> DataFrame:
    """Purchase values binned on round axis ticks, each tick step split in two."""
    df = _purchases(spark, base, ["value"])
    return sm.nice_histogram(df, "value", bin_mult=bin_mult)


# DuckDB statements of the results above, used as tests of the jobs.
_DEDUPED = "(SELECT DISTINCT ON (event_id) * FROM app_events)"

COLLAPSE_REPEATS_SQL = f"""
WITH e AS (SELECT event_id, user_id, event_ts, lower(trim(event_name)) AS event_name FROM {_DEDUPED}
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
l AS (SELECT *, lag(event_name) OVER w AS prev, row_number() OVER w AS rn FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id))
SELECT event_id, user_id, event_ts, event_name FROM l
WHERE rn = 1 OR event_name IS NULL OR prev IS NULL OR event_name <> prev
"""

EVENT_DURATION_SQL = f"""
SELECT event_id, user_id, event_ts,
  date_diff('microsecond', event_ts, lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)) / 1e6
    AS duration
FROM {_DEDUPED} WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
"""

TIME_SINCE_PREVIOUS_SQL = f"""
SELECT event_id, user_id,
  date_diff('microsecond', lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id), event_ts) / 1e6
    AS time_diff
FROM {_DEDUPED} WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
"""

TRANSITION_COUNTS_SQL = f"""
WITH e AS (SELECT user_id, event_ts, event_id, lower(trim(event_name)) AS src FROM {_DEDUPED}
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_name IS NOT NULL),
p AS (SELECT src, lead(src) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS dst FROM e)
SELECT src, dst, count(*) AS n FROM p WHERE dst IS NOT NULL GROUP BY 1, 2
"""

GROUP_SUM_SQL = f"SELECT user_id, count(*) AS events, sum(value) AS value_sum FROM {_DEDUPED} GROUP BY 1"

LEVEL_COUNTS_SQL = """
SELECT lower(trim(event_name)) AS event_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM app_events GROUP BY 1
"""

COUNT_CATEGORICAL_SQL = """
SELECT user_id, {cols} FROM app_events WHERE user_id IS NOT NULL AND event_name IS NOT NULL GROUP BY 1
""".format(cols=", ".join(f"count(*) FILTER (WHERE lower(trim(event_name)) = '{n}') AS n_{n}" for n in EVENT_NAMES))

TIME_UNIT_PROFILE_SQL = f"""
SELECT isodow(event_ts)::INT AS weekday, hour(event_ts)::INT AS hour, count(*) AS n, avg(value) AS mean_value
FROM {_DEDUPED} WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

PERIOD_UNIT_MATRIX_SQL = f"""
SELECT date_trunc('month', event_ts)::DATE AS month, isodow(event_ts)::INT AS weekday, count(*) AS n
FROM {_DEDUPED} WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

FILTER_USERS_SQL = """
SELECT event_id, user_id, event_name FROM app_events WHERE user_id IN
  (SELECT user_id FROM app_events WHERE lower(trim(event_name)) = 'purchase' AND user_id IS NOT NULL)
"""

TOP_LEVELS_SQL = """
WITH t AS (SELECT lower(trim(event_name)) AS name FROM app_events WHERE event_name IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, name LIMIT 5)
SELECT event_id, CASE WHEN lower(trim(event_name)) IN (SELECT name FROM t) THEN lower(trim(event_name))
                      ELSE 'other' END AS event_name FROM app_events
"""

ROUND_TO_MULTIPLE_SQL = """
SELECT event_id, value, round_even(value / 5, 0) * 5 AS rounded FROM app_events WHERE value IS NOT NULL
"""

BIN_BY_WIDTH_SQL = """
SELECT event_id, floor(value / 25) * 25 AS bin_lo, floor(value / 25) * 25 + 25 AS bin_hi
FROM app_events WHERE value IS NOT NULL
"""

MASS_BELOW_SQL = """
SELECT t AS threshold, coalesce(sum(value) FILTER (WHERE value < t), 0) AS mass
FROM app_events, (SELECT unnest([10.0, 50.0, 100.0, 500.0])::DOUBLE AS t) WHERE value IS NOT NULL GROUP BY t
"""

INTERACTION_MEANS_SQL = """
SELECT device, lower(trim(event_name)) AS event_name, avg(value) AS mean_value, count(*) AS n
FROM app_events WHERE value IS NOT NULL AND event_name IS NOT NULL GROUP BY 1, 2
"""

DUMMIES_SQL = """
SELECT event_id, user_id, (device IS NOT DISTINCT FROM 'android')::INT AS android,
       (device IS NOT DISTINCT FROM 'desktop')::INT AS desktop, (device IS NOT DISTINCT FROM 'ios')::INT AS ios,
       (device IS NOT DISTINCT FROM 'web')::INT AS web FROM app_events
"""

UNDUMMY_SQL = """
WITH c AS (SELECT user_id, count(*) FILTER (WHERE lower(trim(event_name)) = 'view') AS v,
                  count(*) FILTER (WHERE lower(trim(event_name)) = 'search') AS s,
                  count(*) FILTER (WHERE lower(trim(event_name)) = 'purchase') AS p
           FROM app_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, CASE WHEN v >= s AND v >= p THEN 'view' WHEN s >= p THEN 'search' ELSE 'purchase' END AS top FROM c
"""

NTH_DAY_WEEK_SQL = """
SELECT e.event_id, e.user_id,
  greatest(floor(date_diff('microsecond', u.signup_ts, e.event_ts) / 86400000000.0), 0)::BIGINT AS day,
  CASE WHEN e.event_ts < u.signup_ts THEN 0
       ELSE floor(floor(date_diff('microsecond', u.signup_ts, e.event_ts) / 86400000000.0) / 7) + 1 END::BIGINT
    AS week
FROM app_events e JOIN user_accounts u USING (user_id) WHERE e.event_ts IS NOT NULL
"""

FILTER_WEEK_WINDOW_SQL = """
SELECT e.event_id, e.user_id, e.event_ts, u.signup_ts + INTERVAL 7 DAY AS filter_start,
       u.signup_ts + INTERVAL 21 DAY AS filter_end
FROM app_events e JOIN user_accounts u USING (user_id)
WHERE e.event_ts >= u.signup_ts + INTERVAL 7 DAY AND e.event_ts < u.signup_ts + INTERVAL 21 DAY
"""

FILTER_TOP_SQL = """
SELECT event_id, user_id FROM app_events WHERE user_id IN
  (SELECT user_id FROM app_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 10)
"""

ATTACH_COLUMN_SQL = "SELECT hour(event_ts)::INT AS event_hour, count(*) AS n FROM app_events GROUP BY 1"

DAILY_EVENT_SUMS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts, value FROM app_events
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT e.user_id, e.value,
             greatest(floor(date_diff('microsecond', u.signup_ts, e.event_ts) / 86400000000.0), 0) AS day
      FROM e JOIN user_accounts u USING (user_id))
SELECT u.user_id, {sums} FROM user_accounts u LEFT JOIN d USING (user_id) GROUP BY u.user_id
""".format(sums=", ".join(f"sum(CASE WHEN day = {i} THEN value END)::DOUBLE AS day_{i}_value" for i in range(14)))

RESAMPLE_SQL = """
WITH p AS (SELECT DISTINCT ON (event_id) * FROM app_events),
q AS (SELECT device, date_trunc('week', event_ts)::DATE AS week, count(*) AS n, avg(value) AS mean_value
      FROM p WHERE lower(trim(event_name)) = 'purchase' AND event_ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT device, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM q GROUP BY 1)
SELECT s.device, s.week, coalesce(q.n, 0) AS n, coalesce(q.mean_value, 0) AS mean_value
FROM s LEFT JOIN q USING (device, week)
"""

TRANSITION_PROBABILITIES_SQL = f"""
WITH c AS ({TRANSITION_COUNTS_SQL})
SELECT src, dst, n, (sum(n) OVER (PARTITION BY src))::BIGINT AS total, n / sum(n) OVER (PARTITION BY src) AS share
FROM c
"""

CANCEL_AFTER_EVENT_SQL = f"""
WITH e AS (SELECT user_id, event_ts, lower(trim(event_name)) AS name FROM {_DEDUPED}
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
t AS (SELECT DISTINCT date_trunc('week', event_ts)::DATE AS week_start, user_id FROM e WHERE name = 'support_call'),
c AS (SELECT user_id, event_ts::DATE AS d FROM e WHERE name = 'cancel')
SELECT t.week_start, count(DISTINCT t.user_id) AS users, {{ratios}}
FROM t LEFT JOIN c ON c.user_id = t.user_id AND c.d - t.week_start IN (7, 14, 21, 28)
GROUP BY t.week_start
""".format(ratios=", ".join(f'count(c.d) FILTER (WHERE c.d - t.week_start = {7 * k}) / count(DISTINCT t.user_id) '
                            f'AS "{k}_week_later"' for k in range(1, 5)))

BOX_STATS_SQL = f"""
WITH p AS (SELECT device, value FROM {_DEDUPED} WHERE lower(trim(event_name)) = 'purchase' AND value IS NOT NULL),
q AS (SELECT device, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM p GROUP BY 1),
w AS (SELECT q.device, q1, median, q3,
             min(p.value) FILTER (WHERE p.value >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
             max(p.value) FILTER (WHERE p.value <= q3 + 1.5 * (q3 - q1)) AS hi_whisker
      FROM q JOIN p USING (device) GROUP BY ALL)
SELECT w.device, q1, median, q3, lo_whisker, hi_whisker,
       count(*) FILTER (WHERE p.value < lo_whisker OR p.value > hi_whisker) AS outliers
FROM w JOIN p USING (device) GROUP BY ALL
"""

TRIM_QUANTILES_SQL = """
WITH b AS (SELECT quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi FROM app_events)
SELECT a.* FROM app_events a, b WHERE a.value >= b.lo AND a.value <= b.hi
"""

USER_PERIOD_MATRIX_SQL = f"""
WITH p AS (SELECT user_id, strftime(event_ts, '%Y_%m') AS ym FROM {_DEDUPED}
           WHERE lower(trim(event_name)) = 'purchase' AND user_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT user_id, {{cols}} FROM p GROUP BY user_id
""".format(cols=", ".join(
    f"nullif(count(*) FILTER (WHERE ym = '{y}_{m:02d}'), 0) AS m_{y}_{m:02d}" for y in (2023, 2024)
    for m in range(1, 13)))

WEIGHTED_DRAWS_SQL = """
WITH n AS (SELECT lower(trim(event_name)) AS draw, count(*) AS c FROM app_events WHERE event_name IS NOT NULL
           GROUP BY 1),
f AS (SELECT draw, sum(c) OVER (ORDER BY draw ROWS UNBOUNDED PRECEDING) / sum(c) OVER () AS f FROM n),
u AS (SELECT user_id, ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u
      FROM user_accounts)
SELECT user_id, (SELECT draw FROM f WHERE f.f > u.u ORDER BY f.f LIMIT 1) AS draw FROM u
"""
