"""Jobs over user lifespans (``user_accounts``): cohorts, survival and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import MICROS_PER_DAY, elapsed_days, micros_between, month_start
from tablelab.operators import features as ft
from tablelab.operators import summaries as sm
from tablelab.operators import windows as wn
from tablelab.session import new_work_dir
from tablelab.sources.tables import read_table

AS_OF = "2025-01-06 00:00:00"
PLAN_ORDER = ["free", "basic", "plus", "pro"]


def _accounts(spark, base, cols=None):
    return read_table(spark, base, "user_accounts", cols)


def _valid_lifespans(spark, base):
    """Accounts whose end (if any) does not precede their start."""
    df = _accounts(spark, base, ["user_id", "signup_ts", "cancel_ts", "plan"])
    return df.filter(F.col("cancel_ts").isNull() | (F.col("cancel_ts") >= F.col("signup_ts")))


def crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Plan by normalised segment counts with row, column and total shares."""
    df = _accounts(spark, base, ["plan", "segment"]) \
        .withColumn("segment", F.lower(F.trim("segment"))) \
        .filter(F.col("plan").isNotNull() & F.col("segment").isNotNull())
    return sm.crosstab(df, "plan", "segment")


CROSSTAB_SQL = """
WITH c AS (SELECT plan, lower(trim(segment)) AS segment, count(*) AS n FROM user_accounts
           WHERE plan IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2)
SELECT plan, segment, n, n / sum(n) OVER (PARTITION BY plan) AS row_share,
       n / sum(n) OVER (PARTITION BY segment) AS col_share, n / sum(n) OVER () AS total_share FROM c
"""


def kaplan_meier(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Survival of accounts per plan; open accounts are censored at ``as_of``."""
    df = _valid_lifespans(spark, base)
    end = F.coalesce(F.col("cancel_ts"), F.lit(as_of).cast("timestamp_ntz"))
    df = df.select("plan", elapsed_days("signup_ts", end).alias("time"),
                   F.col("cancel_ts").isNotNull().cast("int").alias("event"))
    return sm.kaplan_meier(df, "plan", "time", "event")


def cohort_retention(spark: SparkSession, base: str, as_of: str = AS_OF, step_days: int = 30) -> DataFrame:
    """Per signup month: cohort size and users active at each 30-day checkpoint.

    Checkpoints are ``m_k = first signup + 30 k days`` for ``k = 1..K`` up to
    ``as_of``.  Instead of expanding every user over every checkpoint, each user
    adds +1 at the first checkpoint after signup and -1 after the last one
    before cancellation; a running sum over the (cohort, k) counts gives the
    active users.  Only the first signup and K (two numbers) reach the driver.
    """
    users = _valid_lifespans(spark, base)
    first = users.agg(F.min("signup_ts").alias("m")).first()["m"]
    if first is None:
        return spark.createDataFrame([], "cohort_month date, new long, k int, checkpoint timestamp_ntz, "
                                         "active long")
    start = F.lit(first).cast("timestamp_ntz")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    span = users.sparkSession.range(1).select(
        F.floor(micros_between(start, as_of_ts) / MICROS_PER_DAY).alias("d")).first()["d"]
    k_max = int(span) // step_days
    step = F.lit(step_days * MICROS_PER_DAY)
    cohorts = users.withColumn("cohort_month", month_start("signup_ts"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("new"))
    lo = F.greatest(F.lit(1), F.ceil(micros_between(start, "signup_ts") / step)).cast("int")
    hi = F.when(F.col("cancel_ts").isNull(), F.lit(k_max)).otherwise(
        F.least(F.lit(k_max), F.floor(micros_between(start, "cancel_ts") / step))).cast("int")
    spans = cohorts.select("cohort_month", lo.alias("_lo"), hi.alias("_hi")).filter("_lo <= _hi")
    deltas = spans.select("cohort_month", F.explode(F.array(
        F.struct(F.col("_lo").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("_hi") + 1).alias("k"), F.lit(-1).alias("d")))).alias("_e")) \
        .select("cohort_month", "_e.k", "_e.d")
    moves = deltas.groupBy("cohort_month", "k").agg(F.sum("d").alias("_d"))
    spine = sizes.select("cohort_month", "new",
                         F.explode(F.sequence(F.lit(1), F.lit(max(k_max, 1)))).alias("k")) \
        .filter(F.col("k") <= k_max)
    w = Window.partitionBy("cohort_month").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(moves, ["cohort_month", "k"], "left") \
        .withColumn("active", F.sum(F.coalesce("_d", F.lit(0))).over(w).cast("long"))
    checkpoint = start + F.make_dt_interval(F.col("k") * step_days)
    return out.select("cohort_month", "new", F.col("k").cast("int").alias("k"),
                      checkpoint.alias("checkpoint"), "active")


COHORT_RETENTION_SQL = """
WITH u AS (SELECT * FROM user_accounts WHERE cancel_ts IS NULL OR cancel_ts >= signup_ts),
s AS (SELECT min(signup_ts) AS m FROM u),
k AS (SELECT unnest(range(1, (date_diff('day', (SELECT m FROM s), TIMESTAMP '2025-01-06') // 30) + 1)) AS k),
c AS (SELECT k.k, (SELECT m FROM s) + k.k * INTERVAL 30 DAY AS checkpoint FROM k),
g AS (SELECT date_trunc('month', signup_ts)::DATE AS cohort_month, count(*) AS new FROM u GROUP BY 1)
SELECT g.cohort_month, g.new, c.k::INT AS k, c.checkpoint,
  (SELECT count(*) FROM u WHERE date_trunc('month', u.signup_ts)::DATE = g.cohort_month
     AND u.signup_ts <= c.checkpoint AND (u.cancel_ts IS NULL OR u.cancel_ts >= c.checkpoint)) AS active
FROM g, c
"""


def adjacent_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group ids of adjacent equal plans in (signup_ts, user_id) order, from 1."""
    df = _accounts(spark, base, ["user_id", "signup_ts", "plan"])
    return wn.adjacent_groups(df, ["signup_ts", "user_id"], "plan", "group").select("user_id", "group")


ADJACENT_GROUPS_SQL = """
WITH o AS (SELECT user_id, plan, lag(plan) OVER (ORDER BY signup_ts, user_id) AS prev,
                  row_number() OVER (ORDER BY signup_ts, user_id) AS rn FROM user_accounts)
SELECT user_id, sum(CASE WHEN rn = 1 OR plan IS DISTINCT FROM prev THEN 1 ELSE 0 END)
         OVER (ORDER BY rn ROWS UNBOUNDED PRECEDING)::BIGINT AS "group" FROM o
"""


def one_hot(spark: SparkSession, base: str, levels_dir: str | None = None) -> DataFrame:
    """Learn plan levels on accounts and emit one indicator column per level.

    The fitted levels are stored (``levels_dir`` or a fresh shared folder) and
    read back, so any later table is encoded with the same columns.
    """
    df = _accounts(spark, base, ["user_id", "plan"])
    model = ft.OneHotEncoder("plan", order=PLAN_ORDER).fit(df)
    path = levels_dir or new_work_dir(spark, "one_hot_levels")
    model.save(spark, path)
    model = ft.OneHotModel.load(spark, path)
    return model.transform(df, keep=["user_id"])


def reduce_cardinality(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Country reduced to at most ``n`` levels (others 'other'); plan left unchanged."""
    df = _accounts(spark, base, ["user_id", "country", "plan"])
    df = ft.reduce_cardinality(df, "country", n)
    return ft.reduce_cardinality(df, "plan", n)


def retention_by_segment(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Accounts, open accounts, churn rate and mean tenure per normalised segment and plan.

    Segments are trimmed and lower-cased (a missing segment is ``unknown``);
    accounts ending before they start are left out.  Tenure runs to the
    cancellation, or to ``as_of`` for open accounts, in whole days.
    """
    df = _accounts(spark, base, ["user_id", "signup_ts", "cancel_ts", "segment", "plan"])
    df = df.filter(F.col("cancel_ts").isNull() | (F.col("cancel_ts") >= F.col("signup_ts")))
    end = F.coalesce(F.col("cancel_ts"), F.lit(as_of).cast("timestamp_ntz"))
    seg = F.coalesce(F.lower(F.trim("segment")), F.lit("unknown"))
    out = df.groupBy(seg.alias("segment"), "plan").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("cancel_ts").isNull()).alias("open_accounts"),
        F.avg(elapsed_days("signup_ts", end).cast("double")).alias("mean_tenure_days"))
    return out.withColumn("churn_rate", 1.0 - F.col("open_accounts") / F.col("accounts")) \
        .select("segment", "plan", "accounts", "open_accounts", "churn_rate", "mean_tenure_days")


RETENTION_BY_SEGMENT_SQL = """
SELECT coalesce(lower(trim(segment)), 'unknown') AS segment, plan, count(*) AS accounts,
       count(*) FILTER (WHERE cancel_ts IS NULL) AS open_accounts,
       1 - count(*) FILTER (WHERE cancel_ts IS NULL) / count(*) AS churn_rate,
       avg(floor(date_diff('microsecond', signup_ts, coalesce(cancel_ts, TIMESTAMP '2025-01-06')) / 86400000000.0))
         AS mean_tenure_days
FROM user_accounts WHERE cancel_ts IS NULL OR cancel_ts >= signup_ts GROUP BY 1, 2
"""

KAPLAN_MEIER_SQL = """
WITH a AS (SELECT plan, (cancel_ts IS NOT NULL)::INT AS event,
                  floor(date_diff('microsecond', signup_ts, coalesce(cancel_ts, TIMESTAMP '2025-01-06'))
                        / 86400000000.0)::BIGINT AS time
           FROM user_accounts WHERE cancel_ts IS NULL OR cancel_ts >= signup_ts),
t AS (SELECT plan, time, sum(event) AS events FROM a GROUP BY 1, 2 HAVING sum(event) > 0),
r AS (SELECT t.plan, t.time, count(*) AS at_risk, any_value(t.events) AS events
      FROM t JOIN a ON a.plan = t.plan AND a.time >= t.time GROUP BY 1, 2)
SELECT plan, time, at_risk, events::BIGINT AS events,
       product(1 - events / at_risk) OVER (PARTITION BY plan ORDER BY time) AS survival FROM r
"""

ONE_HOT_SQL = "SELECT user_id, {cols} FROM user_accounts".format(
    cols=", ".join(f"coalesce((plan = '{p}')::INT, 0) AS plan_{p}" for p in PLAN_ORDER))
