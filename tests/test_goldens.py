"""Hand-worked cases for single operators, including null, tie and empty inputs."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelab.functions import columns as C
from tablelab.operators import evaluation as ev
from tablelab.operators import features as ft
from tablelab.operators import forecast as fc
from tablelab.operators import recommend as rc
from tablelab.operators import summaries as sm
from tablelab.operators import text as tx
from tablelab.operators import windows as wn
from tablelab.plans import user_events

def ts(*args):
    return dt.datetime(*args)


def test_round_nice(spark):
    df = spark.createDataFrame([(21449,), (9650,), (7,), (0,)], "x long")
    assert [r[0] for r in df.select(C.round_nice("x")).collect()] == [20000, 10000, 10, 0]


def test_round_to_multiple_halves_to_even(spark):
    df = spark.createDataFrame([(0.0250, 0.05), (0.0251, 0.05), (1250.0, 500.0), (1251.0, 500.0),
                                (12.5, 5.0), (17.5, 5.0)], "x double, m double")
    got = [r[0] for r in df.select(F.rint(F.col("x") / F.col("m")) * F.col("m")).collect()]
    assert got[2:] == [1000, 1500, 10, 20]
    rounded = [r[0] for r in spark.createDataFrame([(12.5,), (17.5,)], "v double")
               .select(C.round_half_even("v", 5.0)).collect()]
    assert rounded == [10.0, 20.0]


def test_bin_by_width(spark):
    df = spark.createDataFrame([(v,) for v in (0, 3, 4, 7, 8, 40, -1)], "c long")
    assert [r[0] for r in df.select(C.bin_floor("c", 4)).collect()] == [0, 0, 4, 4, 8, 40, -4]


def test_nth_day_and_week(spark):
    dates = [ts(2021, 3, 1), ts(2021, 3, 7, 12), ts(2021, 3, 8), ts(2021, 3, 31)]
    df = spark.createDataFrame([(ts(2021, 3, 1), d) for d in dates], "start timestamp_ntz, date timestamp_ntz")
    assert [r[0] for r in df.select(C.nth_week("start", "date")).collect()] == [1, 1, 2, 5]
    # 23:00 start, 01:00 next day: day 0, week 1; an earlier event: day 0, week 0.
    df = spark.createDataFrame([(ts(2017, 1, 1, 23), ts(2017, 1, 2, 1)), (ts(2017, 1, 5), ts(2017, 1, 4)),
                                (ts(2017, 1, 5), None)],
                               "start timestamp_ntz, date timestamp_ntz")
    rows = df.select(C.nth_day("start", "date"), C.nth_week("start", "date")).collect()
    assert [tuple(r) for r in rows] == [(0, 1), (0, 0), (None, None)]


def test_time_since_previous(spark):
    rows = [("x", ts(2022, 5, 1, 8)), ("y", ts(2022, 5, 1, 9)), ("x", ts(2022, 5, 1, 8, 0, 30)), ("x", ts(2022, 5, 2, 8, 0, 30))]
    df = spark.createDataFrame(rows, "who string, d timestamp_ntz")
    out = wn.gap_to_previous(df, ["who"], ["d"], "d").orderBy("who", "d").collect()
    assert [r["time_diff"] for r in out] == [None, 30.0, 86400.0, None]


def test_consecutive_runs_continue_across_entities(spark):
    rows = [("p", 0, 50), ("p", 1, 51), ("p", 2, 53), ("q", 0, 54), ("q", 1, 55), ("q", 2, 55)]
    df = spark.createDataFrame(rows, "who string, pos long, b long")
    out = wn.consecutive_runs(df, "who", "pos", "b").orderBy("who", "pos").collect()
    assert [r["run"] for r in out] == [1, 1, 2, 3, 3, 4]


def test_adjacent_groups(spark):
    df = spark.createDataFrame(list(enumerate([7, 7, 3, 7, 7, 9])), "pos long, b long")
    out = wn.adjacent_groups(df, ["pos"], "b").orderBy("pos").collect()
    assert [r["group"] for r in out] == [1, 1, 2, 3, 3, 4]


def test_collapse_repeats_nulls_start_runs(spark):
    names = ["a", "a", None, None, "b", "a", "a"]
    df = spark.createDataFrame([(1, i, n) for i, n in enumerate(names)], "u long, t long, e string")
    kept = [r["t"] for r in wn.collapse_repeats(df, ["u"], ["t"], "e").orderBy("t").collect()]
    assert kept == [0, 2, 3, 4, 5]


def test_top_levels_relabels_nulls(spark, tables):
    names = ["tea", None, "milk", "tea", "salt", "milk", None, None, None]
    base = tables(app_events=([(i, n) for i, n in enumerate(names)], "event_id long, event_name string"))
    out = user_events.top_levels(spark, base, n=2).orderBy("event_id").collect()
    assert [r["event_name"] for r in out] == ["tea", "other", "milk", "tea", "other", "milk", "other", "other", "other"]


def test_level_counts_shares(spark):
    df = spark.createDataFrame([("oak",), ("elm",), ("oak",), ("oak",), ("fir",), ("elm",), ("oak",), ("oak",)], "tree string")
    out = sm.level_counts(df, "tree", "tree").collect()
    assert [r["share"] for r in out] == [0.625, 0.25, 0.125]


def test_group_sum_and_counts(spark):
    df = spark.createDataFrame([("n", 4), ("s", -1), ("n", None), ("s", 8), ("n", 5)], "side string, col long")
    out = {r["side"]: (r["n"], r["col_sum"]) for r in sm.group_sum(df, ["side"], ["col"]).collect()}
    assert out == {"n": (3, 9), "s": (2, 7)}


def test_undummy_ties_to_first(spark):
    df = spark.createDataFrame([(0, 0, 0), (1, 3, 3), (5, 1, 2)], "a long, b long, c long")
    assert [r["top"] for r in ft.undummy(df, ["a", "b", "c"]).collect()] == ["a", "b", "a"]


def test_one_hot_unseen_and_null_are_zero(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "cat string")
    model = ft.OneHotEncoder("cat").fit(train)
    test = spark.createDataFrame([("a",), ("z",), (None,)], "cat string")
    rows = [tuple(r) for r in model.transform(test).collect()]
    assert rows == [(1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_decile_sizes_for_fifteen_rows(spark):
    df = spark.createDataFrame([(i, i / 15.0, i % 2) for i in range(15)], "id long, score double, label int") \
        .withColumn("g", F.lit(1))
    out = ev.decile_table(df, ["g"], "id").orderBy("decile").collect()
    assert [r["n"] for r in out] == [2, 1, 2, 1, 2, 1, 1, 2, 1, 2]


def test_kaplan_meier_product_limit(spark):
    df = spark.createDataFrame([(1.0, 1, "g"), (2.0, 1, "g"), (2.0, 0, "g"), (3.0, 1, "g")],
                               "time double, event int, grp string")
    out = sm.kaplan_meier(df, "grp", "time", "event").orderBy("time").collect()
    assert [r["survival"] for r in out] == pytest.approx([0.75, 0.5, 0.0])


def test_naive_backtest_sse(spark):
    series = spark.createDataFrame([("s", ts(2020, 1, 1) + dt.timedelta(days=7 * i), float(i + 1))
                                    for i in range(10)], "series_key string, ds timestamp_ntz, y double")
    out = fc.fold_summary(fc.naive_fold_errors(fc.with_positions(series), first_origin=4, h=2)).first()
    assert out["n_folds"] == 4 and out["mean_sse"] == pytest.approx(8.0)


def test_kalman_skips_first_observation():
    est = fc.kalman_estimates([99.0, 2.0, 2.0], q=0.0, r=1.0, x0=0.0, p0=1.0)
    assert list(est) == pytest.approx([0.0, 1.0, 4.0 / 3.0])


def test_recommender_auc_counts_absent_ties(spark):
    labelled = spark.createDataFrame([(1, 1, 2.0, 1), (1, 2, -1.0, 0), (1, 3, 0.0, 1), (1, 4, 0.0, 0)],
                                     "user long, item long, score double, relevant int")
    assert rc.user_auc(labelled, "user").first()["auc"] == pytest.approx(0.875)


def test_clean_text_example(spark):
    # Made-up post for the test.
    df = spark.createDataFrame([(1, "RT @bob: The Pizza is GREAT! http://t.co/x")], "id long, raw string")
    assert tx.clean_comments(df, "id", "raw").first()["clean"] == "pizza great"


@pytest.mark.parametrize("text,parts", [
    ("a, f(b, c),,d,", ["a", "f(b, c)", "", "d"]),
    ("", []),
    ("x", ["x"]),
    ("g(h(i, j), k), l", ["g(h(i, j), k)", "l"]),
    ("a,, ", ["a", "", ""]),
])
def test_split_top_level(spark, text, parts):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(tx.split_top_level(F.col("s"))).first()[0] == parts


def test_seeded_u_known_value(spark):
    row = spark.range(1).select(F.conv(F.substring(F.md5(F.lit("42:1")), 1, 13), 16, 10).cast("long")).first()
    assert row[0] == 1566654195158908
    u = spark.createDataFrame([(1,)], "k long").select(C.seeded_u(42, "k")).first()[0]
    assert u == pytest.approx(1566654195158908 / 2 ** 52)


def test_score_stability_brute_force(spark, tables):
    import math

    from tablelab.plans import scoring
    mondays = [ts(2024, 1, 1), ts(2024, 1, 8)]
    scores = {mondays[0]: [0.05, 0.15, 0.15, 0.95, None], mondays[1]: [0.05, 0.05, 0.55, 1.0]}
    rows = [("m", d, s) for d, vals in scores.items() for s in vals]
    base = tables(model_scores=(rows, "model_name string, scored_at timestamp_ntz, score double"))
    got = scoring.score_stability(spark, base).first()

    def shares(vals):
        vals = [v for v in vals if v is not None]
        counts = [0] * 10
        for v in vals:
            counts[min(int(v * 10), 9)] += 1
        return [max(c / len(vals), 1e-4) for c in counts]

    p, q = shares(scores[mondays[1]]), shares(scores[mondays[0]])
    assert got["n"] == 4
    assert got["psi"] == pytest.approx(sum((a - b) * math.log(a / b) for a, b in zip(p, q)))


def test_cancel_after_event_exact_dates(spark, tables):
    rows = [(1, 1, ts(2017, 6, 28), "support_call"), (2, 2, ts(2017, 6, 28), "Support_Call "),
            (3, 1, ts(2017, 7, 3, 9), "cancel"), (4, 2, ts(2017, 7, 4), "cancel"),
            (4, 2, ts(2017, 7, 4), "cancel"), (5, None, ts(2017, 7, 3), "cancel")]
    base = tables(app_events=(rows, "event_id long, user_id long, event_ts timestamp_ntz, event_name string"))
    out = user_events.cancel_after_event(spark, base).first()
    assert out["week_start"] == dt.date(2017, 6, 26) and out["users"] == 2
    assert [out[f"{k}_week_later"] for k in range(1, 5)] == [0.5, 0.0, 0.0, 0.0]


def test_box_stats_brute_force(spark, data_root):
    import numpy as np
    import pandas as pd
    base = f"{data_root}/odd"
    got = {r["device"]: r for r in user_events.box_stats(spark, base).collect()}
    ev_ = pd.read_parquet(f"{base}/app_events.parquet").drop_duplicates("event_id")
    ev_ = ev_[(ev_["event_name"].str.strip().str.lower() == "purchase") & ev_["value"].notna()]
    for device, g in ev_.groupby("device"):
        v = g["value"].to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        lo, hi = v[v >= q1 - 1.5 * iqr].min(), v[v <= q3 + 1.5 * iqr].max()
        row = got[device]
        assert [row["q1"], row["median"], row["q3"], row["lo_whisker"], row["hi_whisker"]] == \
            pytest.approx([q1, med, q3, lo, hi])
        assert row["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_gains_hold_between_the_deciles_of_a_small_model(spark, tables):
    from tablelab.plans import scoring
    rows = [(i, "m", 0.9 - i / 10, y) for i, y in enumerate([1, 0, 1, 0])]
    base = tables(model_scores=(rows, "row_id long, model_name string, score double, label int"))
    got = [(r["x"], r["gain"]) for r in scoring.gains_lift_curve(spark, base).orderBy("x").collect()]
    assert got == [(0.0, 0.0), *[(k / 10, 0.5) for k in range(1, 7)], *[(k / 10, 1.0) for k in range(7, 11)]]


def test_one_hot_of_many_levels(spark):
    df = spark.range(1200).select(F.col("id").cast("string").alias("cat"))
    assert len(ft.OneHotEncoder("cat").fit(df).levels) == 1200
