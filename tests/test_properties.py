"""Invariants: exact ranks whatever the partitioning, seeded samples, complete splits."""
import pytest
from pyspark.sql import functions as F

from tablelab.operators import ordering, sampling


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_rank_is_exact_for_any_partitioning(spark, parts):
    # A hot key holding a third of the rows, plus ties broken by the id.
    rows = [(i, 0 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(parts)
    got = ordering.global_rank(df, ["k", "id"], num_partitions=parts).orderBy("pos").collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r["id"], r["pos"]) for r in got] == [(e[0], i) for i, e in enumerate(expected)]


def test_rank_within_groups(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range({"a": 50, "b": 3, "c": 1}[g])]
    df = spark.createDataFrame(rows, "g string, v long")
    out = ordering.rank_within(df, ["g"], [F.desc("v")], rank_col="r", size_col="n").collect()
    for r in out:
        assert r["r"] == r["n"] - 1 - r["v"]


def test_global_cumsum_matches_python(spark):
    vals = [(i, (i * 7) % 3) for i in range(100)]
    df = spark.createDataFrame(vals, "i long, v long").repartition(5)
    got = ordering.global_cumsum(df, ["i"], "v", "c", num_partitions=4).orderBy("i").collect()
    run, expect = 0, []
    for _, v in vals:
        run += v
        expect.append(run)
    assert [r["c"] for r in got] == expect


def test_sample_exact_size_and_seed(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = {r["k"] for r in sampling.sample_exact(df, ["k"], 40, seed=7).collect()}
    b = {r["k"] for r in sampling.sample_exact(df.repartition(7), ["k"], 40, seed=7).collect()}
    c = {r["k"] for r in sampling.sample_exact(df, ["k"], 40, seed=8).collect()}
    assert len(a) == 40 and a == b and a != c
    assert sampling.sample_exact(df, ["k"], 900, seed=7).count() == 500
    with pytest.raises(ValueError):
        sampling.sample_exact(df, ["k"], 900, seed=7, strict=True)


def test_shuffle_is_a_permutation(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    out = sampling.shuffle_rows(df, ["k"], seed=3).collect()
    assert sorted(r["pos"] for r in out) == list(range(200))
    assert sorted(r["k"] for r in out) == list(range(200))
    assert [r["k"] for r in sorted(out, key=lambda r: r["pos"])] != list(range(200))


def test_holdout_flags_complete_and_exact(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    out = sampling.holdout_flags(df, ["k"], 30, seed=1)
    assert out.count() == 100 and out.filter("is_valid").count() == 30


@pytest.mark.parametrize("parts", [1, 7])
def test_grouped_cumsum_for_any_partitioning(spark, parts):
    # One group holds most rows, as a hot model or user would.
    rows = [("hot", i, i % 4) for i in range(120)] + [("cold", i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, s long, v long")
    got = ordering.grouped_cumsum(df, ["g"], ["s"], ["v"], ["c"], num_partitions=parts).collect()
    expect, run = {}, {}
    for g, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        run[g] = run.get(g, 0) + v
        expect[(g, s)] = run[g]
    assert {(r["g"], r["s"]): r["c"] for r in got} == expect


def test_neighbours_match_lag_and_lead(spark):
    from pyspark.sql import Window
    rows = [(u, t) for u in (1, 2, 3) for t in range({1: 40, 2: 3, 3: 1}[u])]
    df = spark.createDataFrame(rows, "u long, t long")
    got = ordering.with_neighbours(df, ["u"], ["t"], ["t"], prev_prefix="p_", next_prefix="n_").collect()
    w = Window.partitionBy("u").orderBy("t")
    ref = df.select("u", "t", F.lag("t").over(w).alias("p"), F.lead("t").over(w).alias("n")).collect()
    assert {(r["u"], r["t"], r["p_t"], r["n_t"]) for r in got} == {tuple(r) for r in ref}


@pytest.mark.parametrize("n", [1, 300, 5000])
def test_sample_is_the_first_rows_by_seeded_uniform(spark, n):
    from tablelab.functions.columns import seeded_u
    df = spark.range(5000).withColumnRenamed("id", "k")
    got = {r["k"] for r in sampling.sample_exact(df, ["k"], n, seed=7).collect()}
    assert got == {r["k"] for r in df.orderBy(seeded_u(7, "k"), "k").limit(n).collect()}


def test_running_sums_of_negative_values_and_null_keys(spark):
    rows = [(None if i < 60 else "a", i, -1 if i % 3 else 2) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, s long, v long")
    got = {r["s"]: r["c"] for r in ordering.grouped_cumsum(df, ["g"], ["s"], ["v"], ["c"], num_partitions=9).collect()}
    assert got == {s: sum(v for h, t, v in rows if h == g and t <= s) for g, s, _ in rows}
