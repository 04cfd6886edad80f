"""Boundaries of forecasts, running sums and sessions, on rows made up for each test."""
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablelab.operators.forecast import baseline_forecasts
from tablelab.operators.ordering import global_cumsum
from tablelab.streaming.events import session_stream


def test_moving_average_needs_seventeen_values(spark):
    rows = [(f"s{n}", i, float(i), n) for n in (16, 17) for i in range(n)]
    series = spark.createDataFrame(rows, "series_key string, pos int, y double, n long")
    found = baseline_forecasts(series).where("method = 'moving_average'").groupBy("series_key").count().collect()
    assert [tuple(r) for r in found] == [("s17", 4)]


def test_running_sums_of_negative_values(spark):
    df = spark.createDataFrame([(i, (-1) ** i * i) for i in range(40)], "k int, v int")
    got = {r.k: r.s for r in global_cumsum(df, ["k"], "v", "s", num_partitions=5).collect()}
    assert got == {k: sum((-1) ** i * i for i in range(k + 1)) for k in range(40)}


def test_sessions_end_after_exactly_thirty_minutes(spark, tmp_path):
    start = datetime(2024, 1, 1)
    gaps = [0, 30 * 60, 2 * 30 * 60 - 1e-6]
    rows = [(i, 7, start + timedelta(seconds=s)) for i, s in enumerate(gaps)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp_ntz")
    events.withColumn("event_name", F.lit("view")).write.parquet(f"{tmp_path}/app_events.parquet")
    got = session_stream(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [r.events for r in got] == [1, 2]
