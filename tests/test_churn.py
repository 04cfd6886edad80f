"""Monthly snapshots and the daily summary, on small made-up event logs."""
import datetime as dt
import random

import pytest
from tablelab.operators.daily_summary import DailySummary

EVENTS = "event_id long, user_id long, event_ts timestamp_ntz, received_ts timestamp_ntz, value double"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_any_cut_into_batches_gives_one_summary(spark, tmp_path, monkeypatch):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    events = [(i, rng.choice([1, 2, None]), rng.choice([start + dt.timedelta(hours=rng.randint(0, 90)), None]), start + dt.timedelta(hours=rng.randint(90, 200)),
               rng.choice([1.0, 2.5, None])) for i in range(60)]
    events = sorted(events + events[:15], key=lambda e: e[3])
    whole = DailySummary.create(spark, f"{tmp_path}/whole")
    whole.load(spark.createDataFrame(events, EVENTS))
    parts = DailySummary.create(spark, f"{tmp_path}/parts")
    cuts = [0, 20, 21, 50, 75]
    batches = [spark.createDataFrame(events[a:b], EVENTS) for a, b in zip(cuts, cuts[1:])]
    for batch in (*batches, batches[1], batches[2]):
        DailySummary(spark, parts.folder).load(batch)
    assert rows_of(parts.summary()) == rows_of(whole.summary())
    assert rows_of(parts.rejected()) == rows_of(whole.rejected())
    good = {e[0] for e in events if e[1] and e[2]}
    assert sum(r.events for r in parts.summary().collect()) == len(good)


def test_a_stopped_batch_leaves_no_trace(spark, tmp_path):
    events = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 1.0)], EVENTS)
    summary = DailySummary.create(spark, f"{tmp_path}/stopped")
    events.selectExpr("user_id", "to_date(event_ts) day", "9L events", "value value_sum", "received_ts last_received", "1 load").write.parquet(
        f"{summary.folder}/changes/part=7")
    assert summary.summary().collect() == []


def test_each_row_of_a_batch_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    day = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([(i, i % 3 or None, day, day, 1.0) for i in range(30)], EVENTS)
    summary = DailySummary.create(spark, f"{tmp_path}/counted")
    summary.load(events.mapInArrow(counted, EVENTS))
    assert read.value == 30
    assert {(r.user_id, r.events, r.value_sum) for r in summary.summary().collect()} == {(1, 10, 10.0), (2, 10, 10.0)}


def test_odd_rows_in_a_batch(spark, tmp_path):
    day, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    summary = DailySummary.create(spark, f"{tmp_path}/odd")
    summary.load(spark.createDataFrame([], EVENTS))
    assert summary.summary().collect() == summary.rejected().collect() == []
    rows = [(1, 5, day, day, 2.0), (1, 5, day, late, None), (2, 5, day, day, 3.0), (None, 5, day, day, 4.0), (None, 5, day, day, 4.0),
            (3, None, day, day, 1.0), (3, None, day, day, 1.0), (4, 5, None, day, None)]
    summary.load(spark.createDataFrame(rows, EVENTS))
    assert [tuple(r) for r in summary.summary().collect()] == [(5, day.date(), 3, 7.0, late)]
    assert {tuple(r) for r in summary.rejected().collect()} == {rows[5], rows[7]}
