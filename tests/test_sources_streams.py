"""Sources and sinks round-trip through fresh folders; streams survive a restart."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelab.plans import features, files, series
from tablelab.sources import files as fs
from tablelab.streaming import events as st


def test_delimited_folder_aligns_by_header(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "one.txt").write_text("id|name|city\n1|ann|rome\n2||oslo\n")
    (tmp_path / "b" / "two.txt").write_text("city|id\nlima|3\n")
    out = fs.read_delimited_folder(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r["id"], r["name"], r["city"]) for r in out] == [("1", "ann", "rome"), ("2", None, "oslo"),
                                                               ("3", None, "lima")]
    assert out[2]["source_file"].endswith("two.txt")


def test_string_grid_without_header(spark, tmp_path):
    (tmp_path / "g.csv").write_text("a,b\n1,\n")
    df = fs.read_string_grid(spark, str(tmp_path / "g.csv"), header=False)
    assert df.columns == ["c0", "c1"] and [tuple(r) for r in df.collect()] == [("a", "b"), ("1", None)]


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "a long, t timestamp_ntz")
    target = str(tmp_path / "t")
    fs.write_table(df, target, "overwrite")
    fs.write_table(df, target, "append")
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(Exception):
        fs.write_table(df, target, "create-only")
    assert spark.read.parquet(target).count() == 2
    fs.write_table(df, str(tmp_path / "txt"), "overwrite", text=True)
    assert dict(spark.read.parquet(str(tmp_path / "txt")).dtypes) == {"a": "string", "t": "string"}


def test_route_files_first_label_wins(spark, tables, tmp_path):
    base = tables(media_files=([(1, "f", "cat.1.jpg"), (2, "f", "Cat.2.png"), (3, "f", "misc.3.jpg"),
                                (4, "f", "dogcat.4.JPG")], "file_id long, folder string, file_name string"))
    out = files.route_files_by_label(spark, base, out_dir=str(tmp_path / "routed"))
    assert [r["label"] for r in out.orderBy("file_id").collect()] == ["cat", None, None, "dog"]
    written = spark.read.parquet(str(tmp_path / "routed"))
    assert sorted(r["label"] for r in written.select("label").distinct().collect()) == ["cat", "dog"]


def test_dedup_stream_restart_is_exactly_once(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = st.event_stream_dedup(spark, base, out_dir=out, checkpoint=ck).count()
    again = st.event_stream_dedup(spark, base, out_dir=out, checkpoint=ck)
    distinct = spark.read.parquet(f"{base}/app_events.parquet").select("event_id").distinct().count()
    assert first == again.count() == again.select("event_id").distinct().count() == distinct


def test_session_stream_matches_batch_sessions(spark, data_root):
    from pyspark.sql import Window
    base = f"{data_root}/sf0.001"
    got = {tuple(r) for r in st.session_stream(spark, base).collect()}
    ev = (spark.read.parquet(f"{base}/app_events.parquet").dropDuplicates(["event_id"])
          .filter("user_id IS NOT NULL AND event_ts IS NOT NULL"))
    w = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    gap = F.timestamp_diff("SECOND", F.lag("event_ts").over(w), "event_ts")
    marked = ev.withColumn("sid", F.sum(F.when(gap.isNull() | (gap >= 1800), 1).otherwise(0)).over(w))
    exp = marked.groupBy("user_id", "sid").agg(F.min("event_ts"), F.max("event_ts"), F.count(F.lit(1)))
    assert got == {tuple(r)[:1] + tuple(r)[2:] for r in exp.collect()}


def test_replayed_window_batch_is_read_once(spark, tmp_path):
    out = str(tmp_path / "windows")
    write = st._versioned_sink(out)
    first = spark.createDataFrame([("h1", "view", 2), ("h2", "view", 1)], "w string, name string, n long")
    write(first, 0)
    write(first, 0)  # the same batch again, as after a restart
    write(spark.createDataFrame([("h1", "view", 5)], "w string, name string, n long"), 1)
    got = st._latest(spark.read.parquet(out), ["w", "name"]).orderBy("w").collect()
    assert [(r["w"], r["n"]) for r in got] == [("h1", 5), ("h2", 1)]
    assert got[0].asDict().keys() == {"w", "name", "n"}


def test_window_stream_restart_keeps_counts(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = sorted((tuple(r) for r in st.event_window_stream(spark, base, out_dir=out, checkpoint=ck).collect()),
                   key=str)
    again = sorted((tuple(r) for r in st.event_window_stream(spark, base, out_dir=out, checkpoint=ck).collect()),
                   key=str)
    assert first == again and len(first) > 0


def test_delimited_write_keeps_spaces(spark, tmp_path):
    df = spark.createDataFrame([(" a ", "b"), ("", None)], "x string, y string")
    path = str(tmp_path / "grid")
    fs.write_delimited(df, path)
    back = fs.read_string_grid(spark, path, header=True).collect()
    # Spaces survive; an empty cell reads back as null.
    assert sorted(((r["x"], r["y"]) for r in back), key=str) == [(" a ", "b"), (None, None)]


def test_kalman_stream_takes_late_and_restated_weeks(spark, tmp_path):
    week = [dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
    files = [[("a", week[0], 1.0), ("a", week[2], 5.0)], [("a", week[3], 2.0), ("b", week[1], 9.0)], [("a", week[1], 40.0), ("a", week[2], 7.0), ("b", week[0], None)]]
    for i, rows in enumerate(files):
        (spark.createDataFrame(rows, "series_key string, ds timestamp_ntz, y double").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "series_points.parquet")))
        got = st.kalman_stream(spark, str(tmp_path), out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "state"))
        got = {(r.series_key, r.ds): r.xhat for r in got.collect()}
    expected = {(r.series_key, r.ds): r.xhat for r in series.kalman_filter(spark, str(tmp_path)).collect()}
    assert got == pytest.approx(expected) and len(got) == 5


def test_streamed_sample_is_that_of_the_whole_table(spark, tmp_path):
    def comments(first, last):
        rows = [(i, None if i % 7 == 0 else f"text {i}") for i in range(first, last)]
        spark.createDataFrame(rows, "comment_id long, body string").repartition(2).write.mode("append").parquet(str(tmp_path / "comments.parquet"))

    for first, last in ((0, 12), (12, 90), (90, 200)):  # the job stops and goes on between the three
        comments(first, last)
        got = st.comment_sample_stream(spark, str(tmp_path), n=20, out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "state"), max_files=1)
        expected = features.sample_exact(spark, str(tmp_path), n=20)
        assert set(got.collect()) == set(expected.select(*got.columns).collect())
        assert got.columns == ["comment_id", "body"] and got.count() == min(20, last)
