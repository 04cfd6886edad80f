"""Structured Streaming jobs over the event log and weekly series.

Each job reads a table as a file stream, keeps its state and progress in a
checkpoint folder, and writes to a sink folder with exactly-once semantics.
Jobs run with ``availableNow`` triggers: they process everything present and
stop, and a rerun with the same checkpoint resumes where the last run ended
without losing or repeating rows.  The returned DataFrame is the sink read
back as a batch table.

Watermarks need zoned timestamps, so zone-less event times are mapped to
instants through their microseconds since the epoch (read as UTC, whatever
the session time zone, so daylight-saving changes cannot shift them) and
mapped back the same way on output.
"""

from __future__ import annotations

import os
import time
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tablelab.functions.columns import normalized_name
from tablelab.operators.forecast import kalman_estimates
from tablelab.operators.sampling import sample_exact
from tablelab.plans.features import SAMPLE_EXACT_SQL, SEED
from tablelab.plans.series import KALMAN_FILTER_SQL
from tablelab.session import new_work_dir
from tablelab.sources.tables import table_path

#: How late a redelivered copy or a late event may arrive and still be matched.
LATENESS = "45 days"
#: Files read by one micro-batch, so that a backlog is worked off in steps.
MAX_FILES = 1000


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _instant(c):
    """A zone-less timestamp as the instant with the same UTC reading."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(c) if isinstance(c, str) else c))


def _zoneless(c):
    """Inverse of :func:`_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def stream_table(spark: SparkSession, base: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """A table as a streaming source (one parquet dataset per table under ``base``).

    A table stored as a folder is streamed directly; a single-file table is
    streamed from its parent folder with a file-name filter.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _folders(spark, name, out_dir, checkpoint):
    root = None
    if not out_dir or not checkpoint:
        root = new_work_dir(spark, name)
    return out_dir or f"{root}/table", checkpoint or f"{root}/checkpoint"


def event_stream_dedup(spark: SparkSession, base: str, out_dir: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Ingest the event log continuously, drop redelivered copies, normalise names.

    Copies are recognised by event id for ``LATENESS`` of arrival time
    (``dropDuplicatesWithinWatermark`` on ``received_ts``); the file sink and
    the checkpoint make the appended table exactly-once across restarts.
    """
    out_dir, checkpoint = _folders(spark, "event_stream_dedup", out_dir, checkpoint)
    events = stream_table(spark, base, "app_events")
    cleaned = (events.withColumn("_arrival", _instant("received_ts"))
               .withWatermark("_arrival", LATENESS)
               .dropDuplicatesWithinWatermark(["event_id"])
               .withColumn("event_name", normalized_name("event_name"))
               .drop("_arrival"))
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", out_dir)
         .trigger(availableNow=True).start())
    return spark.read.parquet(out_dir)


def _versioned_sink(out_dir: str):
    """foreachBatch writer: each micro-batch's updated rows in a new folder of its own.

    Rows go to ``batch=<id>/attempt=<time and unique>``, written in error-if-exists
    mode.  A batch is replayed only if its last attempt may be incomplete, so
    :func:`_latest` reads the newest attempt of each batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id}/attempt={attempt}")
    return write


def _latest(df: DataFrame, keys) -> DataFrame:
    """Each key's row from its newest batch, reading the newest attempt of every batch."""
    chosen = df.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    once = df.join(chosen, ["batch", "attempt"], "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return once.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch", "attempt")


def event_window_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Hourly event counts and value sums per normalised event name from the stream.

    Events are deduplicated by id within the watermark, then counted in
    tumbling one-hour windows of event time.  Update mode emits every
    window a batch changes; the final table keeps each window's latest
    version, so rows up to ``LATENESS`` late are still counted once.
    """
    out_dir, checkpoint = _folders(spark, "event_window_stream", out_dir, checkpoint)
    events = stream_table(spark, base, "app_events").filter(F.col("event_ts").isNotNull())
    counts = (events.withColumn("_t", _instant("event_ts"))
              .withWatermark("_t", LATENESS)
              .dropDuplicatesWithinWatermark(["event_id"])
              .groupBy(F.window("_t", "1 hour").alias("w"), normalized_name("event_name").alias("event_name"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value_sum"))
              .select(_zoneless(F.col("w.start")).alias("window_start"), "event_name", "n",
                      "value_sum"))
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_sink(out_dir)).trigger(availableNow=True).start())
    return _latest(spark.read.parquet(out_dir), ["window_start", "event_name"]) \
        .select("window_start", "event_name", "n", "value_sum")


def _open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open when a run stopped, as the state store reader shows them."""
    found = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName").contains("session"))
    state = spark.read.format("statestore").option("operatorId", found.first()["operatorId"]).load(checkpoint)
    # The aggregates follow the key and the window: first and last event, and their count.
    first, last, events = state.schema["value"].dataType.fieldNames()[-3:]
    return state.select("value.user_id", F.col(f"value.{first}").alias("_a"), F.col(f"value.{last}").alias("_b"),
                        F.col(f"value.{events}").alias("events"))


def session_stream(spark: SparkSession, base: str, gap: str = "30 minutes", out_dir: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Per-user sessions closed after ``gap`` without activity, from the event stream.

    Session windows merge events whose gaps are under ``gap``; each session
    is appended to the sink once the watermark (event time minus
    ``LATENESS``) closes it, so late events still join their session.  When a
    run stops, sessions still open live only in the checkpoint's state; the
    returned table adds them (read with the state store reader) to the
    closed ones, and a later run continues them from the same state.
    """
    out_dir, checkpoint = _folders(spark, "session_stream", out_dir, checkpoint)
    events = stream_table(spark, base, "app_events") \
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    sessions = (events.withColumn("_t", _instant("event_ts"))
                .withWatermark("_t", LATENESS)
                .dropDuplicatesWithinWatermark(["event_id"])
                .groupBy("user_id", F.session_window("_t", f"{gap} -1 microseconds").alias("s"))
                .agg(F.min("event_ts").alias("_a"), F.max("event_ts").alias("_b"),
                     F.count(F.lit(1)).alias("events")))
    _run(sessions.select("user_id", "_a", "_b", "events").writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", checkpoint).option("path", out_dir)
         .trigger(availableNow=True).start())
    closed = spark.read.parquet(out_dir)
    allrows = closed.unionByName(_open_sessions(spark, checkpoint))
    return allrows.select("user_id", F.col("_a").cast("timestamp_ntz").alias("session_start"),
                          F.col("_b").cast("timestamp_ntz").alias("session_end"), "events")


def kalman_stream(spark: SparkSession, base: str, q: float = 1.0, r: float = 100.0, x0: float = 0.0,
                  p0: float = 1.0, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Kalman estimates of each weekly series, updated as points arrive.

    ``applyInPandasWithState`` keeps the sum and count of each week of a series.
    Values may arrive in any order: the estimates from the earliest changed week
    on are written anew, and the final table keeps the latest.  A week counts
    with the mean of its non-null values; the first week of a series is skipped
    and reported as ``x0``.
    """
    out_dir, checkpoint = _folders(spark, "kalman_stream", out_dir, checkpoint)
    points = stream_table(spark, base, "series_points").select("series_key", "ds", "y")

    def update(key, batches, state):
        new = pd.concat([b[["ds", "y"]] for b in batches]).dropna(subset=["y"])
        if new.empty:
            return
        new = new.assign(ds=new["ds"].astype("datetime64[us]").astype("int64")).groupby("ds")["y"].agg(["sum", "count"])
        weeks = new
        if state.exists:
            ds, total, count = state.get
            weeks = pd.DataFrame({"sum": total, "count": count}, index=ds).add(new, fill_value=0).sort_index()
        state.update((weeks.index.tolist(), weeks["sum"].tolist(), weeks["count"].astype(int).tolist()))
        xhat = kalman_estimates((weeks["sum"] / weeks["count"]).to_numpy(), q, r, x0, p0)
        changed = weeks.index >= new.index.min()
        yield pd.DataFrame({"series_key": key[0], "ds": weeks.index[changed].to_numpy().astype("datetime64[us]"), "xhat": xhat[changed]})

    est = points.groupBy("series_key").applyInPandasWithState(
        update, "series_key string, ds timestamp_ntz, xhat double",
        "ds array<long>, total array<double>, n array<long>", "update", GroupStateTimeout.NoTimeout)
    _run(est.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_sink(out_dir)).trigger(availableNow=True).start())
    return _latest(spark.read.parquet(out_dir), ["series_key", "ds"]).select("series_key", "ds", "xhat")


def _sample_after(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The sample that a finished micro-batch left, from its newest attempt."""
    kept = spark.read.parquet(f"{out_dir}/batch={batch_id}")
    return kept.join(kept.agg(F.max("attempt").alias("attempt")), "attempt", "left_semi").drop("attempt")


def comment_sample_stream(spark: SparkSession, base: str, n: int = 1000, seed: int = SEED, out_dir: str | None = None,
                          checkpoint: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """A uniform sample of exactly ``n`` comments, kept while they stream in.

    A comment's place is a seeded hash of its id, and the sample holds the first
    ``n`` places so far.  Each micro-batch merges its comments with the sample
    before it, so the order of arrival, the cut into batches and restarts don't
    change the result: it is the sample that a batch job draws from all comments.
    """
    out_dir, checkpoint = _folders(spark, "comment_sample_stream", out_dir, checkpoint)
    write = _versioned_sink(out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(_sample_after(batch.sparkSession, out_dir, batch_id - 1))
        write(sample_exact(batch, ["comment_id"], n, seed), batch_id)

    _run(stream_table(spark, base, "comments", max_files).select("comment_id", "body").writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    last = spark.read.parquet(out_dir).agg(F.max("batch")).first()[0]
    return spark.createDataFrame([], "comment_id long, body string") if last is None else _sample_after(spark, out_dir, last)


EVENT_STREAM_DEDUP_SQL = """
SELECT event_id, user_id, event_ts, received_ts, lower(trim(event_name)) AS event_name, value, device, props
FROM (SELECT DISTINCT ON (event_id) * FROM app_events)
"""

EVENT_WINDOW_STREAM_SQL = """
SELECT date_trunc('hour', event_ts) AS window_start, lower(trim(event_name)) AS event_name,
       count(*) AS n, sum(value) AS value_sum
FROM (SELECT DISTINCT ON (event_id) * FROM app_events WHERE event_ts IS NOT NULL) GROUP BY 1, 2
"""

SESSION_STREAM_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_ts FROM app_events
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                       OR date_diff('microsecond', lag(event_ts) OVER w, event_ts) >= 1800000000
                       THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM s GROUP BY user_id, sid
"""

# The stream's final table is the batch filter over the whole table.
KALMAN_STREAM_SQL = KALMAN_FILTER_SQL

# The sample that is kept is the one drawn from the whole table.
COMMENT_SAMPLE_STREAM_SQL = SAMPLE_EXACT_SQL
