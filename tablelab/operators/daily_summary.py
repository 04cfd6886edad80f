"""A daily summary of events per user that grows batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import stored

_SEEN = "event_id long, day date, load int"
_CHANGES = "user_id long, day date, events long, value_sum double, last_received timestamp_ntz, load int"
_LOADS = "load int"


class DailySummary:
    """Events, value and latest receipt per user and day, kept in a folder to which each batch adds only its own changes.

    A batch writes the changes of the days it touches, the ids it has seen and the
    rows it rejects, and is then entered in the list of loads.  What a stopped batch left behind
    isn't in the list and so isn't read; loading the batch again completes it.  Events that were loaded
    before add nothing, so batches may overlap, repeat and come in any cut.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open the summary in ``folder``."""
        self.spark, self.folder = spark, folder

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> DailySummary:
        """Start an empty summary in a new folder."""
        for name, schema in (("seen", _SEEN), ("changes", _CHANGES), ("loads", _LOADS)):
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}/part=0")
        return cls(spark, folder)

    def _read(self, name: str, schema: str) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return rows if name == "loads" else rows.join(F.broadcast(self._read("loads", _LOADS)), "load", "left_semi")

    def load(self, batch: DataFrame) -> None:
        """Add a batch with ``event_id, user_id, event_ts, received_ts, value``.

        Rows without a user or an event time are rejected.  An event has one
        day, so only ids of the days that the batch touches are looked up.
        The batch is read once and looked up once: the steps share stored copies.
        """
        batch = stored(batch, "batch")
        load = (self._read("loads", _LOADS).agg(F.max("load")).first()[0] or 0) + 1
        good = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
        batch.where(~good).distinct().write.parquet(f"{self.folder}/rejected/part={load}")
        events = (batch.where(good).withColumn("day", F.to_date("event_ts")).groupBy("event_id", "day")
                  .agg(F.min(F.struct("user_id", "value")).alias("one"), F.max("received_ts").alias("received")))
        days = batch.where(good).agg(F.min(F.to_date("event_ts")), F.max(F.to_date("event_ts"))).first()
        if days[0] is not None:
            seen = self._read("seen", _SEEN).where(F.col("day").between(*days)).select("event_id", "day", F.lit(True).alias("old"))
            fresh = F.col("old").isNull()
            found = stored(events.join(seen, ["event_id", "day"], "left"), "looked-up")
            (found.groupBy("one.user_id", "day")
             .agg(F.count(F.when(fresh, 1)).alias("events"), F.sum(F.when(fresh, F.col("one.value"))).alias("value_sum"), F.max("received").alias("last_received"))
             .withColumn("load", F.lit(load)).write.parquet(f"{self.folder}/changes/part={load}"))
            (found.where(fresh).select("event_id", "day", F.lit(load).alias("load")).sortWithinPartitions("day")
             .write.parquet(f"{self.folder}/seen/part={load}"))
        self.spark.createDataFrame([(load,)], _LOADS).coalesce(1).write.parquet(f"{self.folder}/loads/part={load}")

    def summary(self) -> DataFrame:
        """``(user_id, day, events, value_sum, last_received)`` over all batches; a day without any value has a null sum."""
        return self._read("changes", _CHANGES).groupBy("user_id", "day").agg(
            F.sum("events").alias("events"), F.sum("value_sum").alias("value_sum"), F.max("last_received").alias("last_received"))

    def rejected(self) -> DataFrame:
        """Each rejected row once, as it came."""
        return self.spark.read.parquet(f"{self.folder}/rejected").drop("part").distinct()
