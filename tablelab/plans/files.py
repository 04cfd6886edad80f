"""Jobs that read or publish files: exports, label routing, batch scoring, folder ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import new_work_dir
from tablelab.sources import files as fs
from tablelab.sources.tables import read_table

#: Labels a file name may start with, in priority order.
FILE_LABELS = ["cat", "dog", "bird", "fish", "horse"]


def export_table(spark: SparkSession, base: str, mode: str = "create-only", as_text: bool = False,
                 target: str | None = None) -> DataFrame:
    """Write the account table to ``target`` in the given mode and read the target back."""
    target = target or f"{new_work_dir(spark, 'export_table')}/accounts"
    fs.write_table(read_table(spark, base, "user_accounts"), target, mode=mode, text=as_text)
    return spark.read.parquet(target)


def route_files_by_label(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Tag each uploaded file with the first label its name starts with; write one folder per label."""
    files = read_table(spark, base, "media_files", ["file_id", "folder", "file_name"])
    routed = files.withColumn("label", fs.first_matching_label("file_name", FILE_LABELS))
    fs.write_by_label(routed, out_dir or new_work_dir(spark, "route_files_by_label"))
    return routed


def batch_score_files(spark: SparkSession, base: str, out_dir: str | None = None,
                      positive: str = "cat", negative: str = "dog") -> DataFrame:
    """Score every uploaded file with a classifier trained on files labelled by name.

    Files whose names start with ``positive`` are class 1 and ``negative`` class
    0; all files (broken ones included) are scored in one distributed
    ``transform``, so there is no partial last batch.  The ``(id, confidence)``
    output is written as CSV; ``id`` is the file name without its extension
    and ``confidence`` the probability of the predicted class.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    files = read_table(spark, base, "media_files", ["file_id", "file_name", "pixels"]) \
        .withColumn("features", array_to_vector("pixels"))
    label = (F.when(F.col("file_name").startswith(positive), 1.0)
             .when(F.col("file_name").startswith(negative), 0.0))
    train = files.withColumn("label", label).filter(F.col("label").isNotNull())
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(train)
    p = vector_to_array("probability")[1]
    scored = model.transform(files).select(
        "file_id", F.regexp_replace("file_name", r"\.[^.]*$", "").alias("id"),
        F.when(p > 0.5, p).otherwise(1.0 - p).alias("confidence"))
    target = out_dir or new_work_dir(spark, "batch_score_files")
    fs.write_delimited(scored.select("id", "confidence"), target)
    return scored


def ingest_delimited_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stack a folder of pipe-delimited files aligned by header; write and return the table."""
    stacked = fs.read_delimited_folder(spark, folder, sep="|")
    target = out_dir or new_work_dir(spark, "ingest_delimited_folder")
    stacked.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)

ROUTE_FILES_BY_LABEL_SQL = "SELECT file_id, folder, file_name, CASE {whens} END AS label FROM media_files".format(
    whens=" ".join(f"WHEN starts_with(file_name, '{lab}') THEN '{lab}'" for lab in FILE_LABELS))

# A create-only write to a fresh folder reads back exactly the account table.
EXPORT_TABLE_SQL = "SELECT user_id, signup_ts, cancel_ts, segment, plan, referrer, country FROM user_accounts"
