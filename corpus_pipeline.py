"""From raw documents to training tokens: each stage reads what the one before kept.

``run(spark, folder)`` applies the stages to the ``documents`` table of a folder
that also holds ``labels`` and ``benchmark``.  All but the last return documents
with the columns they came with; columns that a stage doesn't name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import decontaminate, pieces, secrets, simhash, toxicity
from tablelab.llm.storage import numbered, stored
from tablelab.sources.tables import read_table


#: Number of a row within a stage, which decides by rows: ids may be missing or repeated.
ROW = "__row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.3 with a tagger learned from the labelled ones among them."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, one without an id only if none has any."""
    docs = numbered(docs, ROW)
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    first = (simhash.near_duplicates(docs, ROW).withColumnRenamed("id", ROW).join(docs.select(ROW, "doc_id"), ROW)
             .groupBy("component").agg(F.min(order).alias("first")).select(F.col(f"first.{ROW}").alias(ROW)))
    return docs.join(first, ROW, "left_semi").drop(ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    items = read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    docs = numbered(docs, ROW)
    hit = decontaminate.contamination(docs, items, ROW).where("n_hit > 0").select(F.col("id").alias(ROW))
    return docs.join(hit, ROW, "left_anti").drop(ROW)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, pieces)``: the piece ids of every document."""
    return pieces.encode_texts(docs, pieces.PieceCoder.load(pieces.default_model())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
