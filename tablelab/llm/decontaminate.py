"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: Everything in ASCII but letters and digits; other characters belong to words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Term lists up to this length are broadcast (about 10 MB); longer ones are joined by a shuffle.
BROADCAST_TERMS = 100_000


def framed_words(text: Column) -> Column:
    """The words of ``text`` in order, with an empty string before the first and after the last.

    Only A-Z are lower-cased.  A null text has no words.
    """
    lowered = (F.when(F.length(text) == F.octet_length(text), F.lower(text))
               .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.split(F.concat(F.lit(" "), F.coalesce(lowered, F.lit("")), F.lit(" ")), _BETWEEN_WORDS)


def item_windows(items: DataFrame, item_id: str, item_text: str, words: int) -> DataFrame:
    """``(item_id, terms)``: every run of ``words`` item words; a shorter item is one run."""
    framed = items.select(F.col(item_id).alias("item_id"), framed_words(F.col(item_text)).alias("w"))
    n = F.size("w") - 2
    starts = F.sequence(F.lit(2), F.greatest(n - words, F.lit(0)) + 2)
    return (framed.where(n > 0).select("item_id", "w", F.least(n, F.lit(words)).alias("n"), F.explode(starts).alias("s"))
            .select("item_id", F.expr("slice(w, s, n)").alias("terms")).distinct())


def rarest_terms(docs: DataFrame, text_col: str, windows: DataFrame) -> DataFrame:
    """``windows`` with the term that is rarest in the documents and its offset.

    Windows with a term that no document holds are left out: they can't occur.
    """
    vocabulary = stored(windows.select(F.explode("terms").alias("term")).distinct(), "terms")
    tokens = docs.select(F.explode(framed_words(F.col(text_col))).alias("term"))
    if vocabulary.count() <= BROADCAST_TERMS:
        tokens = tokens.join(F.broadcast(vocabulary), "term", "left_semi")
    counts = tokens.groupBy("term").count().join(vocabulary, "term")
    terms = windows.select("item_id", "terms", F.posexplode("terms").alias("offset", "term")).join(counts, "term", "left")
    return (terms.groupBy("item_id", "terms")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")).alias("rarest"))
            .where("rarest.count > 0").select("item_id", "terms", "rarest.term", "rarest.offset"))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", words: int = 10, slop: int = 0) -> DataFrame:
    """Where documents repeat runs of ``words`` consecutive words of the items.

    Returns ``(id, item_id, start, end, exact)`` with word positions from 0,
    ``end`` excluded, and one row ``(id, null, n_words, n_words, null)`` for
    each document.  With ``slop``, places where all terms of a run lie within
    that many words around it are returned too, with ``exact`` false.

    Every run is looked up by its term that is rarest in the documents.  The
    postings of these terms alone are kept, each shifted by the term's offset in
    the run, and intersected with the other terms at their own offsets.  Null
    texts have no words; a null id is an id like any other.
    """
    windows = rarest_terms(docs, text_col, item_windows(items, item_id, item_text, words))
    end_mark = docs.sparkSession.range(1).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"), F.array(F.lit("")).alias("terms"),
        F.lit("").alias("term"), F.lit(0).alias("offset"))
    index = stored(windows.union(end_mark), "windows")
    postings = (docs.select(F.col(id_col).alias("id"), framed_words(F.col(text_col)).alias("w"))
                .select("id", "w", F.posexplode("w").alias("pos", "term")).where("pos > 0"))
    reach = words + slop
    if index.count() <= BROADCAST_TERMS:
        found, shift = postings.join(F.broadcast(index), "term"), F.lit(0)
    else:  # only the words around a posting travel with it
        first = F.greatest(F.col("pos") - reach, F.lit(0))
        near = postings.select("id", "pos", "term", first.alias("first"), F.slice("w", first + 1, 2 * reach + 1).alias("w"))
        found, shift = near.join(index, "term"), F.col("first")
    start, n = F.col("pos") - F.col("offset"), F.size("terms")
    at = start - shift + 1
    exact = F.when(start >= 1, F.slice("w", F.greatest(at, F.lit(1)), n) == F.col("terms")).otherwise(False)
    keep = exact
    if slop:
        around = F.slice("w", F.greatest(at - slop, F.lit(1)), n + 2 * slop)
        keep = exact | (F.size(F.array_except("terms", around)) == 0)
    return (found.where(keep)
            .select("id", "item_id", (start - 1).alias("start"),
                    (start - 1 + F.when(F.col("term") == "", 0).otherwise(n)).alias("end"),
                    F.when(F.col("term") != "", exact).alias("exact")))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", words: int = 10) -> DataFrame:
    """How much of every document lies in passages of the items.

    Returns ``(id, n_words, n_hit, items)`` for each document: its words, those
    inside any repeated run, and the sorted ids, as strings, of the items they
    come from (empty if none).  Rows that share an id share their passages.
    """
    found = stored(find_passages(docs, items, id_col, text_col, item_id, item_text, words), "passages")
    hits = found.where("exact")
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    runs = (hits.groupBy("id", "start").agg(F.max("end").alias("end"))
            .withColumn("seen", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))))
    covered = runs.groupBy("id").agg(F.sum(F.greatest(F.col("end") - F.col("seen"), F.lit(0))).alias("n_hit"))
    sources = (hits.select("id", F.col("item_id").cast("string").alias("item")).distinct()
               .groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    hit = covered.join(sources, covered.id.eqNullSafe(sources.id)).select(covered.id.alias("hit_id"), "n_hit", "items")
    docs_words = found.where("exact IS NULL").select("id", F.col("start").cast("long").alias("n_words"))
    return (docs_words.join(hit, docs_words.id.eqNullSafe(hit.hit_id), "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items they come from."""
    out = contamination(read_table(spark, base, "documents", ["doc_id", "text"]),
                        read_table(spark, base, "benchmark", ["item_id", "text"]))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))
