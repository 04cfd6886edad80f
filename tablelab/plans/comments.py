"""Jobs over user posts (``comments``): cleaning, sentiment, tag lists and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators import text as tx
from tablelab.sources.tables import read_table

SEED = 42


def _clean(spark, base, lang: str | None = None):
    df = read_table(spark, base, "comments", ["comment_id", "lang", "body"])
    if lang:
        df = df.filter(F.col("lang") == lang)
    return tx.clean_comments(df, "comment_id", "body")


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Comments normalised for topic and sentiment work, beside the raw text."""
    return _clean(spark, base)


CLEAN_TEXT_SQL = r"""
WITH k AS (SELECT comment_id, body FROM comments WHERE body IS NOT NULL AND body <> ''),
s AS (SELECT comment_id, body,
        regexp_replace(regexp_replace(
          regexp_replace(lower(array_to_string(string_split(body, ' ')[3:], ' ')), '[<>!#@$:.,%?\-]', '', 'g'),
          'http[^\s\p{Z}\x{1c}-\x{1f}\x{85}]+', '', 'g'),
          '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t FROM k),
w AS (SELECT comment_id, body, list_filter(regexp_split_to_array(t, '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+'),
        lambda x: x <> '' AND x NOT IN ('the', 'a', 'an', 'and', 'is', 'it', 'to', 'of', 'in', 'for', 'on', 'with',
                                   'this', 'that', 'was', 'so', 'but', 'not', 'at', 'be')) AS ws FROM s)
SELECT comment_id, regexp_replace(array_to_string(ws, ' '), '[^\x00-\x7F]', '', 'g') AS clean, body AS raw FROM w
"""


def sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon polarity and subjectivity of each cleaned comment.

    The lexicon is a fixed-size word list; the join is an ordinary equi-join
    that adaptive execution broadcasts when the lexicon is measured small.
    """
    lexicon = read_table(spark, base, "lexicon", ["word", "polarity", "subjectivity"])
    return tx.lexicon_sentiment(_clean(spark, base), lexicon, "comment_id")


def explode_top_level(spark: SparkSession, base: str) -> DataFrame:
    """One row per tag of each comment, splitting on commas outside parentheses."""
    df = read_table(spark, base, "comments", ["comment_id", "tags"]).filter(F.col("tags").isNotNull())
    return df.select("comment_id", F.posexplode(tx.split_top_level(F.col("tags"))).alias("idx", "tag")) \
        .select("comment_id", F.col("idx").cast("int").alias("idx"), "tag")


def _topic_model(spark, base, k: int = 10, max_iter: int = 30):
    """Fit LDA on word counts of cleaned English comments."""
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizer

    # Deleting non-ASCII characters can leave a stop word ("thisé" -> "this"), so
    # stop words are dropped again from the topic vocabulary.
    stops = F.array(*[F.lit(w) for w in tx.STOP_WORDS])
    docs = _clean(spark, base, lang="en").withColumn(
        "words", F.filter(F.split("clean", " "), lambda w: (w != "") & ~F.array_contains(stops, w)))
    cv = CountVectorizer(inputCol="words", outputCol="features", vocabSize=2**31 - 1, minDF=1.0).fit(docs)
    counted = cv.transform(docs).filter(F.size("words") > 0).cache()
    lda = LDA(k=k, maxIter=max_iter, seed=SEED, optimizer="online", featuresCol="features").fit(counted)
    return cv, lda, counted


def topic_terms(spark: SparkSession, base: str, n_terms: int = 10) -> DataFrame:
    """The highest-weighted words of each of ten topics learned from cleaned comments.

    Every word counts, however rare.  The listed terms, ``n_terms`` a topic,
    are the small side of the join that maps their indices back to words.
    """
    cv, lda, counted = _topic_model(spark, base)
    topics = lda.describeTopics(n_terms)
    vocab = spark.createDataFrame(list(enumerate(cv.vocabulary)), "term_index int, term string")
    long = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_r", "_t"))
    out = long.select(F.col("topic").cast("int").alias("topic"), (F.col("_r") + 1).cast("int").alias("rank"),
                      F.col("_t.termIndices").alias("term_index"), F.col("_t.termWeights").alias("weight"))
    result = vocab.join(F.broadcast(out), "term_index").select("topic", "rank", "term", "weight")
    counted.unpersist()
    return result


def topic_documents(spark: SparkSession, base: str, n_docs: int = 5) -> DataFrame:
    """For each learned topic, the comments that weigh most on it.

    ``row_number() <= n`` per topic lets Spark keep only the top rows of each
    topic inside every task before the shuffle.
    """
    from pyspark.ml.functions import vector_to_array

    cv, lda, counted = _topic_model(spark, base)
    scored = lda.transform(counted).select("comment_id", "raw",
                                           F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight"))
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("comment_id"))
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n_docs)
    return top.select(F.col("topic").cast("int").alias("topic"), F.col("rank").cast("int").alias("rank"),
                      "comment_id", "raw", "weight")

SENTIMENT_SQL = f"""
WITH c AS ({CLEAN_TEXT_SQL}),
t AS (SELECT comment_id, unnest(string_split(lower(clean), ' ')) AS w FROM c),
h AS (SELECT t.comment_id, avg(l.polarity) AS polarity, avg(l.subjectivity) AS subjectivity, count(*) AS matched
      FROM t JOIN lexicon l ON lower(l.word) = t.w GROUP BY 1)
SELECT c.comment_id, coalesce(h.polarity, 0.0) AS polarity, coalesce(h.subjectivity, 0.0) AS subjectivity,
       coalesce(h.matched, 0) AS matched
FROM c LEFT JOIN h USING (comment_id)
"""

# Character by character: a comma splits when the parentheses before it are balanced.
EXPLODE_TOP_LEVEL_SQL = r"""
WITH t AS (SELECT comment_id, tags FROM comments WHERE tags IS NOT NULL),
d AS (SELECT comment_id, i, substring(tags, i, 1) AS ch
      FROM (SELECT comment_id, tags, unnest(range(1, length(tags) + 1)) AS i FROM t)),
s AS (SELECT *, ch = ',' AND coalesce(sum(CASE ch WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END) OVER
        (PARTITION BY comment_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS cut FROM d),
k AS (SELECT *, sum(cut::INT) OVER (PARTITION BY comment_id ORDER BY i ROWS UNBOUNDED PRECEDING) - cut::INT AS part
      FROM s),
p AS (SELECT comment_id, part, string_agg(ch, '' ORDER BY i) FILTER (WHERE NOT cut) AS txt FROM k GROUP BY 1, 2),
n AS (SELECT t.comment_id, 1 + count(*) FILTER (WHERE s.cut) AS parts FROM t LEFT JOIN s USING (comment_id) GROUP BY 1),
r AS (SELECT a.comment_id, a.part, a.parts, coalesce(p.txt, '') AS txt
      FROM (SELECT comment_id, parts, unnest(range(parts)) AS part FROM n) a LEFT JOIN p USING (comment_id, part))
SELECT comment_id, part::INT AS idx,
       regexp_replace(txt, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS tag
FROM r WHERE NOT (part = parts - 1 AND txt = '')
"""
