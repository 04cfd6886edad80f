"""Text operators: comment cleaning, lexicon sentiment, nested-list splitting, topics.

Cleaning and splitting are native string, regex and higher-order array
functions, so they run inside the JVM without Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stop words removed by :func:`clean_text`.
STOP_WORDS = ["the", "a", "an", "and", "is", "it", "to", "of", "in", "for", "on", "with", "this",
              "that", "was", "so", "but", "not", "at", "be"]

#: Characters deleted from comments before links are removed.
DELETED_CHARS = r"[<>!#@$:.,%?\-]"

# White space as Python's ``str.split()`` sees it (Unicode spaces and the
# ASCII file, group, record and unit separators).
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def clean_text(c: Column, skip_tokens: int = 2, stop_words: Sequence[str] = tuple(STOP_WORDS)) -> Column:
    """Normalise a comment for topic and sentiment work.

    In order: split on single spaces and drop the first ``skip_tokens`` tokens
    (retweet prefixes); lower-case; delete ``< > ! # @ $ : . , % ? -``; delete
    each ``http`` that non-space characters follow, with them; split on white space;
    drop stop words (repeats of kept words stay); join with one space; delete
    non-ASCII characters.
    """
    tokens = F.split(c, " ", -1)
    rest = F.array_join(F.slice(tokens, skip_tokens + 1, F.greatest(F.size(tokens), F.lit(1))), " ")
    rest = F.when(F.size(tokens) > skip_tokens, rest).otherwise(F.lit(""))
    s = F.lower(rest)
    s = F.regexp_replace(s, DELETED_CHARS, "")
    s = F.regexp_replace(s, r"http[^\s\p{Z}\x1c-\x1f\x85]+", "")
    s = strip_ws(s)
    words = F.filter(F.split(s, f"{_WS}+", -1), lambda w: w != "")
    stops = F.array(*[F.lit(w) for w in stop_words])
    kept = F.filter(words, lambda w: ~F.array_contains(stops, w))
    return F.regexp_replace(F.array_join(kept, " "), r"[^\x00-\x7F]", "")


def clean_comments(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, clean, raw)`` for rows whose text is neither null nor empty."""
    kept = df.filter(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
    return kept.select(id_col, clean_text(F.col(text_col)).alias("clean"), F.col(text_col).alias("raw"))


def lexicon_sentiment(clean: DataFrame, lexicon: DataFrame, id_col: str, text_col: str = "clean",
                      word_col: str = "word") -> DataFrame:
    """Mean polarity and subjectivity of tokens that match the lexicon (0 and 0 if none).

    Tokens are exploded and equi-joined with the lexicon on the lower-cased
    word; the per-text aggregate is then left-joined back so every text keeps
    a row.
    """
    tokens = clean.select(id_col, F.explode(F.split(F.lower(F.col(text_col)), " ")).alias("_w"))
    lex = lexicon.select(F.lower(word_col).alias("_w"), "polarity", "subjectivity")
    hits = tokens.join(lex, "_w").groupBy(id_col).agg(
        F.avg("polarity").alias("polarity"), F.avg("subjectivity").alias("subjectivity"),
        F.count(F.lit(1)).alias("matched"))
    out = clean.select(id_col).join(hits, id_col, "left")
    return out.select(id_col, F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
                      F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
                      F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))


def split_top_level(c: Column) -> Column:
    """Split on commas outside parentheses; trim parts; keep inner empty parts.

    Pieces between commas are folded with ``aggregate``: a piece starts a new
    part when the parenthesis depth before it is 0, else it is glued back to
    the previous part.  A final part that is exactly empty (a trailing comma)
    is dropped, as is the single empty part of an empty string.
    """
    pieces = F.split(c, ",", -1)
    init = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("depth"))

    def step(acc, x):
        parts, depth = acc["parts"], acc["depth"]
        n = F.size(parts)
        glued = F.concat(F.slice(parts, 1, F.greatest(n - 1, F.lit(0))),
                         F.array(F.concat(F.element_at(parts, -1), F.lit(","), x)))
        new_parts = F.when((n == 0) | (depth == 0), F.concat(parts, F.array(x))).otherwise(glued)
        opens = F.length(x) - F.length(F.regexp_replace(x, r"\(", ""))
        closes = F.length(x) - F.length(F.regexp_replace(x, r"\)", ""))
        return F.struct(new_parts.alias("parts"), (depth + opens - closes).alias("depth"))

    parts = F.aggregate(pieces, init, step)["parts"]
    n = F.size(parts)
    parts = F.when((n > 0) & (F.element_at(parts, -1) == ""), F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))) \
        .otherwise(parts)
    return F.transform(parts, lambda p: strip_ws(p))
