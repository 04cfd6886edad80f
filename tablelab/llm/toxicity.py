"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

_WORD = re.compile(r"[^\W_]+")
#: Besides whole words, stems of these lengths can be weighted; they are written with a star.
STEMS = (4, 5, 6)


def features(word: str) -> list[str]:
    """The stems of a word, shortest first, and the word."""
    return [f"{word[:k]}*" for k in STEMS if len(word) >= k] + [word]


@dataclass
class Tagger:
    """A two-state chain over words: clean (0) and toxic (1).

    Words that are in ``terms``, or whose stem is, add its weight to state 1;
    ``bias`` applies to every word.  ``steps`` are the scores of the moves 0-1, 1-0 and 1-1.  A document's
    score is the logistic of ``scale[0] + scale[1] * x``, where x is the log-odds
    that any of its words is toxic.
    """

    terms: dict[str, int]
    weights: np.ndarray
    bias: float = -6.0
    steps: tuple[float, float, float] = (0.0, 0.0, 0.0)
    scale: tuple[float, float] = (0.0, 1.0)

    def __post_init__(self):
        self._starts = {t.rstrip("*")[:STEMS[0]] for t in self.terms}

    def number(self, word: str) -> int:
        """The number of the word's weight; -1 if it has none."""
        if word[:STEMS[0]] in self._starts:
            return next((self.terms[f] for f in features(word) if f in self.terms), -1)
        return -1

    def _background(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """The move over one word without a weight, split so that any power of it is cheap."""
        up, down, stay = self.steps
        move = np.exp([[0.0, up + self.bias], [down, stay + self.bias]])
        values, vectors = np.linalg.eig(move)
        return values / values.max(), vectors, np.linalg.inv(vectors), math.log(values.max())

    def marginals(self, gaps: np.ndarray, which: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many documents at once.

        Row d has its weighted words in order: ``which[d, j]`` is the word's
        number (-1: none left) and ``gaps[d, j]`` the count of other words before
        it; ``tail[d]`` other words follow.  Returns the probability of state 1
        at each weighted word and the log of each document's normaliser.  Runs of
        other words are crossed in one step by a matrix power, which is exact.
        """
        rate, vectors, inverse, log_top = self._background()

        def cross(n):
            return np.einsum("ik,dk,kj->dij", vectors, rate[None, :] ** n[:, None], inverse)

        up, down, stay = self.steps
        docs, most = which.shape
        alpha, log_z = np.tile([1.0, 0.0], (docs, 1)), log_top * (gaps.sum(axis=1) + tail)
        ahead = []
        for j in range(most):
            gain = np.where(which[:, j] >= 0, self.bias + self.weights[which[:, j]], 0.0) if len(self.weights) else 0.0
            move = np.empty((docs, 2, 2))
            move[:, 0, 0], move[:, 1, 0] = 1.0, math.exp(down)
            move[:, 0, 1], move[:, 1, 1] = np.exp(up + gain), np.exp(stay + gain)
            move[which[:, j] < 0] = np.eye(2)
            both = cross(gaps[:, j]) @ move
            alpha = np.einsum("di,dij->dj", alpha, both)
            total = alpha.sum(axis=1, keepdims=True)
            alpha, log_z = alpha / total, log_z + np.log(total[:, 0])
            ahead.append((alpha, both))
        beta = cross(tail).sum(axis=2)
        log_z = log_z + np.log((alpha * beta).sum(axis=1))
        out = np.zeros(which.shape)
        for j in range(most - 1, -1, -1):
            alpha, both = ahead[j]
            weight = alpha * beta
            out[:, j] = np.where(which[:, j] >= 0, weight[:, 1] / weight.sum(axis=1), 0.0)
            beta = np.einsum("dij,dj->di", both, beta)
            beta /= beta.max(axis=1, keepdims=True)
        return out, log_z

    def locate(self, text: str) -> tuple[list[int], list[int], int]:
        """Gaps before and numbers of the weighted words of a text, and the words after the last."""
        words = _WORD.findall(text.lower())
        starts, size = self._starts, STEMS[0]
        found = [(i, k) for i, w in enumerate(words) if w[:size] in starts and (k := self.number(w)) >= 0]
        at = [-1, *(i for i, _ in found)]
        return [b - a - 1 for a, b in zip(at, at[1:])], [k for _, k in found], len(words) - 1 - at[-1]

    def odds(self, marginals: np.ndarray) -> np.ndarray:
        """Log-odds that any word is toxic, within +-12."""
        none = np.log1p(-np.minimum(marginals, 1 - 1e-9)).sum(axis=1)
        return np.clip(np.log(-np.expm1(none) + 1e-12) - none, -12, 12)

    def score(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Score and toxic spans (code points, end excluded) of every text."""
        located = [self.locate(t) for t in texts]
        base = _logistic(self.scale[0] - 12 * self.scale[1])
        out: list[tuple[float, list[dict]]] = [(base, [])] * len(texts)
        some = sorted((i for i, (_, which, _) in enumerate(located) if which), key=lambda i: len(located[i][1]))
        for k in range(0, len(some), 256):
            rows = some[k:k + 256]
            p, _ = self.marginals(*_padded([located[i] for i in rows]))
            for i, probs, x in zip(rows, p, self.odds(p)):
                out[i] = (_logistic(self.scale[0] + self.scale[1] * x), self._spans(texts[i], probs))
        return out

    def _spans(self, text: str, probs: np.ndarray) -> list[dict]:
        lowered = text.lower()
        source = text if len(lowered) == len(text) else lowered  # a few letters grow when lower-cased
        hits = (m for m in _WORD.finditer(source) if self.number(m.group().lower()) >= 0)
        return [{"start": m.start(), "end": m.end()} for m, p in zip(hits, probs) if p >= 0.5]


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def _padded(located: list[tuple[list[int], list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    most = max((len(w) for _, w, _ in located), default=0)
    gaps = np.zeros((len(located), most), dtype=np.int64)
    which = np.full((len(located), most), -1, dtype=np.int64)
    for d, (g, w, _) in enumerate(located):
        gaps[d, :len(g)], which[d, :len(w)] = g, w
    return gaps, which, np.array([t for _, _, t in located], dtype=np.int64)


def train(terms: list[str], rows: list[tuple[list[int], list[int], int, bool]], toxic_share: float,
          rounds: int = 25, ridge: float = 0.05) -> Tagger:
    """Fit a tagger to documents whose weighted words are all toxic (True) or all clean.

    ``rows`` are located words as of :meth:`Tagger.locate` with the label.
    The likelihood of the tags is climbed by its gradient: tagged minus expected
    counts, with ``ridge`` holding back the weights.  ``toxic_share`` is the
    share of toxic documents that scores are scaled for.
    """
    tagger = Tagger({t: i for i, t in enumerate(terms)}, np.full(len(terms), 6.0))
    labels = np.array([y for *_, y in rows], dtype=bool)
    if not rows or not terms or labels.all() or not labels.any():
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        tagger.scale = (math.log(share / (1 - share)), 0.0)
        return tagger
    gaps, which, tail = _padded([r[:3] for r in rows])
    tagged = (which >= 0) & labels[:, None]
    seen = np.bincount(which[tagged], minlength=len(terms)).astype(float)
    used = np.bincount(which[which >= 0], minlength=len(terms)).astype(float)
    touching = np.zeros_like(tagged)
    touching[:, 1:] = tagged[:, 1:] & tagged[:, :-1] & (gaps[:, 1:] == 0)
    runs = tagged.sum() - touching.sum()
    ends_open = (tagged & (which >= 0) & (np.cumsum(which[:, ::-1] >= 0, axis=1)[:, ::-1] == 1) & (tail == 0)[:, None]).sum()
    observed = np.array([tagged.sum(), runs, runs - ends_open, touching.sum()], dtype=float)
    n = len(rows)
    for k in range(rounds):
        p, log_z = tagger.marginals(gaps, which, tail)
        expected = np.bincount(which[which >= 0], weights=p[which >= 0], minlength=len(terms))
        values, slopes, eps = np.array([tagger.bias, *tagger.steps]), np.zeros(4), 1e-4
        for i in range(4):
            moved = values.copy()
            moved[i] += eps
            other = Tagger(tagger.terms, tagger.weights, moved[0], tuple(moved[1:]))
            slopes[i] = (other.marginals(gaps, which, tail)[1].sum() - log_z.sum()) / eps
        rate = 1.0 / (1 + k / 20)
        tagger.weights = tagger.weights + rate * ((seen - expected) / (used + 1) - ridge * tagger.weights / (used + 1))
        values = values + rate * np.clip((observed - slopes - ridge * values) / (observed + 0.01 * n), -1, 1)
        tagger.bias, tagger.steps = float(values[0]), tuple(np.clip(values[1:], -8, 8))
    x = tagger.odds(tagger.marginals(gaps, which, tail)[0])
    weight = np.where(labels, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    a, b = 0.0, 0.5
    for _ in range(50):  # Newton's method for a ridge-held logistic curve
        p = 1 / (1 + np.exp(-(a + b * x)))
        v = weight * p * (1 - p)
        slope = np.array([(weight * (labels - p)).sum() - 0.1 * a, (weight * (labels - p) * x).sum() - 0.1 * b])
        bend = np.array([[v.sum() + 0.1, (v * x).sum()], [(v * x).sum(), (v * x * x).sum() + 0.1]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(bend, slope), -1, 1)
    tagger.scale = (float(a), float(b))
    return tagger


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", fit_rows: int = 4000, min_evidence: float = 10.0, fit_words: int = 16,
        fit_chains: int = 2000) -> Tagger:
    """Learn a tagger from documents with a 0/1 label.

    A fixed choice of at most ``fit_rows`` labelled documents of either class is
    read, by the hash of their ids.  A word or stem is weighted if toxic
    documents hold it more often than chance allows, by ``min_evidence`` nats,
    and no shorter stem of it is; such words count as tagged toxic in toxic
    documents.  The chain is fitted to at most ``fit_chains`` documents with
    up to ``fit_words`` of them.
    Without labels of both classes every score is the share of toxic labels.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("id IS NOT NULL AND y IS NOT NULL")
    n, toxic = known.agg(F.count("y"), F.sum("y")).first()
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = known.where("y = 1").orderBy(order).limit(fit_rows).union(known.where("y = 0").orderBy(order).limit(fit_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("t"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("t", "y"), "labelled")

    def held(batches):
        for b in batches:
            sets = [sorted({f for w in set(_WORD.findall(t.lower())) for f in features(w)}) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for s in sets for f in s], pa.string()),
                 pa.array([y for s, y in zip(sets, b.column(1).to_pylist()) for _ in s], pa.int32())], ["f", "y"])

    size = {y: c for y, c in sample.groupBy("y").count().collect()}
    share = size.get(1, 0) / max(sum(size.values()), 1)
    p = F.greatest(F.least(F.avg("y"), F.lit(1 - 1e-9)), F.lit(1e-9))
    evidence = F.count("y") * (p * F.log(p / max(share, 1e-9)) + (1 - p) * F.log((1 - p) / max(1 - share, 1e-9)))
    terms = (sample.mapInArrow(held, "f string, y int").groupBy("f").agg(p.alias("p"), evidence.alias("e"))
             .where((F.col("p") >= 0.9) & (F.col("p") > share) & (F.col("e") >= min_evidence)).select("f"))
    chosen_terms = {r.f for r in terms.collect()}
    names = sorted(f for f in chosen_terms
                   if not any(f"{f[:k]}*" in chosen_terms for k in STEMS if k < len(f.rstrip("*")) or k == len(f)))
    finder = Tagger({t: i for i, t in enumerate(names)}, np.zeros(len(names)))

    def located(batches):
        for b in batches:
            found = [finder.locate(t) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.int64())),
                 pa.array([f[2] for f in found], pa.int64()), b.column(1)], ["gaps", "which", "tail", "y"])

    rows = sample.mapInArrow(located, "gaps array<long>, which array<long>, tail long, y int").where(F.size("which") <= fit_words)
    rows = rows.orderBy(F.xxhash64("gaps", "tail")).limit(fit_chains).collect()
    return train(names, [(r.gaps, r.which, r.tail, r.y == 1) for r in rows], (toxic or 0) / max(n, 1))


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, spans)`` for each row: the toxicity of its text and where its toxic words are.

    Null and empty texts have no spans and the score of a text without toxic words.
    """
    def run(batches):
        for b in batches:
            found = tagger.score([t or "" for t in b.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([x for _, x in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["id", "score", "spans"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("t")).mapInArrow(
        run, f"id {kind}, score double, spans array<struct<start:int,end:int>>")


def drop_toxic(docs: DataFrame, tagger: Tagger, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` whose texts score under ``least``, with all their columns."""
    @F.pandas_udf("double")
    def score(texts):
        return pd.Series([x for x, _ in tagger.score([t or "" for t in texts])], dtype=float)
    return docs.where(score(F.col(text_col)) < least)


def held_out(doc_id: Column) -> Column:
    """The quarter of ids that toxicity labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_folder(spark: SparkSession, base: str) -> Tagger:
    """A tagger learned from the labelled documents outside the held-out quarter."""
    labels = read_table(spark, base, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return fit(read_table(spark, base, "documents", ["doc_id", "text"]), labels)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, by a tagger learned from the labels outside a held-out quarter."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return score_toxicity(docs, fit_on_folder(spark, base)).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
