"""Log probabilities of texts under a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: Key of the end mark among the hashed words.
END = -1
#: Bits of a sieve (8 MB) and entries of a table of common keys (13 MB), whatever the size of the corpus.
SIEVE_BITS, COMMON_SLOTS = 1 << 26, 1 << 19
#: Words of a bucket: their number grows with the corpus, and the memory for one does not.
BUCKET_WORDS = 1 << 21


def _buckets(size: int) -> int:
    return size // BUCKET_WORDS + 16


def _parts(bounds: np.ndarray, size: int) -> list[slice]:
    """Neighbouring texts of about ``size`` bytes together, which bounds the arrays over a part."""
    cuts = [0, *(np.flatnonzero(np.diff((bounds[1:] - bounds[0]) // size)) + 1).tolist(), len(bounds) - 1]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


class _WordKeys:
    """Hashes of the words of many texts at once.

    A word's hash is a polynomial with a random number for each byte, taken from
    running sums over the bytes.  Words of more than 64 bytes, which could be made
    to collide there, have their XXH64.
    """

    def __init__(self):
        letters = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
        letters[65:91] = letters[97:123]
        self.letters = letters
        self.space = np.isin(np.arange(256), [32, *range(9, 14)])
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        base = 0x9E3779B97F4A7C15
        self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size, x, dtype=np.uint64)), dtype=np.uint64)
                              for x in (base, pow(base, -1, 1 << 64)))

    def _read(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self._grow(len(data))
        word = ~self.space[data]
        bounds = np.append(0, ends)
        opens = word & np.append(True, ~word[:-1])[:len(word)]
        inner = bounds[bounds < len(data)]
        opens[inner] = word[inner]
        closes = word & np.append(~word[1:], True)[:len(word)]
        last = bounds[bounds > 0] - 1
        closes[last] = word[last]
        first, after = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.append(np.uint64(0), np.cumsum(self.letters[data] * self.up[:len(data)], dtype=np.uint64))
        x = (sums[after] - sums[first]) * self.down[first]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (x ^ x >> np.uint64(29)).view(np.int64)
        for i in np.flatnonzero(after - first > 64).tolist():
            keys[i] = xxhash.xxh64_intdigest(data[first[i]:after[i]].tobytes().lower()) - (1 << 63)
        return np.insert(keys, np.searchsorted(first, ends), END)

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the words of the texts between ``bounds``, each text closed by the end mark, and the texts' starts."""
        keys = np.concatenate([self._read(data[bounds[few.start]:bounds[few.stop]], bounds[few.start + 1:few.stop + 1] - bounds[few.start])
                               for few in _parts(bounds, 1 << 17)])
        return keys, np.append(0, np.flatnonzero(keys == END)[:-1] + 1)


def _run_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of runs of words, from those of the runs without their last and without their first word."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + shorter.view(np.uint64)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(32)).view(np.int64)


def _runs(keys: np.ndarray, starts: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of one to ``depth`` words, the keys of every context and of the run that a word ends.

    The end mark stands before the first word of a text; no run goes further back
    (its key is 0).
    """
    offset = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    context, run = np.append(END, keys[:-1]), keys
    for level in range(depth):
        run = _run_keys(context, run)
        yield context, np.where(offset >= level, run, 0)
        context = np.append(END, run[:-1])


def _sieve(keys: DataFrame) -> np.ndarray:
    """A bit for each hash of the ``key`` column: it tells most other keys apart, and the joins after it the rest."""
    bit = F.expr("shiftleft(1L, cast(key & 63 AS int))")
    found = (keys.groupBy(F.expr(f"cast(shiftright(key & {SIEVE_BITS - 1}L, 6) AS int)").alias("at"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    out = np.zeros(SIEVE_BITS >> 6, dtype=np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (sieve[(keys & SIEVE_BITS - 1) >> 6] >> (keys & 63) & 1).astype(bool)


def _common(entries: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent entry of each slot, which spares the keys of most words a join."""
    best = (entries.groupBy((F.col("key").bitwiseAND(COMMON_SLOTS - 1)).cast("int").alias("at"))
            .agg(F.max(F.struct("n", "key", "known", "base", "gain")).alias("e")).select("at", "e.*").toArrow())
    out = {c: np.zeros(COMMON_SLOTS, dtype=t) for c, t in (("key", np.int64), ("known", np.int8), ("base", float), ("gain", float))}
    for c, values in out.items():
        values[best["at"].to_numpy()] = best[c].to_numpy()
    return out


class _Spelling:
    """Short codes of words: a common word's is its rank by frequency, which packs well, any other's is its key."""

    def __init__(self, counts: DataFrame):
        best = (counts.groupBy((F.col("key").bitwiseAND(COMMON_SLOTS - 1)).cast("int").alias("at"))
                .agg(F.max(F.struct("n", "key")).alias("e")).select("at", "e.*").toArrow())
        order = np.argsort(-best["n"].to_numpy(), kind="stable")
        self.words = np.append(0, best["key"].to_numpy()[order])
        self.ranks = np.zeros(COMMON_SLOTS, dtype=np.int32)
        self.ranks[best["at"].to_numpy()[order]] = np.arange(1, len(self.words))

    def codes(self, keys: np.ndarray) -> np.ndarray:
        rank = self.ranks[keys & len(self.ranks) - 1]
        return np.where(self.words[rank] == keys, rank, keys)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        short = (codes >= 0) & (codes < len(self.words))
        return np.where(short, self.words[np.where(short, codes, 0)], codes)


def _windows(codes: np.ndarray, starts: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The codes of the words ``at`` these places and below them those of up to ``depth`` words before.

    The end mark stands before a text's first word.  After it, or after a word without a code, come zeros.
    """
    first = np.repeat(starts, np.diff(np.append(starts, len(codes))))[at]
    out = np.zeros((depth + 1, len(at)), dtype=np.int64)
    out[0] = codes[at]
    for k in range(1, depth + 1):  # place -1 is the last text's end mark
        out[k] = np.where((at - k >= first - 1) & (out[k - 1] != 0), codes[np.maximum(at - k, -1)], 0)
    return out


def _window_runs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of the contexts, of the runs without their first word, and of the runs, from those of the words in windows."""
    runs = list(words)
    while len(runs) > 1:
        longer = [_run_keys(context, shorter) for context, shorter in zip(runs[1:], runs)]
        yield runs[1], runs[0], longer[0]
        runs = longer


def _packed(values: np.ndarray) -> bytes:
    """Rows of 8-byte numbers, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, rows: int, size: int, dtype=np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, rows * size * 8, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(rows, 8, size).transpose(0, 2, 1)).view(dtype).reshape(rows, size)


def _dealt(values: list[np.ndarray], keys: list[np.ndarray], buckets: int) -> tuple[list[int], list[int], list[bytes]]:
    """Buckets, sizes and packed columns of ``values``, dealt by their keys."""
    bucket = np.concatenate([(k % buckets).astype(np.min_scalar_type(buckets)) for k in keys])
    order = np.argsort(bucket, kind="stable")
    values, bucket = np.array([np.concatenate([v[row] for v in values])[order] for row in range(len(values[0]))]), bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    sizes = np.diff(np.append(cuts, len(bucket)))
    return bucket[cuts].tolist(), sizes.tolist(), [_packed(values[:, a:a + n]) for a, n in zip(cuts.tolist(), sizes.tolist())]


def _read_parts(batches) -> Iterator[tuple[list[pa.Array], Iterator[tuple[slice, np.ndarray, np.ndarray]]]]:
    """Parts of the texts in the first column: their other columns, and word keys and starts of a few texts at a time."""
    words = _WordKeys()
    for b in batches:
        texts = b.column(0).cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
        data = np.frombuffer(data or b"", dtype=np.uint8)
        for part in _parts(bounds, 8 << 20):
            own = bounds[part.start:part.stop + 1]
            yield ([c.take(pa.array(np.arange(part.start, part.stop))) for c in b.columns[1:]],
                   ((few, *words.read(data, own[few.start:few.stop + 1])) for few in _parts(own, 1 << 20)))
        b = texts = bounds = data = own = None  # lets go of a batch before the next one comes


def _counted(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word occurs in the texts of ``(t)``."""
    def run(batches):
        for _, pieces in _read_parts(batches):
            found, n = np.unique(np.concatenate([keys for _, keys, _ in pieces]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["key", "n"])
    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key and the sum of its ``n``."""
    order = np.argsort(keys)
    found = keys[order]
    cuts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    return order[cuts], np.add.reduceat(n[order], cuts) if len(cuts) else n


def _frequent_runs(texts: DataFrame, words: DataFrame, spelling, least: int, depth: int, buckets: int) -> DataFrame:
    """``(level, key, n, context, shorter)``: runs of two (level 1) and more words that occur ``least`` times.

    Each word travels once, with those before it, to the bucket of its last two
    words, where all runs that end in these two are counted.
    """
    sieve = texts.sparkSession.sparkContext.broadcast(_sieve(words))

    def deal(batches):
        for _, pieces in _read_parts(batches):
            windows, pairs = [], []
            for _, keys, starts in pieces:
                codes = np.where(_passes(sieve.value, keys), spelling.value.codes(keys), 0)
                kept = np.flatnonzero((codes != 0) & (np.append(codes[-1], codes[:-1]) != 0))
                windows.append(_windows(codes, starts, kept, depth))
                pairs.append(_run_keys(keys[kept - 1], keys[kept]))
            dealt = _dealt(windows, pairs, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(dealt, (pa.int32(), pa.int32(), pa.binary()))],
                                             ["bucket", "size", "data"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, fresh = [], [], 0

        def merge():
            words, counts = np.concatenate(held, axis=1), np.concatenate(n)
            held.clear()
            *_, (_, _, whole) = _window_runs(words)
            first, sums = _summed(whole, counts)
            held.append(words[:, first])
            n[:] = [sums]

        for b in batches:
            for size, data in zip(b.column("size").to_pylist(), b.column("data")):
                held.append(spelling.value.keys(_unpacked(data.as_py(), depth + 1, size)))
                n.append(np.ones(size, dtype=np.int64))
                fresh += size
                if fresh > max(2 * BUCKET_WORDS, held[0].shape[1]):  # only where a pair of words is very frequent
                    merge()
                    fresh = 0
        words, counts = np.concatenate(held, axis=1), np.concatenate(n)
        held.clear()
        for level, (context, shorter, longer) in enumerate(_window_runs(words), 1):
            slot = np.where(words[level] != 0, longer & BUCKET_WORDS - 1, BUCKET_WORDS)
            often = np.bincount(slot, counts, BUCKET_WORDS + 1) >= least
            often[-1] = False
            whole = np.flatnonzero(often[slot])  # spares most rare runs the sort
            first, sums = _summed(longer[whole], counts[whole])
            first, sums = whole[first[sums >= least]], sums[sums >= least]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), level, dtype=np.int32)), pa.array(longer[first]), pa.array(sums),
                                              pa.array(context[first]), pa.array(shorter[first])], ["level", "key", "n", "context", "shorter"])

    dealt = texts.mapInArrow(deal, "bucket int, size int, data binary")
    return dealt.groupBy("bucket").applyInArrow(count, "level int, key long, n long, context long, shorter long")


def _grown(level: DataFrame, runs: DataFrame, prior: float, min_gain: float) -> tuple[DataFrame, DataFrame]:
    """The next level ``(key, n, p)`` and what it adds to log probabilities, ``(key, n, gain)``.

    ``level`` has the runs that are one word shorter, ``runs`` their extensions
    ``(key, n, context, shorter)``.  ``p`` is the log probability of a run's last
    word after the others.
    """
    seen = runs.groupBy("context").agg(F.sum("n").alias("followed")).join(level.select(F.col("key").alias("context"), F.col("n").alias("seen")), "context")
    left = F.col("seen") - F.col("followed")
    rest = seen.select("context", "seen", left.alias("left"), F.log((left + prior) / (F.col("seen") + prior)).alias("rest"))
    known = (runs.join(level.select(F.col("key").alias("shorter"), F.col("p").alias("below")), "shorter").join(rest, "context")
             .withColumn("own", F.log(F.col("n") / (F.col("seen") + prior) + F.exp(F.col("rest") + F.col("below")))))
    known = stored(known.select("key", "n", "context", "seen", "left", "rest", "below", "own"), "runs")
    states = stored(known.groupBy("context").agg(F.sum(F.col("n") * (F.col("own") - F.col("below"))).alias("told"), F.first("left").alias("left"),
                                                 F.first("rest").alias("rest"), F.first("seen").alias("seen"))
                    .where(F.col("told") + F.col("left") * F.col("rest") >= min_gain).select("context", "rest", "seen"), "states")
    held = known.join(states.select("context", F.lit(True).alias("state")), "context", "left")
    grown = held.select("key", "n", F.when(F.col("state"), F.col("own")).otherwise(F.col("below")).alias("p"))
    gains = held.where("state").select("key", "n", (F.col("own") - F.col("rest") - F.col("below")).alias("gain"))
    return grown, gains.union(states.select("context", "seen", "rest"))


def suffix_tree(texts: DataFrame, counts: DataFrame, size: int, least: int = 8, depth: int = 2,
                prior: float = 5.0, min_gain: float = 3.0, spelling=None) -> DataFrame:
    """``(key, n, gain)``: what each run of words adds to the natural log probability of a text that holds it.

    The tree has next-word distributions after contexts of no, one and up to
    ``depth`` words, each smoothed by that of its suffix.  The root gives
    ``(c + 1) / size`` to a word counted ``c`` times in ``counts``.  Runs enter from
    ``least`` occurrences on, however large the corpus is.  A context whose
    distribution gains less than ``min_gain`` nats over its suffix's, over all its
    occurrences, is no state of its own: its suffix's holds there.

    A word that a state doesn't know has its suffix's probability times the state's
    rest.  In logarithms, a text's score is then a sum over its runs: a context adds
    its rest, a known run takes it back and adds its own gain over the suffix's.
    ``spelling`` is a broadcast :class:`_Spelling` of ``counts``, if there is one already.
    """
    level = counts.where((F.col("n") >= least) | (F.col("key") == END)).select("key", "n", F.log((F.col("n") + 1) / size).alias("p"))
    spelling = spelling or texts.sparkSession.sparkContext.broadcast(_Spelling(counts))
    runs = stored(_frequent_runs(texts, level, spelling, least, depth, _buckets(size)), "runs")
    out = None
    for k in range(1, depth + 1):
        level, gains = _grown(level, runs.where(F.col("level") == k).drop("level"), prior, min_gain)
        out = gains if out is None else out.union(gains)
    return out.groupBy("key").agg(F.max("n").alias("n"), F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                least: int = 8, depth: int = 2) -> DataFrame:
    """Scores of all texts by models of those where ``training`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``.  Words
    end at ASCII white space, A-Z are lower-cased and one end mark follows the last.
    ``base_score`` adds log10((c + 1) / (N + 1 * (V + 1))) over them, with c
    the word's count, N all counts and V the distinct words in training;
    ``score`` is that of a :func:`suffix_tree` with this root.  A null text is
    empty.  Each row is scored by itself, also if its id is null or repeated.

    Words and runs stay in tables, dealt into buckets by their keys.  What a text
    holds of them is looked up there, spelled by the codes of its words, and the
    sums go back to the texts.  Two arrays of fixed size save most of this: the most
    frequent keys are added up where the text is read, and runs that no table holds
    are mostly left out there.  ``docs`` is read three times and not stored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("t")
    rows, learned = docs.select(text, F.col(id_col).alias("id")), docs.where(training).select(text)
    counts = stored(_counted(learned), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    size = total + distinct + 1
    buckets, context = _buckets(size), docs.sparkSession.sparkContext
    spelling = context.broadcast(_Spelling(counts))
    words = counts.select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"))
    runs = suffix_tree(learned, counts, size, least, depth, spelling=spelling).select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain")
    entries = stored(words.union(runs).groupBy("key").agg(*[F.max(c).alias(c) for c in ("n", "known", "base")], F.sum("gain").alias("gain")), "entries")
    shared = context.broadcast((_common(entries), _sieve(entries.where("known = 0"))))
    sums = ["known", "base", "gain"]

    def read(batches):
        common, sieve = shared.value
        for number, ((ids,), pieces) in enumerate(_read_parts(batches)):
            number += TaskContext.get().partitionId() << 32
            own, asked, asked_keys = np.zeros((4, len(ids))), [], []
            for few, keys, starts in pieces:
                own[0, few] = sizes = np.diff(np.append(starts, len(keys)))
                text, codes = np.repeat(np.arange(few.start, few.stop), sizes), spelling.value.codes(keys)
                for level, (before, found) in enumerate([(None, keys), *_runs(keys, starts, depth)]):
                    at = found & COMMON_SLOTS - 1
                    hit = common["key"][at] == found
                    for c, values in zip(sums, own[1:]):
                        if c == "gain" or not level:
                            values[few] += np.add.reduceat(np.where(hit, common[c][at], 0), starts)
                    other = np.flatnonzero(~hit & (found != 0))
                    if level:
                        other = other[_passes(sieve, found[other])]
                    if level > 1:
                        other = other[_passes(sieve, before[other])]
                    spelled = np.zeros((depth + 2, len(other)), dtype=np.int64)
                    spelled[:level + 1], spelled[-1] = _windows(codes, starts, other, level), text[other]
                    asked.append(spelled)
                    asked_keys.append(found[other])
            dealt = _dealt(asked, asked_keys, buckets)
            none = pa.nulls(len(dealt[0]), pa.list_(ids.type))
            yield pa.RecordBatch.from_arrays([pa.array(dealt[0], pa.int32()), pa.array([number] * len(none), pa.int64()),
                                              pa.array(dealt[1], pa.int32()), pa.array(dealt[2], pa.binary()), none], columns)
            yield pa.RecordBatch.from_arrays([pa.array([number % buckets], pa.int32()), pa.array([number]), pa.array([len(ids)], pa.int32()),
                                              pa.array([_packed(own)], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], columns)

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        order = np.argsort(held["key"].to_numpy())
        known_keys = np.append(held["key"].to_numpy()[order], 0)
        values = [np.append(held[c].to_numpy()[order], 0) for c in sums]
        sizes, out = asked["size"].to_pylist(), []
        for i, (data, ids) in enumerate(zip(asked["data"], asked["ids"])):
            if ids.is_valid:
                out.append(data.as_py())
                continue
            *codes, text = _unpacked(data.as_py(), depth + 2, sizes[i])
            words = spelling.value.keys(np.array(codes))
            key = words[0]
            for before, (*_, longer) in zip(words[1:], _window_runs(words)):
                key = np.where(before != 0, longer, key)
            at = np.searchsorted(known_keys[:-1], key)
            at[known_keys[at] != key] = len(order)
            texts = np.flatnonzero(np.bincount(text))
            found = [np.bincount(text, v[at])[texts] for v in values]
            sizes[i] = len(texts)
            out.append(_packed(np.array([texts, *found], dtype=float)))
        return pa.table({"part": asked["part"], "size": pa.array(sizes, pa.int32()), "data": pa.array(out, pa.binary()), "ids": asked["ids"]})

    def add_up(part: pa.Table) -> pa.Table:
        own = ids = None
        found = []
        for size, data, of in zip(part["size"].to_pylist(), part["data"], part["ids"]):
            values = _unpacked(data.as_py(), 4, size, float)
            if of.is_valid:
                own, ids = values.copy(), of.values
            else:
                found.append(values)
        for texts, *values in found:
            own[1:, texts.astype(np.int64)] += values
        return pa.table([ids, pa.array(own[0].astype(np.int64)), *map(pa.array, own[1:])], ["id", "n_tokens", *sums])

    columns, kind = ["bucket", "part", "size", "data", "ids"], rows.schema["id"].dataType.simpleString()
    asked = rows.mapInArrow(read, f"bucket int, part long, size int, data binary, ids array<{kind}>")
    held = entries.select(F.expr(f"cast(pmod(key, {buckets}L) AS int)").alias("bucket"), "key", *sums)
    answers = asked.groupBy("bucket").cogroup(held.groupBy("bucket")).applyInArrow(look_up, f"part long, size int, data binary, ids array<{kind}>")
    scored = answers.groupBy("part").applyInArrow(add_up, f"id {kind}, n_tokens long, known double, base double, gain double")
    base = F.col("base") - F.col("n_tokens") * float(np.log10(size))
    return scored.select("id", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain") / float(np.log(10))).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of all documents under models that never saw a held-out seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    out = score_texts(read_table(spark, base, "documents", ["doc_id", "text"]), ~held_out)
    return out.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                                        "base_score", "score")
